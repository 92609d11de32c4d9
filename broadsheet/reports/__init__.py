"""Read-only analyses of the lake layers: dashboard cards, audits, trends and machine learning models."""
