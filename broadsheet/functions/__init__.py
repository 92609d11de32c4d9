"""Column expressions for text, dates, JSON, HTML and feed XML."""
