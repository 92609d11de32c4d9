"""Structured Streaming jobs. Each processes all available data, then resumes from its checkpoint on the next run."""
