"""Data sources and sinks: snapshots, the lake, the topic and databases."""
