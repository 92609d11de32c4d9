"""Entry points for every job and report. Each takes ``(spark, folder)``, where the folder holds a snapshot.

Jobs write to a sandbox lake initialised from the snapshot; the snapshot itself is never modified.
The ``sql`` folder computes the same results in DuckDB SQL as an independent check.
"""
