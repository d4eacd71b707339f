"""Tables maintained continuously from the raw logs read as streams.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into partitioned Parquet tables with idempotent upserts, so a
restart after a stop resumes without losing or doubling rows.
"""
