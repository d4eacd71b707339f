"""Reusable DataFrame operators: keep-best per key, per-group top-k, pair gaps, upserts, stages."""
