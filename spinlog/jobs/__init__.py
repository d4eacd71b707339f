"""Runnable jobs: each takes (spark, data_dir), reads the raw tables in ``data_dir``
(or the stage tables derived from them) and returns the result DataFrame."""
