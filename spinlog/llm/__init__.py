"""Operators for preparing text corpora as training data.

Each module holds one operator that takes and returns Spark DataFrames, and the
job ``(spark, data_dir)`` that applies it to the corpus tables of a folder.
"""
