"""spinlog: broadcast play-log, catalogue, text and classifier analytics on Spark.

Every function takes and returns Spark DataFrames. ``spinlog.plans`` holds the
analyses, ``spinlog.operators`` the reusable DataFrame building blocks,
``spinlog.functions`` column expressions, ``spinlog.sources`` table readers and
parsers, ``spinlog.streaming`` the continuously maintained tables and
``spinlog.jobs`` the runnable jobs that read a data folder and return a result.
"""

__version__ = "0.1.0"
