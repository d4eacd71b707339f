"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from spinlog.llm import corpus


def _hooked(links: DataFrame, onto_smaller: bool) -> DataFrame:
    """Ties the neighbours of each node to the smallest node around it.

    Only larger neighbours move in one kind of step, only smaller ones in the other,
    so no node gathers all links of a hot component.
    """
    near = links.union(links.select("b", "a")) if not onto_smaller else links
    least = near.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("hub", "least"))
    moved = near.join(least, near["a"] == least["hub"])
    if onto_smaller:
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("hub", "least")).where("a > b").distinct()
    return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has two columns of comparable ids, in any direction, possibly repeated.
    The rounds grow with the logarithm of the longest path; each round's links are
    written to the checkpoint folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = corpus.kept(_hooked(_hooked(links, False), True))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
