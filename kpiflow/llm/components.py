"""Connected components of large link tables by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm import storage


def _towards_least(links: DataFrame) -> DataFrame:
    """Every end ``a`` with the least of its partners ``b`` and itself."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its least reachable id) for each id in the links ``a``, ``b``.

    Each round links the larger partners of every id to its least partner, then the smaller ones,
    until all ids hang on the least of their component; the links never outgrow the input. Rounds are
    stored on shared storage. Ids that are their own component are listed only if linked.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = storage.stored(links, "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.filter("b > a").join(_towards_least(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = _towards_least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        links = storage.stored(small.filter("a != b").distinct(), "links")
    roots = links.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
