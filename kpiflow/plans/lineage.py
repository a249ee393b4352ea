"""Reuse of intermediate results across several actions.

A result read by several writes is materialized once. With a checkpoint folder
configured on the session (``spark.checkpoint.dir``, or one set on the
SparkContext), ``checkpoint()`` writes it there: the lineage is cut and a lost
executor costs a re-read, not a recomputation. Without one, the result is
persisted in memory and on disk instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, if one is configured."""
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    return d or spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once for several later actions."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
