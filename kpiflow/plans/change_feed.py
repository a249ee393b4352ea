"""Changes between two versions of a partitioned table, and a stored copy brought up to date with them.

Partitions are first compared by one digest each. Only those that differ are compared row by row, and only those
are written when the changes are made. Rows count as often as they are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.plans.partitions import finish_stopped_steps, in_partitions, replace_contents

INSERT, DELETE = "insert", "delete"


def _digests(rows: DataFrame, part_col: str) -> DataFrame:
    """Number of rows and sum of their hashes for each partition; the order of rows does not matter."""
    columns = sorted(rows.columns)
    return rows.groupBy(F.col(part_col).alias("part")).agg(
        F.struct(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.sum(F.hash(*columns).cast("bigint"))).alias("digest"))


def changed_partitions(old: DataFrame, new: DataFrame, part_col: str) -> list:
    """Partitions whose rows differ, those of one side only included; one short value each."""
    a, b = _digests(old, part_col), _digests(new, part_col).withColumnsRenamed({"part": "part_", "digest": "digest_"})
    both = a.join(b, F.col("part").eqNullSafe(F.col("part_")), "full")
    return [r[0] for r in both.filter(~F.col("digest").eqNullSafe(F.col("digest_"))).select(F.coalesce("part", "part_")).collect()]


def changes(old: DataFrame, new: DataFrame, part_col: str) -> DataFrame:
    """The fewest changes that turn ``old`` into ``new``: ``change``, how many ``copies``, and the row.

    A corrected row is a delete and an insert. Null equals null and NaN equals NaN.
    """
    parts = in_partitions(part_col, changed_partitions(old, new, part_col))
    signed = (new.filter(parts).withColumn("__n", F.lit(1)).unionByName(old.filter(parts).withColumn("__n", F.lit(-1)))
              .groupBy(*new.columns).agg(F.sum("__n").alias("__n")).filter("__n != 0"))
    return signed.select(F.when(F.col("__n") > 0, INSERT).otherwise(DELETE).alias("change"), F.abs("__n").alias("copies"), *new.columns)


def apply_changes(spark: SparkSession, feed: DataFrame, table_path: str, part_col: str) -> None:
    """Makes the changes in the stored table, once; partitions without changes keep their files."""
    finish_stopped_steps(spark, table_path, part_col)
    columns = [c for c in feed.columns if c not in ("change", "copies")]
    touched = [r[0] for r in feed.select(part_col).distinct().collect()]  # one short value for each partition
    stored = spark.read.schema(feed.select(columns).schema).parquet(table_path).select(columns).filter(in_partitions(part_col, touched))
    signed = feed.select(*columns, F.when(F.col("change") == INSERT, F.col("copies")).otherwise(-F.col("copies")).alias("__n"))
    counted = (stored.withColumn("__n", F.lit(1).cast("bigint")).unionByName(signed).groupBy(*columns).agg(F.sum("__n").alias("__n"))
               .filter("__n > 0"))
    rows = counted.withColumn("__n", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__n")))).drop("__n")
    replace_contents(rows, table_path, part_col, touched)
