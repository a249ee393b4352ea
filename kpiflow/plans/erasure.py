"""Erasing trips from stored tables, as privacy requests demand.

Only partitions that hold a listed trip are rewritten. A run that stops is completed by the next one, and
rows stored in between stay. Reports computed from the trips must be computed anew afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.plans.partitions import finish_stopped_steps, in_partitions, replace_contents


def erase_trips(spark: SparkSession, asked: DataFrame, table_path: str, part_col: str | None = None) -> int:
    """Removes all rows whose ``trip_id`` is in ``asked`` and returns their number.

    ``part_col`` is the table's partition column, if it has one.
    """
    finish_stopped_steps(spark, table_path, part_col, None if part_col else [])
    table, asked = spark.read.parquet(table_path), asked.select("trip_id").distinct()
    part = F.col(part_col) if part_col else F.lit(0)
    hit = table.join(asked, "trip_id", "left_semi").groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()  # one row per partition
    if hit:
        touched = [r.part for r in hit]
        rest = table.filter(in_partitions(part_col, touched)).join(asked, "trip_id", "left_anti").select(table.columns)
        replace_contents(rest, table_path, part_col, touched)
    return sum(r.n for r in hit)
