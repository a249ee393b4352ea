"""Distinct bases and trips of each pickup zone in any period, from small daily summaries.

A summary holds two sketches of a zone's day. Sketches of different days, or of the same day from different
deliveries, merge without counting anything twice; so a late or repeated delivery only adds what is new, and a
period is answered without reading a trip.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.expressions import utc_date
from kpiflow.operators.quality import filter_valid_rows
from kpiflow.plans.partitions import finish_stopped_steps, replace_partitions, with_stored_partitions

MONTH = "trip_month"
#: Sketch size as a power of two; estimates have a standard error of about 1.6 %.
PRECISION = 12
_KEYS = [MONTH, "trip_date", "PULocationID"]


def daily_summaries(trips: DataFrame) -> DataFrame:
    """Sketches of the bases and of the trip ids of each zone and UTC day, from valid trips."""
    valid = filter_valid_rows(trips).withColumn("trip_date", utc_date("pickup_datetime"))
    return valid.groupBy(F.trunc("trip_date", "month").alias(MONTH), "trip_date", "PULocationID").agg(
        F.hll_sketch_agg("dispatching_base_num", F.lit(PRECISION)).alias("bases"), F.hll_sketch_agg("trip_id", F.lit(PRECISION)).alias("trips"))


def add_to_summaries(trips: DataFrame, table_path: str) -> None:
    """Adds a delivery to the stored summaries; only months with trips in it are rewritten, and a rerun changes nothing."""
    finish_stopped_steps(trips.sparkSession, table_path, MONTH)
    rows = with_stored_partitions(daily_summaries(trips), table_path, MONTH)
    replace_partitions(rows.groupBy(*_KEYS).agg(F.hll_union_agg("bases").alias("bases"), F.hll_union_agg("trips").alias("trips")), table_path, MONTH)


def distinct_by_period(spark: SparkSession, table_path: str, periods: list[tuple[date, date]]) -> DataFrame:
    """``approx_bases`` and ``approx_trips`` of each zone for each period, first and last day included."""
    asked = spark.createDataFrame(periods, "first_day date, last_day date")
    days = spark.read.parquet(table_path).withColumn("trip_date", F.col("trip_date").cast("date"))
    return (days.join(F.broadcast(asked), F.col("trip_date").between(F.col("first_day"), F.col("last_day")))
            .groupBy("first_day", "last_day", "PULocationID")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("bases")).alias("approx_bases"), F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("approx_trips")))
