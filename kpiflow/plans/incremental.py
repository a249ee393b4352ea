"""Incremental tables maintained batch by batch with dynamic partition overwrite.

* ``apply_daily_kpi_batches``: the daily pay-versus-fare table, partitioned by
  ``trip_month``. A monthly delivery may carry late trips of earlier months, so
  a batch rebuilds exactly the months its rows touch and replaces only those partitions. Deliveries are kept
  as additive daily partial sums, so a batch reads only its own trips.
* ``upsert_by_key``: a table keyed by ``trip_id`` and partitioned by a hash
  bucket of the key. A batch rewrites only the buckets it touches, merging old
  and new rows so the latest arrival wins; re-applying a batch changes nothing.

Both read only the partitions they rewrite, and a rerun of the same step
produces the same partitions, so a job stopped part-way is repaired by running
its remaining steps again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.expressions import ratio_percent
from kpiflow.operators.enrich import join_dimension
from kpiflow.operators.feed import latest_by_key
from kpiflow.operators.quality import filter_valid_rows
from kpiflow.operators.trips import daily_pay_vs_fare_rows
from kpiflow.plans.lineage import materialize
from kpiflow.plans.partitions import finish_stopped_steps, replace_partitions, with_stored_partitions
from kpiflow.sources.readers import path_exists


def batch_months(trips: DataFrame) -> list:
    """Distinct delivery months, ascending. One value per monthly delivery, so the list stays small."""
    return [r[0] for r in trips.select("batch_month").distinct().orderBy("batch_month").collect()]


def daily_partials(trips: DataFrame, zones: DataFrame | None, broadcast: bool | None = None) -> DataFrame:
    """Additive daily sums per delivery month: pay, fare and trip count per UTC pickup date."""
    valid = filter_valid_rows(trips)
    enriched = join_dimension(valid, zones, broadcast=broadcast) if zones is not None else valid
    rows = daily_pay_vs_fare_rows(enriched, "batch_month")
    return rows.select("batch_month", F.trunc("trip_date", "month").alias("trip_month"), "trip_date", "total_driver_pay",
                       "total_passenger_fare", "trip_count")


def finish_daily(partials: DataFrame) -> DataFrame:
    """Daily rows from partial sums of any number of deliveries."""
    d = partials.groupBy("trip_month", "trip_date").agg(
        F.sum("total_driver_pay").alias("total_driver_pay"),
        F.sum("total_passenger_fare").alias("total_passenger_fare"),
        F.sum("trip_count").cast("bigint").alias("trip_count"))
    return d.withColumn("driver_share_pct", ratio_percent("total_driver_pay", "total_passenger_fare"))


def partials_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_partials"


def apply_daily_kpi_batches(trips: DataFrame, zones: DataFrame | None, months: list, table_path: str,
                            broadcast: bool | None = None) -> None:
    """Folds deliveries into the daily table, replacing only the month partitions they touch.

    The deliveries' rows are reduced in one pass to daily partial sums, stored under
    ``batch_month=<month>`` beside the table (a rerun replaces its own partials).
    The months touched now, or by the partials these replace, are then rebuilt from
    the partials of all deliveries; sums and counts are additive, so this equals
    recomputing those months from all their trips.
    """
    spark, ppath = trips.sparkSession, partials_path(table_path)
    chosen = F.col("batch_month").isin(months)
    touched = None
    if path_exists(spark, ppath):
        # at most one row per calendar month
        touched = materialize(spark.read.parquet(ppath).filter(chosen).select("trip_month").distinct())
    (daily_partials(trips.filter(chosen), zones, broadcast).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_month").parquet(ppath))
    stored = spark.read.parquet(ppath)
    new = stored.filter(chosen).select("trip_month").distinct()
    touched = new if touched is None else touched.unionByName(new).distinct()
    (finish_daily(stored.join(touched, stored["trip_month"].eqNullSafe(touched["trip_month"]), "left_semi"))
     .repartition("trip_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trip_month").parquet(table_path))


def run_daily_kpi_batches(trips: DataFrame, zones: DataFrame | None, table_path: str,
                          start_after=None, stop_after=None) -> list:
    """Applies the deliveries after ``start_after`` up to ``stop_after`` in one pass; returns their months."""
    months = [bm for bm in batch_months(trips) if bm is not None and (start_after is None or bm > start_after)
              and (stop_after is None or bm <= stop_after)]
    if months:
        apply_daily_kpi_batches(trips, zones, months, table_path)
    return months


BUCKET_COL = "key_bucket"


def key_bucket(key: str, buckets: int, range_width: int | None = None):
    """The bucket of a key: a hash bucket, or ``floor(key / range_width)`` for key ranges.

    Either is a pure function of the key, so a key always lives in one bucket.
    Range buckets suit keys that grow with time: a batch of recent records then
    touches a few recent buckets instead of all of them.
    """
    if range_width:
        return F.floor(F.col(key) / F.lit(range_width)).cast("long")
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("long")


def upsert_by_key(spark: SparkSession, table_path: str, batch: DataFrame, key: str = "trip_id",
                  order: tuple[str, ...] = ("arrived_at", "line_id"), buckets: int = 64,
                  range_width: int | None = None) -> None:
    """Merges ``batch`` into the bucketed table at ``table_path``; latest ``order`` wins per key.

    Only buckets present in the batch are read and rewritten. Size ``buckets``
    (or ``range_width``) so one bucket is a few hundred megabytes to a few gigabytes.
    The merged buckets are stored beside the table before any of it is replaced,
    so the next upsert completes one that stopped half-way. One writer at a time.
    """
    finish_stopped_steps(spark, table_path, BUCKET_COL)
    staged = batch.withColumn(BUCKET_COL, key_bucket(key, buckets, range_width))
    staged = with_stored_partitions(staged, table_path, BUCKET_COL)
    replace_partitions(latest_by_key(staged, key, order), table_path, BUCKET_COL)


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop(BUCKET_COL)
