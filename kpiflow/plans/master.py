"""The clean trip table that analysts query: each valid trip once, with its areas and measures, by pickup month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.expressions import utc_month
from kpiflow.operators.enrich import attach_columns
from kpiflow.operators.quality import filter_valid_rows
from kpiflow.operators.trips import speed_col, wait_minutes_col
from kpiflow.plans.partitions import finish_stopped_steps, replace_partitions, with_stored_partitions
from kpiflow.sources.readers import path_exists

MONTH = "pickup_month"
COLUMNS = ["trip_id", "hvfhs_license_num", "dispatching_base_num", "request_datetime", "pickup_datetime", "dropoff_datetime",
           MONTH, "PULocationID", "pu_borough", "pu_zone", "DOLocationID", "do_borough", "do_zone", "trip_miles", "trip_time",
           "base_passenger_fare", "driver_pay", "shared_request_flag", "shared_match_flag", "wait_minutes", "speed_mph"]


def one_per_trip(rows: DataFrame) -> DataFrame:
    """One row per ``trip_id``; of rows that differ, always the same one, in whatever order they come."""
    # a grouped minimum of whole rows would sort them twice, before and after the shuffle
    copies = Window.partitionBy("trip_id").orderBy(*[c for c in rows.columns if c != "trip_id"])
    return rows.withColumn("__before", F.lag(F.lit(True)).over(copies)).filter("__before IS NULL").drop("__before")


def master_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips with pickup and drop-off area, wait and speed; copies of a trip give one row."""
    once = zones.dropDuplicates(["LocationID"])  # a key listed twice adds no rows
    rows = filter_valid_rows(trips).withColumns({MONTH: utc_month("pickup_datetime"), "wait_minutes": wait_minutes_col(), "speed_mph": speed_col()})
    rows = one_per_trip(rows.select([c for c in COLUMNS if c in rows.columns]))
    for side, key in (("pu", "PULocationID"), ("do", "DOLocationID")):
        rows = attach_columns(rows, once, key, "LocationID", {"Borough": f"{side}_borough", "Zone": f"{side}_zone"})
    return rows.select(COLUMNS)


def brings_news(rows: DataFrame, table_path: str) -> bool:
    """Whether some row is not stored just as it is; only ids and digests of rows are compared."""
    digest = F.xxhash64(*COLUMNS, *[F.col(c).isNull() for c in COLUMNS])
    stored = rows.sparkSession.read.schema(rows.schema).parquet(table_path)
    new, old = (t.select("trip_id", digest.alias("digest")) for t in (rows, stored))
    return not new.join(old, ["trip_id", "digest"], "left_anti").isEmpty()


def add_delivery(trips: DataFrame, zones: DataFrame, table_path: str) -> None:
    """Adds a delivery to the table; only the pickup months it carries are rewritten, and a rerun changes nothing."""
    spark = trips.sparkSession
    finish_stopped_steps(spark, table_path, MONTH)
    rows = master_rows(trips, zones)
    if path_exists(spark, table_path):
        if not brings_news(rows, table_path):
            return
        rows = one_per_trip(with_stored_partitions(rows, table_path, MONTH))
    replace_partitions(rows, table_path, MONTH)
