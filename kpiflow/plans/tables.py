"""Opening the standard tables of a table folder.

A table folder holds ``trips.parquet``, ``zones.parquet``, ``monthly_revenue.parquet``
and ``trip_feed.parquet``. Each is read as Parquet with its declared schema, so
no inference pass runs and the types are the ones the operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiflow.sources.readers import scan_parquet
from kpiflow.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one standard table with its declared schema (other tables are read as they are)."""
    return scan_parquet(spark, table_path(base_dir, name), schema=SCHEMAS.get(name))


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trips")


def zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zones")


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "monthly_revenue")


def trip_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_feed")
