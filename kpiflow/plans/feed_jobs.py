"""Batch jobs over the raw trip feed: quarantine folder and keyed merge into a trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiflow.operators.feed import feed_quarantine, feed_records, merge_output
from kpiflow.plans.incremental import read_keyed_table, upsert_by_key
from kpiflow.plans.lineage import materialize


def quarantine_feed_lines(feed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes the malformed and unconvertible lines, with their reason, to their own folder."""
    feed_quarantine(feed).write.mode(mode).parquet(path)


def merge_feed(spark: SparkSession, feed: DataFrame, table_path: str, buckets: int = 64, range_width: int | None = None) -> None:
    """Upserts the parsed feed lines into the keyed trip table; the latest arrival of a trip wins.

    Pass all lines that arrived since the last merge, however many periods they span: every bucket they touch is
    then rewritten once. Lines may be merged again or out of order.
    """
    records = materialize(feed_records(feed))  # parsed once
    upsert_by_key(spark, table_path, records, "trip_id", ("arrived_at", "line_id"), buckets, range_width=range_width)


def read_merged_trips(spark: SparkSession, table_path: str) -> DataFrame:
    return merge_output(read_keyed_table(spark, table_path))
