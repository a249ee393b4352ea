"""Streaming jobs over the feed equal their batch counterparts, across a stop and restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from kpiflow.functions.expressions import ratio_percent
from kpiflow.operators import feed
from kpiflow.operators.enrich import join_dimension
from kpiflow.operators.feed import parse_feed
from kpiflow.operators.quality import all_pass, is_rejected
from kpiflow.plans import catalog, tables
from kpiflow.streaming import feed_stream as streams

PARTS = 4


def land(spark, sf_dir, landing, lo, hi):
    """Writes arrival slices lo..hi-1 of the feed as separate files, oldest first."""
    feed = tables.trip_feed(spark, sf_dir).withColumn("_s", F.unix_micros("arrived_at"))
    qs = feed.approxQuantile("_s", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *qs, None]
    for i in range(lo, hi):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_s") > int(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("_s") <= int(edges[i + 1]))
        feed.filter(cond).drop("_s").coalesce(1).write.parquet(f"{landing}/slice_{i:04d}")


@pytest.fixture(scope="module")
def streamed(spark, sf001, scratch):
    work = os.path.join(scratch, "streams", uuid.uuid4().hex[:8])
    landing = f"{work}/landing"
    zones = tables.zones(spark, sf001)
    src = f"{landing}/slice_*"

    def run_all():
        for q in (
            streams.ingest_feed(spark, src, f"{work}/trips", f"{work}/dlq", f"{work}/ck1", max_files_per_trigger=1),
            streams.zone_trip_counts(spark, src, zones, f"{work}/zones", f"{work}/ck2", max_files_per_trigger=1),
            streams.hourly_reject_rate(spark, src, f"{work}/hourly", f"{work}/ck3", max_files_per_trigger=1),
            streams.daily_pay_with_lateness(spark, src, f"{work}/daily", f"{work}/ck4", max_files_per_trigger=1),
            streams.dedupe_feed(spark, src, f"{work}/dedupe", f"{work}/ck5", max_files_per_trigger=1),
        ):
            q.awaitTermination()

    land(spark, sf001, landing, 0, 2)
    run_all()
    land(spark, sf001, landing, 2, PARTS)
    run_all()
    return work


def test_ingest_writes_every_line_once(spark, sf001, streamed):
    got = streams.read_batches(spark, f"{streamed}/trips")
    want = catalog.valid_feed_trips(spark, sf001)
    assert not diff_rows(spark_rows(got), spark_rows(want))
    dlq = streams.read_batches(spark, f"{streamed}/dlq")
    total = tables.trip_feed(spark, sf001).count()
    assert got.count() + dlq.count() == total
    assert got.select("line_id").union(dlq.select("line_id")).distinct().count() == total


def test_zone_counts(spark, sf001, streamed):
    got = streams.read_latest(spark, f"{streamed}/zones", ["Borough", "Zone"])
    v = catalog.valid_feed_trips(spark, sf001)
    want = (join_dimension(v, tables.zones(spark, sf001)).groupBy("Borough", "Zone")
            .agg(F.count(F.lit(1)).alias("total_trips")))
    assert not diff_rows(spark_rows(got.select("Borough", "Zone", "total_trips")), spark_rows(want))


def test_hourly_reject_rate(spark, sf001, streamed):
    got = streams.read_latest(spark, f"{streamed}/hourly", ["window_start"])
    p = parse_feed(tables.trip_feed(spark, sf001), keep_raw=True)
    want = (p.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("total_lines"), F.count_if(~F.col("parse_ok")).alias("malformed_lines"),
                 F.count_if(F.col("parse_ok") & is_rejected()).alias("rejected_lines")))
    cols = ["window_start", "total_lines", "malformed_lines", "rejected_lines"]
    assert not diff_rows(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)))


def test_daily_pay_with_lateness(spark, sf001, streamed):
    got = streams.read_latest(spark, f"{streamed}/daily", ["trip_date"])
    p = parse_feed(tables.trip_feed(spark, sf001), keep_raw=True).filter(F.col("parse_ok") & all_pass())
    kept = p.filter(F.col("arrived_at") < streams.late_cutoff(F.col("pickup_datetime"), 2))
    want = (kept.groupBy(F.to_date(F.window("pickup_datetime", "1 day").start).alias("trip_date"))
            .agg(F.sum("driver_pay").alias("total_driver_pay"),
                 F.sum("base_passenger_fare").alias("total_passenger_fare"),
                 F.count(F.lit(1)).alias("trip_count"))
            .withColumn("driver_share_pct", ratio_percent("total_driver_pay", "total_passenger_fare")))
    assert want.count() > 0
    assert not diff_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_streaming_dedupe_equals_batch(spark, sf001, streamed):
    got = streams.read_deduped(spark, f"{streamed}/dedupe", f"{streamed}/landing/slice_*")
    assert not diff_rows(spark_rows(got), spark_rows(catalog.feed_dedupe_resent_lines(spark, sf001)))


def test_continuous_trigger(spark, sf0001, scratch):
    work = os.path.join(scratch, "streams", uuid.uuid4().hex[:8])
    land(spark, sf0001, f"{work}/landing", 0, PARTS)
    q = streams.ingest_feed(spark, f"{work}/landing/slice_*", f"{work}/trips", f"{work}/dlq", f"{work}/ck",
                            available_now=False, trigger_interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = streams.read_batches(spark, f"{work}/trips")
    assert not diff_rows(spark_rows(got), spark_rows(catalog.valid_feed_trips(spark, sf0001)))


def _fail(text):
    raise AssertionError("a time was converted that the job doesn't need")


def test_zone_counts_convert_no_times(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(feed, "parse_utc_time", _fail)
    work = os.path.join(scratch, "streams", uuid.uuid4().hex)
    land(spark, sf001, f"{work}/landing", 0, 1)
    streams.zone_trip_counts(spark, f"{work}/landing/slice_*", tables.zones(spark, sf001), f"{work}/out", f"{work}/ck").awaitTermination()
    assert not spark.read.parquet(f"{work}/out").isEmpty()


def test_hourly_reject_rate_converts_no_times(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(feed, "parse_utc_time", _fail)
    work = os.path.join(scratch, "streams", uuid.uuid4().hex)
    land(spark, sf001, f"{work}/landing", 0, 1)
    streams.hourly_reject_rate(spark, f"{work}/landing/slice_*", f"{work}/out", f"{work}/ck").awaitTermination()
    assert not spark.read.parquet(f"{work}/out").isEmpty()
