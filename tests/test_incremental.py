"""Incremental tables: stop-and-resume equals one run, reruns change nothing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from kpiflow.operators import feed as feed_ops
from kpiflow.plans import catalog, tables
from kpiflow.plans.feed_jobs import merge_feed, read_merged_trips
from kpiflow.plans.incremental import batch_months, run_daily_kpi_batches

COLS = ["trip_date", "total_driver_pay", "total_passenger_fare", "trip_count", "driver_share_pct"]


def fresh(scratch, name):
    return os.path.join(scratch, "incremental", f"{name}-{uuid.uuid4().hex[:8]}")


def test_daily_table_resume_and_rerun(spark, sf0001, scratch):
    trips, zones = tables.trips(spark, sf0001), tables.zones(spark, sf0001)
    months = batch_months(trips)
    whole = fresh(scratch, "whole")
    run_daily_kpi_batches(trips, zones, whole)
    resumed = fresh(scratch, "resumed")
    cut = months[len(months) // 2]
    run_daily_kpi_batches(trips, zones, resumed, stop_after=cut)
    run_daily_kpi_batches(trips, zones, resumed, start_after=cut)
    run_daily_kpi_batches(trips, zones, resumed, start_after=months[-2])
    want = spark_rows(catalog.driver_pay_vs_fare(spark, sf0001).select(*COLS))
    for path in (whole, resumed):
        got = spark.read.parquet(path)
        assert not diff_rows(spark_rows(got.select(*COLS)), want)
        assert got.filter("trunc(trip_date, 'month') != trip_month").count() == 0


def test_keyed_merge_in_batches_equals_one_batch(spark, sf001, scratch):
    feed = tables.trip_feed(spark, sf001)
    path = fresh(scratch, "merge")
    for quarter in (1, 3, 2, 4, 4):  # out of order, the last one twice
        merge_feed(spark, feed.filter(F.quarter("arrived_at") == quarter), path, buckets=8)
    one = feed_ops.merge_output(feed_ops.upsert_feed(None, feed_ops.feed_records(feed)))
    assert not diff_rows(spark_rows(read_merged_trips(spark, path)), spark_rows(one))


def test_range_buckets_give_the_same_table(spark, sf0001, scratch):
    feed = tables.trip_feed(spark, sf0001)
    path = fresh(scratch, "merge_range")
    for quarter in (1, 2, 3, 4):
        merge_feed(spark, feed.filter(F.quarter("arrived_at") == quarter), path, range_width=1000)
    one = feed_ops.merge_output(feed_ops.upsert_feed(None, feed_ops.feed_records(feed)))
    assert not diff_rows(spark_rows(read_merged_trips(spark, path)), spark_rows(one))


def test_monthly_runs_own_their_folders(spark, sf0001, scratch):
    from kpiflow.plans.kpi_job import run_monthly_batch
    trips, zones = tables.trips(spark, sf0001), tables.zones(spark, sf0001)
    months = [str(m) for m in batch_months(trips)]
    a, b = months[-2], months[-1]
    base = fresh(scratch, "monthly")
    first = run_monthly_batch(trips, zones, a, base)
    run_monthly_batch(trips, zones, b, base)
    b_dir = os.path.join(base, f"batch_month={b}")
    before = sorted((p, os.path.getmtime(os.path.join(r, p))) for r, _, fs in os.walk(b_dir) for p in fs)
    again = run_monthly_batch(trips, zones, a, base)
    after = sorted((p, os.path.getmtime(os.path.join(r, p))) for r, _, fs in os.walk(b_dir) for p in fs)
    assert before == after
    assert again.quality == first.quality
    if first.dead_letter_written:
        stored = spark.read.parquet(os.path.join(base, f"batch_month={a}", "dead_letter"))
        assert stored.count() == first.quality["rejected_rows"]
