"""Jobs that must not lose data: repeated and stopped merges, overlapping outputs, borrowed views, strict parsing."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from kpiflow.operators.feed import feed_quarantine, parse_feed
from kpiflow.plans import partitions, tables
from kpiflow.plans.incremental import BUCKET_COL, read_keyed_table, upsert_by_key
from kpiflow.plans.kpi_job import MAIN_KPI, run_trip_kpi_job
from kpiflow.plans.pipeline import JobError, transform_sql, validate_job
from kpiflow.sinks.writers import SinkError, SinkSpec, guard_overwrite


@pytest.fixture
def work(scratch):
    return os.path.join(scratch, "safeguards", uuid.uuid4().hex)


def _batch(spark, ids, at):
    return spark.createDataFrame([(i, at, i) for i in ids], "trip_id bigint, arrived_at int, line_id bigint")


def test_second_merge_keeps_stored_rows(spark, work):
    upsert_by_key(spark, work, _batch(spark, range(100), 1), buckets=4)
    upsert_by_key(spark, work, _batch(spark, range(50, 150), 2), buckets=4)
    got = {r.trip_id: r.arrived_at for r in read_keyed_table(spark, work).collect()}
    assert got == {i: 1 if i < 50 else 2 for i in range(150)}


def test_merge_stopped_during_the_write_is_completed_by_the_next(spark, work, monkeypatch):
    upsert_by_key(spark, work, _batch(spark, range(20), 1), buckets=2)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        def stop(*_):
            raise RuntimeError("stopped")
        m.setattr(partitions, "_apply_step", stop)
        upsert_by_key(spark, work, _batch(spark, range(20, 40), 2), buckets=2)
    upsert_by_key(spark, work, _batch(spark, [40], 3), buckets=2)
    assert sorted(r.trip_id for r in read_keyed_table(spark, work).collect()) == list(range(41))
    assert partitions.finish_stopped_steps(spark, work, BUCKET_COL) == 0


@pytest.mark.parametrize("sink, dlq", [("kpis", "dead"), ("kpis/avg_trip_speed", "dead"), ("out", "kpis/" + MAIN_KPI), ("dead/x", "dead")])
def test_overlapping_outputs_are_refused_before_any_write(spark, sf0001, work, sink, dlq):
    with pytest.raises(SinkError):
        run_trip_kpi_job(tables.trips(spark, sf0001), tables.zones(spark, sf0001), dlq_path=f"{work}/{dlq}",
                         kpi_base_path=f"{work}/kpis", sink=SinkSpec(f"{work}/{sink}", mode="overwrite"))
    assert not os.path.exists(work)


def test_sink_that_is_the_main_table_is_written_once(spark, sf0001, work):
    report = run_trip_kpi_job(tables.trips(spark, sf0001), tables.zones(spark, sf0001), kpi_base_path=f"{work}/kpis",
                              sink=SinkSpec(f"{work}/kpis/{MAIN_KPI}", mode="overwrite"))
    assert len(report.outputs_written) == 4 and len(os.listdir(f"{work}/kpis")) == 5
    assert spark.read.parquet(f"{work}/kpis/{MAIN_KPI}").count() == report.main.count()


def test_description_with_unknown_sink_format_is_refused():
    with pytest.raises(JobError):
        validate_job({"transformSQL": "SELECT 1", "source": {"path": "/a", "format": "parquet"}, "sink": {"path": "/b", "format": "parquett"}})


@pytest.mark.parametrize("source", ["/data/trips_*", "/data/*/x", "hdfs://host/data/trips_1", "/data/{trips_1,b}"])
def test_overwrite_guard_sees_patterns_and_missing_schemes(source):
    with pytest.raises(SinkError):
        guard_overwrite("/data/trips_1", [source], "overwrite")
    guard_overwrite("/other/trips_1", [source], "overwrite")


def test_sql_jobs_leave_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("zones")
    try:
        assert transform_sql(spark, spark.range(5), "SELECT * FROM zones", {"zones": spark.range(7)}).count() == 7
        assert spark.table("zones").count() == 3
    finally:
        spark.catalog.dropTempView("zones")
    with pytest.raises(JobError):
        transform_sql(spark, spark.range(5), "SELECT 1", {"RAW_DATA": spark.range(7)})


def test_strict_feed_lines(spark):
    # made-up damaged lines
    good = json.dumps({"trip_id": 1})
    csv = "1,HV1,2021-01-01 10:00:00,,,1,2,{},60,5,4,N,N"
    cases = [("json", good, True), ("json", "\t" + good, True), ("json", good + good, False), ("json", good + " x}", False),
             ("json", "{'trip_id': 1}", False), ("csv", csv.format("1.5"), True), ("csv", csv.format("1.5")[:-1] + '"N', False)]
    feed = spark.createDataFrame([(i, f, t) for i, (f, t, _) in enumerate(cases)], "line_id bigint, fmt string, line string")
    assert {r.line_id: r.parse_ok for r in parse_feed(feed).collect()} == {i: ok for i, (_, _, ok) in enumerate(cases)}


@pytest.mark.parametrize("miles, time, ok", [("5D", "10:00:00", False), ("0x1p3", "10:00:00", False), ("  ", "10:00:00", False), ("1e1", "10:00:00.1234567", True),
                                             ("1", "10:00:00123", False), ("1", "10:00:60", False), ("1", "10:00:00 ", False)])
def test_unconvertible_values_are_quarantined(spark, miles, time, ok):
    line = f"1,HV1,2021-01-01 {time},,,1,2,{miles},60,5,4,N,N"
    feed = spark.createDataFrame([(1, "csv", line)], "line_id bigint, fmt string, line string")
    assert [r.reason for r in feed_quarantine(feed).collect()] == ([] if ok else ["bad_value"])
