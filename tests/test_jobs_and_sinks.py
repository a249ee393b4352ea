"""Described jobs, sources and sinks: validation before I/O, save modes, caps, reruns."""

from __future__ import annotations

import os
import uuid

import pytest

from kpiflow.plans import kpi_job, tables
from kpiflow.plans.kpi_job import quarantine_trips, run_trip_kpi_job
from kpiflow.plans.pipeline import JobError, run_job, transform_sql, validate_job
from kpiflow.sinks.writers import SinkError, SinkSpec, cap_files, paths_overlap, write_outputs, write_table
from kpiflow.sources.readers import SourceError, SourceSpec, scan_named_sources


@pytest.fixture
def work(scratch):
    d = os.path.join(scratch, "jobs", uuid.uuid4().hex[:8])
    os.makedirs(d)
    return d


def copy_job(src, dst, **over):
    job = {"appName": "copy", "transformMode": "sql", "transformSQL": "SELECT * FROM raw_data",
           "source": {"path": src, "format": "parquet"},
           "sink": {"path": dst, "format": "parquet", "mode": "overwrite", "coalesceNum": 4}}
    job.update(over)
    return job


@pytest.mark.parametrize("change,needle", [
    ({"transformMode": "stream"}, "transformMode"),
    ({"transformSQL": "  "}, "transformSQL"),
    ({"transformMode": "custom", "transformName": "nope"}, "unknown transform"),
    ({"transformMode": "custom"}, "transformName"),
])
def test_invalid_descriptions_are_refused(sf001, work, change, needle):
    with pytest.raises(JobError, match=needle):
        validate_job(copy_job(tables.table_path(sf001, "trips"), f"{work}/out", **change))
    assert not os.path.exists(f"{work}/out")


def test_bad_format_mode_and_name_clash(sf001, work):
    src = tables.table_path(sf001, "trips")
    with pytest.raises(JobError):
        validate_job(copy_job(src, f"{work}/o", source={"path": src, "format": "avro"}))
    with pytest.raises(JobError):
        validate_job(copy_job(src, f"{work}/o", sink={"path": f"{work}/o", "mode": "upsert"}))
    with pytest.raises(JobError):
        validate_job(copy_job(src, f"{work}/o", extraSources={"raw_data": {"path": src}}))


def test_named_sources_refusals(spark, sf001):
    main = SourceSpec(tables.table_path(sf001, "trips"))
    with pytest.raises(SourceError):
        scan_named_sources(spark, main, {"raw_data": main})
    with pytest.raises(SourceError):
        scan_named_sources(spark, main, {"x": SourceSpec("/does/not/exist", "xml")})


def test_overwrite_of_a_source_is_refused(spark, sf001, work):
    src = f"{work}/src"
    tables.trips(spark, sf001).write.parquet(src)
    for target in (src, f"{src}/inner", f"file:{src}"):
        with pytest.raises(JobError):
            run_job(spark, copy_job(src, target))
    assert spark.read.parquet(src).count() == tables.trips(spark, sf001).count()
    assert paths_overlap("s3://b/x", "s3://b/x/y") and not paths_overlap("s3://b/x", "s3://b/xy")


def test_sql_copy_job_round_trip(spark, sf001, work):
    run_job(spark, copy_job(tables.table_path(sf001, "trips"), f"{work}/out"))
    back = spark.read.parquet(f"{work}/out")
    trips = tables.trips(spark, sf001)
    assert back.schema == trips.schema
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
    assert len(back.inputFiles()) <= 4


def test_save_modes(spark, sf001, work):
    df = tables.zones(spark, sf001)
    n = df.count()
    for mode, expect in (("overwrite", n), ("APPEND", 2 * n), ("Ignore", n)):
        p = f"{work}/{mode}"
        write_table(df, SinkSpec(p, "parquet", "errorifexists"))
        write_table(df, SinkSpec(p, "parquet", mode))
        assert spark.read.parquet(p).count() == expect
    write_table(df, SinkSpec(f"{work}/e", "parquet", "errorifexists"))
    with pytest.raises(Exception):
        write_table(df, SinkSpec(f"{work}/e", "parquet", "errorifexists"))
    with pytest.raises(SinkError):
        write_table(df, SinkSpec(f"{work}/u", "parquet", "merge"))
    assert not os.path.exists(f"{work}/u")


def test_file_caps(spark):
    df = spark.range(1000).repartition(8)
    assert cap_files(df, 0).rdd.getNumPartitions() == 8
    assert cap_files(df, 4).rdd.getNumPartitions() == 4
    assert cap_files(df, 16).rdd.getNumPartitions() == 8


def test_partition_overwrite_replaces_only_present_partitions(spark, work):
    p = f"{work}/parts"
    a = spark.createDataFrame([(1, "x"), (2, "y")], "v int, k string")
    write_table(a, SinkSpec(p, "parquet", "overwrite", max_files=0, partition_by=("k",)))
    b = spark.createDataFrame([(3, "x")], "v int, k string")
    write_table(b, SinkSpec(p, "parquet", "overwrite", max_files=0, partition_by=("k",)))
    assert sorted((r.v, r.k) for r in spark.read.parquet(p).collect()) == [(2, "y"), (3, "x")]


def test_dead_letter_rerun_and_empty_run(spark, sf001, work):
    trips = tables.trips(spark, sf001)
    dlq = f"{work}/dlq"
    q1, _ = quarantine_trips(trips, dlq, run_id="r1")
    quarantine_trips(trips, dlq, run_id="r1")
    stored = spark.read.parquet(dlq)
    assert stored.filter("run_id = 'r1'").count() == q1["rejected_rows"]
    empty = trips.filter("trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0")
    _, written = quarantine_trips(empty, f"{work}/none")
    assert not written and not os.path.exists(f"{work}/none")


def test_rerun_after_failure_equals_clean_run(spark, sf001, work, monkeypatch):
    trips, zones = tables.trips(spark, sf001), tables.zones(spark, sf001)
    clean = run_trip_kpi_job(trips, zones, dlq_path=f"{work}/c_dlq", kpi_base_path=f"{work}/c_kpi", run_id="r1")
    written = []

    def stop_after_two(tables, *args, **kwargs):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.extend(tables)
        return write_outputs(tables, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(kpi_job, "write_outputs", stop_after_two)
        run_trip_kpi_job(trips, zones, dlq_path=f"{work}/d_dlq", kpi_base_path=f"{work}/d_kpi", run_id="r1")
    run_trip_kpi_job(trips, zones, dlq_path=f"{work}/d_dlq", kpi_base_path=f"{work}/d_kpi", run_id="r1")
    for name in clean.outputs_written:
        a = spark.read.parquet(f"{work}/c_kpi/{name}")
        b = spark.read.parquet(f"{work}/d_kpi/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert spark.read.parquet(f"{work}/d_dlq").count() == clean.quality["rejected_rows"]


def test_transform_sql_binds_and_cleans_views(spark, sf001):
    trips, zones = tables.trips(spark, sf001), tables.zones(spark, sf001)
    sql = ("SELECT Borough, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS r FROM raw_data t "
           "JOIN zones z ON t.PULocationID = z.LocationID GROUP BY ROLLUP(Borough)")
    out = transform_sql(spark, trips, sql, {"zones": zones})
    assert out.count() > 1
    assert not spark.catalog.tableExists("raw_data") and not spark.catalog.tableExists("zones")
    union = transform_sql(spark, trips, "SELECT trip_id FROM raw_data EXCEPT SELECT trip_id FROM raw_data")
    assert union.count() == 0


def test_salted_join_equals_broadcast_join(spark, sf001):
    from kpiflow.operators.enrich import hot_keys, join_dimension
    from kpiflow.operators.quality import filter_valid_rows
    valid = filter_valid_rows(tables.trips(spark, sf001))
    zones = tables.zones(spark, sf001)
    assert 140 in hot_keys(valid, "PULocationID")
    a = join_dimension(valid, zones, broadcast=True)
    b = join_dimension(valid, zones, broadcast=False)
    assert b.columns == a.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_text_typed_trips_are_conformed(spark, sf001, work):
    from kpiflow.sources.readers import scan_csv
    trips = tables.trips(spark, sf001)
    p = f"{work}/csv"
    trips.write.option("header", "true").csv(p)
    text = scan_csv(spark, p, header="true")
    assert dict(text.dtypes)["trip_miles"] == "string"
    rep = run_trip_kpi_job(text, tables.zones(spark, sf001))
    typed = run_trip_kpi_job(trips, tables.zones(spark, sf001))
    assert rep.quality == typed.quality
    a, b = rep.tables["total_trips_by_zone"], typed.tables["total_trips_by_zone"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_zone_columns_fail_before_any_write(spark, sf001, work):
    trips = tables.trips(spark, sf001)
    with pytest.raises(ValueError):
        run_trip_kpi_job(trips, None, dlq_path=f"{work}/dlq", kpi_base_path=f"{work}/kpi")
    assert not os.path.exists(f"{work}/dlq") and not os.path.exists(f"{work}/kpi")
    with pytest.raises(ValueError):
        run_trip_kpi_job(trips, tables.zones(spark, sf001), dlq_path=f"{work}/dlq2",
                         require_unique_zone_keys=True)
    assert not os.path.exists(f"{work}/dlq2")


def test_pre_enriched_trips_need_no_lookup(spark, sf001):
    from kpiflow.operators.enrich import join_dimension
    trips, zones = tables.trips(spark, sf001), tables.zones(spark, sf001)
    pre = join_dimension(trips, zones.select("LocationID", "Borough", "Zone"))
    a = run_trip_kpi_job(pre, None).tables["total_trips_by_zone"]
    b = run_trip_kpi_job(trips, zones).tables["total_trips_by_zone"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shuffle_cap_keeps_rows(spark, work):
    df = spark.range(1000).repartition(8)
    write_table(df, SinkSpec(f"{work}/r", "parquet", "overwrite", max_files=2, shuffle_to_cap=True))
    back = spark.read.parquet(f"{work}/r")
    assert back.count() == 1000 and len(back.inputFiles()) <= 2
    assert SinkSpec.from_mapping({"path": "x", "repartition": True, "coalesceNum": 3}).shuffle_to_cap


def test_kpi_base_path_from_session_setting(spark, sf001, work):
    job = {"appName": "kpis", "transformMode": "custom", "transformName": "tlc_hvfhv_kpi",
           "source": {"path": tables.table_path(sf001, "trips"), "format": "parquet"},
           "extraSources": {"dimension": {"path": tables.table_path(sf001, "zones"), "format": "parquet"}},
           "sink": {"path": f"{work}/main", "format": "parquet", "mode": "overwrite"}}
    spark.conf.set("spark.etl.kpi.basePath", f"{work}/kpis")
    try:
        result = run_job(spark, job)
    finally:
        spark.conf.unset("spark.etl.kpi.basePath")
    assert sorted(os.listdir(f"{work}/kpis")) == sorted(result.report.outputs_written)
    assert spark.read.parquet(f"{work}/main").count() == result.main.count()


def test_parquet_reader_options_pass_through(spark, work):
    from kpiflow.sources.readers import SourceSpec, read_source
    spark.createDataFrame([(1, "a")], "id int, x string").write.parquet(f"{work}/m/part=1")
    spark.createDataFrame([(2, 5.0)], "id int, y double").write.parquet(f"{work}/m/part=2")
    merged = read_source(spark, SourceSpec(f"{work}/m", "parquet", {"mergeSchema": "true"}))
    assert {"id", "x", "y", "part"} <= set(merged.columns)
    plain = read_source(spark, SourceSpec(f"{work}/m", "PARQUET", {"mergeSchema": "false"}))
    assert not {"x", "y"} <= set(plain.columns)


def test_staged_write_keeps_rows_and_cap(spark, scratch):
    path = os.path.join(scratch, "staged", uuid.uuid4().hex)
    rows = spark.range(0, 1000, 1, 12).selectExpr("id", "IF(id % 3 = 0, NULL, concat(' ', id)) AS text")
    write_table(rows, SinkSpec.from_mapping({"path": f"{path}/out", "coalesceNum": 2, "staged": True}))
    back = spark.read.parquet(f"{path}/out")
    assert len(back.inputFiles()) <= 2
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in rows.collect()}
    assert back.count() == 1000
    assert os.listdir(path) == ["out"]
