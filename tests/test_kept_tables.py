"""Tables kept over many runs: compaction, the master table and the dead-letter replay, stopped and repeated."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from kpiflow.operators.quality import filter_rejected_rows, filter_valid_rows
from kpiflow.plans import partitions, replay, tables
from kpiflow.plans.master import add_delivery
from kpiflow.sinks.writers import write_dead_letter, write_run
from kpiflow.sources.deliveries import read_deliveries


@pytest.fixture
def work(scratch):
    return os.path.join(scratch, "kept", uuid.uuid4().hex)


def _stop(*_):
    raise RuntimeError("stopped")


def test_compaction_merges_files_and_survives_a_stop(spark, work, monkeypatch):
    rows = spark.range(60).withColumn("part", F.col("id") % 3).unionByName(spark.range(5).withColumn("part", F.lit(9).cast("bigint")))
    for i in range(3):
        rows.filter((F.col("id") % 3 == i) & (F.col("part") != 9)).repartition(2).write.mode("append").partitionBy("part").parquet(work)
    rows.filter("part = 9").coalesce(1).write.mode("append").partitionBy("part").parquet(work)
    alone = os.listdir(f"{work}/part=9")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(partitions, "_apply_step", _stop)
        partitions.compact_partitions(spark, work, "part")
    assert partitions.finish_stopped_steps(spark, work, "part") == 1
    assert partitions.compact_partitions(spark, work, "part") == 0
    assert {r.part: r.files for r in partitions.partition_files(spark, work, "part").collect()} == {0: 1, 1: 1, 2: 1, 9: 1}
    assert os.listdir(f"{work}/part=9") == alone
    assert not diff_rows(spark_rows(spark.read.parquet(work).select("id", F.col("part").cast("bigint"))), spark_rows(rows))


@pytest.mark.parametrize("when", ["_apply_step", "_write"])
def test_rows_appended_after_a_stop_survive_compaction(spark, work, monkeypatch, when):
    part = F.when(F.col("id") % 4 > 0, F.col("id") % 4)  # one partition is null
    for i in range(3):
        spark.range(i * 20, i * 20 + 20).withColumn("part", part).write.mode("append").partitionBy("part").parquet(work)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(partitions, when, _stop)
        partitions.compact_partitions(spark, work, "part")
    late = spark.range(50, 70).withColumn("part", part).filter("part IS NULL OR part < 3")  # ten of them copies
    late.write.mode("append").partitionBy("part").parquet(work)
    partitions.compact_partitions(spark, work, "part")
    want = spark.range(60).withColumn("part", part).unionByName(late)
    assert not diff_rows(spark_rows(spark.read.parquet(work).select("id", F.col("part").cast("bigint"))), spark_rows(want))
    assert {r.files for r in partitions.partition_files(spark, work, "part").collect()} == {1}


def test_a_stop_between_taking_away_and_replacing_files_loses_nothing(spark, work):
    rows = spark.range(40).withColumn("part", F.col("id") % 2)
    step = partitions.new_step(work)
    rows.filter("part = 0").write.partitionBy("part").parquet(work)
    partitions.store_step(rows, work, "part", step)
    spark.range(90, 92).withColumn("part", F.lit(1)).write.mode("append").partitionBy("part").parquet(work)
    assert partitions.finish_stopped_steps(spark, work, "part") == 1
    assert partitions.finish_stopped_steps(spark, work, "part") == 0
    assert sorted(r.id for r in spark.read.parquet(work).collect()) == [*range(40), 90, 91]


def test_a_delivery_keeps_the_stored_rows_without_a_partition(spark, work):
    rows = spark.sql("SELECT id, CAST(NULL AS bigint) AS part FROM range(4)")
    for low in (0, 2):
        batch = partitions.with_stored_partitions(rows.filter(F.col("id").between(low, low + 1)), work, "part")
        partitions.replace_partitions(batch, work, "part")
    assert sorted(r.id for r in spark.read.parquet(work).collect()) == [0, 1, 2, 3]


def test_stored_partitions_are_found_without_shuffling_the_table(spark, work):
    rows = spark.range(40).withColumn("part", F.col("id") % 4)
    rows.write.partitionBy("part").parquet(work)
    size = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as for a large delivery
    try:
        found = partitions.with_stored_partitions(rows.filter("id IN (1, 6)"), work, "part")
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 22
    finally:
        spark.conf.set(size, usual)


def test_large_partitions_keep_as_many_files_as_their_bytes_need(spark, work):
    spark.range(4000).withColumn("part", F.lit(1)).repartition(12).write.partitionBy("part").parquet(work)
    size = partitions.partition_files(spark, work, "part").first().bytes
    assert partitions.compact_partitions(spark, work, "part", file_bytes=size // 3) == 1
    assert 1 < partitions.partition_files(spark, work, "part").first().files <= 4
    assert spark.read.parquet(work).distinct().count() == 4000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_master_table_does_not_depend_on_deliveries(spark, data_dir, work, folder):
    base = os.path.join(data_dir, folder)
    trips, zones = tables.trips(spark, base), tables.zones(spark, base)
    add_delivery(trips, zones, f"{work}/once")
    for part in (2, 0, 1, 2):
        add_delivery(trips.filter(F.month("batch_month") % 3 == part), zones, f"{work}/split")
    once = spark_rows(spark.read.parquet(f"{work}/once"))
    assert len(once) == filter_valid_rows(trips).select("trip_id").distinct().count()
    assert not diff_rows(once, spark_rows(spark.read.parquet(f"{work}/split")))


def test_a_delivery_run_again_leaves_the_files_of_the_master_table(spark, sf0001, work):
    trips, zones = tables.trips(spark, sf0001), tables.zones(spark, sf0001)
    late = trips.filter("batch_month >= DATE '2021-10-01'")
    add_delivery(trips, zones, work)
    files = set(spark.read.parquet(work).inputFiles())
    add_delivery(late, zones, work)
    assert set(spark.read.parquet(work).inputFiles()) == files
    add_delivery(late.withColumn("trip_id", -F.col("trip_id") - 1), zones, work)
    ids = [r[0] for r in spark.read.parquet(work).select("trip_id").collect()]
    valid = filter_valid_rows(late).select("trip_id").distinct().count()
    assert len(ids) == len(set(ids)) and sum(i < 0 for i in ids) == valid > 0


@pytest.mark.parametrize("run", [None, "007"])
def test_replay_moves_each_row_once(spark, sf0001, work, monkeypatch, run):
    trips = tables.trips(spark, sf0001)
    dead, valid = f"{work}/dead", f"{work}/trips"
    write_dead_letter(filter_rejected_rows(trips), dead, run)
    write_run(filter_valid_rows(trips), valid, "first")
    before = spark.read.parquet(valid).count(), spark.read.parquet(dead).count()
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(replay, "_apply_replay", _stop)
        replay.replay_dead_letter(spark, dead, valid)
    assert replay.finish_stopped_replays(spark, dead, valid) == 1
    after = spark.read.parquet(valid).count(), spark.read.parquet(dead).count()
    assert sum(after) == sum(before) and after[0] > before[0]
    assert not spark.read.parquet(dead).withColumn("run_id", F.lit("")).transform(replay.repaired).filter("recovered").count()
    assert replay.replay_dead_letter(spark, dead, valid).filter("recovered").count() == 0
    assert (spark.read.parquet(valid).count(), spark.read.parquet(dead).count()) == after
    assert run is None or [d for d in os.listdir(dead) if d.startswith("run_id")] == ["run_id=007"]


@pytest.mark.parametrize("run", [None, "007"])
@pytest.mark.parametrize("when", ["_apply_replay", "finish_step"])
def test_rejects_stored_after_a_stop_survive_the_replay(spark, sf0001, work, monkeypatch, run, when):
    trips = tables.trips(spark, sf0001)
    rejected = filter_rejected_rows(trips)
    dead, valid = f"{work}/dead", f"{work}/trips"
    write_dead_letter(rejected.filter("trip_id % 2 = 0"), dead, run)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(replay, when, _stop)
        replay.replay_dead_letter(spark, dead, valid)
    write_dead_letter(rejected.filter("trip_id % 2 = 1"), dead, run and "008")
    replay.replay_dead_letter(spark, dead, valid)
    got = spark.read.parquet(valid).select("trip_id").unionAll(spark.read.parquet(dead).select("trip_id"))
    assert not diff_rows(spark_rows(got), spark_rows(rejected.select("trip_id")))
    assert replay.replay_dead_letter(spark, dead, valid).filter("recovered").count() == 0


def test_replay_of_a_dead_letter_that_empties(spark, sf0001, work):
    row = filter_valid_rows(tables.trips(spark, sf0001)).filter("dropoff_datetime > pickup_datetime").limit(1)
    write_dead_letter(row.withColumn("trip_time", F.lit(0).cast("bigint")), f"{work}/dead", "r1")
    assert replay.replay_dead_letter(spark, f"{work}/dead", f"{work}/trips").filter("recovered").count() == 1
    assert replay.replay_dead_letter(spark, f"{work}/dead", f"{work}/trips").count() == 0
    assert replay.replay_dead_letter(spark, f"{work}/none", f"{work}/trips").count() == 0


def test_clock_times_are_utc_in_any_session_zone(spark, work):
    spark.sql("SELECT 1L AS TRIP_ID, TIMESTAMP_NTZ '2021-03-28 02:30:00' AS pickup_datetime, 60.0D AS trip_time").write.parquet(work)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        row = read_deliveries(spark, [work]).select("trip_id", "trip_time", "airport_fee", F.unix_seconds("pickup_datetime").alias("at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.trip_id, row.trip_time, row.airport_fee, row.at) == (1, 60, None, 1616898600)
