"""Change feeds, daily summaries, matched tables and unknown feed fields, on rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
import uuid
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from kpiflow.operators.feed import FIELD_NAMES
from kpiflow.operators.feed_extras import unknown_fields, with_extras
from kpiflow.operators.quality import filter_valid_rows
from kpiflow.plans import partitions, tables
from kpiflow.plans.base_summaries import add_to_summaries, distinct_by_period
from kpiflow.plans.change_feed import apply_changes, changed_partitions, changes
from kpiflow.plans.erasure import erase_trips
from kpiflow.plans.payouts import store_for_matching, unmatched_payouts
from kpiflow.sources.schemas import TRIP_FEED_SCHEMA


@pytest.fixture
def work(scratch):
    return os.path.join(scratch, "deliveries", uuid.uuid4().hex)


def test_a_change_feed_turns_the_stored_copy_into_the_new_version(spark, work):
    draw, kind = random.Random(6), "id bigint, pay double, part bigint"

    def rows(parts):
        return [(draw.randrange(6), draw.choice([None, 1.0, float("nan")]), p) for p in parts for _ in range(20)]

    same = rows([1])
    old = spark.createDataFrame(rows([None, 2, 3]) + same, kind)
    new = spark.createDataFrame(rows([None, 2, 4]) + same[::-1], kind)
    old.write.partitionBy("part").parquet(work)
    stored = spark.read.schema(old.schema).parquet(work)
    assert sorted(changed_partitions(stored, new, "part"), key=str) == [2, 3, 4, None]
    kept = os.listdir(f"{work}/part=1")
    feed = changes(stored, new, "part")
    feed.write.parquet(f"{work}_feed")
    want = Counter(map(str, new.collect()))
    want.subtract(Counter(map(str, old.collect())))
    assert sum(r.copies for r in feed.collect()) == sum(map(abs, want.values()))
    apply_changes(spark, spark.read.parquet(f"{work}_feed"), work, "part")
    back = spark.read.schema(old.schema).parquet(work)
    assert not diff_rows(spark_rows(back), spark_rows(new))
    assert os.listdir(f"{work}/part=1") == kept
    assert changes(back, new, "part").count() == 0


def test_summaries_answer_any_period(spark, sf001, work):
    trips = tables.trips(spark, sf001)
    for part in (1, 0, 1):  # the last one is delivered again
        add_to_summaries(trips.filter(F.month("batch_month") % 2 == part), work)
    draw = random.Random(8)
    starts = [date(2020, 1, 1) + timedelta(draw.randrange(700)) for _ in range(6)]
    periods = [(a, a + timedelta(draw.choice([0, 3, 40, 400]))) for a in starts]
    got = {tuple(r[:3]): r[3:] for r in distinct_by_period(spark, work, periods).collect()}
    days = filter_valid_rows(trips).selectExpr("date(pickup_datetime) AS d", "*")
    exact = {}
    for a, b in periods:
        for r in days.filter(F.col("d").between(a, b)).groupBy("PULocationID").agg(F.countDistinct("dispatching_base_num"), F.countDistinct("trip_id")).collect():
            exact[a, b, r[0]] = r[1:]
    assert got.keys() == exact.keys()
    assert all(abs(x - y) <= 0.1 * y for k in exact for x, y in zip(got[k], exact[k]))


def test_matching_does_not_redistribute_the_stored_tables(spark, sf0001, work):
    name = uuid.uuid4().hex
    trips = tables.trips(spark, sf0001)
    paid = trips.dropDuplicates(["trip_id"]).filter("driver_pay IS NOT NULL AND NOT isnan(driver_pay)").select(F.when(F.col("trip_id") % 50 == 0, -1).otherwise(F.col("trip_id")).alias("trip_id"),
                                                                            F.col("driver_pay").alias("amount"))
    store_for_matching(trips, f"trips_{name}", f"{work}/trips", 4)
    store_for_matching(paid, f"paid_{name}", f"{work}/paid", 4)
    found = unmatched_payouts(spark, f"trips_{name}", f"paid_{name}")
    rows = {r.trip_id: r for r in found.collect()}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows.pop(-1).due is None and rows and all(k % 50 == 0 and r.payouts == 0 for k, r in rows.items())


def test_unknown_fields_equal_a_plain_walk(spark, work):
    draw = random.Random(9)

    def value(depth: int = 0):
        kinds = [None, True, 1, 2.5, "n/a", ""] + ([] if depth > 3 else [{}, []] + [{draw.choice(["a", "A", "b.c", " "]): value(depth + 1)} for _ in range(2)]
                                                  + [[value(depth + 1), value(depth + 1)]])
        return draw.choice(kinds)

    records = [{draw.choice(["trip_id", "extra", "Trip_id", "é"]): value(), "trip_miles": {"x": 1}} for _ in range(150)]
    lines = [(i, None, "json", json.dumps(r, ensure_ascii=False)) for i, r in enumerate(records)]
    lines += [(900, None, "json", '{"extra": 1'), (901, None, "csv", ",,,,,,,,,,,,"), (902, None, "json", "{}")]
    want: Counter = Counter()

    def walk(path: str, v, seen: set):
        seen.add((path, {type(None): "null", bool: "boolean", str: "string", dict: "object", list: "array"}.get(type(v), "number")))
        for key, x in v.items() if isinstance(v, dict) else [("[]", x) for x in v] if isinstance(v, list) else []:
            walk(path + (key if isinstance(v, list) else f".{key}"), x, seen)

    for r in records:
        seen: set = set()
        for key in r.keys() - set(FIELD_NAMES):
            walk(key, r[key], seen)
        want.update(seen)
    with_extras(spark.createDataFrame(lines, TRIP_FEED_SCHEMA)).write.parquet(work)
    stored = spark.read.parquet(work)
    assert stored.count() == len(lines) and set(FIELD_NAMES) < set(stored.columns)
    assert {(r.path, r.value_type): r.line_count for r in unknown_fields(stored).collect()} == dict(want)


@pytest.mark.parametrize("part", ["batch_month", None])
def test_erasure_survives_a_stop_and_later_rows(spark, sf0001, work, monkeypatch, part):
    trips = tables.trips(spark, sf0001).withColumn("batch_month", F.trunc("batch_month", "quarter"))
    first = trips.agg(F.min("batch_month")).first()[0]
    asked = trips.filter((F.col("batch_month") == first) | (F.col("trip_id") % 500 == 0)).select("trip_id")  # a whole partition, and some
    trips.filter("trip_id % 3 > 0").write.partitionBy(*([part] if part else [])).parquet(work)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(partitions, "_apply_step", stop)
        erase_trips(spark, asked, work, part)
    trips.filter("trip_id % 3 = 0").write.mode("append").partitionBy(*([part] if part else [])).parquet(work)
    erase_trips(spark, asked, work, part)
    back = spark.read.schema(trips.schema).parquet(work).select(trips.columns)
    assert not diff_rows(spark_rows(back), spark_rows(trips.join(asked, "trip_id", "left_anti").select(trips.columns)))
    assert erase_trips(spark, asked, work, part) == 0
