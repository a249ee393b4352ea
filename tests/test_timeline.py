"""Trips before a trip: cutting timelines into more or fewer slots must not change a result."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from frames import diff_rows, spark_rows
from kpiflow.operators import timeline
from kpiflow.plans import catalog

START = datetime(2021, 3, 1, tzinfo=timezone.utc)
KIND = ("trip_id bigint, base_passenger_fare double, PULocationID bigint, DOLocationID bigint, pickup_datetime timestamp, "
        "request_datetime timestamp, dropoff_datetime timestamp")


@pytest.fixture(scope="module")
def trips() -> list[tuple]:
    """Made-up trips of one busy zone and two others, many at the same moment or exactly ten minutes apart."""
    draw = random.Random(4)

    def moment(odds: float = 0.05):
        return None if draw.random() < odds else START + timedelta(minutes=draw.randrange(0, 3000, 5), microseconds=draw.choice([0, 0, 1]))

    def zone():
        return draw.choice([140, 140, 140, 7, 8, None])

    rows = [(i, draw.choice([5.0, 7.5, float("nan")]), zone(), zone(), moment(0), moment(), moment(0)) for i in range(700)]
    return rows + rows[:50]


@pytest.mark.parametrize("slot_rows", [1, 9, 10_000])
def test_results_equal_a_nested_loop(spark, trips, slot_rows):
    valid, once = spark.createDataFrame(trips, KIND), sorted(set(trips[:700]), key=lambda t: t[0])
    ten = timedelta(minutes=10)
    fares, free = [], []
    for t in once:
        before = [x for x in once if t[2] is not None and t[3] is not None and x[2:4] == t[2:4] and x[4] < t[4]]
        last = max(before, key=lambda x: (x[4], x[0]), default=(None, None))
        fares.append((t[0], t[1], last[0], last[1]))
        known = t[2] is not None and t[5] is not None
        free.append((t[0], sum(x[0] != t[0] and x[3] == t[2] and t[5] - ten <= x[6] < t[5] for x in once) if known else None))
    assert not diff_rows(spark_rows(timeline.last_fare_on_route(valid, slot_rows)), spark_rows(spark.createDataFrame(fares, "a bigint, b double, c bigint, d double")))
    assert not diff_rows(spark_rows(timeline.free_drivers_per_request(valid, slot_rows)), spark_rows(spark.createDataFrame(free, "a bigint, b bigint")))
    bursts = []
    for zone in (140, 7, 8):
        run: list = []
        for at in [*sorted(t[5] for t in once if t[2] == zone and t[5]), None]:
            if run and (at is None or at - run[-1] >= ten):
                if len(run) > 1:
                    bursts.append((zone, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    assert not diff_rows(spark_rows(timeline.demand_bursts(valid, slot_rows)), spark_rows(spark.createDataFrame(bursts, "a bigint, b timestamp, c timestamp, d bigint")))


def test_a_busy_zone_is_spread_over_tasks(spark, sf001):
    busy = catalog.filter_valid_rows(spark, sf001).filter("PULocationID = 140")
    width = timeline.slot_width(busy.selectExpr("unix_micros(request_datetime) AS at"), "at", slot_rows=100)
    slots = busy.selectExpr(f"floor(unix_micros(request_datetime) / {width}) AS slot").groupBy("slot").count()
    n, most = slots.selectExpr("count(*)", "max(count)").first()
    assert n > 8 and most < 400


def test_no_trips_give_no_rows(spark):
    none = spark.createDataFrame([], KIND)
    assert [f(none).count() for f in (timeline.last_fare_on_route, timeline.free_drivers_per_request, timeline.demand_bursts)] == [0, 0, 0]
