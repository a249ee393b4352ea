"""Calendar parts are UTC whatever the session time zone is."""

from __future__ import annotations

import os

import pytest
from kpiflow.plans import catalog

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "kpiflow", "plans", "sql")
NAMES = ["driver_pay_vs_fare", "hourly_demand_by_zone", "late_arrivals_by_batch", "trip_derived_measures",
         "monthly_trips_by_borough_rollup", "license_revenue_yoy"]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_feed_times_are_utc(new_york, sf001):
    from datetime import datetime
    df = new_york.createDataFrame([(1, "csv", "1,FX,2021-03-14 02:30:00,2021-03-14T07:00:00Z,,1,2,1,60,5,3,Y,N")],
                                  "line_id bigint, fmt string, line string")
    from kpiflow.operators.feed import parse_feed
    r = parse_feed(df).toArrow().to_pylist()[0]
    assert r["request_datetime"].replace(tzinfo=None) == datetime(2021, 3, 14, 2, 30)
    assert r["pickup_datetime"].replace(tzinfo=None) == datetime(2021, 3, 14, 7, 0)


def test_lateness_cutoff_is_utc(new_york):
    from datetime import datetime, timezone
    from pyspark.sql import functions as F
    from kpiflow.streaming.feed_stream import late_cutoff
    # A made-up pickup at 2021-03-13 12:00 UTC, just before the spring DST change in New York.
    pickup = int(datetime(2021, 3, 13, 12, 0, tzinfo=timezone.utc).timestamp())
    df = new_york.range(1).select(F.timestamp_seconds(F.lit(pickup)).alias("t"))
    got = df.select(F.unix_seconds(late_cutoff(F.col("t"), 2)).alias("s")).first().s
    assert got == int(datetime(2021, 3, 16, 0, 0, tzinfo=timezone.utc).timestamp())
