"""KPI semantics on small inline trips, with ANSI mode on and off."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from kpiflow.operators import quality
from kpiflow.operators import trips as kpis
from kpiflow.operators.enrich import join_dimension
from kpiflow.plans.kpi_job import trip_kpi_tables

ZONES = [(1, "North", "Harbor", "x"), (2, "North", "Hill", "x"), (3, "South", "Market", "x"),
         (4, "South", "Park", "x")]
ZONE_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"
TRIP_SCHEMA = ("trip_id bigint, request_datetime timestamp, pickup_datetime timestamp, PULocationID bigint, "
               "trip_miles double, trip_time bigint, base_passenger_fare double, driver_pay double, "
               "shared_request_flag string, shared_match_flag string")


def t(day, hh, mm, ss=0, us=0):
    return datetime(2021, 1, day, hh, mm, ss, us)


# Made-up trips, one per rule the KPIs must honour.
TRIPS = [
    (1, t(1, 8, 0), t(1, 8, 5), 1, 2.0, 600, 10.0, 7.0, "Y", "Y"),
    (2, t(1, 9, 0), t(1, 9, 0), 1, 5.0, 900, 20.0, 15.0, "Y", "N"),
    (3, t(1, 10, 0), t(1, 12, 0), 2, 100.0, 3600, 30.0, 20.0, "Y", None),
    (4, t(1, 11, 0), t(1, 10, 59), 3, 3.0, 1800, 15.0, None, "N", "Y"),
    (5, t(1, 23, 55), t(2, 0, 5), 99, 4.0, 720, 0.0, 5.0, "Y", "Y"),
    (6, None, t(3, 7, 0), None, 1.0, 360, 8.0, 10.0, "y", "Y"),
    (7, t(3, 8, 0, 0, 900000), t(3, 8, 1, 0, 100000), 3, 6.0, 1200, 12.0, 6.0, "N", "N"),
    (8, t(3, 9, 0), t(3, 9, 5), 1, 0.0, 600, 10.0, 7.0, "N", "N"),
    (9, t(3, 9, 0), t(3, 9, 5), 1, 2.0, 0, 10.0, 7.0, "N", "N"),
    (10, t(3, 9, 0), t(3, 9, 5), 1, 2.0, 600, -1.0, 7.0, "N", "N"),
    (11, t(3, 9, 0), t(3, 9, 5), 1, None, 600, 10.0, 7.0, "N", "N"),
    (12, t(3, 9, 0), t(3, 9, 5), 1, None, -5, 10.0, 7.0, "N", "N"),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi_spark(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def frames(spark):
    trips = spark.createDataFrame(TRIPS, TRIP_SCHEMA)
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    return trips, zones, join_dimension(quality.filter_valid_rows(trips), zones)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def approx_set(got, want):
    norm = lambda rs: sorted(((tuple(round(x, 6) if isinstance(x, float) else x for x in r)) for r in rs),
                             key=repr)
    assert norm(got) == norm(want)


def test_quality_split(ansi_spark):
    trips, _, _ = frames(ansi_spark)
    q = quality.reject_rate(trips).first()
    assert (q.total_rows, q.valid_rows, q.rejected_rows, q.unclassified_rows) == (12, 7, 4, 1)
    assert abs(q.reject_rate_pct - 100 * 4 / 12) < 1e-9 and q.alert
    assert [r.trip_id for r in quality.filter_unclassified_rows(trips).collect()] == [11]
    strict = quality.reject_rate(trips, strict=True).first()
    assert (strict.rejected_rows, strict.unclassified_rows) == (5, 0)


def test_total_trips_by_zone_order(ansi_spark):
    _, _, e = frames(ansi_spark)
    got = rows(kpis.total_trips_by_zone(e), "Borough", "Zone", "total_trips")
    assert got == [(None, None, 2), ("North", "Harbor", 2), ("South", "Market", 2), ("North", "Hill", 1)]


def test_avg_wait(ansi_spark):
    _, _, e = frames(ansi_spark)
    approx_set(rows(kpis.avg_wait_time(e), "Borough", "avg_wait_minutes", "trip_count"),
               [("North", 2.5, 2), ("South", 1.0, 1), (None, 10.0, 1)])


def test_driver_pay_vs_fare(ansi_spark):
    _, _, e = frames(ansi_spark)
    got = rows(kpis.driver_pay_vs_fare(e), "trip_date", "total_driver_pay", "total_passenger_fare",
               "trip_count", "driver_share_pct")
    assert got == [(date(2021, 1, 1), 42.0, 75.0, 4, 56.0), (date(2021, 1, 2), 5.0, 0.0, 1, None),
                   (date(2021, 1, 3), 16.0, 20.0, 2, 80.0)]


def test_avg_speed(ansi_spark):
    _, _, e = frames(ansi_spark)
    approx_set(rows(kpis.avg_trip_speed(e), "Borough", "avg_speed_mph", "trip_count"),
               [("North", 16.0, 2), ("South", 12.0, 2), (None, 15.0, 2)])


def test_match_rate(ansi_spark):
    _, _, e = frames(ansi_spark)
    approx_set(rows(kpis.shared_ride_match_rate(e), "Borough", "shared_requests", "shared_matches",
                    "match_rate_pct"), [("North", 3, 1, 33.33), (None, 1, 1, 100.0)])


def test_single_pass_tables_equal_separate_queries(ansi_spark):
    trips, zones, e = frames(ansi_spark)
    together = trip_kpi_tables(trips, zones)
    for name in kpis.KPI_NAMES:
        separate = kpis.kpi(e, name)
        assert rows(together[name], *separate.columns) == rows(separate, *separate.columns) or \
            sorted(map(repr, rows(together[name], *separate.columns))) == \
            sorted(map(repr, rows(separate, *separate.columns)))


def test_repeated_zone_key_doubles_trips(spark):
    trips = spark.createDataFrame(TRIPS, TRIP_SCHEMA)
    zones = spark.createDataFrame(ZONES + [(1, "North", "Harbor", "x")], ZONE_SCHEMA)
    e = join_dimension(quality.filter_valid_rows(trips), zones)
    got = dict(((r.Borough, r.Zone), r.total_trips) for r in kpis.total_trips_by_zone(e).collect())
    assert got[("North", "Harbor")] == 4
    pay = rows(kpis.driver_pay_vs_fare(e), "trip_date", "trip_count")
    assert pay[0] == (date(2021, 1, 1), 6)


def test_nan_values_follow_comparison_rules(spark):
    nan = float("nan")
    # Made-up trips with NaN miles and fare.
    data = [(1, t(1, 8, 0), t(1, 8, 5), 1, nan, 600, 10.0, 7.0, "Y", "Y"),
            (2, t(1, 8, 0), t(1, 8, 5), 1, 2.0, 600, nan, 7.0, "Y", "Y")]
    trips = spark.createDataFrame(data, TRIP_SCHEMA)
    assert quality.filter_valid_rows(trips).count() == 2
    e = join_dimension(quality.filter_valid_rows(trips), spark.createDataFrame(ZONES, ZONE_SCHEMA))
    assert kpis.avg_trip_speed(e).first().trip_count == 1
    day = kpis.driver_pay_vs_fare(e).first()
    assert day.total_passenger_fare != day.total_passenger_fare
    assert day.driver_share_pct != day.driver_share_pct


def test_empty_input_rate_is_zero(spark):
    trips = spark.createDataFrame([], TRIP_SCHEMA)
    q = quality.reject_rate(trips).first()
    assert (q.total_rows, q.reject_rate_pct, q.alert) == (0, 0.0, False)


def test_one_reject_in_a_hundred_does_not_alert(spark):
    good = [(i, t(1, 8, 0), t(1, 8, 5), 1, 2.0, 600, 10.0, 7.0, "Y", "Y") for i in range(99)]
    bad = [(99, t(1, 8, 0), t(1, 8, 5), 1, 0.0, 600, 10.0, 7.0, "Y", "Y")]
    q = quality.reject_rate(spark.createDataFrame(good + bad, TRIP_SCHEMA)).first()
    assert q.reject_rate_pct == 1.0 and not q.alert


def test_reason_counts_list_every_check(spark):
    got = dict(rows(quality.reject_reason_counts(spark.createDataFrame(TRIPS, TRIP_SCHEMA)), "check",
                    "failing_rows"))
    assert got == {"trip_miles": 1, "trip_time": 2, "base_passenger_fare": 1}
