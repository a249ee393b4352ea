"""Fleet reports whose results SQL does not fix: the demand forecast and the fare errors."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta

import pytest

from kpiflow.operators.fleet import demand_forecast
from kpiflow.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_last_week(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = catalog.demand_forecast_by_borough(spark, base).collect()
    before = demand_forecast(catalog.enrich_trips_with_zones(spark, base), date(2021, 11, 24), 7)
    last = {(r.Borough, r.trip_date): r.actual_trips for r in before.collect()}
    assert len(rows) == 31 * len({r.Borough for r in rows})
    assert all(math.isfinite(r.predicted_trips) and r.predicted_trips >= 0 for r in rows)

    def repeated(r):
        return last.get((r.Borough, date(2021, 11, 24) + timedelta((r.trip_date - date(2021, 11, 24)).days % 7)), 0)

    ours = sum((r.predicted_trips - r.actual_trips) ** 2 for r in rows)
    assert ours <= sum((repeated(r) - r.actual_trips) ** 2 for r in rows)


def test_forecast_of_nothing_and_of_a_single_day(spark):
    kind = "Borough string, pickup_datetime timestamp"
    assert demand_forecast(spark.createDataFrame([], kind), date(2021, 1, 8), 3).count() == 0
    one = spark.sql("SELECT CAST(NULL AS string) AS Borough, TIMESTAMP '2021-01-01 12:00:00 UTC' AS pickup_datetime")
    got = demand_forecast(one, date(2021, 1, 8), 7).collect()
    assert len(got) == 7 and {r.actual_trips for r in got} == {0}
    assert sum(r.predicted_trips for r in got) == pytest.approx(1 / 8)


def test_fare_errors_cover_every_tested_trip(spark, sf001):
    rows = catalog.fare_estimate_model_by_zone_pair(spark, sf001).collect()
    trips = catalog.filter_valid_rows(spark, sf001).filter(
        "pickup_datetime >= TIMESTAMP '2021-07-01 00:00:00 UTC' AND base_passenger_fare < DOUBLE('Infinity')")
    n = sum(r.test_trips for r in rows)
    assert n == trips.count()
    assert all(abs(r.mean_error) <= r.mean_abs_error + 1e-9 for r in rows)
    assert sum(r.test_trips * r.mean_abs_error for r in rows) <= 0.15 * sum(r.test_trips * r.mean_fare for r in rows)
