"""Physical plans: filters reach the scan, columns are pruned, the lookup is broadcast, no Python runs."""

from __future__ import annotations

import contextlib
import io

from kpiflow.plans import catalog


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_validity_filter_is_pushed_to_the_scan(spark, sf001):
    p = plan(catalog.total_trips_by_zone(spark, sf001))
    assert "PushedFilters: [IsNotNull(trip_miles), IsNotNull(trip_time), IsNotNull(base_passenger_fare)" in p \
        or "GreaterThan(trip_miles,0.0)" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(catalog.total_trips_by_zone(spark, sf001))
    schemas = [line for line in p.splitlines() if line.startswith("ReadSchema:") and "trip_miles" in line]
    assert schemas and all("dispatching_base_num" not in s and "tips:" not in s for s in schemas)


def test_lookup_is_broadcast_and_no_python(spark, sf001):
    for name in ("avg_wait_time", "driver_pay_vs_fare", "borough_flow_matrix", "parse_trip_feed"):
        p = plan(getattr(catalog, name)(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "BroadcastHashJoin" in plan(catalog.avg_wait_time(spark, sf001))


def test_kpis_aggregate_partially_before_the_shuffle(spark, sf001):
    p = plan(catalog.avg_trip_speed(spark, sf001))
    assert p.count("HashAggregate") >= 2


def test_top_k_uses_a_group_limit(spark, sf001):
    p = plan(catalog.top_growth_products_per_month(spark, sf001))
    assert "WindowGroupLimit" in p


def test_quarantine_filter_does_not_repeat_the_parse(spark, sf001):
    p = plan(catalog.feed_quarantine(spark, sf001))
    filters = [line for line in p.splitlines() if line.startswith("Condition :")]
    assert filters and not any("from_json" in f or "from_csv" in f for f in filters)
    assert p.count("Generate") >= 1
