"""Invariants: the quality split adds up, KPI counts add up, and partitioning does not change results."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from kpiflow.operators import quality
from kpiflow.operators import trips as kpis
from kpiflow.operators.enrich import join_dimension
from kpiflow.plans import tables
from kpiflow.plans.pipeline import transform_sql


def test_split_adds_up(spark, sf001):
    q = quality.reject_rate(tables.trips(spark, sf001)).first()
    assert q.valid_rows + q.rejected_rows + q.unclassified_rows == q.total_rows


def test_kpi_counts_add_up_with_unique_keys(spark, sf001):
    trips = tables.trips(spark, sf001)
    zones = tables.zones(spark, sf001).dropDuplicates(["LocationID"])
    valid = quality.filter_valid_rows(trips)
    e = join_dimension(valid, zones)
    n = valid.count()
    assert kpis.total_trips_by_zone(e).agg(F.sum("total_trips")).first()[0] == n
    assert kpis.driver_pay_vs_fare(e).agg(F.sum("trip_count")).first()[0] == n


def test_results_do_not_depend_on_partitioning(spark, sf001):
    trips = tables.trips(spark, sf001)
    zones = tables.zones(spark, sf001)
    for name in ("avg_wait_time", "driver_pay_vs_fare", "shared_ride_match_rate"):
        a = kpis.kpi(join_dimension(quality.filter_valid_rows(trips), zones), name)
        b = kpis.kpi(join_dimension(quality.filter_valid_rows(trips.repartition(7, "trip_id")), zones), name)
        assert not diff_rows(spark_rows(a), spark_rows(b))


def test_sql_pass_through(spark, sf001):
    trips, zones = tables.trips(spark, sf001), tables.zones(spark, sf001)
    sub = transform_sql(spark, trips, "SELECT count(*) AS n FROM raw_data WHERE PULocationID IN "
                        "(SELECT LocationID FROM zones WHERE Borough IS NOT NULL)", {"zones": zones})
    assert sub.first().n > 0
    js = transform_sql(spark, trips, "SELECT get_json_object(to_json(named_struct('id', trip_id)), '$.id') AS id "
                       "FROM raw_data LIMIT 5")
    assert js.count() == 5
    inter = transform_sql(spark, trips, "SELECT PULocationID FROM raw_data INTERSECT SELECT LocationID FROM zones",
                          {"zones": zones})
    assert inter.count() > 0
