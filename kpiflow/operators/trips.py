"""Ride-hailing KPIs over validated, zone-enriched trips.

Every KPI is an additive aggregate (counts, sums, conditional means), so Spark
plans it as a partial hash aggregate on each task followed by a shuffle of one
row per group per task. A hot pickup zone therefore never concentrates raw rows
in one task.

Each KPI is described once, as grouping keys plus a finishing projection over a
shared set of aggregate measures. ``kpi`` computes one KPI with a plain
``groupBy``; ``kpi_aggregate`` computes the measures of all five deployed KPIs in
a single pass with grouping sets (so the fact table is scanned once for all of
them) and ``kpi_tables_from_aggregate`` cuts the five tables from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.expressions import (elapsed_minutes, flag_indicator, flag_is, growth_percent, in_range,
                                           ratio_percent, speed_mph, utc_date, utc_hour, utc_month)
from kpiflow.operators.enrich import attach_columns

# Outlier bounds of the per-trip measures, in minutes and miles per hour.
WAIT_MIN_MINUTES, WAIT_MAX_MINUTES = 0.0, 120.0
SPEED_MIN_MPH, SPEED_MAX_MPH = 0.0, 100.0


def wait_minutes_col() -> Column:
    return elapsed_minutes("request_datetime", "pickup_datetime")


def speed_col() -> Column:
    return speed_mph("trip_miles", "trip_time")


def wait_kept(wait: Column) -> Column:
    """Wait in [0, 120) minutes; NULL is not kept."""
    return in_range(wait, WAIT_MIN_MINUTES, WAIT_MAX_MINUTES, low_inclusive=True, high_inclusive=False)


def speed_kept(speed: Column) -> Column:
    """Speed in (0, 100) mph; NULL and NaN are not kept."""
    return in_range(speed, SPEED_MIN_MPH, SPEED_MAX_MPH, low_inclusive=False, high_inclusive=False)


def trip_derived_measures(trips: DataFrame) -> DataFrame:
    """Per-trip wait minutes, UTC pickup date, speed and shared-match indicator."""
    return trips.select(
        "trip_id",
        wait_minutes_col().alias("wait_minutes"),
        utc_date("pickup_datetime").alias("trip_date"),
        speed_col().alias("speed_mph"),
        flag_indicator("shared_match_flag").alias("shared_match_indicator"),
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Adds the derived columns the KPI aggregates read."""
    return df.withColumns({
        "wait_minutes": wait_minutes_col(),
        "speed_mph": speed_col(),
        "trip_date": utc_date("pickup_datetime"),
        "pickup_hour": utc_hour("pickup_datetime"),
        "pickup_month": utc_month("pickup_datetime"),
    })


def measure_aggs() -> dict[str, Column]:
    """Additive aggregates over rows that carry ``with_measures`` columns."""
    w, s = F.col("wait_minutes"), F.col("speed_mph")
    req = flag_is("shared_request_flag")
    return {
        "trips": F.count(F.lit(1)),
        "avg_wait_minutes": F.avg(F.when(wait_kept(w), w)),
        "wait_trips": F.count_if(wait_kept(w)),
        "avg_speed_mph": F.avg(F.when(speed_kept(s), s)),
        "speed_trips": F.count_if(speed_kept(s)),
        "total_driver_pay": F.sum("driver_pay"),
        "total_passenger_fare": F.sum("base_passenger_fare"),
        "shared_requests": F.count_if(req),
        "shared_matches": F.count_if(req & flag_is("shared_match_flag")),
    }


def _aggs(names: list[str]) -> list[Column]:
    all_aggs = measure_aggs()
    return [all_aggs[n].alias(n) for n in names]


def driver_share() -> Column:
    return ratio_percent("total_driver_pay", "total_passenger_fare")


def match_rate() -> Column:
    return ratio_percent("shared_matches", "shared_requests")


def _finish_total_trips(a: DataFrame) -> DataFrame:
    return (a.select("Borough", "Zone", F.col("trips").alias("total_trips"))
            .orderBy(F.desc("total_trips"), F.asc_nulls_first("Borough"), F.asc_nulls_first("Zone")))


def _finish_avg_wait(a: DataFrame) -> DataFrame:
    return a.filter(F.col("wait_trips") > 0).select(
        "Borough", "avg_wait_minutes", F.col("wait_trips").alias("trip_count"))


def _pay_vs_fare_columns(a: DataFrame, *keys: str) -> DataFrame:
    return a.select(*keys, "trip_date", "total_driver_pay", "total_passenger_fare",
                    F.col("trips").alias("trip_count"), driver_share().alias("driver_share_pct"))


def _finish_pay_vs_fare(a: DataFrame) -> DataFrame:
    return _pay_vs_fare_columns(a).orderBy(F.asc_nulls_first("trip_date"))


def daily_pay_vs_fare_rows(enriched: DataFrame, *keys: str) -> DataFrame:
    """Daily pay-versus-fare rows, also split by ``keys``, without the final sort, for partitioned writes."""
    return _pay_vs_fare_columns(with_measures(enriched).groupBy(*keys, "trip_date").agg(
        *_aggs(["total_driver_pay", "total_passenger_fare", "trips"])), *keys)


def _finish_avg_speed(a: DataFrame) -> DataFrame:
    return a.filter(F.col("speed_trips") > 0).select(
        "Borough", "avg_speed_mph", F.col("speed_trips").alias("trip_count"))


def _finish_match_rate(a: DataFrame) -> DataFrame:
    return a.filter(F.col("shared_requests") > 0).select(
        "Borough", "shared_requests", "shared_matches", match_rate().alias("match_rate_pct"))


# name -> (grouping keys, aggregates needed, finishing projection)
KPI_SPECS: dict[str, tuple[list[str], list[str], Callable[[DataFrame], DataFrame]]] = {
    "total_trips_by_zone": (["Borough", "Zone"], ["trips"], _finish_total_trips),
    "avg_wait_time": (["Borough"], ["avg_wait_minutes", "wait_trips"], _finish_avg_wait),
    "driver_pay_vs_fare": (["trip_date"], ["total_driver_pay", "total_passenger_fare", "trips"],
                           _finish_pay_vs_fare),
    "avg_trip_speed": (["Borough"], ["avg_speed_mph", "speed_trips"], _finish_avg_speed),
    "shared_ride_match_rate": (["Borough"], ["shared_requests", "shared_matches"], _finish_match_rate),
}
KPI_NAMES = tuple(KPI_SPECS)


def kpi(enriched: DataFrame, name: str) -> DataFrame:
    """One KPI table from valid trips joined to zones."""
    keys, needed, finish = KPI_SPECS[name]
    return finish(with_measures(enriched).groupBy(*keys).agg(*_aggs(needed)))


def kpi_aggregate(enriched: DataFrame) -> DataFrame:
    """All five KPIs' measures in one grouping-sets aggregate, tagged by ``grouping_id``.

    Input rows are expanded once per grouping set and partially aggregated on each
    task, so the shuffle carries at most a few thousand rows per task.
    """
    sets = []
    for keys, _, _ in KPI_SPECS.values():
        if keys not in sets:
            sets.append(keys)
    cols = ["Borough", "Zone", "trip_date"]
    m = with_measures(enriched)
    return (m.groupingSets([[F.col(k) for k in s] for s in sets], *[F.col(c) for c in cols])
            .agg(*_aggs(list(measure_aggs())), F.grouping_id().alias("_gid")))


def _gid(keys: list[str]) -> int:
    """grouping_id of a set over (Borough, Zone, trip_date): bit set for each absent column."""
    cols = ["Borough", "Zone", "trip_date"]
    gid = 0
    for i, c in enumerate(cols):
        if c not in keys:
            gid |= 1 << (len(cols) - 1 - i)
    return gid


def kpi_tables_from_aggregate(agg: DataFrame) -> dict[str, DataFrame]:
    """Splits a ``kpi_aggregate`` result into the five KPI tables."""
    out = {}
    for name, (keys, _, finish) in KPI_SPECS.items():
        out[name] = finish(agg.filter(F.col("_gid") == _gid(keys)))
    return out


def total_trips_by_zone(enriched: DataFrame) -> DataFrame:
    return kpi(enriched, "total_trips_by_zone")


def avg_wait_time(enriched: DataFrame) -> DataFrame:
    return kpi(enriched, "avg_wait_time")


def driver_pay_vs_fare(enriched: DataFrame) -> DataFrame:
    return kpi(enriched, "driver_pay_vs_fare")


def avg_trip_speed(enriched: DataFrame) -> DataFrame:
    return kpi(enriched, "avg_trip_speed")


def shared_ride_match_rate(enriched: DataFrame) -> DataFrame:
    return kpi(enriched, "shared_ride_match_rate")


def borough_service_summary(enriched: DataFrame) -> DataFrame:
    """One scorecard row per borough: trips, wait, speed and shared-ride matching."""
    a = with_measures(enriched).groupBy("Borough").agg(*_aggs([
        "trips", "avg_wait_minutes", "wait_trips", "avg_speed_mph", "speed_trips",
        "shared_requests", "shared_matches"]))
    return a.select("Borough", "trips", "avg_wait_minutes", "wait_trips", "avg_speed_mph", "speed_trips",
                    "shared_requests", "shared_matches", match_rate().alias("match_rate_pct"))


def daily_kpis_by_borough(enriched: DataFrame) -> DataFrame:
    """Daily driver pay against fare per pickup borough."""
    a = with_measures(enriched).groupBy("trip_date", "Borough").agg(
        *_aggs(["total_driver_pay", "total_passenger_fare", "trips"]))
    return a.select("trip_date", "Borough", "total_driver_pay", "total_passenger_fare",
                    F.col("trips").alias("trip_count"), driver_share().alias("driver_share_pct"))


def kpis_by_license(valid: DataFrame) -> DataFrame:
    """Trips, wait, speed, driver share and match rate per licensed company (no zone join)."""
    a = with_measures(valid).groupBy("hvfhs_license_num").agg(*_aggs([
        "trips", "avg_wait_minutes", "avg_speed_mph", "total_driver_pay", "total_passenger_fare",
        "shared_requests", "shared_matches"]))
    return a.select("hvfhs_license_num", "trips", "avg_wait_minutes", "avg_speed_mph",
                    driver_share().alias("driver_share_pct"), match_rate().alias("match_rate_pct"))


def borough_hourly_profile(enriched: DataFrame) -> DataFrame:
    """Trips, mean kept wait and mean kept speed per pickup borough and UTC hour."""
    a = with_measures(enriched).groupBy("Borough", "pickup_hour").agg(
        *_aggs(["trips", "avg_wait_minutes", "avg_speed_mph"]))
    return a.select("Borough", "pickup_hour", "trips", "avg_wait_minutes", "avg_speed_mph")


def hourly_demand_by_zone(valid: DataFrame) -> DataFrame:
    """Valid trips per pickup zone id and UTC hour."""
    return (valid.groupBy("PULocationID", utc_hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def busiest_hour_per_zone(valid: DataFrame) -> DataFrame:
    """Peak UTC hour of each pickup zone (ties to the earliest hour) and its share of the zone's trips.

    Two aggregations and no window: the per-hour counts are reduced per zone with
    ``max(struct(trips, -hour))``, which is itself partially aggregated.
    """
    hourly = hourly_demand_by_zone(valid.filter(F.col("PULocationID").isNotNull()))
    z = hourly.groupBy("PULocationID").agg(
        F.sum("trips").alias("zone_trips"),
        F.max(F.struct(F.col("trips"), (-F.col("pickup_hour")).alias("neg_hour"))).alias("peak"))
    return z.select(
        "PULocationID",
        (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.trips").alias("peak_trips"),
        F.col("zone_trips").cast("bigint").alias("zone_trips"),
        ratio_percent(F.col("peak.trips"), F.col("zone_trips")).alias("peak_share_pct"),
    )


def top_zones_per_borough(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest zones per borough, ties by zone name; unmatched trips excluded.

    The row-number filter lets Spark insert a group limit before the shuffle.
    """
    counts = (enriched.filter(F.col("LocationID").isNotNull())
              .groupBy("Borough", "Zone").agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("Borough").orderBy(F.desc("trips"), F.asc("Zone"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("Borough", F.col("rank").cast("int").alias("rank"), "Zone", "trips"))


def monthly_trips_by_borough_rollup(enriched: DataFrame) -> DataFrame:
    """Trips per (month, borough) with month subtotals and a grand total, via ROLLUP."""
    m = enriched.withColumn("pickup_month", utc_month("pickup_datetime"))
    r = m.rollup("pickup_month", "Borough").agg(F.count(F.lit(1)).alias("trips"),
                                                F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("detail"))
             .when(F.col("_gid") == 1, F.lit("month"))
             .otherwise(F.lit("all")))
    return r.select(level.alias("level"), "pickup_month", "Borough", "trips")


def late_arrivals_by_batch(trips: DataFrame) -> DataFrame:
    """Trips delivered in a monthly batch later than their UTC pickup month."""
    pm = utc_month("pickup_datetime")
    return (trips.select("batch_month", pm.alias("pickup_month"))
            .filter(F.col("pickup_month") < F.col("batch_month"))
            .groupBy("batch_month", "pickup_month").agg(F.count(F.lit(1)).alias("trip_rows")))


def repeated_keys(df: DataFrame, keys: list[str], count_name: str = "copies") -> DataFrame:
    """Key values occurring on two or more rows, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def distinct_bases_per_zone(valid: DataFrame) -> DataFrame:
    """Exact number of distinct dispatching bases per pickup zone."""
    return valid.groupBy("PULocationID").agg(
        F.count_distinct("dispatching_base_num").alias("bases"), F.count(F.lit(1)).alias("trips"))


def distinct_bases_per_zone_approx(valid: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct bases per pickup zone; mergeable, so no exact-distinct shuffle."""
    return valid.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("dispatching_base_num", rsd).alias("approx_bases"))


def wait_time_quantiles_approx(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the kept wait per borough (mergeable sketches)."""
    w = wait_minutes_col()
    kept = enriched.select("Borough", w.alias("wait_minutes")).filter(wait_kept(F.col("wait_minutes")))
    return kept.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("wait_minutes", 0.5, accuracy).alias("p50_wait_minutes"),
        F.percentile_approx("wait_minutes", 0.9, accuracy).alias("p90_wait_minutes"))


def borough_flow_matrix(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips between pickup and drop-off boroughs; each side joins the lookup on its own."""
    pu = attach_columns(valid.select("PULocationID", "DOLocationID"), zones, "PULocationID", "LocationID",
                        {"Borough": "pu_borough"})
    both = attach_columns(pu, zones, "DOLocationID", "LocationID", {"Borough": "do_borough"})
    return both.groupBy("pu_borough", "do_borough").agg(F.count(F.lit(1)).alias("trips"))


def zone_flow_matrix(valid: DataFrame) -> DataFrame:
    """Origin-destination pairs of valid trips with trip count, miles and fare totals."""
    return valid.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_miles").alias("total_miles"),
        F.sum("base_passenger_fare").alias("total_fare"))


def fare_restatement_by_month(valid: DataFrame) -> DataFrame:
    """Trips, fares and driver pay per UTC pickup month as first reported and as they stand now.

    First reported are rows of deliveries up to the pickup month itself. Rows with a NaN fare are left out.
    """
    rows = valid.filter(~F.isnan("base_passenger_fare")).withColumn("pickup_month", utc_month("pickup_datetime"))
    in_time = F.col("batch_month") <= F.col("pickup_month")
    pay = F.nanvl(F.col("driver_pay"), F.lit(None).cast("double"))

    def total(amount: Column, kept: Column | None = None) -> Column:
        return F.coalesce(F.sum(amount if kept is None else F.when(kept, amount)), F.lit(0.0))

    fare = F.col("base_passenger_fare")
    sums = rows.groupBy("pickup_month").agg(
        F.count_if(in_time).alias("first_trips"), F.count("*").alias("final_trips"),
        total(fare, in_time).alias("first_fare"), total(fare).alias("final_fare"),
        total(pay, in_time).alias("first_driver_pay"), total(pay).alias("final_driver_pay"))
    return sums.withColumn("fare_change_pct", growth_percent("final_fare", "first_fare"))
