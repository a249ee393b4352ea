"""Ready-made queries over a table folder.

Each function takes a ``SparkSession`` and the folder holding the standard
tables (see ``kpiflow.plans.tables``) and returns a lazy DataFrame. They are the
building blocks of the described jobs, usable on their own for ad-hoc reports.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions import expressions as expr
from kpiflow.operators import feed as feed_ops
from kpiflow.operators import fleet, growth, quality, timeline, trips as trip_ops
from kpiflow.operators.enrich import attach_columns, duplicate_keys, join_dimension
from kpiflow.plans import tables
from kpiflow.plans.kpi_job import trip_kpi_tables
from kpiflow.plans.pipeline import JobContext, apply_named_transform, transform_sql
from kpiflow.sources import readers


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return quality.filter_valid_rows(tables.trips(spark, base))


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    return join_dimension(_valid(spark, base), tables.zones(spark, base))


# Quality and profiling of the trip table.

def filter_valid_rows(spark: SparkSession, base: str) -> DataFrame:
    return _valid(spark, base)


def unclassified_trips(spark: SparkSession, base: str) -> DataFrame:
    return quality.filter_unclassified_rows(tables.trips(spark, base))


def reject_rate(spark: SparkSession, base: str) -> DataFrame:
    return quality.reject_rate(tables.trips(spark, base)).select(
        "total_rows", "valid_rows", "rejected_rows", "unclassified_rows", "reject_rate_pct", "alert")


def reject_rate_by_batch(spark: SparkSession, base: str) -> DataFrame:
    return quality.reject_rate_by(tables.trips(spark, base), ["batch_month"])


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.reject_reason_counts(tables.trips(spark, base))


def repeated_trip_records(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.repeated_keys(tables.trips(spark, base).select("trip_id"), ["trip_id"])


def zone_key_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_keys(tables.zones(spark, base), "LocationID")


def late_arrivals_by_batch(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.late_arrivals_by_batch(tables.trips(spark, base))


def trip_derived_measures(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.trip_derived_measures(tables.trips(spark, base))


def enrich_trips_with_zones(spark: SparkSession, base: str) -> DataFrame:
    return _enriched(spark, base)


# Trip KPIs.

def total_trips_by_zone(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.total_trips_by_zone(_enriched(spark, base))


def avg_wait_time(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.avg_wait_time(_enriched(spark, base))


def driver_pay_vs_fare(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.driver_pay_vs_fare(_enriched(spark, base))


def avg_trip_speed(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.avg_trip_speed(_enriched(spark, base))


def shared_ride_match_rate(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.shared_ride_match_rate(_enriched(spark, base))


def borough_service_summary(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.borough_service_summary(_enriched(spark, base))


def daily_kpis_by_borough(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.daily_kpis_by_borough(_enriched(spark, base))


def kpis_by_license(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.kpis_by_license(_valid(spark, base))


def borough_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.borough_hourly_profile(_enriched(spark, base))


def hourly_demand_by_zone(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.hourly_demand_by_zone(_valid(spark, base))


def busiest_hour_per_zone(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.busiest_hour_per_zone(_valid(spark, base))


def top_zones_per_borough(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.top_zones_per_borough(_enriched(spark, base))


def monthly_trips_by_borough_rollup(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.monthly_trips_by_borough_rollup(_enriched(spark, base))


def distinct_bases_per_zone(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.distinct_bases_per_zone(_valid(spark, base))


def distinct_bases_per_zone_approx(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.distinct_bases_per_zone_approx(_valid(spark, base))


def wait_time_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.wait_time_quantiles_approx(_enriched(spark, base))


def zone_flow_matrix(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.zone_flow_matrix(_valid(spark, base))


def borough_flow_matrix(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.borough_flow_matrix(_valid(spark, base), tables.zones(spark, base))


def fare_restatement_by_month(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.fare_restatement_by_month(_valid(spark, base))


# Fleet planning.

def peak_trips_in_progress(spark: SparkSession, base: str) -> DataFrame:
    return fleet.peak_trips_in_progress(_valid(spark, base))


def missed_shared_matches(spark: SparkSession, base: str) -> DataFrame:
    return fleet.missed_shared_matches(_valid(spark, base))


def demand_forecast_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """December 2021, the last month of the tables, from all days before it."""
    return fleet.demand_forecast(_enriched(spark, base), date(2021, 12, 1), 31)


# Revenue series.

def revenue_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.revenue_yoy_growth(tables.monthly_revenue(spark, base), "positional")


def revenue_yoy_growth_calendar(spark: SparkSession, base: str) -> DataFrame:
    return growth.revenue_yoy_growth(tables.monthly_revenue(spark, base), "calendar")


def revenue_series_gaps(spark: SparkSession, base: str) -> DataFrame:
    return growth.series_gaps(tables.monthly_revenue(spark, base), "product", "report_month")


def revenue_repeated_months(spark: SparkSession, base: str) -> DataFrame:
    return trip_ops.repeated_keys(tables.monthly_revenue(spark, base).select("product", "report_month"),
                                  ["product", "report_month"])


def top_growth_products_per_month(spark: SparkSession, base: str) -> DataFrame:
    g = growth.revenue_yoy_growth(tables.monthly_revenue(spark, base), "positional")
    return growth.top_growth_per_month(g, 10)


def license_revenue_yoy(spark: SparkSession, base: str) -> DataFrame:
    return growth.license_revenue_yoy(_valid(spark, base))


def zone_monthly_trips_yoy(spark: SparkSession, base: str) -> DataFrame:
    return growth.zone_monthly_trips_yoy(_valid(spark, base))


# Raw trip feed.

def parse_trip_feed(spark: SparkSession, base: str) -> DataFrame:
    return feed_ops.parsed_trip_fields(feed_ops.parse_feed(tables.trip_feed(spark, base)))


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return feed_ops.feed_quarantine(tables.trip_feed(spark, base))


def feed_validation_split(spark: SparkSession, base: str) -> DataFrame:
    return feed_ops.feed_validation_split(tables.trip_feed(spark, base))


def feed_dedupe_resent_lines(spark: SparkSession, base: str) -> DataFrame:
    return feed_ops.dedupe_resent_lines(tables.trip_feed(spark, base))


def feed_to_trips_merge(spark: SparkSession, base: str) -> DataFrame:
    recs = feed_ops.feed_records(tables.trip_feed(spark, base))
    return feed_ops.merge_output(feed_ops.upsert_feed(None, recs))


def valid_feed_trips(spark: SparkSession, base: str) -> DataFrame:
    """Parsed feed lines passing the trip validity checks."""
    p = feed_ops.parse_feed(tables.trip_feed(spark, base)).filter(F.col("parse_ok"))
    return quality.filter_valid_rows(p).select(*[c for c in p.columns if c not in ("parse_ok", "bad_value")])


# Graph and model.

def zone_flow_rank(spark: SparkSession, base: str) -> DataFrame:
    from kpiflow.operators.graph import zone_flow_rank as rank
    return rank(_valid(spark, base))


def fare_estimate_model(spark: SparkSession, base: str) -> DataFrame:
    from kpiflow.operators.model import fare_estimate
    return fare_estimate(_valid(spark, base))


def fare_estimate_model_by_zone_pair(spark: SparkSession, base: str) -> DataFrame:
    from kpiflow.operators.model import fare_errors_by_borough_pair
    return fare_errors_by_borough_pair(_valid(spark, base), tables.zones(spark, base))


# Transforms by SQL and by name.

# Valid trips and fare revenue per pickup borough and company, written as user SQL over
# the main table and the zone lookup.
BOROUGH_LICENSE_SQL = """
SELECT z.Borough, t.hvfhs_license_num, COUNT(*) AS trips, SUM(t.base_passenger_fare) AS fare_revenue
FROM raw_data t LEFT JOIN zones z ON t.PULocationID = z.LocationID
WHERE t.trip_miles > 0 AND t.trip_time > 0 AND t.base_passenger_fare >= 0
GROUP BY z.Borough, t.hvfhs_license_num
"""


def sql_transform_job(spark: SparkSession, base: str) -> DataFrame:
    return transform_sql(spark, tables.trips(spark, base), BOROUGH_LICENSE_SQL,
                         {"zones": tables.zones(spark, base)})


def named_transform_dispatch(spark: SparkSession, base: str) -> DataFrame:
    return apply_named_transform("revenue_yoy_growth", JobContext(tables.monthly_revenue(spark, base))).main


def scan_trips_parquet(spark: SparkSession, base: str) -> DataFrame:
    return tables.trips(spark, base)


# Single operators of the trip pipeline, as reports of their own.

def scan_parquet(spark: SparkSession, base: str) -> DataFrame:
    """The trip folder read as self-describing Parquet (schema from the files)."""
    return readers.scan_parquet(spark, tables.table_path(base, "trips"))


def filter_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.filter_rejected_rows(tables.trips(spark, base))


def filter_flag(spark: SparkSession, base: str) -> DataFrame:
    """Valid trips whose shared-ride request flag is exactly 'Y'."""
    return _valid(spark, base).filter(expr.flag_is("shared_request_flag"))


def filter_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Valid trips with their wait and speed, and whether each passes its outlier range."""
    v = _valid(spark, base)
    return v.select("trip_id", trip_ops.wait_minutes_col().alias("wait_minutes"),
                    trip_ops.speed_col().alias("speed_mph")).select(
        "trip_id", "wait_minutes", "speed_mph",
        trip_ops.wait_kept(F.col("wait_minutes")).alias("kept_for_wait"),
        trip_ops.speed_kept(F.col("speed_mph")).alias("kept_for_speed"))


def elapsed_minutes(spark: SparkSession, base: str) -> DataFrame:
    return tables.trips(spark, base).select(
        "trip_id", expr.elapsed_minutes("request_datetime", "pickup_datetime").alias("wait_minutes"))


def calendar_date(spark: SparkSession, base: str) -> DataFrame:
    return tables.trips(spark, base).select("trip_id", expr.utc_date("pickup_datetime").alias("trip_date"))


def speed_mph(spark: SparkSession, base: str) -> DataFrame:
    return tables.trips(spark, base).select("trip_id", trip_ops.speed_col().alias("speed_mph"))


def flag_indicator(spark: SparkSession, base: str) -> DataFrame:
    return tables.trips(spark, base).select(
        "trip_id", expr.flag_indicator("shared_match_flag").alias("shared_match_indicator"))


def ratio_percent(spark: SparkSession, base: str) -> DataFrame:
    """Per trip, the driver's pay as a percentage of the fare (NULL for a zero fare)."""
    return tables.trips(spark, base).select(
        "trip_id", expr.ratio_percent("driver_pay", "base_passenger_fare").alias("driver_share_pct"))


def growth_percent(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month revenue growth per product: the growth formula against the previous row."""
    return growth.yoy_growth(tables.monthly_revenue(spark, base), "product", "report_month", "revenue",
                             "positional", lag=1, prev_name="prev_revenue", growth_name="growth_pct").select(
        "product", "report_month", "revenue", "prev_revenue", "growth_pct")


def trip_kpi_pipeline(spark: SparkSession, base: str) -> DataFrame:
    """Trips per borough and zone, cut from the single grouping-sets pass of the KPI job."""
    return trip_kpi_tables(tables.trips(spark, base), tables.zones(spark, base))["total_trips_by_zone"]


# Further reports in the same domain.

def driver_pay_vs_fare_by_license_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily driver pay against fare per licensed company (no zone join)."""
    v = _valid(spark, base)
    d = v.groupBy(expr.utc_date("pickup_datetime").alias("trip_date"), "hvfhs_license_num").agg(
        F.sum("driver_pay").alias("total_driver_pay"), F.sum("base_passenger_fare").alias("total_passenger_fare"),
        F.count(F.lit(1)).alias("trip_count"))
    return d.withColumn("driver_share_pct", expr.ratio_percent("total_driver_pay", "total_passenger_fare"))


def zone_flow_rank_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Random-walk zone scores summed per borough of the zone lookup (unknown zones as NULL)."""
    scores = zone_flow_rank(spark, base)
    zones = tables.zones(spark, base).dropDuplicates(["LocationID"])
    named = attach_columns(scores, zones, "zone_id", "LocationID", {"Borough": "Borough"})
    return named.groupBy("Borough").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("zones"))


def feed_arrival_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    """Parsed feed lines per UTC pickup day by whole days between the end of that day and arrival.

    ``days_late`` is 0 for a line arriving on its pickup day, 1 for the next day, and so on;
    it shows which lateness rule a streaming job should keep.
    """
    p = feed_ops.parse_feed(tables.trip_feed(spark, base), keep_raw=True).filter(
        F.col("parse_ok") & F.col("pickup_datetime").isNotNull())
    lag = F.datediff(expr.utc_date("arrived_at"), expr.utc_date("pickup_datetime"))
    return p.groupBy(expr.utc_date("pickup_datetime").alias("trip_date"), lag.alias("days_late")).agg(
        F.count(F.lit(1)).alias("lines"))


# What happened before a trip in the same place.

def last_fare_on_route(spark: SparkSession, base: str) -> DataFrame:
    """Each valid trip with the last earlier fare between the same two zones."""
    return timeline.last_fare_on_route(_valid(spark, base))


def free_drivers_per_request(spark: SparkSession, base: str) -> DataFrame:
    """Trips that ended in a request's zone in the ten minutes before it."""
    return timeline.free_drivers_per_request(_valid(spark, base))


def demand_bursts_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Runs of requests in a zone with less than ten minutes between them."""
    return timeline.demand_bursts(_valid(spark, base))


def delivery_column_drift(spark: SparkSession, base: str) -> DataFrame:
    """Sudden changes in the missing values of any column between monthly deliveries."""
    return quality.null_share_drift(tables.trips(spark, base))


def fare_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Fares from month to month with the mix of routes held constant."""
    return growth.fare_price_index(_valid(spark, base))
