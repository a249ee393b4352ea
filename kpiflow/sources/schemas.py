"""Declared schemas of the tables the jobs read.

Declaring a schema up front skips inference (no extra pass over the files) and
pins the types a job relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampType()),
    T.StructField("on_scene_datetime", T.TimestampType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("bcf", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
    T.StructField("access_a_ride_flag", T.StringType()),
    T.StructField("wav_request_flag", T.StringType()),
    T.StructField("wav_match_flag", T.StringType()),
    T.StructField("batch_month", T.DateType()),
])

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

MONTHLY_REVENUE_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("report_month", T.DateType()),
    T.StructField("revenue", T.DoubleType()),
])

TRIP_FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("fmt", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Fields of one feed record, in the order a CSV line carries them.
FEED_FIELDS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
])

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "monthly_revenue": MONTHLY_REVENUE_SCHEMA,
    "trip_feed": TRIP_FEED_SCHEMA,
}


def conform_types(df, schema: T.StructType):
    """Casts text columns of ``df`` that the schema declares with another type, with ``try_cast``.

    A CSV source read without type inference carries every value as text; after
    this, ``"0.5"`` compares as the number 0.5 and an unreadable value is NULL
    instead of failing the job. Columns that already have a non-text type, and
    columns the schema does not know, are left alone.
    """
    from pyspark.sql import functions as F
    declared = {f.name: f.dataType for f in schema.fields}
    out = []
    for f in df.schema.fields:
        target = declared.get(f.name)
        if target is not None and isinstance(f.dataType, T.StringType) and not isinstance(target, T.StringType):
            out.append(F.col(f.name).try_cast(target).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
