"""Fleet reports: trips on the road at one moment, missed shared rides, and a forecast of daily demand.

Trips are cut into hours or ten-minute slots before anything is ordered, so a busy company or zone
is spread over many small groups instead of being sorted in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.expressions import flag_is, utc_date

HOUR = 3_600_000_000  # microseconds
#: Longest time between two requests that could have shared a ride, in microseconds.
SHARE_WITHIN = 600_000_000
#: Weeks that set a borough's level, and weeks that set the course of the week.
LEVEL_WEEKS, COURSE_WEEKS = 8, 52


def peak_trips_in_progress(valid: DataFrame) -> DataFrame:
    """Highest number of trips in progress per company and UTC date, and the first moment with that number.

    A trip counts once per ``trip_id``, from its pickup up to, but not at, its drop-off. Each trip starts
    in every hour it reaches into, so hours need nothing from each other.
    """
    trips = (valid.select("trip_id", "hvfhs_license_num", F.unix_micros("pickup_datetime").alias("start"),
                          F.unix_micros("dropoff_datetime").alias("stop"))
             .filter("stop > start").dropDuplicates(["trip_id"]))
    last = F.floor((F.col("stop") - 1) / HOUR)
    pieces = trips.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR), last)))
    begin = F.struct(F.greatest("start", F.col("hour") * HOUR).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))
    ends_here = F.col("stop") < (F.col("hour") + 1) * HOUR
    changes = (pieces.select("hvfhs_license_num", "hour", F.inline(F.when(ends_here, F.array(begin, end)).otherwise(F.array(begin))))
               .groupBy("hvfhs_license_num", "hour", "at").agg(F.sum("change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("hvfhs_license_num", "hour").orderBy("at"))
    best = F.max(F.struct(F.col("n"), -F.col("at")))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return (changes.withColumn("n", running).groupBy("hvfhs_license_num", day.alias("trip_date")).agg(best.alias("best"))
            .select("hvfhs_license_num", "trip_date", F.col("best.n").alias("peak_trips"),
                    F.timestamp_micros(-F.col("best.col2")).alias("peak_at")))


def missed_shared_matches(valid: DataFrame) -> DataFrame:
    """Unmatched shared-ride requests per pickup zone, and how many had another one near in place and time.

    Requests are reduced to their number, first and last time per slot of ten minutes. Two in one slot are
    near each other; a single one is compared with the slots before and after it.
    """
    open_ = (valid.filter(flag_is("shared_request_flag") & ~flag_is("shared_match_flag"))
             .select("trip_id", "hvfhs_license_num", "PULocationID", F.unix_micros("request_datetime").alias("at"))
             .dropDuplicates(["trip_id"]))
    place = ["hvfhs_license_num", "PULocationID"]
    slots = open_.groupBy(*place, F.floor(F.col("at") / SHARE_WITHIN).alias("slot")).agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    w = Window.partitionBy(*place).orderBy("slot")  # one row per slot, however many requests
    near = (F.col("first") - F.lag("last").over(w) <= SHARE_WITHIN) | (F.lead("first").over(w) - F.col("last") <= SHARE_WITHIN)
    known = F.col("PULocationID").isNotNull() & F.col("slot").isNotNull()
    missed = F.when(known & ((F.col("n") > 1) | F.coalesce(near, F.lit(False))), F.col("n")).otherwise(0)
    return slots.withColumn("missed", missed).groupBy("PULocationID").agg(
        F.sum("n").alias("unmatched_requests"), F.sum("missed").alias("missed_matches"))


def demand_forecast(enriched: DataFrame, start: date, days: int) -> DataFrame:
    """Trips per ``Borough`` and UTC date for ``days`` days from ``start``: counted, and predicted from earlier days.

    A borough's level is its daily mean over the last weeks; all boroughs together give the course of the
    week, since a small borough's own weekdays are mostly noise.
    """
    daily = enriched.groupBy("Borough", utc_date("pickup_datetime").alias("trip_date")).agg(F.count("*").alias("n"))
    ahead = F.datediff("trip_date", F.lit(start))
    daily = daily.filter(ahead < days).withColumn("ahead", ahead)  # one row per borough and day
    past = daily.filter("ahead < 0")
    level = past.groupBy("Borough").agg(
        (F.coalesce(F.sum(F.when(F.col("ahead") >= -7 * LEVEL_WEEKS, F.col("n"))), F.lit(0)) / (7 * LEVEL_WEEKS)).alias("level"))
    week = past.filter(F.col("ahead") >= -7 * COURSE_WEEKS).groupBy(F.pmod("ahead", F.lit(7)).alias("weekday")).agg(F.sum("n").alias("n"))
    course = week.select("weekday", (F.col("n") * 7 / F.sum("n").over(Window.partitionBy())).alias("share"))  # seven rows
    dates = level.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("weekday", F.pmod("ahead", F.lit(7)))
    actual = daily.filter("ahead >= 0").select(F.col("Borough").alias("b"), F.col("ahead").alias("a"), "n")
    return (dates.join(F.broadcast(course), "weekday", "left")
            .join(actual, F.col("Borough").eqNullSafe(F.col("b")) & (F.col("ahead") == F.col("a")), "left")
            .select("Borough", F.date_add(F.lit(start), F.col("ahead")).alias("trip_date"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("actual_trips"),
                    (F.col("level") * F.coalesce("share", F.lit(0.0))).alias("predicted_trips")))
