"""Questions about what happened before a trip in the same place: the last fare, free drivers, bursts of requests.

Every place has a timeline of its own, and a busy one may hold a large share of all trips. Timelines are
therefore cut into slots of equal time: at least ``SLOTS``, so that several tasks share a busy place, and enough
that even one place with all trips puts about ``SLOT_ROWS`` in a slot. Slots are worked on apart; what one needs from those before it is a single
row or the events of a few minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS, SLOT_ROWS = 64, 1_000_000
#: Microseconds in which a driver counts as free after a trip, and at which a pause ends a burst.
TEN_MINUTES = 600_000_000


def slot_width(rows: DataFrame, at: str, slot_rows: int = SLOT_ROWS) -> int:
    """Microseconds after which a timeline is cut; ``at`` holds microseconds."""
    n, low, high = rows.agg(F.count(at), F.min(at), F.max(at)).first()
    return int((high - low) / max(SLOTS, n / slot_rows)) + 1 if n else 1


def _slot(at: Column | str, width: int) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / F.lit(width)).cast("bigint")


def with_previous(rows: DataFrame, keys: list[str], at: str, order: list[str], values: list[str], width: int,
                  into: str = "previous", ties: bool = False) -> DataFrame:
    """``rows`` with a struct ``into``: ``at``, ``order`` and ``values`` of the last row of the same keys with an earlier ``at``.

    Of several rows at that time, the one with the largest ``order`` counts. With ``ties``, a row of the same time
    and a smaller ``order`` is earlier, too. The struct is null without an earlier row, and for rows with a null
    key or time.
    """
    known = F.col(at).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    # rows that nothing precedes are spread by their content
    slot = F.when(known, _slot(at, width)).otherwise(F.pmod(F.xxhash64(*order), F.lit(1024)))
    rows = rows.withColumns({"__slot": slot, "__known": known, "__row": F.struct(at, *order, *[v for v in values if v not in order])})
    last = rows.filter("__known").groupBy(*keys, "__slot").agg(F.max("__row").alias("__row"))
    # a slot begins with the last row of the slot before it that has any
    carried = last.withColumn("__slot", F.lead("__slot").over(Window.partitionBy(*keys).orderBy("__slot"))).filter("__slot IS NOT NULL")
    carried = carried.withColumns({at: F.col(f"__row.{at}"), "__known": F.lit(None).cast("boolean")})
    along = Window.partitionBy(*keys, "__slot")
    earlier = (along.orderBy(at, *order).rowsBetween if ties else along.orderBy(at).rangeBetween)(Window.unboundedPreceding, -1)
    both = rows.unionByName(carried, allowMissingColumns=True).withColumn("__before", F.max("__row").over(earlier))
    return both.filter("__known IS NOT NULL").withColumn(into, F.when(F.col("__known"), F.col("__before"))).drop(
        "__slot", "__known", "__row", "__before")


def last_fare_on_route(valid: DataFrame, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Each trip with the last earlier trip between the same two zones and its fare."""
    trips = valid.select("trip_id", "base_passenger_fare", "PULocationID", "DOLocationID",
                         F.unix_micros("pickup_datetime").alias("at")).dropDuplicates(["trip_id"])
    width = slot_width(valid.select(F.unix_micros("pickup_datetime").alias("at")), "at", slot_rows)
    found = with_previous(trips, ["PULocationID", "DOLocationID"], "at", ["trip_id"], ["base_passenger_fare"], width)
    return found.select("trip_id", "base_passenger_fare", F.col("previous.trip_id").alias("prev_trip_id"),
                        F.col("previous.base_passenger_fare").alias("prev_fare"))


def free_drivers_per_request(valid: DataFrame, slot_rows: int = SLOT_ROWS, within: int = TEN_MINUTES) -> DataFrame:
    """For each trip's request, the other trips that ended in its pickup zone in the minutes before.

    Drop-offs are numbered along each zone's timeline. Those in the minutes before a request are the number
    reached at the request less the number reached ``within`` earlier, so no request meets them one by one.
    A drop-off also counts in the next slot if requests there can still reach back to it.
    """
    asked, ended = F.unix_micros("request_datetime"), F.unix_micros("dropoff_datetime")
    trips = valid.select("trip_id", F.col("PULocationID").alias("zone"), F.col("DOLocationID").alias("end_zone"),
                         asked.alias("asked"), ended.alias("ended")).dropDuplicates(["trip_id"])
    width = max(slot_width(valid.select(ended.alias("at")), "at", slot_rows), within)

    def event(zone, slot, at, trip, sign):
        return F.struct(zone.alias("zone"), slot.alias("slot"), at.alias("at"), trip.alias("trip"), F.lit(sign).alias("sign"))

    def probe(at, sign):
        known = F.col("zone").isNotNull() & F.col("asked").isNotNull()
        slot = F.when(known, _slot("asked", width)).otherwise(F.pmod(F.xxhash64("trip_id"), F.lit(1024)))
        return event(F.when(known, F.col("zone")), slot, F.when(known, at), F.col("trip_id"), sign)

    def end(slot):
        return event(F.col("end_zone"), slot, F.col("ended"), F.lit(None).cast("bigint"), 0)

    here, reach = _slot("ended", width), _slot(F.col("ended") + within, width)
    ends = F.when(F.col("end_zone").isNull() | F.col("ended").isNull(), F.array()).when(here == reach, F.array(end(here))).otherwise(F.array(end(here), end(reach)))
    # the trip's own end, where the records put it before the request
    own = F.coalesce((F.col("zone") == F.col("end_zone")) & (F.col("ended") < F.col("asked")) & (F.col("ended") >= F.col("asked") - within), F.lit(False))
    events = trips.select(own.alias("own"), F.explode(F.concat(F.array(probe(F.col("asked"), 1), probe(F.col("asked") - within, -1)), ends)).alias("e")).select("own", "e.*")
    before = Window.partitionBy("zone", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.count_if(F.col("sign") == 0).over(before), F.lit(0))
    counts = events.withColumn("reached", F.when(F.col("at").isNotNull(), reached * F.col("sign"))).filter("sign != 0")
    return counts.groupBy("zone", "slot", "trip").agg((F.sum("reached") - F.max(F.col("own").cast("int"))).cast("bigint").alias("freed_nearby")).select(
        F.col("trip").alias("trip_id"), "freed_nearby")


def demand_bursts(valid: DataFrame, slot_rows: int = SLOT_ROWS, pause: int = TEN_MINUTES) -> DataFrame:
    """Runs of two or more requests in a zone with less than ``pause`` from each to the next.

    Runs are found within each slot; those that meet at a cut are then joined, from one row per run.
    """
    asks = (valid.select("trip_id", "PULocationID", F.unix_micros("request_datetime").alias("at")).dropDuplicates(["trip_id"])
            .filter("PULocationID IS NOT NULL AND at IS NOT NULL"))
    width = max(slot_width(valid.select(F.unix_micros("request_datetime").alias("at")), "at", slot_rows), pause)

    def runs(rows: DataFrame, *within: str) -> DataFrame:
        along = Window.partitionBy("PULocationID", *within).orderBy("first")
        new = F.coalesce(F.col("first") - F.lag("last").over(along) >= pause, F.lit(True))
        return (rows.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(along)).groupBy("PULocationID", *within, "run")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests")))

    moments = asks.groupBy("PULocationID", _slot("at", width).alias("slot"), F.col("at").alias("first")).agg(F.count("*").alias("requests"))
    found = runs(runs(moments.withColumn("last", F.col("first")), "slot"))
    return found.filter("requests > 1").select("PULocationID", F.timestamp_micros("first").alias("burst_start"),
                                               F.timestamp_micros("last").alias("burst_end"), "requests")
