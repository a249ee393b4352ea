"""Structured Streaming over the raw trip feed.

The feed arrives as Parquet files of ``(line_id, arrived_at, fmt, line)`` rows
in a landing folder. Every job here reads that folder as a file stream, parses
lines with the same expressions as the batch parser, and writes through
``foreachBatch`` into folders partitioned by micro-batch id. Each batch
overwrites only its own ``batch_id=<n>`` partition, so a batch replayed after a
crash (Spark re-runs the last uncommitted batch with the same id and the same
files) replaces its earlier partial output: every line lands exactly once.

Every job runs to the end of the available files by default
(``available_now=True``); with ``available_now=False`` it keeps running, on a
``trigger_interval`` such as ``"1 minute"`` when one is given.

Running aggregates use ``update`` mode: each batch emits the groups it changed,
and the current table is the latest emitted row per key across batches
(``read_latest``). State is bounded by a watermark where the key is a time window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiflow.functions.expressions import ratio_percent, utc_date
from kpiflow.operators.enrich import fits_broadcast
from kpiflow.operators.feed import FIELD_NAMES, parse_feed, quarantine_reason
from kpiflow.operators.quality import TRIP_CHECKS, all_pass, is_rejected, is_valid
from kpiflow.sources.schemas import TRIP_FEED_SCHEMA

BATCH_COL = "batch_id"
#: The fields that the trip checks read.
CHECKED = tuple(c.column for c in TRIP_CHECKS)


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as an unbounded table; files are taken in arrival (modification) order."""
    r = spark.readStream.schema(TRIP_FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(landing_dir)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch into ``path/batch_id=<n>``."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``write_batch_partition``, without the batch column."""
    df = spark.read.parquet(path)
    return df.drop(BATCH_COL)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of an update-mode aggregate: the row of the latest batch per key."""
    df = spark.read.parquet(path)
    rest = [c for c in df.columns if c not in keys and c != BATCH_COL]
    g = df.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH_COL), *rest)).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           output_mode: str = "append", available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def ingest_feed(spark: SparkSession, landing_dir: str, trips_path: str, dead_letter_path: str,
                checkpoint: str, max_files_per_trigger: int | None = None,
                available_now: bool = True,
                trigger_interval: str | None = None) -> StreamingQuery:
    """Parses arriving lines; valid trips go to ``trips_path``, every other line to the dead letter.

    A line is valid when it parses and passes the three trip checks. The dead
    letter keeps the raw line, its arrival time and the reason (``malformed``,
    ``bad_value``, ``rejected`` or ``unclassified``).
    """
    parsed = parse_feed(feed_stream(spark, landing_dir, max_files_per_trigger), keep_raw=True)
    ok = F.col("parse_ok") & is_valid()
    reason = F.coalesce(quarantine_reason(),
                        F.when(is_rejected(), F.lit("rejected")).otherwise(F.lit("unclassified")))
    staged = parsed.withColumn("_ok", ok).withColumn("reason", F.when(~F.col("_ok"), reason))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(batch.filter(F.col("_ok")).select("line_id", *FIELD_NAMES), trips_path, batch_id)
            write_batch_partition(batch.filter(~F.col("_ok")).select("line_id", "arrived_at", "fmt", "line", "reason"),
                                  dead_letter_path, batch_id)
        finally:
            batch.unpersist()

    return start_batches(staged, handle, checkpoint, "append", available_now, trigger_interval)


def valid_lines(stream: DataFrame, *fields: str) -> DataFrame:
    """Lines of valid trips, with the named fields and those that the checks read."""
    p = parse_feed(stream, keep_raw=True, fields={*CHECKED, *fields})
    return p.filter(F.col("parse_ok") & all_pass())


def zone_trip_counts(spark: SparkSession, landing_dir: str, zones: DataFrame, out_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                trigger_interval: str | None = None) -> StreamingQuery:
    """Running valid trips per pickup (Borough, Zone); the lookup is a static, size-checked broadcast."""
    v = valid_lines(feed_stream(spark, landing_dir, max_files_per_trigger), "PULocationID")
    z = zones.select("LocationID", "Borough", "Zone")
    right = F.broadcast(z) if fits_broadcast(z) else z
    joined = v.join(right, v["PULocationID"] == right["LocationID"], "left")
    counts = joined.groupBy("Borough", "Zone").agg(F.count(F.lit(1)).alias("total_trips"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out_path, batch_id)

    return start_batches(counts, handle, checkpoint, "update", available_now, trigger_interval)


def hourly_reject_rate(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                       alert_threshold_pct: float = 1.0,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                trigger_interval: str | None = None) -> StreamingQuery:
    """Per UTC arrival hour: lines, malformed lines, rejected lines and the reject rate.

    The state is one row of counts per hour, small enough to keep for good, so a
    line counts however late its file lands.
    """
    p = parse_feed(feed_stream(spark, landing_dir, max_files_per_trigger), keep_raw=True, fields=CHECKED)
    agg = (p.groupBy(F.window("arrived_at", "1 hour"))
           .agg(F.count(F.lit(1)).alias("total_lines"),
                F.count_if(~F.col("parse_ok")).alias("malformed_lines"),
                F.count_if(F.col("parse_ok") & is_rejected()).alias("rejected_lines")))
    rate = F.col("rejected_lines").cast("double") / F.col("total_lines") * 100.0
    out = agg.select(F.col("window.start").alias("window_start"), "total_lines", "malformed_lines",
                     "rejected_lines", rate.alias("reject_rate_pct"),
                     (rate > F.lit(float(alert_threshold_pct))).alias("alert"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out_path, batch_id)

    return start_batches(out, handle, checkpoint, "update", available_now, trigger_interval)


def late_cutoff(pickup_ts, lateness_days: int):
    """End of the pickup's UTC day plus the allowed lateness, by epoch arithmetic (no session zone)."""
    day = F.floor(F.unix_seconds(pickup_ts) / F.lit(86400))
    return F.timestamp_seconds((day + 1 + lateness_days) * 86400)


def daily_pay_with_lateness(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                            lateness_days: int = 2, max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                trigger_interval: str | None = None) -> StreamingQuery:
    """Daily driver pay against fare from valid feed trips, dropping lines that arrive too late.

    A line counts only when it arrives before the end of its UTC pickup day plus
    ``lateness_days``. That rule alone decides the result: the state is one row of
    sums per day, so no watermark is needed that a wrong pickup time could push ahead.
    """
    v = valid_lines(feed_stream(spark, landing_dir, max_files_per_trigger), "pickup_datetime", "driver_pay")
    kept = v.filter(F.col("arrived_at") < late_cutoff(F.col("pickup_datetime"), lateness_days))
    agg = (kept.groupBy(F.window("pickup_datetime", "1 day"))
           .agg(F.sum("driver_pay").alias("total_driver_pay"),
                F.sum("base_passenger_fare").alias("total_passenger_fare"),
                F.count(F.lit(1)).alias("trip_count")))
    out = agg.select(utc_date(F.col("window.start")).alias("trip_date"), "total_driver_pay",
                     "total_passenger_fare", "trip_count",
                     ratio_percent("total_driver_pay", "total_passenger_fare").alias("driver_share_pct"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out_path, batch_id)

    return start_batches(out, handle, checkpoint, "update", available_now, trigger_interval)


def dedupe_feed(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True,
                trigger_interval: str | None = None) -> StreamingQuery:
    """Running collapse of re-sent lines: per distinct (fmt, line), the earliest copy and the copy count.

    The state holds one short row per distinct line: a digest of its text, the earliest arrival and a count. So the
    result equals the batch dedupe whatever the delay between copies; :func:`read_deduped` gives the table.
    """
    s = feed_stream(spark, landing_dir, max_files_per_trigger)
    digest = F.unhex(F.sha2(F.concat_ws(":", "fmt", "line"), 256))
    out = s.groupBy(digest.alias("digest")).agg(F.min(F.struct("arrived_at", "line_id")).alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "digest", "first.arrived_at", "first.line_id", "copies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out_path, batch_id)

    return start_batches(out, handle, checkpoint, "update", available_now, trigger_interval)


def read_deduped(spark: SparkSession, out_path: str, landing_dir: str) -> DataFrame:
    """The earliest copy of every distinct line and the number of its copies; texts come from the landed lines."""
    first = read_latest(spark, out_path, ["digest"]).select("line_id", "copies")
    lines = spark.read.schema(TRIP_FEED_SCHEMA).parquet(landing_dir)
    return lines.join(first, "line_id").select("line_id", "arrived_at", "fmt", "line", "copies")
