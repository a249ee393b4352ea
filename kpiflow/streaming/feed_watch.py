"""Watching the feed stream: how late copies of a line come, and which zones fall silent.

Both jobs need a little of what earlier batches held. Each batch leaves it in ``<output>_memory`` for the next:
for re-sent lines the digests of the last days' lines, for zones the time of the last line. Two copies take
turns, so a batch that is run again after a stop finds what the batch before it left, and replaces its own
output. Time is that of the lines, not of the clock on the wall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiflow.operators.feed import parse_feed
from kpiflow.operators.timeline import slot_width, with_previous
from kpiflow.plans.lineage import materialize
from kpiflow.streaming.feed_stream import feed_stream, start_batches, write_batch_partition

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
_DELAYS = "line_id bigint, prev_line_id bigint, delay_seconds double, batch_id bigint"
_ALERTS = "PULocationID bigint, last_line_at timestamp, alert_at timestamp"


def _recall(spark: SparkSession, path: str, batch_id: int, kind: str) -> DataFrame:
    """What the batch before ``batch_id`` left; nothing before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], kind)
    return spark.read.schema(kind).parquet(f"{path}_memory/turn={(batch_id - 1) % 2}")


def _remember(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}_memory/turn={batch_id % 2}")


def resend_delays(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str, within: int = DAY, lateness: int = DAY,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  trigger_interval: str | None = None) -> StreamingQuery:
    """Writes each line that repeats one of the last 24 hours, with that line and the time since it arrived.

    Lines may be read up to ``lateness`` microseconds after newer ones; a line that turns up between two others
    corrects the later one, so the cut into batches does not matter. Lines read later than that can't be matched
    any more: ``<out_path>_late`` counts them. Read the result with :func:`read_resend_delays`.
    """
    kind = "digest binary, arrived bigint, line_id bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = _recall(spark, out_path, batch_id, kind)
        newest = known.agg(F.max("arrived")).first()[0]
        digest = F.unhex(F.sha2(F.concat_ws(":", "fmt", "line"), 256))
        lines = materialize(batch.select(digest.alias("digest"), F.unix_micros("arrived_at").alias("arrived"), "line_id"))
        in_time = F.lit(True) if newest is None else F.col("arrived") >= newest - lateness
        rows = known.withColumn("new", F.lit(False)).unionByName(lines.filter(in_time).withColumn("new", F.lit(True)))
        found = with_previous(rows, ["digest"], "arrived", ["line_id"], ["new"], slot_width(rows, "arrived"), ties=True)
        delay = F.col("arrived") - F.col("previous.arrived")
        delays = found.filter((F.col("new") | F.col("previous.new")) & (delay <= within))
        write_batch_partition(delays.select("line_id", F.col("previous.line_id").alias("prev_line_id"), (delay / 1e6).alias("delay_seconds")), out_path, batch_id)
        write_batch_partition(lines.filter(~in_time).agg(F.count("*").alias("late_lines")), f"{out_path}_late", batch_id)
        now = max((x for x in (newest, lines.agg(F.max("arrived")).first()[0]) if x is not None), default=0)
        _remember(rows.drop("new").filter(F.col("arrived") >= now - lateness - within), out_path, batch_id)

    return start_batches(feed_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint, "append", available_now, trigger_interval)


def read_resend_delays(spark: SparkSession, out_path: str) -> DataFrame:
    """``line_id``, ``prev_line_id`` and ``delay_seconds`` as the batches so far have found them."""
    rows = spark.read.schema(_DELAYS).parquet(out_path)
    latest = rows.groupBy("line_id").agg(F.max(F.struct("batch_id", "prev_line_id", "delay_seconds")).alias("r"))
    return latest.select("line_id", "r.prev_line_id", "r.delay_seconds")


def silent_zone_alerts(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str, silence: int = 7 * DAY,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       trigger_interval: str | None = None) -> StreamingQuery:
    """Writes an alert for every pickup zone that has sent no line for more than ``silence`` microseconds.

    An alert comes with the first batch whose lines, of whatever zone, are newer than its time. Files must arrive
    in the order of their lines. Read the alerts with :func:`read_silent_zone_alerts`.
    """
    kind = "PULocationID bigint, last bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("arrived", F.unix_micros("arrived_at"))
        # no silence fits into an hour, so its first and last line tell all of it; lines without a zone set the clock
        hours = materialize(lines.groupBy("PULocationID", F.floor(F.col("arrived") / HOUR).alias("hour"))
                            .agg(F.min("arrived").alias("first"), F.max("arrived").alias("last")).drop("hour"))
        known = _recall(spark, out_path, batch_id, kind)
        before = known.agg(F.max("last")).first()[0]
        seen = hours.unionByName(known.select("PULocationID", F.col("last").alias("first"), "last"))
        now = seen.agg(F.max("last")).first()[0]
        then = F.lead("first").over(Window.partitionBy("PULocationID").orderBy("first", "last"))
        due = F.col("last") + silence
        silent = seen.filter("PULocationID IS NOT NULL").withColumn("next", then).filter(
            (F.col("next").isNull() | (F.col("next") > due)) & (due < F.lit(now)) & (due >= F.lit(before) if before is not None else F.lit(True)))
        write_batch_partition(silent.select("PULocationID", F.timestamp_micros("last").alias("last_line_at"), F.timestamp_micros(due).alias("alert_at")), out_path, batch_id)
        _remember(seen.groupBy("PULocationID").agg(F.max("last").alias("last")), out_path, batch_id)

    parsed = parse_feed(feed_stream(spark, landing_dir, max_files_per_trigger), keep_raw=True, fields=["PULocationID"])
    return start_batches(parsed.select("arrived_at", "PULocationID"), handle, checkpoint, "append", available_now, trigger_interval)


def read_silent_zone_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """``PULocationID``, its ``last_line_at`` and ``alert_at``, one row for each silence so far."""
    return spark.read.schema(_ALERTS).parquet(out_path).select("PULocationID", "last_line_at", "alert_at")
