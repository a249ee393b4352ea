"""Second chance for rejected trips: repair their duration, and move those that now pass to the valid trips.

A replay first stores, in ``<dead letter>_replays/<id>``, all rows of the dead letter with their ``verdicts`` and
what is to stay there (``rest``). From there the recovered rows go to a partition of their own in the trip table, and
the rest replaces the files of the dead letter that the replay has read. Both steps can be repeated, so the next
replay completes one that stopped; rejects stored in between stay. One writer at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.operators.quality import is_valid
from kpiflow.plans.partitions import finish_step, finish_stopped_steps, store_step
from kpiflow.sinks.writers import RUN_COL, write_run
from kpiflow.sources.readers import path_exists
from kpiflow.sources.schemas import TRIPS_SCHEMA

_STORED = "__stored_time"


def repaired(rejects: DataFrame) -> DataFrame:
    """``rejects`` with unusable durations taken from pickup and drop-off, and whether each row is now valid."""
    seconds = F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")
    return (rejects.withColumn("trip_time", F.when(F.col("trip_time") <= 0, seconds).otherwise(F.col("trip_time")))
            .withColumn("recovered", is_valid()))


def _dead_letter(spark: SparkSession, path: str) -> DataFrame:
    """What the dead letter holds, by run where it is stored so; it may have no rows, or not exist."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], TRIPS_SCHEMA)
    rows = spark.read.schema(TRIPS_SCHEMA).parquet(path)
    if RUN_COL in rows.columns:
        rows = spark.read.schema(T.StructType([*TRIPS_SCHEMA.fields, T.StructField(RUN_COL, T.StringType())])).parquet(path)
    return rows


def _apply_replay(spark: SparkSession, replay: str, dead_letter: str, trips_path: str) -> None:
    rows = spark.read.parquet(f"{replay}/verdicts")
    back = rows.filter("recovered").drop(_STORED, "recovered", RUN_COL)
    if not back.isEmpty():
        write_run(back, trips_path, replay.rstrip("/").rsplit("/", 1)[1])
        finish_step(spark, f"{replay}/rest", dead_letter, None, _by_run(rows))
    done = spark._jvm.org.apache.hadoop.fs.Path(replay, "_APPLIED")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).create(done).close()


def _by_run(rows: DataFrame) -> list[str]:
    return [RUN_COL] if RUN_COL in rows.columns else []


def finish_stopped_replays(spark: SparkSession, dead_letter: str, trips_path: str) -> int:
    """Applies replays that an earlier run stored but did not finish; returns their number."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{dead_letter.rstrip('/')}_replays")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    stored = sorted(f.getPath().toString() for f in files.listStatus(folder)) if files.exists(folder) else []
    open_ = [r for r in stored if path_exists(spark, f"{r}/rest/files/_SUCCESS") and not path_exists(spark, f"{r}/_APPLIED")]
    for replay in open_:
        _apply_replay(spark, replay, dead_letter, trips_path)
    return len(open_)


def replay_dead_letter(spark: SparkSession, dead_letter: str, trips_path: str) -> DataFrame:
    """Moves what can be recovered to the trip table, partitioned by ``run_id``.

    Returns every row the dead letter held, with its duration after the repair and ``recovered``.
    """
    finish_stopped_steps(spark, dead_letter, None, _by_run(_dead_letter(spark, dead_letter)))
    finish_stopped_replays(spark, dead_letter, trips_path)
    replay = f"{dead_letter.rstrip('/')}_replays/replay-{time.time_ns():020d}"
    repaired(_dead_letter(spark, dead_letter).withColumn(_STORED, F.col("trip_time"))).write.parquet(f"{replay}/verdicts")
    rows = spark.read.parquet(f"{replay}/verdicts")
    rest = rows.filter("NOT recovered").withColumn("trip_time", F.col(_STORED)).drop(_STORED, "recovered")
    store_step(rest, dead_letter, None, f"{replay}/rest")
    _apply_replay(spark, replay, dead_letter, trips_path)
    return rows.drop(_STORED)
