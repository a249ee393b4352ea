"""Maintenance of partitioned tables without losing or doubling a row when a run stops.

A change first stores, in ``<table>_steps/<step>``, the new content of every partition it replaces (``rows``) and
the names of the files that this content stands for (``files``). Only then are the partitions replaced.
``finish_stopped_steps`` completes, in order, the steps that an earlier run stored but did not apply. Files that
joined a partition in the meantime are not named in the step, so their rows stay. One writer at a time.
"""

from __future__ import annotations

import time
import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.plans.lineage import materialize
from kpiflow.sources.readers import path_exists

#: Size of a data file that compaction aims at.
FILE_BYTES = 128 << 20
_FILE = "__file"
_PATH = "__path"


def new_step(table_path: str) -> str:
    """A folder name for the next step of a table; names ascend with time."""
    return f"{table_path.rstrip('/')}_steps/{time.time_ns():020d}-{uuid.uuid4().hex}"


def in_partitions(part_col: str | None, values: list) -> Column:
    """Rows of the given partitions; without a partition column, all rows."""
    if part_col is None:
        return F.lit(bool(values))
    known = [v for v in values if v is not None]
    return F.col(part_col).isin(known) | (F.col(part_col).isNull() if len(known) < len(values) else F.lit(False))


def _partitions_of(rows: DataFrame, part_col: str | None) -> list:
    """The partitions that rows lie in: one short value each, as many as the table has at most."""
    return [r[0] for r in rows.select(F.col(part_col) if part_col else F.lit(0)).distinct().collect()]


def _with_paths(table_path: str, like: DataFrame) -> DataFrame:
    """The table, which may be without files, with the columns of ``like`` and the file of each row."""
    columns = like.drop(_FILE)
    return like.sparkSession.read.schema(columns.schema).parquet(table_path).select(*columns.columns, F.col("_metadata.file_path").alias(_PATH))


def store_step(rows: DataFrame, table_path: str, part_col: str | None, step: str) -> None:
    """Stores what shall replace the partitions that ``rows`` has, or the whole table without a ``part_col``."""
    spark = rows.sparkSession
    rows.write.parquet(f"{step}/rows")
    files = spark.createDataFrame([], f"{_PATH} string")
    if path_exists(spark, table_path):
        values = _partitions_of(spark.read.parquet(f"{step}/rows"), part_col) if part_col else [0]
        files = _with_paths(table_path, rows).filter(in_partitions(part_col, values)).select(_PATH).distinct()
    files.write.parquet(f"{step}/files")


def _write(rows: DataFrame, table_path: str, part_col: str | None, by: list[str], mode: str = "overwrite") -> None:
    if _FILE in rows.columns:  # the step numbers the files it wants
        files = rows.agg(F.max(_FILE)).first()[0] + 1
        rows = rows.repartitionById(files, F.col(_FILE).cast("int")).drop(_FILE)
    else:
        rows = rows.hint("rebalance", *by)
    (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic" if part_col else "static").partitionBy(*by).parquet(table_path))


def _apply_step(spark: SparkSession, step: str, table_path: str, part_col: str | None, by: list[str]) -> None:
    _write(spark.read.parquet(f"{step}/rows"), table_path, part_col, by)


def finish_step(spark: SparkSession, step: str, table_path: str, part_col: str | None, by: list[str]) -> None:
    """Applies a stored step to a table that may hold part of it already, and rows that came later."""
    if not path_exists(spark, table_path):
        return _apply_step(spark, step, table_path, part_col, by)
    rows, named = spark.read.parquet(f"{step}/rows"), spark.read.parquet(f"{step}/files")
    table = _with_paths(table_path, rows)
    # a partition that still has a file the step stands for was not replaced yet
    waiting = _partitions_of(table.join(named, _PATH, "left_semi"), part_col)
    if waiting:
        later = table.filter(in_partitions(part_col, waiting)).join(named, _PATH, "left_anti").drop(_PATH)
        ours = rows.filter(in_partitions(part_col, waiting))
        if later.isEmpty():
            _write(ours, table_path, part_col, by)
        else:  # stored as a step of its own, since replacing the partition takes these files away
            replace_partitions(later.unionByName(ours.drop(_FILE)), table_path, part_col, by)
    done = rows.drop(_FILE).filter(~in_partitions(part_col, waiting))
    lost = done.exceptAll(_with_paths(table_path, rows).drop(_PATH))
    if not lost.isEmpty():  # stopped between taking away the old files and putting the new ones there
        _write(materialize(lost), table_path, part_col, by, "append")


def finish_stopped_steps(spark: SparkSession, table_path: str, part_col: str | None, by: list[str] | None = None) -> int:
    """Applies, in order, the steps that an earlier run stored but did not finish; returns their number."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}_steps")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    steps = sorted(f.getPath().toString() for f in files.listStatus(folder)) if files.exists(folder) else []
    done = 0
    for step in steps:
        applied = spark._jvm.org.apache.hadoop.fs.Path(step, "_APPLIED")
        if path_exists(spark, f"{step}/files/_SUCCESS") and not files.exists(applied):
            finish_step(spark, step, table_path, part_col, by if by is not None else [part_col])
            files.create(applied).close()
            done += 1
    return done


def replace_partitions(rows: DataFrame, table_path: str, part_col: str | None, by: list[str] | None = None) -> None:
    """Replaces the partitions that ``rows`` has by its content; ``rows`` may read the table itself.

    Without a ``part_col`` the whole table is replaced, written by the partition columns ``by``.
    """
    spark, step = rows.sparkSession, new_step(table_path)
    store_step(rows, table_path, part_col, step)
    _apply_step(spark, step, table_path, part_col, by if by is not None else [part_col])
    own = spark._jvm.org.apache.hadoop.fs.Path(step)
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


def replace_contents(rows: DataFrame, table_path: str, part_col: str | None, touched: list) -> None:
    """Replaces the ``touched`` partitions by ``rows``; one that loses all its rows keeps a file without any.

    Values of ``part_col`` must be usable as folder names as they are, like dates and numbers.
    """
    left = set(_partitions_of(rows, part_col)) if part_col else set(touched)
    if left:
        replace_partitions(rows, table_path, part_col, None if part_col else [])
    for value in [v for v in touched if v not in left]:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        rows.drop(part_col).limit(0).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{part_col}={name}")


def with_stored_partitions(batch: DataFrame, table_path: str, part_col: str) -> DataFrame:
    """``batch`` and all rows that the table holds in the same partitions."""
    spark = batch.sparkSession
    if not path_exists(spark, table_path):
        return batch
    # one short value per partition; without the broadcast, a large table would be shuffled whole
    touched = F.broadcast(batch.select(F.col(part_col).alias("__part")).distinct())
    kind = batch.schema[part_col].dataType
    stored = spark.read.parquet(table_path).withColumn(part_col, F.col(part_col).cast(kind))
    return stored.join(touched, F.col(part_col).eqNullSafe(F.col("__part")), "left_semi").select(*batch.columns).unionByName(batch)


def partition_files(spark: SparkSession, table_path: str, part_col: str) -> DataFrame:
    """Number and bytes of the data files of each partition that has rows."""
    files = spark.read.parquet(table_path).groupBy(part_col, "_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"))
    return files.groupBy(part_col).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact_partitions(spark: SparkSession, table_path: str, part_col: str, file_bytes: int = FILE_BYTES) -> int:
    """Merges the files of partitions that have more than their bytes need; returns the number of partitions changed.

    Rows are dealt to a partition's new files by their position in the old ones, so copies spread as well.
    """
    finish_stopped_steps(spark, table_path, part_col)
    needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    scattered = [(r[0], r[1]) for r in partition_files(spark, table_path, part_col).withColumn("needed", needed)
                 .filter("files > needed").select(part_col, "needed").collect()]  # one short row per partition
    if not scattered:
        return 0
    table = spark.read.parquet(table_path)
    kind = table.schema[part_col].dataType.simpleString()
    firsts = [0, *accumulate(n for _, n in scattered)]
    plan = spark.createDataFrame([(*r, first) for r, first in zip(scattered, firsts)], f"`__part` {kind}, `__needed` bigint, `__first` bigint")
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    rows = table.select("*", place.alias("__place")).join(F.broadcast(plan), F.col(part_col).eqNullSafe(F.col("__part")))
    replace_partitions(rows.withColumn(_FILE, F.col("__first") + F.pmod("__place", "__needed")).select(*table.columns, _FILE), table_path, part_col)
    return len(scattered)
