"""File sinks: any Spark file format, four save modes, partition columns, file caps.

Guards run before any data moves: an unknown save mode, or an overwrite whose
target overlaps one of the job's sources, raises without touching storage.
Per-write options (``partitionOverwriteMode``) are used instead of session
settings, so one job never changes another's behaviour.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from fnmatch import fnmatchcase
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")
# Formats that Spark writes, besides those of data sources given by their class name.
SINK_FORMATS = ("parquet", "orc", "json", "csv", "text", "avro", "xml")
_MODE_ALIASES = {"error": "errorifexists", "default": "errorifexists"}


class SinkError(ValueError):
    """A sink description that must not be executed."""


def normalize_mode(mode: str) -> str:
    m = (mode or "").strip().lower()
    m = _MODE_ALIASES.get(m, m)
    if m not in SAVE_MODES:
        raise SinkError(f"unsupported save mode {mode!r}; expected one of {SAVE_MODES}")
    return m


def _path_parts(path: str) -> tuple[str, tuple[str, ...]]:
    """(scheme and authority, path components); a path without a scheme belongs to the default file system."""
    u = urlparse(path)
    if not u.scheme:
        return "", tuple(x for x in os.path.normpath(os.path.abspath(path)).split(os.sep) if x)
    where = "file" if u.scheme == "file" else f"{u.scheme}://{u.netloc}"
    return where, tuple(x for x in os.path.normpath(u.path).split("/") if x)


def paths_overlap(a: str, b: str) -> bool:
    """True when one path may equal the other or lie inside it.

    Components may be patterns such as ``trips_*``. A path without a scheme can name
    any file system, so it is compared by its components alone.
    """
    sa, pa = _path_parts(a)
    sb, pb = _path_parts(b)
    if sa and sb and sa != sb:
        return False
    return all(x == y or _may_match(x, y) or _may_match(y, x) for x, y in zip(pa, pb))


def _may_match(pattern: str, name: str) -> bool:
    if "{" in pattern:  # alternatives: compare what comes before them
        return name.startswith(re.split(r"[{*?\[]", pattern)[0])
    return fnmatchcase(name, pattern)


def same_path(a: str, b: str) -> bool:
    """True when both name the same folder."""
    return paths_overlap(a, b) and len(_path_parts(a)[1]) == len(_path_parts(b)[1])


def guard_overwrite(target: str, sources: Iterable[str], mode: str) -> None:
    """Refuses an overwrite that would delete (part of) an input of the same job."""
    if normalize_mode(mode) != "overwrite":
        return
    for src in sources:
        if src and paths_overlap(target, src):
            raise SinkError(f"refusing to overwrite {target!r}: it overlaps the source {src!r}")


def cap_files(df: DataFrame, max_files: int | None, shuffle: bool = False) -> DataFrame:
    """Caps output partitions at ``max_files``; 0 or None leaves them alone.

    ``coalesce`` merges partitions without a shuffle but also narrows the stage
    that produces them; ``shuffle=True`` repartitions instead, which keeps the
    upstream work parallel for large outputs.
    """
    if not max_files or max_files <= 0:
        return df
    return df.repartition(max_files) if shuffle else df.coalesce(max_files)


@dataclass(frozen=True)
class SinkSpec:
    """Where and how to write one table."""

    path: str
    format: str = "parquet"
    mode: str = "errorifexists"
    max_files: int = 1
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    dynamic_partitions: bool = True
    shuffle_to_cap: bool = False
    staged: bool = False

    @classmethod
    def from_mapping(cls, m: Mapping) -> SinkSpec:
        if "path" not in m or not m["path"]:
            raise SinkError("a sink needs a non-empty 'path'")
        fmt = (m.get("format") or "parquet").strip().lower()
        if fmt not in SINK_FORMATS and "." not in fmt:
            raise SinkError(f"unsupported sink format {fmt!r}; expected one of {SINK_FORMATS}")
        return cls(path=m["path"], format=fmt, mode=normalize_mode(m.get("mode", "errorifexists")),
                   max_files=int(m.get("coalesceNum", m.get("max_files", 1)) or 0),
                   partition_by=tuple(m.get("partitionBy", m.get("partition_by", ())) or ()),
                   options={str(k): str(v) for k, v in (m.get("options") or {}).items()},
                   shuffle_to_cap=bool(m.get("repartition", False)), staged=bool(m.get("staged", False)))


def write_table(df: DataFrame, spec: SinkSpec, sources: Iterable[str] = ()) -> None:
    """Writes ``df`` as described; guards run before any file is touched.

    With partition columns and overwrite mode, only the partitions present in
    ``df`` are replaced (dynamic partition overwrite) unless ``dynamic_partitions``
    is off. ``shuffle_to_cap`` (``"repartition": true`` in a description) caps the
    file count with a shuffle, so a large output keeps its upstream parallelism.
    ``staged`` (``"staged": true``) first stores the rows beside the target, as compressed
    Parquet by as many tasks as they come from. The few tasks that write the capped files
    then read only that, not their share of a bulky source such as delimited text.
    """
    mode = normalize_mode(spec.mode)
    guard_overwrite(spec.path, sources, mode)
    if spec.staged and spec.max_files > 0:
        spark, folder = df.sparkSession, f"{spec.path.rstrip('/')}_staged-{uuid.uuid4().hex}"
        own = spark._jvm.org.apache.hadoop.fs.Path(folder)
        try:
            df.write.option("compression", "zstd").parquet(folder)
            write_table(spark.read.schema(df.schema).parquet(folder), replace(spec, staged=False), sources)
        finally:
            own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)
        return
    out = cap_files(df, spec.max_files, shuffle=spec.shuffle_to_cap)
    w = out.write.format(spec.format).mode(mode).options(**dict(spec.options))
    if spec.partition_by:
        w = w.partitionBy(*spec.partition_by)
        if mode == "overwrite":
            w = w.option("partitionOverwriteMode", "dynamic" if spec.dynamic_partitions else "static")
    w.save(spec.path)


RUN_COL = "run_id"


def write_run(df: DataFrame, path: str, run_id: str) -> None:
    """Stores the rows of one run as the partition ``run_id=<id>``, in place of what the run stored before."""
    (df.withColumn(RUN_COL, F.lit(str(run_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RUN_COL).parquet(path))


def write_dead_letter(rejects: DataFrame, path: str | None, run_id: str | None = None,
                      has_rows: bool | None = None) -> bool:
    """Stores rejected rows unchanged as Parquet; returns whether anything was written.

    Without a run id the rows are appended. With one, they land in the partition
    ``run_id=<id>`` and a rerun with the same id replaces only that partition, so
    retries never store a reject twice. Nothing is written, and no folder is
    created, when ``has_rows`` is false (pass the known count to skip the check).
    """
    if not path:
        return False
    if has_rows is None:
        has_rows = not rejects.isEmpty()
    if not has_rows:
        return False
    if run_id is None:
        rejects.write.mode("append").parquet(path)
    else:
        write_run(rejects, path, run_id)
    return True


def write_outputs(tables: Mapping[str, DataFrame], base_path: str | None, max_files: int = 1,
                  fmt: str = "parquet", mode: str = "overwrite") -> list[str]:
    """Writes each named table to ``base_path/<name>``, one file each by default.

    Nothing is written when the base path is empty. Returns the written names.
    """
    if not base_path:
        return []
    written = []
    for name, df in tables.items():
        write_table(df, SinkSpec(path=f"{base_path.rstrip('/')}/{name}", format=fmt, mode=mode,
                                 max_files=max_files))
        written.append(name)
    return written


def data_files(df_read_back: DataFrame) -> list[str]:
    """Data files behind a DataFrame read from storage."""
    return list(df_read_back.inputFiles())
