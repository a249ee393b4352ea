"""File sources: Parquet, CSV, JSON and ORC, with options and an optional declared schema.

Reads are lazy: opening a source runs no job (except schema inference, when a
text format is read without a schema and ``inferSchema`` is asked for).
Reader options are passed through for every format, Parquet and ORC included.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_FORMATS = ("parquet", "csv", "json", "orc")


class SourceError(ValueError):
    """A source description that cannot be opened."""


@dataclass(frozen=True)
class SourceSpec:
    """Where and how to read one table."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: T.StructType | str | None = None

    def normalized_format(self) -> str:
        fmt = (self.format or "").strip().lower()
        if fmt not in SOURCE_FORMATS:
            raise SourceError(f"unsupported source format {self.format!r}; expected one of {SOURCE_FORMATS}")
        return fmt

    @classmethod
    def from_mapping(cls, m: Mapping) -> SourceSpec:
        if "path" not in m or not m["path"]:
            raise SourceError("a source needs a non-empty 'path'")
        return cls(path=m["path"], format=m.get("format", "parquet"),
                   options={str(k): _opt(v) for k, v in (m.get("options") or {}).items()},
                   schema=m.get("schema"))


def _opt(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Opens one source. The format is checked before anything touches storage."""
    fmt = spec.normalized_format()
    reader = spark.read.format(fmt).options(**dict(spec.options))
    if spec.schema is not None:
        reader = reader.schema(spec.schema)
    return reader.load(spec.path)


def scan_parquet(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    return read_source(spark, SourceSpec(path, "parquet", options, schema))


def scan_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    return read_source(spark, SourceSpec(path, "csv", options, schema))


def scan_json(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    return read_source(spark, SourceSpec(path, "json", options, schema))


def scan_orc(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    return read_source(spark, SourceSpec(path, "orc", options, schema))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def scan_named_sources(spark: SparkSession, main: SourceSpec,
                       extras: Mapping[str, SourceSpec] | None = None,
                       main_name: str = "raw_data") -> dict[str, DataFrame]:
    """Opens a main source and named extras of any format.

    Every format is validated before the first read, and an extra that would
    shadow the main table's name is refused.
    """
    extras = dict(extras or {})
    if main_name in extras:
        raise SourceError(f"an extra source may not be named {main_name!r}; that name is the main table")
    for spec in [main, *extras.values()]:
        spec.normalized_format()
    tables = {main_name: read_source(spark, main)}
    for name, spec in extras.items():
        tables[name] = read_source(spark, spec)
    return tables
