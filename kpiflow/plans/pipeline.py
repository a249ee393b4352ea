"""Described jobs: one main source, named extra sources, one transform, one sink.

A job description is a plain mapping (for example parsed from JSON)::

    {
      "appName": "copy",
      "transformMode": "sql",                      # or "custom"
      "transformSQL": "SELECT * FROM raw_data",    # sql mode
      "transformName": "tlc_hvfhv_kpi",            # custom mode
      "source": {"path": ..., "format": "parquet", "options": {...}},
      "extraSources": {"dimension": {"path": ..., "format": "csv", "options": {...}}},
      "sink": {"path": ..., "format": "parquet", "mode": "overwrite", "coalesceNum": 4},
      "dlqPath": ...,          # optional, KPI transform only
      "kpiBasePath": ...,      # optional, KPI transform only
      "runId": ...             # optional, makes the dead letter rerun-safe
    }

``validate_job`` checks everything that can be checked without data: modes,
formats, the transform name, an extra named ``raw_data``, and sinks that would
overwrite a source. ``run_job`` validates first, so an invalid job writes nothing.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kpiflow.operators.growth import revenue_yoy_growth
from kpiflow.plans.kpi_job import KpiJobReport, check_targets, run_trip_kpi_job, trip_kpi_tables
from kpiflow.sinks.writers import SinkError, SinkSpec, guard_overwrite, write_table
from kpiflow.sources.readers import SourceError, SourceSpec, scan_named_sources
from kpiflow.sources.schemas import MONTHLY_REVENUE_SCHEMA, conform_types

log = logging.getLogger(__name__)

MAIN_VIEW = "raw_data"
# Session setting read for the KPI base folder when a description gives none.
KPI_BASE_PATH_CONF = "spark.etl.kpi.basePath"
# Held while a statement's views exist, so that two jobs never see each other's.
_VIEWS = threading.Lock()
TRANSFORM_MODES = ("sql", "custom")


class JobError(ValueError):
    """A job description that must not run."""


@dataclass
class JobContext:
    """What a named transform sees: the main table, the extras and the job's side paths."""

    main: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)
    job: JobDescription | None = None


@dataclass
class TransformOutcome:
    """A transform's main result, plus the KPI report when the transform wrote side outputs."""

    main: DataFrame
    report: KpiJobReport | None = None
    writes_main: bool = False


def _trip_kpi_transform(ctx: JobContext) -> TransformOutcome:
    job = ctx.job
    if job is None:
        tables = trip_kpi_tables(ctx.main, ctx.extras.get("dimension"))
        return TransformOutcome(main=tables["total_trips_by_zone"])
    rep = run_trip_kpi_job(ctx.main, ctx.extras.get("dimension"), dlq_path=job.dlq_path,
                           kpi_base_path=job.kpi_base_path, sink=job.sink, run_id=job.run_id,
                           source_paths=job.source_paths())
    return TransformOutcome(main=rep.main, report=rep, writes_main=True)


def _revenue_yoy_transform(ctx: JobContext) -> TransformOutcome:
    if ctx.job is not None and ctx.job.dlq_path:
        log.warning("dlqPath is ignored by the revenue_yoy_growth transform")
    alignment = ctx.job.alignment if ctx.job is not None else "positional"
    main = conform_types(ctx.main, MONTHLY_REVENUE_SCHEMA)
    return TransformOutcome(main=revenue_yoy_growth(main, alignment=alignment))


# Registered whole-table transforms, by the name a job description uses.
TRANSFORMS: dict[str, Callable[[JobContext], TransformOutcome]] = {
    "tlc_hvfhv_kpi": _trip_kpi_transform,
    "revenue_yoy_growth": _revenue_yoy_transform,
}


def register_transform(name: str, fn: Callable[[JobContext], TransformOutcome]) -> None:
    """Adds a named transform without editing this module."""
    TRANSFORMS[name] = fn


@dataclass
class JobDescription:
    app_name: str
    transform_mode: str
    source: SourceSpec
    sink: SinkSpec
    transform_sql: str | None = None
    transform_name: str | None = None
    extra_sources: dict[str, SourceSpec] = field(default_factory=dict)
    dlq_path: str | None = None
    kpi_base_path: str | None = None
    run_id: str | None = None
    alignment: str = "positional"

    def source_paths(self) -> tuple[str, ...]:
        return (self.source.path, *[s.path for s in self.extra_sources.values()])


def validate_job(m: Mapping) -> JobDescription:
    """Parses and checks a job description; raises ``JobError`` before any I/O."""
    try:
        mode = str(m.get("transformMode", "sql") or "").strip().lower()
        if mode not in TRANSFORM_MODES:
            raise JobError(f"unknown transformMode {m.get('transformMode')!r}; expected sql or custom")
        if "source" not in m:
            raise JobError("a job needs a source")
        if "sink" not in m:
            raise JobError("a job needs a sink")
        source = SourceSpec.from_mapping(m["source"])
        extras = {str(k): SourceSpec.from_mapping(v) for k, v in (m.get("extraSources") or {}).items()}
        sink = SinkSpec.from_mapping(m["sink"])
        for spec in [source, *extras.values()]:
            spec.normalized_format()
    except (SourceError, SinkError) as e:
        raise JobError(str(e)) from e
    if MAIN_VIEW in map(str.lower, extras):
        raise JobError(f"an extra source may not be named {MAIN_VIEW!r}")
    sql = m.get("transformSQL")
    name = m.get("transformName")
    if mode == "sql" and not (sql and str(sql).strip()):
        raise JobError("sql mode needs a non-empty transformSQL")
    if mode == "custom":
        if not (name and str(name).strip()):
            raise JobError("custom mode needs a transformName")
        if name not in TRANSFORMS:
            raise JobError(f"unknown transform {name!r}; registered: {sorted(TRANSFORMS)}")
    job = JobDescription(app_name=str(m.get("appName", "kpiflow")), transform_mode=mode, source=source,
                         sink=sink, transform_sql=sql, transform_name=name, extra_sources=extras,
                         dlq_path=m.get("dlqPath") or None, kpi_base_path=m.get("kpiBasePath") or None,
                         run_id=m.get("runId") or None, alignment=m.get("alignment", "positional"))
    try:
        if name == "tlc_hvfhv_kpi":
            check_targets(job.dlq_path, job.kpi_base_path, sink)
        guard_overwrite(sink.path, job.source_paths(), sink.mode)
        for side in (job.dlq_path, job.kpi_base_path):
            if side:
                guard_overwrite(side, job.source_paths(), "overwrite")
    except SinkError as e:
        raise JobError(str(e)) from e
    if mode == "sql" and job.dlq_path:
        log.warning("dlqPath is ignored in sql mode")
    return job


def transform_sql(spark: SparkSession, main: DataFrame, sql: str,
                  extras: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Runs one SQL statement with ``main`` as ``raw_data`` and each extra under its name.

    The views exist only while the statement is analyzed; the returned plan is
    already resolved, so they are dropped again and never leak into the session.
    Views of the caller that have the same names are put back.
    """
    extras = dict(extras or {})
    if MAIN_VIEW in map(str.lower, extras):
        raise JobError(f"an extra table may not be named {MAIN_VIEW!r}")
    views = {MAIN_VIEW: main, **extras}
    with _VIEWS:
        temporary = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
        own = {name: spark.table(name) for name in views if name.lower() in temporary}
        try:
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            out = spark.sql(sql)
            out.schema
        finally:
            for name in views:
                spark.catalog.dropTempView(name)
            for name, df in own.items():
                df.createOrReplaceTempView(name)
    return out


def apply_named_transform(name: str, ctx: JobContext) -> TransformOutcome:
    """Applies a registered transform; an unknown name fails before anything runs."""
    if name not in TRANSFORMS:
        raise JobError(f"unknown transform {name!r}; registered: {sorted(TRANSFORMS)}")
    return TRANSFORMS[name](ctx)


@dataclass
class JobResult:
    job: JobDescription
    main: DataFrame
    report: KpiJobReport | None


def run_job(spark: SparkSession, description: Mapping) -> JobResult:
    """Validates a description, opens its sources, transforms, and writes the sink.

    Without ``kpiBasePath`` the KPI transform takes its base folder from the
    session setting ``spark.etl.kpi.basePath`` when that is set.
    The job's ``appName`` labels its Spark jobs (the job description shown in
    Spark's status and event logs) for the calling thread.
    """
    job = validate_job(description)
    try:
        spark.sparkContext.setJobDescription(job.app_name)
    except Exception:
        log.debug("job descriptions are not available on this session")
    if job.kpi_base_path is None and job.transform_name == "tlc_hvfhv_kpi":
        conf_base = spark.conf.get(KPI_BASE_PATH_CONF, "") or None
        if conf_base:
            guard_overwrite(conf_base, job.source_paths(), "overwrite")
            job.kpi_base_path = conf_base
    tables = scan_named_sources(spark, job.source, job.extra_sources, MAIN_VIEW)
    main = tables.pop(MAIN_VIEW)
    if job.transform_mode == "sql":
        out = TransformOutcome(main=transform_sql(spark, main, job.transform_sql, tables))
    else:
        out = apply_named_transform(job.transform_name, JobContext(main, tables, job))
    if not out.writes_main:
        write_table(out.main, job.sink, job.source_paths())
    return JobResult(job=job, main=out.main, report=out.report)
