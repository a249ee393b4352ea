"""The trip KPI job: validate, quarantine, enrich, five KPI tables, one main result.

Transforms build plans and never write; ``run_trip_kpi_job`` does all I/O in a
fixed order, after every guard has passed:

1. one quality aggregate over all input rows (reads only the three checked columns);
2. the rejected rows appended (or stored under a run id) when any exist;
3. one grouping-sets aggregate for all five KPIs, materialized once;
4. the five KPI tables, one file each, and the main result, all read from (3).

So the trip table is scanned three times per run, whatever the number of outputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.operators.enrich import duplicate_keys, join_dimension
from kpiflow.operators.quality import TRIP_CHECKS, filter_not_valid_rows, filter_rejected_rows, filter_valid_rows, reject_rate
from kpiflow.operators.trips import KPI_NAMES, kpi_aggregate, kpi_tables_from_aggregate
from kpiflow.plans.lineage import materialize
from kpiflow.sources.schemas import TRIPS_SCHEMA, ZONES_SCHEMA, conform_types
from kpiflow.sinks.writers import (SinkError, SinkSpec, guard_overwrite, paths_overlap, same_path, write_dead_letter,
                                   write_outputs, write_table)

log = logging.getLogger(__name__)

MAIN_KPI = "total_trips_by_zone"


def enrich_valid_trips(trips: DataFrame, zones: DataFrame | None, checks=TRIP_CHECKS,
                       broadcast: bool | None = None) -> DataFrame:
    """Valid trips with zone columns; without a lookup the trips must already carry them."""
    valid = filter_valid_rows(trips, checks)
    if zones is None:
        missing = {"Borough", "Zone"} - set(valid.columns)
        if missing:
            raise ValueError(f"no zone lookup given and the trips lack {sorted(missing)}")
        return valid
    clash = {"Borough", "Zone"} & set(valid.columns)
    if clash:
        raise ValueError(f"both the trips and the zone lookup carry {sorted(clash)}")
    return join_dimension(valid, zones, "PULocationID", "LocationID", broadcast=broadcast)


def trip_kpi_plan(trips: DataFrame, zones: DataFrame | None, broadcast: bool | None = None) -> DataFrame:
    """The single aggregate all five KPI tables are cut from."""
    return kpi_aggregate(enrich_valid_trips(trips, zones, broadcast=broadcast))


def trip_kpi_tables(trips: DataFrame, zones: DataFrame | None,
                    broadcast: bool | None = None) -> dict[str, DataFrame]:
    """The five KPI tables as lazy plans over one shared aggregate."""
    return kpi_tables_from_aggregate(trip_kpi_plan(trips, zones, broadcast))


@dataclass
class KpiJobReport:
    """What one run did: quality numbers, written outputs, and the main result."""

    quality: dict
    dead_letter_written: bool
    outputs_written: list[str]
    main: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def quarantine_trips(trips: DataFrame, dlq_path: str | None, run_id: str | None = None,
                     strict: bool = False, alert_threshold_pct: float = 1.0) -> tuple[dict, bool]:
    """Reports the reject rate over all input rows and stores the rejects unchanged.

    One aggregate decides the numbers and whether anything is to be written; the
    rejects are then written in a second pass only when there are any, so an
    empty run creates no folder. ``strict`` also quarantines rows with a NULL
    checked value and counts them as rejected.
    """
    q = reject_rate(trips, alert_threshold_pct, strict=strict).first().asDict()
    if q["alert"]:
        log.warning("reject rate %.4f%% is above %.2f%% (%d of %d rows)", q["reject_rate_pct"],
                    alert_threshold_pct, q["rejected_rows"], q["total_rows"])
    rejects = filter_not_valid_rows(trips) if strict else filter_rejected_rows(trips)
    written = write_dead_letter(rejects, dlq_path, run_id, has_rows=q["rejected_rows"] > 0)
    return q, written


def write_kpi_tables(trips: DataFrame, zones: DataFrame | None, base_path: str | None,
                     broadcast: bool | None = None, plan: DataFrame | None = None,
                     skip: tuple[str, ...] = ()) -> tuple[dict[str, DataFrame], list[str]]:
    """Computes the shared KPI aggregate once and writes the five tables, one file each.

    Returns the tables (read from the materialized aggregate) and the names written.
    ``plan`` is an already built ``trip_kpi_plan`` for these inputs; tables named in ``skip`` are not written.
    """
    agg = materialize(plan if plan is not None else trip_kpi_plan(trips, zones, broadcast))
    tables = kpi_tables_from_aggregate(agg)
    written: list[str] = []
    if base_path:
        for name in (n for n in KPI_NAMES if n not in skip):
            written += write_outputs({name: tables[name]}, base_path, max_files=1)
    return tables, written


def check_targets(dlq_path: str | None, kpi_base_path: str | None, sink: SinkSpec | None) -> bool:
    """Refuses outputs that would overwrite each other; true when the sink is the main KPI table's folder."""
    tables = {n: f"{kpi_base_path.rstrip('/')}/{n}" for n in KPI_NAMES} if kpi_base_path else {}
    same = sink is not None and MAIN_KPI in tables and same_path(sink.path, tables[MAIN_KPI])
    named = [("the dead letter", dlq_path), *((f"table {n}", p) for n, p in tables.items() if not (same and n == MAIN_KPI)),
             ("the sink", sink.path if sink else None)]
    named = [(what, p) for what, p in named if p]
    for i, (what, path) in enumerate(named):
        for other, at in named[i + 1:]:
            if paths_overlap(path, at):
                raise SinkError(f"{what} ({path!r}) and {other} ({at!r}) would overwrite each other")
    return same


def run_trip_kpi_job(trips: DataFrame, zones: DataFrame | None, *, dlq_path: str | None = None,
                     kpi_base_path: str | None = None, sink: SinkSpec | None = None,
                     run_id: str | None = None, alert_threshold_pct: float = 1.0,
                     strict_quarantine: bool = False, source_paths: tuple[str, ...] = (),
                     broadcast: bool | None = None, require_unique_zone_keys: bool = False) -> KpiJobReport:
    """Runs the deployed KPI job end to end.

    Text columns of the inputs are first cast to their declared types.
    ``run_id`` stores the rejects under ``run_id=<id>`` so a rerun replaces its
    own rows. ``strict_quarantine`` also quarantines rows with a NULL checked
    value. A sink that is exactly the folder of the main KPI table is written once;
    any other overlap between the outputs is refused before the first write.
    """
    trips = conform_types(trips, TRIPS_SCHEMA)
    if zones is not None:
        zones = conform_types(zones, ZONES_SCHEMA)
    sink_is_table = check_targets(dlq_path, kpi_base_path, sink)
    targets = [p for p in (dlq_path, kpi_base_path, sink.path if sink else None) if p]
    for t in targets:
        guard_overwrite(t, source_paths, "overwrite")
    if sink is not None:
        guard_overwrite(sink.path, source_paths, sink.mode)

    if require_unique_zone_keys and zones is not None and not duplicate_keys(zones).isEmpty():
        raise ValueError("the zone lookup lists a LocationID more than once")
    plan = trip_kpi_plan(trips, zones, broadcast)
    q, dl = quarantine_trips(trips, dlq_path, run_id, strict_quarantine, alert_threshold_pct)
    tables, written = write_kpi_tables(trips, zones, kpi_base_path, plan=plan,
                                       skip=(MAIN_KPI,) if sink_is_table else ())
    main = tables[MAIN_KPI]
    if sink is not None:
        write_table(main, sink, source_paths)
    return KpiJobReport(quality=q, dead_letter_written=dl, outputs_written=written, main=main, tables=tables)


def run_monthly_batch(trips: DataFrame, zones: DataFrame | None, batch_month: str, base_path: str,
                      **kwargs) -> KpiJobReport:
    """Runs the KPI job on one monthly delivery, writing under ``base_path/batch_month=<month>``.

    Each batch owns its folder; rerunning a batch overwrites only that folder
    (its rejects are stored under the batch's run id, so they are replaced too).
    """
    if not base_path:
        raise SinkError("a monthly run needs a base path")
    folder = f"{base_path.rstrip('/')}/batch_month={batch_month}"
    batch = trips.filter(F.col("batch_month") == F.to_date(F.lit(batch_month)))
    kwargs.setdefault("run_id", batch_month)
    return run_trip_kpi_job(batch, zones, dlq_path=f"{folder}/dead_letter", kpi_base_path=f"{folder}/kpis",
                            **kwargs)
