"""Row validation, quarantine selection and data-quality summaries for trips.

A trip is checked by three rules. Each rule is a SQL predicate with three-valued
logic: TRUE passes, FALSE fails, NULL (a NULL input) is undecided. NaN compares
above every number, so NaN miles or fare pass.

* valid        - every rule is TRUE
* rejected     - at least one rule is FALSE (a NULL elsewhere does not matter)
* unclassified - no rule is FALSE and at least one is NULL

All summaries are single aggregations with ``count_if``: one scan, partial
aggregation on the map side, and a shuffle of a handful of rows per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One validity rule: ``column`` must satisfy ``op`` against ``bound``."""

    column: str
    op: str
    bound: float

    def passes(self) -> Column:
        c = F.col(self.column)
        ops = {">": c > self.bound, ">=": c >= self.bound, "<": c < self.bound, "<=": c <= self.bound}
        return ops[self.op]

    def fails(self) -> Column:
        """TRUE only when the value is present and breaks the rule."""
        return F.coalesce(~self.passes(), F.lit(False))


# The trip validity rules: positive distance, positive duration, fare not below zero.
TRIP_CHECKS: tuple[Check, ...] = (
    Check("trip_miles", ">", 0),
    Check("trip_time", ">", 0),
    Check("base_passenger_fare", ">=", 0),
)

STATUS_VALID = "valid"
STATUS_REJECTED = "rejected"
STATUS_UNCLASSIFIED = "unclassified"


def all_pass(checks=TRIP_CHECKS) -> Column:
    """Three-valued conjunction of the rules: TRUE, FALSE or NULL."""
    cond = None
    for chk in checks:
        cond = chk.passes() if cond is None else cond & chk.passes()
    return cond


def is_valid(checks=TRIP_CHECKS) -> Column:
    return F.coalesce(all_pass(checks), F.lit(False))


def is_rejected(checks=TRIP_CHECKS) -> Column:
    return F.coalesce(~all_pass(checks), F.lit(False))


def is_unclassified(checks=TRIP_CHECKS) -> Column:
    return all_pass(checks).isNull()


def status(checks=TRIP_CHECKS) -> Column:
    """'valid', 'rejected' or 'unclassified' for each row."""
    ok = all_pass(checks)
    return (F.when(ok, F.lit(STATUS_VALID))
            .when(~ok, F.lit(STATUS_REJECTED))
            .otherwise(F.lit(STATUS_UNCLASSIFIED)))


def filter_valid_rows(df: DataFrame, checks=TRIP_CHECKS) -> DataFrame:
    """Rows passing every rule, all columns unchanged. The predicate reaches the Parquet scan."""
    return df.filter(all_pass(checks))


def filter_rejected_rows(df: DataFrame, checks=TRIP_CHECKS) -> DataFrame:
    """Rows failing at least one rule. Not the complement of the valid rows (see module doc)."""
    return df.filter(~all_pass(checks))


def filter_unclassified_rows(df: DataFrame, checks=TRIP_CHECKS) -> DataFrame:
    """Rows that are neither valid nor rejected because a checked value is NULL."""
    return df.filter(all_pass(checks).isNull())


def filter_not_valid_rows(df: DataFrame, checks=TRIP_CHECKS) -> DataFrame:
    """Strict quarantine: rejected rows plus the unclassified ones."""
    return df.filter(~is_valid(checks))


def quality_counts(df: DataFrame, by: list[str] | None = None, checks=TRIP_CHECKS,
                   strict: bool = False) -> DataFrame:
    """Total, valid, rejected and unclassified counts, optionally per group.

    With ``strict`` the unclassified rows are counted as rejected.
    """
    ok = all_pass(checks)
    rejected = ~F.coalesce(ok, F.lit(False)) if strict else ~ok
    aggs = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(ok, F.lit(False))).alias("valid_rows"),
        F.count_if(F.coalesce(rejected, F.lit(False))).alias("rejected_rows"),
        F.count_if(F.lit(False) if strict else ok.isNull()).alias("unclassified_rows"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def with_reject_rate(counts: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """Adds ``reject_rate_pct`` (unrounded, 0 for no rows) and ``alert`` (strictly above threshold)."""
    rate = F.coalesce(F.try_divide(F.col("rejected_rows").cast("double"), F.col("total_rows").cast("double")) * 100.0,
                      F.lit(0.0))
    return (counts.withColumn("reject_rate_pct", rate)
            .withColumn("alert", F.col("reject_rate_pct") > F.lit(float(threshold_pct))))


def reject_rate(df: DataFrame, threshold_pct: float = 1.0, checks=TRIP_CHECKS, strict: bool = False) -> DataFrame:
    """One-row quality summary of a whole table."""
    return with_reject_rate(quality_counts(df, None, checks, strict), threshold_pct)


def reject_rate_by(df: DataFrame, by: list[str], threshold_pct: float = 1.0, checks=TRIP_CHECKS) -> DataFrame:
    """Quality summary per group, e.g. per monthly delivery."""
    return with_reject_rate(quality_counts(df, by, checks), threshold_pct)


def reject_reason_counts(df: DataFrame, checks=TRIP_CHECKS) -> DataFrame:
    """One row per rule with the number of rows breaking it; every rule is listed."""
    wide = df.agg(*[F.count_if(chk.fails()).alias(f"c{i}") for i, chk in enumerate(checks)])
    pairs = ", ".join(f"'{chk.column}', c{i}" for i, chk in enumerate(checks))
    return wide.selectExpr(f"stack({len(checks)}, {pairs}) as (check, failing_rows)")


def null_share_drift(rows: DataFrame, delivery: str = "batch_month", points: float = 5.0) -> DataFrame:
    """Per delivery and column the share of nulls, that of the delivery before, and whether they differ too much.

    ``alert`` is true for a change of more than ``points`` percentage points, up or down.
    """
    names = [c for c in rows.columns if c != delivery]
    counts = rows.groupBy(delivery).agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    long = counts.unpivot([delivery, "row_count"], names, "column_name", "null_count").withColumn("null_pct", F.col("null_count") / F.col("row_count") * 100)
    before = F.lag("null_pct").over(Window.partitionBy("column_name").orderBy(delivery))  # one row per delivery and column
    alert = F.coalesce(F.abs(F.col("null_pct") - F.col("prev_null_pct")) > points, F.lit(False))
    return long.withColumn("prev_null_pct", before).select(
        delivery, "column_name", "row_count", "null_count", "null_pct", "prev_null_pct", alert.alias("alert"))
