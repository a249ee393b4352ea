"""Year-over-year growth on a small made-up revenue series."""

from __future__ import annotations

from datetime import date

import pytest

from kpiflow.operators.growth import revenue_yoy_growth, series_gaps, top_growth_per_month


def month(i):
    return date(2020 + i // 12, i % 12 + 1, 1)


def series():
    rows = []
    rows += [("A", month(i), 100.0 + 10 * i) for i in range(14)]
    rows += [("B", month(i), 0.0 if i == 0 else 50.0) for i in range(13)]
    rows += [("C", month(i), 100.0 + 10 * i) for i in range(14) if i != 5]
    rows += [("D", month(i), 10.0) for i in range(12)]
    rows += [("E", month(i), None if i in (0, 13) else 40.0) for i in range(14)]
    return rows


def result(spark, alignment):
    df = spark.createDataFrame(series(), "product string, report_month date, revenue double")
    out = revenue_yoy_growth(df, alignment)
    return sorted((r.product, r.report_month, r.revenue, r.prev_year_revenue, r.yoy_growth_pct)
                  for r in out.collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_positional(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert result(spark, "positional") == [
            ("A", date(2021, 1, 1), 220.0, 100.0, 120.0), ("A", date(2021, 2, 1), 230.0, 110.0, 109.09),
            ("B", date(2021, 1, 1), 50.0, 0.0, None), ("C", date(2021, 2, 1), 230.0, 100.0, 130.0)] + \
            [("E", date(2021, 2, 1), None, 40.0, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_calendar(spark):
    got = result(spark, "calendar")
    assert ("C", date(2021, 1, 1), 220.0, 100.0, 120.0) in got
    assert ("C", date(2021, 2, 1), 230.0, 110.0, 109.09) in got
    assert not [r for r in got if r[0] == "D"]


def test_gaps_and_top(spark):
    df = spark.createDataFrame(series(), "product string, report_month date, revenue double")
    assert [(r.product, r.missing_month) for r in series_gaps(df).collect()] == [("C", month(5))]
    top = top_growth_per_month(revenue_yoy_growth(df), 1).collect()
    assert [(r.report_month, r.product) for r in sorted(top, key=lambda r: r.report_month)] == [
        (date(2021, 1, 1), "A"), (date(2021, 2, 1), "C")]


def brute_positional(rows, lag=12):
    """Plain-Python positional lag over rows sorted by (product, month)."""
    out = []
    by = {}
    for p, m, v in sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or 0))):
        by.setdefault(p, []).append((m, v))
    for p, seq in by.items():
        for i in range(lag, len(seq)):
            prev = seq[i - lag][1]
            if prev is None:
                continue
            m, v = seq[i]
            g = None if (v is None or prev == 0) else round((v - prev) / prev * 100, 2)
            out.append((p, m, v, prev, g))
    return sorted(out, key=repr)


def test_positional_with_large_copy_groups(spark):
    # Made-up series where some months are delivered many times over.
    rows = []
    for i in range(20):
        copies = 40 if i == 3 else (7 if i == 15 else 1)
        rows += [("H", month(i), 10.0 + i)] * copies
    rows += [("K", month(i), 5.0 * (i + 1)) for i in range(16) if i != 4]
    rows += [("K", month(9), 50.0)] * 3
    df = spark.createDataFrame(rows, "product string, report_month date, revenue double")
    got = sorted(((r.product, r.report_month, r.revenue, r.prev_year_revenue, r.yoy_growth_pct)
                  for r in revenue_yoy_growth(df).collect()), key=repr)
    assert got == brute_positional(rows)


def test_expand_copies_spreads_chunks(spark):
    from kpiflow.operators.growth import expand_copies
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 7)], "k string, n long")
    out = expand_copies(df, "n", ["k"], chunk=3)
    assert sorted(r.k for r in out.collect()) == ["a"] * 10 + ["b"] + ["c"] * 7
