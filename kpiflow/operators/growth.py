"""Year-over-year growth over monthly series.

Every operator here windows within one series (a product, a company, a zone).
Rows are first reduced to distinct months with a copy count, so a window
partition holds one series of distinct months (a few dozen rows) whatever the
data size, even when one month is delivered as a very large group of copies.

* positional: the value 12 rows earlier in month order (``lag``); a missing month
  makes it reach a different calendar month, as the deployed job does.
* calendar: the value of the same month one year earlier, found with a range
  frame on a month index, so gaps are respected and no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.expressions import growth_percent, month_index, utc_month

LAG_MONTHS = 12
# Output rows generated per task when a group of identical rows is expanded again.
COPY_CHUNK = 100_000


def expand_copies(df: DataFrame, count_col: str, keys: list[str], chunk: int = COPY_CHUNK) -> DataFrame:
    """Turns each row with a copy count back into that many identical rows.

    Counts are cut into chunks of at most ``chunk`` copies and the chunks are
    spread over tasks before the rows are generated, so a group of copies holding
    a large share of the data is re-expanded in parallel, not in one task.
    """
    n_chunks = ((F.col(count_col) - 1) / F.lit(chunk)).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)))
    sized = chunks.withColumn("_k", F.least(F.lit(chunk).cast("long"), F.col(count_col) - F.col("_chunk") * chunk))
    spread = sized.repartition(*[F.col(k) for k in keys], F.col("_chunk"))
    out = spread.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), F.col("_k").cast("int"))))
    return out.drop("_chunk", "_k", "_rep", count_col)


def _collapse(df: DataFrame, keys: list[str], month: str, value: str) -> DataFrame:
    """One row per distinct (series, month, value) with its copy count; partially aggregated."""
    return df.groupBy(*keys, month, value).agg(F.count(F.lit(1)).alias("_n"))


def _positional(c: DataFrame, keys: list[str], month: str, value: str, lag: int, prev_name: str) -> DataFrame:
    """Rows whose value ``lag`` positions earlier is known, from distinct months with copy counts.

    Month i covers positions [s_i, e_i] in the series. Its rows look back to
    [s_i - lag, e_i - lag]; the ``lag`` positions before s_i lie in at most
    ``lag`` earlier distinct months, the rest in month i itself, so the overlap
    with months i-lag .. i gives every (value, earlier value, copies) segment.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(month).asc(), F.col(value).asc_nulls_first())
    c = c.withColumn("_s", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).cast("long"))
    lagged = c.select(*keys, month, value, "_s", "_n", *[
        e for d in range(1, lag + 1) for e in (F.lag("_s", d).over(w).alias(f"_s{d}"),
                                              F.lag("_n", d).over(w).alias(f"_n{d}"),
                                              F.lag(value, d).over(w).alias(f"_v{d}"))])
    lo = F.col("_s") - lag
    hi = F.col("_s") + F.col("_n") - 1 - lag
    segs = []
    for d in range(lag + 1):
        s_d, n_d, v_d = (F.col("_s"), F.col("_n"), F.col(value)) if d == 0 else \
            (F.col(f"_s{d}"), F.col(f"_n{d}"), F.col(f"_v{d}"))
        k = F.greatest(F.least(hi, s_d + n_d - 1) - F.greatest(lo, s_d) + 1, F.lit(0))
        segs.append(F.struct(F.coalesce(k, F.lit(0)).cast("long").alias("k"), v_d.cast("double").alias("p")))
    exploded = lagged.select(*keys, month, value, F.explode(F.array(*segs)).alias("_seg"))
    kept = exploded.filter((F.col("_seg.k") > 0) & F.col("_seg.p").isNotNull())
    return kept.select(*keys, month, value, F.col("_seg.p").alias(prev_name), F.col("_seg.k").alias("_n"))


def _calendar(c: DataFrame, keys: list[str], month: str, value: str, lag: int, prev_name: str) -> DataFrame:
    """Rows whose series has a value in the month exactly ``lag`` months earlier."""
    w = Window.partitionBy(*keys).orderBy(month_index(month)).rangeBetween(-lag, -lag)
    return (c.withColumn(prev_name, F.first(F.col(value)).over(w))
            .filter(F.col(prev_name).isNotNull()))


def yoy_growth(df: DataFrame, series: list[str] | str = "product", month: str = "report_month",
               value: str = "revenue", alignment: str = "positional", lag: int = LAG_MONTHS,
               prev_name: str | None = None, growth_name: str = "yoy_growth_pct") -> DataFrame:
    """Series key, month, value, the earlier value and the growth percent.

    Rows without an earlier value are dropped; every other input row gives one
    output row, so repeated rows stay repeated. ``alignment`` is ``positional``
    (the row ``lag`` places earlier in month order, copies taking a place each)
    or ``calendar`` (the same month ``lag`` months earlier).

    Identical rows are first collapsed with a count, so the windows see one row
    per distinct month and the only per-series state is a short series of months;
    the copies are expanded again at the end.
    """
    keys = [series] if isinstance(series, str) else list(series)
    prev_name = prev_name or f"prev_year_{value}"
    if alignment not in ("positional", "calendar"):
        raise ValueError(f"unknown alignment {alignment!r}; use 'positional' or 'calendar'")
    c = _collapse(df.select(*keys, month, value), keys, month, value)
    if alignment == "positional":
        rows = _positional(c, keys, month, value, lag, prev_name)
    else:
        rows = _calendar(c, keys, month, value, lag, prev_name)
    rows = rows.withColumn(growth_name, growth_percent(F.col(value), F.col(prev_name)))
    return expand_copies(rows, "_n", keys + [month])


def revenue_yoy_growth(revenue: DataFrame, alignment: str = "positional") -> DataFrame:
    """Growth per product and month; product, report_month and revenue copied unchanged."""
    return yoy_growth(revenue, "product", "report_month", "revenue", alignment).select(
        "product", "report_month", "revenue", "prev_year_revenue", "yoy_growth_pct")


def series_gaps(df: DataFrame, series: str = "product", month: str = "report_month",
                out: str = "missing_month") -> DataFrame:
    """Months missing inside each series' stretch, found between consecutive present months.

    ``lead`` over the series gives the next present month; the months strictly
    between the two are generated with ``sequence``. No anti-join is needed.
    """
    present = df.select(series, month).distinct()
    w = Window.partitionBy(series).orderBy(month)
    nxt = present.withColumn("_next", F.lead(month).over(w))
    gaps = nxt.filter(F.months_between("_next", month) > 1)
    months = F.sequence(F.add_months(F.col(month), 1), F.add_months(F.col("_next"), -1),
                        F.expr("interval 1 month"))
    return gaps.select(series, F.explode(months).alias(out))


def top_growth_per_month(growth: DataFrame, k: int = 10, series: str = "product",
                         month: str = "report_month", score: str = "yoy_growth_pct") -> DataFrame:
    """The k series with the highest growth per month; a series counts once (its best row).

    The ``row_number <= k`` filter is planned with a group limit ahead of the
    shuffle, so each task ships at most k rows per month.
    """
    best = (growth.filter(F.col(score).isNotNull())
            .groupBy(month, series).agg(F.max(score).alias(score)))
    w = Window.partitionBy(month).orderBy(F.desc(score), F.asc(series))
    return (best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(month, F.col("rank").cast("int").alias("rank"), series, score))


def license_revenue_yoy(valid: DataFrame) -> DataFrame:
    """Monthly fare revenue per company with growth against the same month a year earlier."""
    monthly = (valid.groupBy("hvfhs_license_num", utc_month("pickup_datetime").alias("report_month"))
               .agg(F.sum("base_passenger_fare").alias("revenue")))
    return yoy_growth(monthly, "hvfhs_license_num", "report_month", "revenue", "calendar").select(
        "hvfhs_license_num", "report_month", "revenue", "prev_year_revenue", "yoy_growth_pct")


def zone_monthly_trips_yoy(valid: DataFrame) -> DataFrame:
    """Valid trips per pickup zone and month against the same month a year earlier."""
    monthly = (valid.filter(F.col("PULocationID").isNotNull())
               .groupBy("PULocationID", utc_month("pickup_datetime").alias("pickup_month"))
               .agg(F.count(F.lit(1)).alias("trips")))
    g = yoy_growth(monthly, "PULocationID", "pickup_month", "trips", "calendar",
                   prev_name="prev_year_trips", growth_name="growth_pct")
    return g.select("PULocationID", "pickup_month", "trips",
                    F.col("prev_year_trips").cast("bigint").alias("prev_year_trips"), "growth_pct")


def fare_price_index(valid: DataFrame) -> DataFrame:
    """Monthly fares with the mix of routes held constant: 100 in the first month, then chained.

    Each month is compared with the one before over the routes that both have, weighted by the trips of the
    earlier month. Trips count once; those without a usable fare or zone are left out.
    """
    trips = (valid.select("trip_id", "PULocationID", "DOLocationID", "base_passenger_fare", utc_month("pickup_datetime").alias("pickup_month"))
             .filter("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND NOT isnan(base_passenger_fare)").dropDuplicates(["trip_id"]))
    routes = trips.groupBy("PULocationID", "DOLocationID", "pickup_month").agg(F.count("*").alias("n"), F.sum("base_passenger_fare").alias("fares"))
    along = Window.partitionBy("PULocationID", "DOLocationID").orderBy("pickup_month")  # one row per route and month
    routes = routes.withColumn("last", F.lag(F.struct("pickup_month", "n", "fares")).over(along))
    months = routes.select("pickup_month").distinct().withColumn("month_before", F.lag("pickup_month").over(Window.orderBy("pickup_month")))
    common = F.col("last.pickup_month") == F.col("month_before")
    monthly = routes.join(F.broadcast(months), "pickup_month").groupBy("pickup_month").agg(
        (F.sum("fares") / F.sum("n")).alias("mean_fare"), F.count_if(common).alias("common_routes"),
        F.sum(F.when(common, F.col("last.n") * F.col("fares") / F.col("n"))).alias("now"), F.sum(F.when(common, F.col("last.fares"))).alias("then"))
    step = F.when((F.col("now") > 0) & (F.col("then") > 0), F.log(F.col("now") / F.col("then"))).otherwise(0.0)
    return monthly.select("pickup_month", "mean_fare", "common_routes", (100 * F.exp(F.sum(step).over(Window.orderBy("pickup_month")))).alias("price_index"))
