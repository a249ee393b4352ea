"""Approximate distinct counts and quantiles stay within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from kpiflow.operators.trips import wait_kept, wait_minutes_col
from kpiflow.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_bases_within_ten_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    exact = {r.PULocationID: (r.bases, r.trips) for r in catalog.distinct_bases_per_zone(spark, base).collect()}
    approx = catalog.distinct_bases_per_zone_approx(spark, base).collect()
    assert len(approx) == len(exact)
    for r in approx:
        bases, trips = exact[r.PULocationID]
        assert r.trips == trips
        assert abs(r.approx_bases - bases) <= 0.1 * bases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wait_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    e = catalog._enriched(spark, base)
    waits = (e.select("Borough", wait_minutes_col().alias("w")).filter(wait_kept(F.col("w")))
             .groupBy("Borough").agg(F.sort_array(F.collect_list("w")).alias("ws")).collect())
    by_borough = {r.Borough: r.ws for r in waits}
    for r in catalog.wait_time_quantiles_approx(spark, base).collect():
        ws = by_borough[r.Borough]
        assert r.trip_count == len(ws)
        slack = max(1, math.floor(0.01 * len(ws)))
        for q, v in ((0.5, r.p50_wait_minutes), (0.9, r.p90_wait_minutes)):
            target = math.ceil(q * len(ws))
            positions = [i + 1 for i, x in enumerate(ws) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack
