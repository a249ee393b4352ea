"""Zone flow rank against a dense power iteration; fare model quality on held-out trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kpiflow.operators.graph import flow_edges, random_walk_scores
from kpiflow.plans import catalog


def dense_rank(edges, iterations=20, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(iterations):
        dangling = s[out == 0].sum()
        flow = (s[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(axis=0)
        s = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, s))


def test_small_graph(spark):
    # Made-up edges with a sink node (4) and a self-loop.
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (3, 4, 5), (1, 4, 1)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, w bigint")
    got = {r.zone_id: r.score for r in random_walk_scores(df).collect()}
    want = dense_rank(edges)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_zone_rank_matches_dense(spark, sf0001):
    valid = catalog._valid(spark, sf0001)
    edges = [(r.src, r.dst, r.w) for r in flow_edges(valid).collect()]
    want = dense_rank(edges)
    got = {r.zone_id: r.score for r in catalog.zone_flow_rank(spark, sf0001).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_fare_model_error(spark, sf001):
    pred = catalog.fare_estimate_model(spark, sf001)
    valid = catalog._valid(spark, sf001)
    test_rows = valid.filter(F.col("pickup_datetime") >= F.lit("2021-07-01 00:00:00").cast("timestamp"))
    assert pred.count() == test_rows.count()
    assert pred.filter(F.isnan("predicted_fare") | F.col("predicted_fare").isNull()).count() == 0
    joined = pred.join(test_rows.select("trip_id", "base_passenger_fare").dropDuplicates(["trip_id"]), "trip_id")
    m = joined.filter(~F.isnan("base_passenger_fare")).agg(
        F.avg(F.abs(F.col("predicted_fare") - F.col("base_passenger_fare"))).alias("mae"),
        F.avg("base_passenger_fare").alias("mean")).first()
    assert m.mae <= 0.15 * m.mean


def test_rank_by_borough_sums_to_one(spark, sf0001):
    got = catalog.zone_flow_rank_by_borough(spark, sf0001).collect()
    assert abs(sum(r.score for r in got) - 1.0) < 1e-9
    assert sum(r.zones for r in got) == catalog.zone_flow_rank(spark, sf0001).count()


def test_arrival_lag_profile_counts_parsed_lines(spark, sf001):
    prof = catalog.feed_arrival_lag_profile(spark, sf001)
    parsed = catalog.parse_trip_feed(spark, sf001).filter("parse_ok AND pickup_datetime IS NOT NULL")
    assert prof.agg(F.sum("lines")).first()[0] == parsed.count()
