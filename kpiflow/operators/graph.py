"""Zone importance in the trip flow graph: a fixed-iteration random-walk score (PageRank).

The weighted edge list is one partially aggregated ``groupBy`` over the trips,
materialized once; the iteration then only touches that edge list (at most
zones x zones rows) and the node scores. Each iteration is a join of the
transition weights with the current scores and a ``groupBy`` on the target, and
its result is checkpointed, so the lineage stays one step long whatever the
iteration count (measured faster than persisting the scores between checkpoints).
The mass of nodes without outgoing edges is a single scalar per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.plans.lineage import materialize


def flow_edges(valid: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID") -> DataFrame:
    """Weighted directed edges: trips per (pickup, drop-off) pair, both ids present, self-loops kept."""
    return (valid.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def random_walk_scores(edges: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Scores of every node after ``iterations`` steps, starting uniform; they sum to 1.

    new(v) = (1 - d) / N + d * (sum over u->v of score(u) * w(u,v) / out(u) + D / N),
    where D is the summed score of nodes with no outgoing edge.
    """
    edges = materialize(edges)
    nodes = materialize(edges.select(F.col("src").alias("id"))
                        .union(edges.select(F.col("dst").alias("id"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("zone_id"), F.lit(0.0).alias("score"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = materialize(edges.join(out, "src").select(
        "src", "dst", (F.col("w").cast("double") / F.col("out_w")).alias("p")))
    sinks = materialize(nodes.join(out, nodes["id"] == out["src"], "left_anti"))
    scores = materialize(nodes.withColumn("score", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    has_sinks = not sinks.isEmpty()
    for _ in range(iterations):
        dangling = (sinks.join(scores, "id").agg(F.sum("score")).first()[0] or 0.0) if has_sinks else 0.0
        contrib = (trans.join(scores, trans["src"] == scores["id"])
                   .groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("c")))
        nxt = nodes.join(contrib, nodes["id"] == contrib["dst"], "left").select(
            "id", (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n)))
            .alias("score"))
        scores = materialize(nxt)
    return scores.select(F.col("id").alias("zone_id"), "score")


def zone_flow_rank(valid: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    return random_walk_scores(flow_edges(valid), iterations, damping)
