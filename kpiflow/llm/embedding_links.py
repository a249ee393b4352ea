"""Near-duplicate embeddings by spherical-cap filters.

A vector is cut into parts, and each part has its own random code of unit vectors. A filter is one
code word per part; its direction is their concatenation. List decoding walks the parts and keeps the
prefixes that can still reach the cap's threshold, so every vector finds all filters it exceeds without
trying each. Vectors are compared, in double precision, with those that share a filter.

The number of filters grows with the number of vectors, so that a filter's load stays the same, and each
vector exceeds about ``EXPECTED`` of them in each of ``CODES`` independent codes. A filter with many vectors
is compared in parts.

Two vectors near the threshold may share no filter. So all vectors are also in one last filter, in large
parts, where only pairs that met in no other filter are counted. No link is left out; the price is one
matrix product over all pairs, spread over the tasks.

Vectors that are null, empty, zero, or hold null or non-finite components link with nothing. Equal
vectors are compared once and count as links of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm import storage
from kpiflow.llm.components import components

#: Filters that a vector exceeds, and vectors that exceed a filter, on average.
EXPECTED, LOAD = 6, 400
PARTS, CODES = 3, 2
#: How far below its best filter a vector without caps still takes filters, in standard deviations.
MARGIN = 0.3
#: Vectors of a filter that one task compares with as many others at most.
SIDE = 2000
#: The last filter, which holds all vectors, and the numbers in the vectors of one of its parts.
EVERY, NUMBERS = 1 << 62, 1 << 22
#: Parts of the last filter at least, so that several tasks share it.
LEAST_PARTS = 8
#: Cosines computed at a time.
COSINES = 1 << 23
#: Found pairs whose filter lists are compared at a time.
PAIRS = 50_000


class ProductCode:
    """Filters as combinations of one code word per part, after a random rotation."""

    def __init__(self, dimension: int, vectors: int, seed: int):
        share = LOAD / max(vectors, 1)
        self.words = 1 if share > 0.2 else int(np.ceil((EXPECTED / share) ** (1 / PARTS)))
        random = np.random.default_rng(seed)
        self.turn = np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
        self.cuts = np.linspace(0, dimension, PARTS + 1).astype(int)
        self.codes = []
        for a, b in zip(self.cuts, self.cuts[1:]):
            code = random.standard_normal((self.words, b - a))
            self.codes.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12))
        spread = (PARTS / dimension) ** 0.5
        self.least = -np.inf if self.words == 1 else NormalDist().inv_cdf(1 - EXPECTED / self.words ** PARTS) * spread
        self.margin = MARGIN * spread

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's place and a filter it exceeds, for unit vectors.

        A vector beyond the reach of all caps takes the filters nearest to it instead.
        """
        vectors = vectors @ self.turn
        scores = [vectors[:, a:b] @ code.T for a, b, code in zip(self.cuts, self.cuts[1:], self.codes)]
        rest = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
        least = np.minimum(self.least, rest[0] - self.margin)
        at, name, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for k, score in enumerate(scores):
            sums = total[:, None] + score[at]
            reach = rest[k + 1][at] if k + 1 < PARTS else 0.0
            row, word = np.nonzero(sums + np.reshape(reach, (-1, 1)) >= least[at][:, None])
            at, name, total = at[row], name[row] * self.words + word, sums[row, word]
        return at, name


def _unit(column: pa.Array) -> np.ndarray:
    """Unit vectors of equally long lists without nulls."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _in_filters(distinct: DataFrame, codes: list[ProductCode]) -> DataFrame:
    """Each vector once for every filter it exceeds, with all of these filters, and once for the last filter."""
    every = [EVERY] if codes[0].words > 1 else []  # a code of one word has all vectors in one filter already

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                vectors = _unit(part.column(1))
                found = [code.decode(vectors) for code in codes]
                everyone = np.arange(part.num_rows)
                at = np.concatenate([a for a, _ in found] + [everyone for _ in every])
                name = np.concatenate([n * len(codes) + i for i, (_, n) in enumerate(found)] + [np.full(part.num_rows, e) for e in every])
                order = np.argsort(at, kind="stable")
                at, name = at[order], name[order]
                lists = np.split(name, np.searchsorted(at, np.arange(1, part.num_rows)))
                packed = pa.array([x.astype("<i8").tobytes() for x in lists], pa.binary())
                rows = part.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(name), *rows.columns, packed.take(pa.array(at))],
                                                 names=["filter", *part.schema.names, "filters"])

    schema = distinct.select(F.lit(0).cast("bigint").alias("filter"), "*", F.lit(b"").alias("filters")).schema
    return distinct.mapInArrow(run, schema)


def _without_common(lists: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of places whether their lists of numbers, none negative, have nothing in common."""
    table = np.full((len(lists), max(map(len, lists), default=0)), -1)
    for row, own in zip(table, lists):
        row[:len(own)] = own
    apart = np.ones(len(a), bool)
    for low in range(0, len(a), PAIRS):
        left = np.arange(low, min(low + PAIRS, len(a)))
        for column in table.T:
            left = left[column[a[left]] >= 0]
            if not len(left):
                break
            common = (table[b[left]] == column[a[left]][:, None]).any(axis=1)
            apart[left[common]] = False
            left = left[~common]
    return apart


def _compare(rows: DataFrame, cosine: float) -> DataFrame:
    """Of each vector the links found first in this filter, and the least vector these connect it to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks().sort_by("side")
        own, low_side, high_side = (table[c][0].as_py() for c in ("filter", "low", "high"))
        names, copies, side = (table[c].to_numpy() for c in ("vec_id", "copies", "side"))
        vectors = _unit(table["embedding"].combine_chunks())
        lists = [np.frombuffer(x, "<i8") for x in table["filters"].to_pylist()]
        earlier = [x[x < own] for x in lists]
        # rows of the first side meet those of the second; one side alone meets itself
        two = low_side != high_side
        start = int(np.searchsorted(side, high_side)) if two else 0
        end = start if two else len(names)
        links = np.zeros(len(names), np.int64)
        least = names.copy()
        step = max(COSINES // len(names), 1)
        for low in range(0, end, step):
            high = min(low + step, end)
            near = vectors[low:high] @ vectors[start:].T >= cosine
            if not two:
                near[np.arange(high - low), np.arange(low, high)] = False
            a, b = np.nonzero(near)
            a, b = a + low, b + start
            np.minimum.at(least, a, names[b])
            np.minimum.at(least, b, names[a])
            first_met = _without_common(earlier, a, b)
            a, b = a[first_met], b[first_met]
            np.add.at(links, a, copies[b])
            if two:
                np.add.at(links, b, copies[a])
        kept = (links > 0) | (least != names)
        yield pa.RecordBatch.from_pydict({"vec_id": names[kept], "links": links[kept], "least": least[kept]})

    return rows.groupBy("filter", "low", "high").applyInArrow(run, "vec_id bigint, links bigint, least bigint")


def link_embeddings(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding",
                    cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors of at least that cosine) and ``component_id`` (least reachable id)."""
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).alias("embedding"))
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sound = F.col("vec_id").isNotNull() & (size > 0) & (size < float("inf"))  # false or null for all others
    good = rows.filter(sound)
    distinct = storage.stored(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                              .select("vec_id", "embedding", "copies"), "vectors")
    # vectors of another length than most form no pairs with them, so each length has its own code
    found = None
    for length, n in distinct.groupBy(F.size("embedding")).count().collect():
        codes = [ProductCode(length, n, seed) for seed in range(CODES if n > 5 * LOAD else 1)]
        placed = storage.stored(_in_filters(distinct.filter(F.size("embedding") == length), codes), "filters")
        parts = F.when(F.col("filter") == EVERY, F.greatest(F.ceil(F.col("count") * length / NUMBERS), F.lit(LEAST_PARTS))).otherwise(F.ceil(F.col("count") / SIDE))
        full = placed.groupBy("filter").count().select("filter", parts.alias("parts")).filter("parts > 1")
        parts = F.coalesce("parts", F.lit(1).cast("bigint"))
        own = F.pmod(F.xxhash64("vec_id"), parts)
        # broadcast, so that the parts of a filter are dealt to different tasks
        placed = placed.join(F.broadcast(full), "filter", "left").withColumn("side", own).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).select(
            "*", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")).drop("parts", "other")
        compared = _compare(placed, cosine)
        found = compared if found is None else found.unionByName(compared)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = storage.stored(found, "links-found")
    linked = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "vec_id", "left").join(linked.withColumnRenamed("id", "vec_id"), "vec_id", "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return rows.withColumn("key", F.when(sound, F.col("embedding"))).join(
        known.withColumnRenamed("embedding", "key"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
