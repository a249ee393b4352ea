"""Exact similarity join of word shingles with prefix trees.

All shingles have one global order: rarest first, then by hash. Two sets that are similar enough
share a shingle among the first few of each, so a document whose first shingles occur nowhere else
has no partner and leaves at once. The remaining sets form families, connected by shared first
shingles. A family of copies is joined as a whole. A loose family, of texts that merely reuse passages,
is joined shingle by shingle, so that only sets with the same passage meet.

The ordered sets that meet form a prefix tree; a traversal carries the overlap with the probing set
along shared beginnings and drops subtrees whose remaining lengths cannot reach the threshold.

The result is one row per document, so the links inside large groups of near copies are followed but
never listed. A text with fewer words than a shingle is one shingle; one without words (null, empty,
blank) has none and links with nothing. Equal sets are joined once for all their documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm import blocks, storage, words
from kpiflow.llm.components import components

#: Sets that one task joins at most; larger groups are joined in pairs of such parts.
FAMILY_PART = 3000
#: A family of up to this many sets is always joined as a whole.
SMALL_FAMILY = 100


def shingle_sets(column: pa.ChunkedArray, length: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    for low, high in words.steps(column):
        data, offsets = words.text_buffer(column.slice(low, high - low))
        starts, ends, firsts = words.find_words(data, offsets, words.NOT_SPACE)
        hashes = words.span_hashes(data, starts, ends)
        runs, at = words.ngram_hashes(hashes, firsts, length)
        for doc in range(high - low):
            own = hashes[firsts[doc]:firsts[doc + 1]]
            if 0 < len(own) < length:
                yield words.ngram_hashes(own, np.array([0, len(own)]), len(own))[0]
            else:
                yield np.unique(runs[at[doc]:at[doc + 1]])


class PrefixTree:
    """Ordered sets in a tree whose edges hold runs of items.

    A node is ``[items, children, set numbers, least size, longest rest]``, the last two over
    the sets at and below it; the rest counts the node's own items too.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sets, self.sizes = sets, sizes.tolist()
        self.root: list = [np.zeros(0, np.int64), {}, [], 0, 0]
        for number in range(len(sets)):
            self._insert(number)

    def _insert(self, number: int) -> None:
        node, rest, size = self.root, self.sets[number], self.sizes[number]
        while len(rest):
            child = node[1].get(int(rest[0]))
            if child is None:
                node[1][int(rest[0])] = [rest, {}, [number], size, len(rest)]
                return
            run = child[0]
            n = min(len(run), len(rest))
            apart = np.flatnonzero(run[:n] != rest[:n])
            same = int(apart[0]) if len(apart) else n
            if same < len(run):
                lower = [run[same:], child[1], child[2], child[3], child[4] - same]
                child[0], child[1], child[2] = run[:same], {int(run[same]): lower}, []
            child[3], child[4] = min(child[3], size), max(child[4], len(rest))
            node, rest = child, rest[same:]
        node[2].append(number)

    def similar(self, number: int, marks: np.ndarray, per_cent: int) -> list[int]:
        """Numbers of all sets at least ``per_cent`` similar to a set; ``marks`` is scratch space."""
        own, size, found = self.sets[number], self.sizes[number], []
        marks[own] = True
        listed, count = own.tolist(), len(own)
        waiting = [(self.root, 0)]
        while waiting:
            node, overlap = waiting.pop()
            for other in node[2]:
                if 100 * overlap >= per_cent * (size + self.sizes[other] - overlap):
                    found.append(other)
            for child in node[1].values():
                run = child[0]
                most = overlap + min(child[4], count - bisect_right(listed, int(run[0]) - 1))
                if 100 * most < per_cent * (size + child[3] - most):
                    continue
                met = overlap + int(np.count_nonzero(marks[run]))
                most = met + min(child[4] - len(run), count - bisect_right(listed, int(run[-1])))
                if 100 * most >= per_cent * (size + child[3] - most):
                    waiting.append((child, met))
        marks[own] = False
        return found


def linked_sets(names: list[int], sizes: np.ndarray, sets: list[np.ndarray], per_cent: int) -> dict[int, int]:
    """For each name the least name it reaches by links.

    The most typical set probes first. Sets in its component need not probe: a link from one of them
    either stays inside or leads to a set that probes itself.
    """
    items, back = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.cumsum([0, *map(len, sets)])
    numbered = [back[a:b] for a, b in zip(bounds, bounds[1:])]
    typical = np.array([np.bincount(back)[s].sum() for s in numbered]) / sizes
    order = np.argsort(-typical, kind="stable").tolist()
    parent = list(range(len(names)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    tree, marks = PrefixTree(numbered, sizes), np.zeros(len(items), bool)
    for i in order:
        if i == order[0] or root(i) != root(order[0]):
            for j in tree.similar(i, marks, per_cent):
                parent[root(j)] = root(i)
    least: dict[int, int] = {}
    for i, name in enumerate(names):
        least[root(i)] = min(name, least.get(root(i), name))
    return {name: least[root(i)] for i, name in enumerate(names)}


_SETS = "doc_id bigint, n_shingles bigint, sum bigint, mix bigint, alone bigint, items binary"


def _ordered_sets(rows: DataFrame, n: int, length: int, per_cent: int) -> DataFrame:
    """Size of each document's set; where it may have a partner, also its shared items in global order."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        sets = list(shingle_sets(table["text"], length))
        found, counts = np.unique(blocks.place(np.concatenate(sets), n), return_counts=True)
        yield blocks.packed(table["block"][0].as_py(), found, counts)

    shared = blocks.totals(rows.groupBy("block").applyInArrow(send, blocks.PACKED), least=2)

    def order(table: pa.Table, totals: pa.Table) -> pa.Table:
        known, counts = blocks.unpacked(totals)
        out: list[tuple] = []
        for doc, own in zip(table["doc_id"].to_pylist(), shingle_sets(table["text"], length)):
            found = blocks.counts_of(blocks.place(own, n), known, counts)
            alone = int(np.count_nonzero(found == 0))
            # a partner holds at least per_cent of this set, so it misses fewer than the first ones
            if len(own) and alone <= len(own) - -(-per_cent * len(own) // 100):
                common = found > 0
                rank = np.log2(found[common]).astype(np.uint64) << np.uint64(58)
                items = np.sort(rank | (own[common] >> np.uint64(6))).astype("<u8").tobytes()
            else:
                items = None
            mixed = (own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            out.append((doc, len(own), int(own.sum(dtype=np.uint64).view(np.int64)), int(mixed.sum(dtype=np.uint64).view(np.int64)), alone, items))
        columns = list(zip(*out)) or [[]] * 6
        kinds = (pa.int64(),) * 5 + (pa.binary(),)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        ["doc_id", "n_shingles", "sum", "mix", "alone", "items"])

    return rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(order, _SETS)


def _first_items(sets: DataFrame, per_cent: int) -> DataFrame:
    """The shared items among the first of each set, one per row, with their place and the item before (-1: none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, before, place, owner = ([np.zeros(0, np.int64)] for _ in range(4))
            for doc, size, alone, items in zip(*(batch.column(i).to_pylist() for i in range(4))):
                first = size - -(-per_cent * size // 100) + 1 - alone
                own = np.frombuffer(items, "<i8")[:first]
                item.append(own)
                before.append(np.concatenate([[-1], own])[:len(own)])
                place.append(np.arange(len(own)))
                owner.append(np.full(len(own), doc))
            yield pa.RecordBatch.from_pydict({"item": np.concatenate(item), "before": np.concatenate(before),
                                              "place": np.concatenate(place), "doc_id": np.concatenate(owner)})

    return sets.select("doc_id", "n_shingles", "alone", "items").mapInArrow(run, "item bigint, before bigint, place bigint, doc_id bigint")


def _group_links(sets: DataFrame, groups: DataFrame, per_cent: int) -> DataFrame:
    """Links that connect the similar sets of each group (``doc_id``, ``name``)."""
    sizes = groups.groupBy("name").agg(F.count("*").alias("sets")).filter("sets > 1").select(
        "name", F.ceil(F.col("sets") / FAMILY_PART).alias("parts"))
    members = sets.join(groups, "doc_id").join(sizes, "name")
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    members = members.withColumn("part", part).withColumn("other", other).select(
        "name", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "n_shingles", "items")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        found = linked_sets(table["doc_id"].to_pylist(), table["n_shingles"].to_numpy(),
                            [np.frombuffer(x, "<u8") for x in table["items"].to_pylist()], per_cent)
        pairs = [(a, b) for a, b in found.items() if a != b]
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return members.groupBy("name", "low", "high").applyInArrow(run, "a bigint, b bigint")


def _families(first: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (``doc_id``, ``name``) of the families to join as a whole, and the first items of all others.

    In a family of copies one item is among the first of at least half of the sets.
    """
    meeting = first.groupBy("item").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"), F.count("*").alias("sets")).filter("b != last")
    members = components(first.join(meeting, "item").select(F.col("doc_id").alias("a"), "b").distinct()).select(
        F.col("id").alias("doc_id"), F.col("component").alias("name"))
    common = meeting.join(members.withColumnRenamed("doc_id", "b"), "b").groupBy("name").agg(F.max("sets").alias("sets"))
    size = members.groupBy("name").agg(F.count("*").alias("size")).join(common, "name")
    whole = (F.col("size") <= SMALL_FAMILY) | ((F.col("size") <= FAMILY_PART) & (2 * F.col("sets") >= F.col("size")))
    judged = storage.stored(members.join(size.select("name", whole.alias("whole")), "name"), "families")
    return judged.filter("whole").select("doc_id", "name"), first.join(judged.filter("NOT whole").select("doc_id"), "doc_id")


def item_groups(loose: DataFrame) -> DataFrame:
    """First items of which at least two sets have to meet; others add nothing.

    Where all sets with an item have the same item before it, they meet at that one already. A passage
    that many texts share thus brings them together once, not once for each of its shingles.
    """
    needed = loose.groupBy("item").agg(F.min("before").alias("least"), F.max("before").alias("most"), F.count("*").alias("sets")).filter(
        "sets > 1 AND (least != most OR least = -1)")
    return loose.join(needed.select("item"), "item", "left_semi")


def _loose_links(sets: DataFrame, loose: DataFrame, per_cent: int) -> DataFrame | None:
    """Links that connect the similar sets of loose families, or None where there are none.

    Sets meet at their very first item, then at their first 8, 64 and so on. Items whose sets are
    all connected by then are left out, so that large groups of copies meet few times.
    """
    groups, links, upto = storage.stored(item_groups(loose), "item-groups"), None, 1
    while not groups.isEmpty():
        meeting = groups.filter(F.col("place") < upto).select("doc_id", F.col("item").alias("name"))
        found = storage.stored(_group_links(sets, meeting, per_cent), "loose-links")
        links = found if links is None else links.unionByName(found)
        linked = components(links).withColumnRenamed("id", "doc_id")
        apart = groups.join(linked, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).groupBy("item").agg(
            F.min("component").alias("least"), F.max("component").alias("most"), F.max("place").alias("last"))
        waiting = apart.filter((F.col("least") != F.col("most")) & (F.col("last") >= upto)).select("item")
        groups = storage.stored(groups.join(waiting, "item", "left_semi"), "item-groups")
        upto *= 8
    return links


def join_similar(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 4,
                 per_cent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least document id reachable by links.

    Two documents link when their sets of ``length``-word shingles have a Jaccard similarity of at
    least ``per_cent``. Ids are integers; of rows with a null id only the size is given.
    """
    rows, n = blocks.in_blocks(docs, doc_id, text)
    sets = storage.stored(_ordered_sets(rows, n, length, per_cent), "sets")
    kept = sets.filter(F.col("items").isNotNull() & F.col("doc_id").isNotNull())
    same = ["n_shingles", "sum", "mix"]
    leaders = storage.stored(kept.groupBy(*same).agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies")), "leaders")
    distinct = kept.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    first = storage.stored(_first_items(distinct, per_cent), "first-items")
    whole, loose = _families(first)
    links, more = _group_links(distinct, whole, per_cent), _loose_links(distinct, loose, per_cent)
    linked = components(links if more is None else links.unionByName(more))

    leaders = leaders.join(linked, F.col("leader") == F.col("id"), "left").select(
        *same, F.coalesce("component", "leader").alias("component_id")).filter(F.col("n_shingles") > 0)
    return sets.select("doc_id", *same, F.col("items").isNotNull().alias("shares")).join(leaders, same, "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("shares"), F.col("component_id")), F.col("doc_id")).alias("component_id"))
