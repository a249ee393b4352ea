"""Exact corpus-wide counts of hashed items, returned to the documents that hold them.

Documents are dealt into blocks of bounded text size. A block sends each bucket of the hash
space its distinct items with their counts, packed into arrays; the bucket sums them and sends
every block the totals of its own items. An item met in every document thus adds one entry per
block, never one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and about as many bytes' items in a bucket.
BLOCK_BYTES = 16 << 20
PACKED = "bucket bigint, block bigint, items binary, counts binary"
_LOW = np.uint64(0xFFFFFFFF)


def in_blocks(docs: DataFrame, doc_id: str, text: str, **more: F.Column) -> tuple[DataFrame, int]:
    """``block``, ``doc_id``, ``text`` (a null is empty) and the columns ``more``, and the number of blocks."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       *(c.alias(name) for name, c in more.items()))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    return rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("block"), "doc_id", "text", *more), n


def place(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket (upper half) and name there (lower half) of each hash.

    Names have 32 bits, so in a bucket of a few million items about one in a thousand shares its
    name. Where that matters, use whole hashes, for which the other functions have ``whole``.
    """
    return ((hashes % np.uint64(buckets)) << np.uint64(32)) | short_names(hashes)


def packed(block: int, places: np.ndarray, counts: np.ndarray, whole: int = 0) -> pa.RecordBatch:
    """One row per bucket with the block's distinct places (ascending) and their counts.

    With ``whole``, a number of buckets, places are whole hashes.
    """
    bucket = places % np.uint64(whole) if whole else places >> np.uint64(32)
    if whole:
        order = np.argsort(bucket, kind="stable")
        bucket, places, counts = bucket[order], places[order], counts[order]
    buckets, firsts = np.unique(bucket, return_index=True)
    bounds = [*firsts.tolist(), len(places)]
    names, counts = places.astype("<u8") if whole else (places & _LOW).astype("<u4"), counts.astype("<u4")
    return pa.RecordBatch.from_pydict({
        "bucket": buckets.astype(np.int64), "block": np.full(len(buckets), block),
        "items": pa.array([names[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})


def summed(items: list[bytes], counts: list[bytes], whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names of several packs of one bucket, their total counts, and each name's place among them."""
    names = np.concatenate([np.frombuffer(x, "<u8" if whole else "<u4") for x in items])
    distinct, back = np.unique(names, return_inverse=True)
    return distinct, np.bincount(back, np.concatenate([np.frombuffer(x, "<u4") for x in counts]), len(distinct)), back


def totals(packs: DataFrame, least: int = 1, whole: bool = False) -> DataFrame:
    """The same rows with each item's count in all blocks; items below ``least`` are left out."""
    kind = np.dtype("<u8" if whole else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        items = rows["items"].to_pylist()
        _, total, back = summed(items, rows["counts"].to_pylist(), whole)
        total = np.minimum(total, 0xFFFFFFFF).astype("<u4")[back]
        names = [np.frombuffer(x, kind) for x in items]
        at = 0
        for bucket, block, own in zip(rows["bucket"].to_pylist(), rows["block"].to_pylist(), names):
            found = total[at:at + len(own)]
            at += len(own)
            kept = found >= least
            yield pa.RecordBatch.from_pydict({"bucket": [bucket], "block": [block], "items": [own[kept].tobytes()],
                                              "counts": [found[kept].tobytes()]})

    return packs.groupBy("bucket").applyInArrow(run, PACKED)


def unpacked(rows: pa.Table, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Places in ascending order and their counts, from the rows of one block."""
    places, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for bucket, items, found in zip(*(rows[c].to_pylist() for c in ("bucket", "items", "counts"))):
        upper = np.uint64(0 if whole else bucket << 32)
        places.append(np.frombuffer(items, "<u8" if whole else "<u4").astype(np.uint64) | upper)
        counts.append(np.frombuffer(found, "<u4").astype(np.int64))
    places, counts = np.concatenate(places), np.concatenate(counts)
    order = np.argsort(places)
    return places[order], counts[order]


def counts_of(places: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count of each place, 0 for those not known."""
    if not len(known):
        return np.zeros(len(places), np.int64)
    at = np.minimum(np.searchsorted(known, places), len(known) - 1)
    return np.where(known[at] == places, counts[at], 0)


def short_names(hashes: np.ndarray) -> np.ndarray:
    """The 32-bit names that :func:`place` gives."""
    return (hashes >> np.uint64(31)) & _LOW
