"""Harmonic packing of tokenised documents into training sequences.

A piece of ``L`` tokens belongs to class ``k = capacity // L``: exactly ``k`` such pieces
share a sequence. A piece that would leave too much of its share empty is cut at the top
length of the next class. Every partition fills its classes on its own, so packing needs no
shuffle. What a partition has left in open sequences at its end is laid end to end; the last
of it is cut into sequences whose lengths are powers of two, which need no padding.

A null or empty text is one piece holding the end id. Repeated rows are packed like others.
Sequence ids follow from the partition and the order of its rows, so read the documents from
stored files, where both are the same on every attempt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm import tokens, words

Piece = tuple[int, int, int]  # document, start, length


class HarmonicPacker:
    """Packs pieces of one partition; a full sequence is returned as the list of its pieces."""

    def __init__(self, capacity: int, slack: float):
        self.capacity, self.slack = capacity, slack
        self.open: dict[int, list[Piece]] = {}

    def add(self, document: int, length: int) -> Iterator[list[Piece]]:
        start = 0
        while length:
            k = self.capacity // length
            if k == 0:
                take, k = self.capacity, 1
            elif self.capacity - k * length > self.slack * self.capacity and self.capacity // (k + 1) > 0:
                take, k = self.capacity // (k + 1), k + 1
            else:
                take = length
            bin_ = self.open.setdefault(k, [])
            bin_.append((document, start, take))
            if len(bin_) == k:
                yield self.open.pop(k)
            start, length = start + take, length - take

    def rest(self) -> Iterator[list[Piece]]:
        """The open sequences' pieces end to end; the last sequences have powers of two as lengths."""
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(p[2] for p in pieces)
        self.open = {}
        room, sequence = 0, []
        for document, start, length in pieces:
            while length:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                take = min(room, length)
                sequence.append((document, start, take))
                start, length, room, left = start + take, length - take, room - take, left - take
                if not room:
                    yield sequence
                    sequence = []


def pack(docs: DataFrame, *, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text",
         capacity: int = 2048, end: int = 1, slack: float = 0.01) -> DataFrame:
    """One row per piece: its document, ``start`` and ``length`` there, ``ids`` (little-endian unsigned
    32-bit), the document's ``doc_tokens``, and its ``sequence_id`` and ``offset``.

    ``slack`` is the share of a sequence that may stay empty before a piece is cut. A vocabulary
    file path defaults to the one of :func:`kpiflow.llm.tokens.vocabulary`.
    """
    content = tokens.vocabulary(vocabulary)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = rows.select("doc_id", *(F.lit(0).cast("bigint").alias(c) for c in ("start", "length")),
                         F.lit(b"").alias("ids"),
                         *(F.lit(0).cast("bigint").alias(c) for c in ("doc_tokens", "sequence_id", "offset"))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(content)
        packer = HarmonicPacker(capacity, slack)
        sequence = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[object, np.ndarray]] = {}  # documents with pieces in open sequences
        number = 0

        def table(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for document, start, length in pieces:
                    name, ids = held[document]
                    for column, value in zip(columns, (name, start, length, ids[start:start + length].tobytes(),
                                                       len(ids), sequence, offset)):
                        column.append(value)
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), *(pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(columns[1:]))],
                names=schema.names)

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for low, high in words.steps(batch.column(1)):
                names = batch.column(0).slice(low, high - low).to_pylist()
                ids, bounds = encoder.encode(*words.text_buffer(batch.column(1).slice(low, high - low)), end)
                full = []
                for name, a, b in zip(names, bounds.tolist(), bounds[1:].tolist()):
                    held[number] = name, ids[a:b]
                    full += packer.add(number, b - a)
                    number += 1
                yield table(full)
                waiting = {p[0] for pieces in packer.open.values() for p in pieces}
                held = {d: (held[d][0], held[d][1].copy()) for d in waiting}
        if held:
            yield table(list(packer.rest()))

    return rows.mapInArrow(run, schema)
