"""Words of whole Arrow text columns, found and hashed with numpy.

A text column is one byte buffer plus one offset per document. Words are maximal runs
of allowed bytes inside a document; their 64-bit hashes come from prefix sums over the
buffer, so no Python object is made per word. ``A``-``Z`` hash like ``a``-``z``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text that one step works on; several arrays of eight times this size exist meanwhile.
STEP_BYTES = 4_000_000
_CHUNK = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUE = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low:_high + 1] = True

_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_tables[0]) < n:
        size = max(n, _CHUNK + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _tables[k] = np.cumprod(steps)
    return _tables


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each document the index of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = allowed[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    edges = offsets[1:][offsets[1:] > 0] - 1
    after[edges] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; both bounds ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _CHUNK, "right")))
        high = int(ends[j - 1])
        powers, inverse = _powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_VALUE[data[low:high]] * powers[:high - low], out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[first]) * inverse[first]
        i = j
    return mixed(out)


def ngram_hashes(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a document, and for each document the index of its first run."""
    counts = np.maximum(np.diff(firsts) - n + 1, 0)
    runs = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(firsts[:-1] - runs[:-1], counts) + np.arange(runs[-1])
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[at + k]
    return mixed(out), runs


def steps(column: pa.Array, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column whose texts take about ``size`` bytes; a longer text stands alone."""
    offsets = text_buffer(column)[1]
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def annotate(docs: DataFrame, text: str, into: str, schema: StructType,
             work: Callable[[np.ndarray, np.ndarray], dict[str, object]]) -> DataFrame:
    """``docs`` with a struct column ``into`` that ``work`` computes from the column ``text``.

    ``work`` gets the bytes and offsets of some whole texts and returns one sequence per field
    of ``schema``. All other columns pass through; an earlier column named ``into`` is replaced.
    """
    docs = docs.drop(into)
    fields = pa.struct([(f.name, _arrow_type(f)) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index(text)
            for low, high in steps(batch.column(at)):
                part = batch.slice(low, high - low)
                found = work(*text_buffer(part.column(at)))
                made = pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in fields], fields=list(fields))
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, schema)]))


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(field.dataType)
