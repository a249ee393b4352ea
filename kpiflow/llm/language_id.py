"""Language of texts by prediction by partial matching.

Each language has a tree of byte contexts, up to ``ORDER`` bytes long, with the bytes that followed them in
its training texts. A byte is coded in the longest context that is known. If it never followed there, an
escape is coded and the next shorter context tried; at the end stand all 256 bytes alike. In a context met
``n`` times with ``d`` different followers, one met ``c`` times costs ``c / (n + d)`` and the escape
``d / (n + d)``. The language whose frozen counts code a text shortest is predicted.

The trees are learned from a bounded sample of the labelled texts, ``SAMPLE_BYTES`` a language, chosen by a
hash of each text; a model therefore stays small enough to be sent to every task. Texts are scored whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.llm import words

#: Bytes of the longest context.
ORDER = 4
#: Bytes of text, about, from which a language is learned.
SAMPLE_BYTES = 1_000_000
UNKNOWN = "und"
SCHEMA = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, in one number; before a text stand zero bytes."""
    x = _LOWER[data]
    out, into = x.copy(), np.arange(len(x)) - np.repeat(offsets[:-1], np.diff(offsets))
    for k in range(1, ORDER + 1):
        out[k:] |= np.where(into[k:] >= k, x[:-k], np.uint64(0)) << np.uint64(8 * k)
    return out


def _tree(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each length of context its followed bytes, and the cost in bits of each and of the escape."""
    levels = []
    for length in range(ORDER + 1):
        keys, back = np.unique(grams & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        met = np.bincount(back, counts)
        contexts, first, kinds = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
        total = np.add.reduceat(met, first) + kinds
        levels.append((keys, np.log2(np.repeat(total, kinds) / met), contexts, np.log2(total / kinds)))
    return levels


def _costs(tree: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> np.ndarray:
    """Bits that code the last byte of each number after the bytes before it."""
    bits, left = np.zeros(len(grams)), np.arange(len(grams))
    for length in reversed(range(ORDER + 1)):
        keys, cost, contexts, escape = tree[length]
        own = grams[left] & np.uint64((1 << 8 * (length + 1)) - 1)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        met = keys[at] == own
        bits[left[met]] += cost[at[met]]
        left, context = left[~met], own[~met] >> np.uint64(8)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        bits[left] += np.where(contexts[at] == context, escape[at], 0.0)
    bits[left] += 8
    return bits


def learn_languages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample_bytes: int = SAMPLE_BYTES) -> dict[str, list]:
    """Context trees of the languages that label ``docs``; rows without a label or without text are left out.

    A language with more than ``sample_bytes`` of text is learned from a part of its texts, at least one.
    Without labelled text there are no trees.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("draw"))
    rows = rows.filter("lang IS NOT NULL AND length(text) > 0")
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text").cast("bigint")).alias("bytes"), F.min("draw").alias("least"))
    drawn = (F.pmod("draw", F.lit(1 << 30)) < sample_bytes / F.col("bytes") * (1 << 30)) | (F.col("draw") == F.col("least"))
    sample = rows.join(F.broadcast(sizes), "lang").filter(drawn).select("lang", "text")  # sizes has one row per language

    def count(table: pa.Table) -> pa.Table:
        grams = [_grams(*words.text_buffer(table["text"].slice(low, high - low))) for low, high in words.steps(table["text"])]
        keys, counts = np.unique(np.concatenate(grams), return_counts=True)
        return pa.table({"lang": table["lang"][:1], "grams": [keys.tobytes()], "counts": [counts.tobytes()]})

    found = sample.groupBy("lang").applyInArrow(count, "lang string, grams binary, counts binary").orderBy("lang").collect()
    return {r.lang: _tree(np.frombuffer(r.grams, np.uint64), np.frombuffer(r.counts, np.int64)) for r in found}


def name_language(docs: DataFrame, trees: dict[str, list], *, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into``: the predicted ``lang`` and its ``score``.

    The score is the probability of the language, had all been equally likely before. A null text, one
    without a letter, and every text if there are no trees, is ``und`` with a score of 0. Equal texts get
    equal results; a column named like ``into`` is replaced; an empty table gives an empty table.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)
    names = pa.array([*trees, UNKNOWN], pa.string())

    def work(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        lengths, n = np.diff(offsets), len(offsets) - 1
        texts = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.value)
        if not known.any():
            return {"lang": [UNKNOWN] * n, "score": np.zeros(n)}
        grams, back = np.unique(_grams(data, offsets), return_inverse=True)
        of = np.repeat(np.arange(n), lengths)
        bits = np.stack([np.bincount(of, _costs(tree, grams)[back], n) for tree in model.value.values()])
        best = bits.argmin(axis=0)
        share = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        return {"lang": names.take(pa.array(np.where(known, best, len(names) - 1))).to_pylist(), "score": np.where(known, share, 0.0)}

    return words.annotate(docs, text, into, SCHEMA, work)
