"""Language-model scores from a log-frequency Bloom filter.

All training documents are counted: words, and pairs of neighbouring words. The filter holds a
pair of count ``c`` once for each power of ``BASE`` up to ``c``; probing one power after the other
until one is missing gives the count's level. Levels of pairs and exact counts of words make
interpolated bigram probabilities; all training documents help to weigh pairs against single words.

The filter keeps every pair, however rare, and so grows with the corpus. It is therefore never in one
place: each of its segments, of bounded size, lies with one task, to which the blocks of documents
send their distinct pairs and which sends the levels back. The same goes for the counts of words.

Words are separated by white space, in lower case for ``A``-``Z``; each text ends in one further token.
Words never met in training share one probability, that of meeting a new word. A null or empty text
consists of the end token. With no training text at all, every token is such a new word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm import blocks, storage, words

BASE = 2 ** 0.5
BITS, PROBES = 12, 6
END = np.uint64(0xE4D5F00D)
#: Bounds of the bins, in powers of ten, that count how much likelier pairs make their words.
_EDGES = np.arange(-24, 0.5, 0.25)


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text with its end, and the index of each text's first token."""
    starts, ends, firsts = words.find_words(data, offsets, words.NOT_SPACE)
    hashes = words.span_hashes(data, starts, ends)
    return np.insert(hashes, firsts[1:], END), firsts + np.arange(len(firsts))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; an end comes before every first token."""
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return words.mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def levels(counts: np.ndarray) -> np.ndarray:
    """0 for a count of 0, else one more than the powers of ``BASE`` between 1 and the count."""
    return np.where(counts < 1, 0, 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(BASE) + 1e-9)).astype(np.int64)


def _positions(keys: np.ndarray, level: int, size: np.uint64) -> Iterator[np.ndarray]:
    """The bits that stand for a key at a level, in a segment of the given size."""
    first = words.mixed(keys + np.uint64(level * 0xD1342543DE82EF95 % (1 << 64)))
    step = (first >> np.uint64(33)) | np.uint64(1)
    for i in range(PROBES):
        yield ((first + np.uint64(i) * step) >> np.uint64(8)) % size


def filter_segment(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Bloom filter of keys at each level from 1 to their own."""
    size = max(int(level.sum()) * BITS, 64)
    bits = np.zeros(size, bool)
    for j in range(1, int(level.max(initial=0)) + 1):
        for at in _positions(keys[level >= j], j, np.uint64(size)):
            bits[at] = True
    return bits


def held_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Levels of keys in a segment, by probing upwards until a level is missing."""
    out, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for j in range(1, 200):
        held = np.ones(len(left), bool)
        for at in _positions(keys[left], j, np.uint64(len(bits))):
            held &= bits[at]
        left = left[held]
        if not len(left):
            break
        out[left] = j
    return out


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`token_hashes`, for all texts of a block."""
    tokens, lengths = [], []
    for low, high in words.steps(table["text"]):
        own, firsts = token_hashes(*words.text_buffer(table["text"].slice(low, high - low)))
        tokens.append(own)
        lengths.append(np.diff(firsts))
    return np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])


def _places(tokens: np.ndarray, n: int) -> np.ndarray:
    """Places of each token's pair; the buckets of pairs follow the ``n`` buckets of words."""
    return blocks.place(pair_hashes(tokens), n) + np.uint64(n << 32)


def _answers(packs: DataFrame, n: int) -> DataFrame:
    """For each pack the training counts of its words, or the levels of its pairs, in the pack's order.

    One row of each bucket also has the number of words met in training, and of those met once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        items, pairs = rows["items"].to_pylist(), rows["bucket"][0].as_py() >= n
        names, counts, back = blocks.summed(items, rows["counts"].to_pylist(), whole=not pairs)
        if pairs:
            names, level = names.astype(np.uint64), levels(counts)
            found, kinds, once = held_levels(filter_segment(names[level > 0], level[level > 0]), names)[back], 0, 0
        else:
            found, kinds, once = counts.astype("<i8")[back], int((counts > 0).sum()), int((counts == 1).sum())
        at = 0
        for bucket, block, own in zip(rows["bucket"].to_pylist(), rows["block"].to_pylist(), items):
            end = at + len(own) // (4 if pairs else 8)
            yield pa.RecordBatch.from_pydict({"bucket": [bucket], "block": [block], "found": [found[at:end].tobytes()],
                                              "kinds": [0 if at else kinds], "once": [0 if at else once]})
            at = end

    return packs.groupBy("bucket").applyInArrow(run, "bucket bigint, block bigint, found binary, kinds bigint, once bigint")


def _pair_weight(number: np.ndarray, gain: np.ndarray) -> float:
    """The share of pair probabilities that makes tokens likeliest, from their number by the gain that pairs bring."""
    weight = 0.3
    for _ in range(200):
        weight = float((number * weight * gain / (weight * gain + 1 - weight)).sum() / max(number.sum(), 1))
    return min(max(weight, 1e-4), 0.95)


def score_texts(docs: DataFrame, train: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all documents by a model of those whose boolean column ``train`` is true.

    Columns: ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (exact single-word counts plus a half) and ``score``, both log10 probabilities.
    """
    chosen = F.coalesce(F.col(train), F.lit(False))
    rows, n = blocks.in_blocks(docs, doc_id, text, train=chosen)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        tokens, firsts = _tokens(table)
        learned, block = np.repeat(table["train"].to_numpy(), np.diff(firsts)), table["block"][0].as_py()
        for items, whole in ((tokens, n), (_places(tokens, n), 0)):
            own, back = np.unique(items, return_inverse=True)
            yield blocks.packed(block, own, np.bincount(back, learned, len(own)), whole=whole)

    def meet(table: pa.Table, answers: pa.Table) -> pa.Table:
        """All that a document's scores need from its tokens, but for the totals of the corpus."""
        table, answers = table.combine_chunks(), answers.sort_by("bucket")
        tokens, firsts = _tokens(table)
        of_pairs = np.searchsorted(answers["bucket"].to_numpy(), n)
        found = answers["found"].to_pylist()
        own, back = np.unique(tokens, return_inverse=True)
        counts = np.empty(len(own), np.int64)
        counts[np.argsort(own % np.uint64(n), kind="stable")] = np.frombuffer(b"".join(found[:of_pairs]), "<i8")
        met = counts[back]
        level = np.frombuffer(b"".join(found[of_pairs:]), np.uint8)[np.unique(_places(tokens, n), return_inverse=True)[1]]
        before = np.concatenate([met[-1:], met[:-1]])  # the last token is an end, as is the one before the first
        # the pair's count rounded down over the history's: all followers sum to at most 1
        paired = np.minimum(BASE ** (level - 1.0) / np.maximum(before, 1), 1.0)
        gain = np.where((level > 0) & (met > 0) & (before > 0), paired / np.maximum(met, 1), 0.0)
        lengths, learned = np.diff(firsts), table["train"].to_numpy()
        # a pair met once was met here
        others = np.where(level > 1, gain, 0.0)[np.repeat(learned, lengths)]
        bins = np.bincount(np.digitize(np.log10(np.maximum(others, 1e-300)), _EDGES), minlength=len(_EDGES) + 1)
        tally = [int(lengths[learned].sum()), sum(answers["kinds"].to_pylist()), sum(answers["once"].to_pylist()), *bins.tolist()]
        ends = np.concatenate([[0], np.cumsum(gain > 0)])[firsts].astype(np.int32) * np.int32(4)
        gains = pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(ends), pa.py_buffer(gain[gain > 0].astype("<f4"))])
        return pa.table({
            "doc_id": table["doc_id"], "train": table["train"], "n_tokens": lengths,
            "n_known": np.add.reduceat((met > 0).astype(np.int64), firsts[:-1]),
            "half": np.add.reduceat(np.log10(met + 0.5), firsts[:-1]),
            "alone": np.add.reduceat(np.log10(np.maximum(met, 1)), firsts[:-1]), "gains": gains,
            "tally": pa.array([tally] + [None] * (len(table) - 1), pa.list_(pa.int64()))})

    kind = dict(rows.dtypes)["doc_id"]
    answers = _answers(rows.groupBy("block").applyInArrow(send, blocks.PACKED), n)
    summary = storage.stored(rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        meet, f"doc_id {kind}, train boolean, n_tokens bigint, n_known bigint, half double, alone double, gains binary, "
              "tally array<bigint>"), "language-model")

    tally = np.zeros(3 + len(_EDGES) + 1)
    for at, total in summary.select(F.posexplode("tally")).groupBy("pos").agg(F.sum("col")).collect():  # one row per place
        tally[at] = total
    n_tokens, n_words, once = (int(x) for x in tally[:3])
    new_word = (once + 1) / (n_tokens + 2)  # the share of tokens that were new when they came
    known = (1 - new_word) / max(n_tokens, 1)  # the probability of a known word, for each time it was met
    weight = _pair_weight(tally[3:], np.concatenate([[0.0], 10.0 ** _EDGES / known]))
    scale = np.log10(n_tokens + 0.5 * (n_words + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, met, half, alone = (batch[c].to_numpy() for c in ("n_tokens", "n_known", "half", "alone"))
            gains = batch["gains"].to_pylist()
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in gains], dtype=np.int64)])
            more = np.log10(1 + weight / (1 - weight) / known * np.frombuffer(b"".join(gains), "<f4").astype(float))
            paired = np.where(np.diff(ends) > 0, np.add.reduceat(np.append(more, 0.0), ends[:-1]), 0.0) if len(batch) else alone
            own = alone + met * np.log10(known) + (lengths - met) * np.log10(new_word) + lengths * np.log10(1 - weight) + paired
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "train": batch["train"], "n_tokens": lengths, "n_known": met,
                "train_tokens": np.full(len(batch), n_tokens), "base_score": half - lengths * scale, "score": own})

    return summary.drop("tally").mapInArrow(
        score, f"doc_id {kind}, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
