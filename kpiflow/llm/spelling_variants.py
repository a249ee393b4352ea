"""Spelling variants of frequent words, found in tries of letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A trie holds the
words by length, then by how often each group of ``GROUPS`` occurs in them. A near word's counts differ by
at most one more in one group (surplus) and one fewer in another (deficit). So a search goes down the trie
depth first, follows equal counts freely and spends each of the two once; the words of the leaves it
reaches are compared letter by letter.

Words lie in subtrees by their first counts, one task a subtree, and visit the subtrees that their budget
reaches from the top. The cut moves down as the vocabulary grows, until no subtree has more than
``SUBTREE_WORDS`` words of its own. Of a pair, only the shorter word, or the one with the surplus, searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm import storage, words
from kpiflow.llm.word_arrays import word_array

#: Letter groups in the order of the trie's levels; all other letters form one more group.
GROUPS = ("e", "a", "i", "t", "n", "o", "r", "s", "l", "h", "d", "c", "u", "m", "gj", "pq", "fv", "bw", "yz", "kx")
LEVELS = len(GROUPS) + 1
SUBTREE_WORDS = 50_000
#: Search states, and pairs of words, that are worked on at a time.
_STEP = 1 << 19
_LEAD = 0xC3  # first of the two bytes of the letters from U+00C0 to U+00FF
_GROUP = np.full(256, len(GROUPS))
for _number, _letters in enumerate(GROUPS):
    _GROUP[list(_letters.encode())] = _number
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), _LEAD]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = words.mixed(np.arange(1, LEVELS + 2, dtype=np.uint64)).view(np.int64) | 1


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' letters, a byte each, and where each word starts (one more at the end)."""
    data, offsets = words.text_buffer(column)
    kept = data != _LEAD
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def _paths(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Length and group counts of each word, a row each."""
    n, lengths = len(starts) - 1, np.diff(starts)
    cells = np.repeat(np.arange(n) * LEVELS, lengths) + _GROUP[letters]
    return np.column_stack([lengths, np.bincount(cells, minlength=n * LEVELS).reshape(n, LEVELS)])


def count_words(docs: DataFrame, *, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and its number ``n`` in all texts, for words of enough letters and occurrences.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            for low, high in words.steps(column, 4 * words.STEP_BYTES):
                data, offsets = words.text_buffer(column.slice(low, high - low))
                inside = _LETTER[data]
                inside[1:] |= data[:-1] == _LEAD
                found, _ = word_array(_LOWER[data], offsets, inside)
                found = found.filter(pa.array(np.diff(_letters(found)[1]) >= least_length)).value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _visits(depth: int) -> list[np.ndarray]:
    """Changes of length and first counts by which a search may leave its own subtree."""
    unit = np.eye(depth + 1, dtype=np.int64)
    longer = [unit[0]] + [unit[0] + unit[i] for i in range(1, depth + 1)]
    return longer + [unit[i] for i in range(1, depth + 1)] + [unit[i] - unit[j] for i, j in combinations(range(1, depth + 1), 2)]


def _subtrees(paths: np.ndarray, depth: int) -> np.ndarray:
    return (paths[:, :depth + 1] * _MIX[:depth + 1]).sum(axis=1)


def _dealt(vocabulary: DataFrame, depth: int) -> DataFrame:
    """Each word in its own subtree (``home``) and in those that its search visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = _paths(*_letters(batch.column(0)))
            own = _subtrees(paths, depth)
            yield pa.RecordBatch.from_arrays([pa.array(own), *batch.columns, pa.array(np.ones(len(own), bool))], ["subtree", "word", "n", "home"])
            for change in _visits(depth):
                at = np.flatnonzero((paths[:, :depth + 1] + change >= 0).all(axis=1))
                there = own[at] + (change * _MIX[:depth + 1]).sum()
                yield pa.RecordBatch.from_arrays([pa.array(there), *(c.take(pa.array(at)) for c in batch.columns), pa.array(np.zeros(len(at), bool))],
                                                 ["subtree", "word", "n", "home"])

    return vocabulary.mapInArrow(run, "subtree bigint, word string, n bigint, home boolean")


def _cut(vocabulary: DataFrame) -> int:
    """The least depth at which no subtree has too many words, from 2 on."""
    for depth in range(2, LEVELS + 1):

        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree, n = np.unique(_subtrees(_paths(*_letters(batch.column(0))), depth), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(n)], ["subtree", "n"])

        sizes = vocabulary.select("word").mapInArrow(own, "subtree bigint, n bigint").groupBy("subtree").agg(F.sum("n").alias("n"))
        if (sizes.agg(F.max("n")).first()[0] or 0) <= SUBTREE_WORDS:
            break
    return depth


class CountTrie:
    """Words by their paths; a node is its number among those of its level."""

    def __init__(self, paths: np.ndarray, members: np.ndarray):
        order = np.lexsort(paths[members].T[::-1])
        self.members, node = members[order], np.zeros(len(members), np.int64)
        self.levels = []
        for counts in paths[self.members].T:
            keys, first, node = np.unique(node << 32 | counts, return_index=True, return_inverse=True)
            self.levels.append(keys)
        self.bounds = np.append(first, len(members))

    def search(self, paths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row of ``paths`` and a word that the budget reaches from it."""
        asks = np.arange(len(paths))
        none, one = np.zeros(len(asks), np.int64), np.ones(len(asks), np.int64)
        # searches wait with the level they have come to: who asks, node, surplus and deficit left
        waiting = [(0, asks, none, one, longer) for longer in (none, one)]
        while waiting:
            level, ask, node, surplus, deficit = waiting.pop()
            if level > LEVELS:
                yield from self._leaves(ask, node)
                continue
            if len(ask) > _STEP:
                half = len(ask) // 2
                waiting += [(level, *(x[part] for x in (ask, node, surplus, deficit))) for part in (slice(half), slice(half, None))]
                continue
            counts, found = paths[ask, level], []
            # the length comes first: longer words leave no deficit, words of equal length do
            moves = ((1, deficit == 0), (0, deficit == 1)) if level == 0 else ((0, None), (1, surplus == 1), (-1, (surplus == 0) & (deficit == 1) & (counts > 0)))
            for change, may in moves:
                at = np.arange(len(ask)) if may is None else np.flatnonzero(may)
                keys = node[at] << 32 | (counts[at] + change)
                to = np.minimum(np.searchsorted(self.levels[level], keys), len(self.levels[level]) - 1)
                there = self.levels[level][to] == keys
                at = at[there]
                found.append((ask[at], to[there], surplus[at] - (change > 0 and level > 0), deficit[at] - (change < 0)))
            waiting.append((level + 1, *(np.concatenate(x) for x in zip(*found))))

    def _leaves(self, ask: np.ndarray, node: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first, count = self.bounds[node], np.diff(self.bounds)[node]
        sums, i = np.cumsum(count), 0
        while i < len(ask):
            j = max(i + 1, int(np.searchsorted(sums, (sums[i - 1] if i else 0) + _STEP, "right")))
            own = count[i:j]
            inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            yield np.repeat(ask[i:j], own), self.members[np.repeat(first[i:j], own) + inner]
            i = j


def _one_apart(letters: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one letter tells ``b`` from ``a``; ``b`` is another word, as long or one letter longer."""
    length, longer = np.diff(starts)[a], np.diff(starts)[b] - np.diff(starts)[a]
    same = np.zeros(len(a), np.int64)
    for x, y, step in ((starts[a], starts[b], 1), (starts[a + 1] - 1, starts[b + 1] - 1, -1)):
        open_, k = np.arange(len(a)), 0
        while len(open_):
            open_ = open_[length[open_] > k]
            open_ = open_[letters[x[open_] + step * k] == letters[y[open_] + step * k]]
            same[open_] += 1
            k += 1
    return same >= length - 1 + longer


def _near_in_subtree(table: pa.Table) -> pa.Table:
    """For each word its near words here: their number, and the most frequent one, of equals the first by code points."""
    table = table.combine_chunks().sort_by([("n", "descending"), ("word", "ascending"), ("home", "descending")])
    word = table["word"].combine_chunks()
    code = word.dictionary_encode().indices.to_numpy()
    new = np.ones(len(code), bool)
    new[1:] = code[1:] != code[:-1]  # two subtrees may share a task
    table, word = table.filter(pa.array(new)), word.filter(pa.array(new))
    letters, starts = _letters(word)
    paths, home = _paths(letters, starts), np.flatnonzero(table["home"].to_numpy(zero_copy_only=False))
    near, best, leaf = np.zeros(len(paths), np.int64), np.full(len(paths), len(paths)), _subtrees(paths, LEVELS)
    if len(home):
        for a, b in CountTrie(paths, home).search(paths):
            other = (a < b) | (leaf[a] != leaf[b])  # words of equal counts find each other, and themselves
            a, b = a[other], b[other]
            close = _one_apart(letters, starts, a, b)
            a, b = a[close], b[close]
            near += np.bincount(a, minlength=len(near)) + np.bincount(b, minlength=len(near))
            np.minimum.at(best, a, b)
            np.minimum.at(best, b, a)
    met = np.flatnonzero(near)
    return pa.table({"word": word.take(pa.array(met)), "n_near": near[met], "form": word.take(pa.array(best[met])),
                     "form_n": table["n"].take(pa.array(best[met]))})


def group_variants(docs: DataFrame, *, text: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words of all texts with the form that each is probably a variant of.

    ``n`` counts a word and ``n_near`` its near words. ``form``, with its count ``form_n``, is the most frequent
    near word, of equally frequent ones the first by code points, if it is ``ratio`` times as frequent; else null.
    ``root`` follows the forms to the last; a word without a form is its own root.

    Null and empty texts have no words, repeated rows count each time, and an empty table gives no words.
    """
    vocabulary = storage.stored(count_words(docs, text=text, least_length=least_length, least_count=least_count), "words")
    found = _dealt(vocabulary, _cut(vocabulary)).groupBy("subtree").applyInArrow(
        _near_in_subtree, "word string, n_near bigint, form string, form_n bigint")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    rows = vocabulary.join(near, "word", "left")
    form = F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best.form"))
    rows = storage.stored(rows.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                      F.when(form.isNotNull(), -F.col("best.col1")).alias("form_n")), "variants")
    most = rows.agg(F.max("form_n")).first()[0] or 1
    roots = rows.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1, log10(most) / log10(max(ratio, 2)))))):  # each form is ratio times as frequent; steps double
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = storage.stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
