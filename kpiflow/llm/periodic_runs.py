"""Runs of words that repeat with a period, found on a grammar of each text.

A run is a stretch in which words ``period`` apart are equal, of at least two periods and ``LEAST``
words, that neither neighbouring word continues; its period is the smallest that fits.

Re-Pair turns the word ids of a text into a grammar: the most frequent pair of neighbouring symbols
becomes a new symbol, until no pair occurs twice; what is left is paired up neighbour by neighbour.
Every run crosses the middle of exactly one lowest symbol that contains it. So each distinct symbol is
searched once, for repetitions across its middle. They are carried to all places where the symbol
occurs, and those that lie inside a longer one of the same period are dropped.

All texts of a batch go through these steps together in numpy; no grammar reaches beyond its text. Memory
grows with the longest text, by about 200 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kpiflow.llm import words
from kpiflow.llm.word_arrays import word_array

#: Fewest words of a run.
LEAST = 12
#: Pairs of places that are compared at a time.
_STEP = 1 << 20
_RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
SCHEMA = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                       T.StructField("collapsed", T.StringType())])


def _symbols(ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, middle, end and name of every symbol occurrence of at least ``LEAST`` words, in the grammars of all texts."""
    n, texts = len(ids), np.diff(firsts)
    text = np.repeat(np.arange(len(texts)), texts)
    _, name, count = np.unique(text * (int(ids.max(initial=0)) + 1) + ids, return_inverse=True, return_counts=True)
    before, after = np.arange(-1, n), np.arange(1, n + 2)  # bounds of the symbols that end and start at a word
    bounds = np.zeros(n + 1, bool)
    bounds[1:n] = text[1:] == text[:-1]
    name = np.append(name, 0)
    rank, unused, found = np.zeros(n + 1, np.int64), len(count), []

    def join(middles: np.ndarray, names: np.ndarray) -> None:
        start, end = before[middles], after[middles]
        name[start], after[start], before[end], bounds[middles] = names, end, start, False
        large = end - start >= LEAST
        found.append((start[large], middles[large], end[large], names[large]))

    open_ = np.flatnonzero(bounds)
    often = count[name[:n]] > 1
    open_ = open_[often[open_ - 1] & often[open_]]
    while len(open_):
        pairs, kind, count = np.unique(name[before[open_]] << 32 | name[open_], return_inverse=True, return_counts=True)
        again = count[kind] > 1  # a pair met once stays so
        open_, kind = open_[again], kind[again]
        order = np.empty(len(pairs), np.int64)
        order[np.lexsort((words.mixed(pairs.astype(np.uint64)), count))] = np.arange(1, len(pairs) + 1)
        own = rank[open_] = order[kind]
        left, right = rank[before[open_]], rank[after[open_]]
        # of pairs that overlap, the more frequent is joined; of equal ones, every other
        first = left != own
        at = np.arange(len(own))
        even = (at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0
        chosen = even & (~first | (left < own)) & (right <= own)
        rank[open_] = 0
        join(open_[chosen], unused + kind[chosen])
        unused += len(pairs)
        open_ = open_[~chosen]
    open_ = np.flatnonzero(bounds)
    while len(open_):
        of = text[open_]
        chosen = (np.arange(len(of)) - np.searchsorted(of, of)) % 2 == 0
        join(open_[chosen], unused + np.arange(np.count_nonzero(chosen)))
        unused += len(open_)
        open_ = open_[~chosen]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


class _Stretches:
    """Lengths of equal stretches of words, from names for all stretches of 1, 4, 16, ... words."""

    def __init__(self, ids: np.ndarray, longest: int):
        self.levels = [(1, ids.astype(np.uint64))]
        while (width := self.levels[-1][0]) * 4 <= min(longest, 4096):
            part, size = self.levels[-1][1], len(ids) - 4 * width + 1
            names = part[:size]
            for k in range(1, 4):
                names = words.mixed(names * np.uint64(0x9E3779B97F4A7C15) + part[k * width:k * width + size])
            self.levels.append((4 * width, names))

    def equal(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on (or just before them, backwards), up to ``most``."""
        done = np.zeros(len(a), np.int64)
        for width, names in reversed(self.levels):
            open_ = np.flatnonzero(done + width <= most)
            while len(open_):
                to = -done[open_] - width if back else done[open_]
                open_ = open_[names[a[open_] + to] == names[b[open_] + to]]
                done[open_] += width
                open_ = open_[done[open_] + width <= most[open_]]
        return done


class _Places:
    """Where the same three words stand."""

    def __init__(self, ids: np.ndarray):
        x = ids.astype(np.uint64)
        grams = words.mixed(words.mixed(x[:-2] * np.uint64(0x9E3779B97F4A7C15) + x[1:-1]) + x[2:])
        order = np.argsort(grams, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = grams[order[1:]] != grams[order[:-1]]
        self.n = len(ids)
        self.kind = np.empty(len(order), np.int64)
        kind = np.cumsum(new) - 1
        self.kind[order] = kind
        self.sorted = kind * self.n + order
        self.often = np.bincount(kind, minlength=1)[self.kind] > 1

    def between(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index in ``self.sorted`` of the first place from ``low`` on that has the words at ``at``, and number below ``high``."""
        base = self.kind[at] * self.n
        first = np.searchsorted(self.sorted, base + low)
        return first, np.maximum(np.searchsorted(self.sorted, base + high) - first, 0)


def _across(ids: np.ndarray, longest: int, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Repetitions across the middles of symbols: symbol number, start, end and period.

    A repetition has a full period on one side of the middle. So the word beside the middle, and two of its
    neighbours on one side, stand again one period away; each such place gives a period to try.
    """
    if len(ids) < LEAST:
        return
    places, stretches = _Places(ids), _Stretches(ids, longest)
    for shift, lower in ((0, True), (-2, True), (-1, False), (-3, False)):
        at = middle + shift
        some = np.flatnonzero((at >= start) & (at + 3 <= end))
        some = some[places.often[at[some]]]
        low, high = (start[some], at[some]) if lower else (at[some] + 1, end[some] - 2)
        first, count = places.between(at[some], low, high)
        sums, i = np.cumsum(count), 0
        while i < len(some):
            j = max(i + 1, int(np.searchsorted(sums, (sums[i - 1] if i else 0) + _STEP, "right")))
            symbol = np.repeat(some[i:j], count[i:j])
            inner = np.arange(len(symbol)) - np.repeat(np.cumsum(count[i:j]) - count[i:j], count[i:j])
            place = places.sorted[np.repeat(first[i:j], count[i:j]) + inner] % places.n
            period = np.abs(place - at[symbol])
            fits = 2 * period <= end[symbol] - start[symbol]
            symbol, period = symbol[fits], period[fits]
            x = middle[symbol] - (period if lower else 1)
            high_ = x + period + stretches.equal(x, x + period, end[symbol] - x - period)
            low_ = x - stretches.equal(x, x + period, x - start[symbol], back=True)
            long = high_ - low_ >= np.maximum(LEAST, 2 * period)
            yield symbol[long], low_[long], high_[long], period[long]
            i = j


def find_runs(ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start, then period; a text's words are ``ids[firsts[i]:firsts[i + 1]]``."""
    start, middle, end, name = _symbols(ids, firsts)
    _, once, kind = np.unique(name, return_index=True, return_inverse=True)
    parts = list(_across(ids, int(np.diff(firsts).max(initial=0)), start[once], middle[once], end[once]))
    if not parts or not sum(len(p[0]) for p in parts):
        return (np.zeros(0, np.int64),) * 3
    symbol, low, high, period = (np.concatenate(x) for x in zip(*parts))
    # every occurrence of a symbol has its repetitions
    order = np.argsort(symbol, kind="stable")
    symbol, low, high, period = symbol[order], low[order], high[order], period[order]
    first, last = np.searchsorted(symbol, kind), np.searchsorted(symbol, kind, "right")
    count = last - first
    which = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    move = np.repeat(start - start[once][kind], count)
    low, high, period = low[which] + move, high[which] + move, period[which]
    # the smallest period of each stretch, then the longest stretches of each period
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    low, high, period = low[new], high[new], period[new]
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    reach = np.maximum.accumulate(high + period * (len(ids) + 1))
    outer = np.ones(len(low), bool)
    outer[1:] = (high + period * (len(ids) + 1))[1:] > reach[:-1]
    low, high, period = low[outer], high[outer], period[outer]
    order = np.lexsort((period, low))
    return low[order], high[order], period[order]


def _work(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
    found, firsts = word_array(data, offsets, words.NOT_SPACE[data])
    ids = found.dictionary_encode().indices.to_numpy().astype(np.int64)
    low, high, period = find_runs(ids, firsts)
    of = np.searchsorted(firsts, low, "right") - 1
    runs: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    for text, a, b, p in zip(of.tolist(), (low - firsts[of]).tolist(), (high - low).tolist(), period.tolist()):
        runs[text].append({"start": a, "length": b, "period": p})
    change = np.bincount(low + period, minlength=len(ids) + 1) - np.bincount(high, minlength=len(ids) + 1)
    kept = np.cumsum(change)[:-1] == 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[firsts]
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found.filter(pa.array(kept)).cast(pa.string()))
    return {"n_words": np.diff(firsts), "runs": runs, "collapsed": pc.binary_join(lists, " ").to_pylist()}


def mark_runs(docs: DataFrame, *, text: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, all ``runs`` of the text, and the text ``collapsed``.

    Words are separated by white space and equal only if spelled alike. A run has ``start`` (word number
    from 0), ``length`` and ``period``; runs come by start, then period. The collapsed text keeps each run's
    first period and drops its repetitions; its words are joined by single spaces.

    A null, empty or blank text has no words, no runs and an empty collapsed text. Repeated rows each get
    their result, an empty table gives an empty table, and a column named like ``into`` is replaced.
    """
    return words.annotate(docs, text, into, SCHEMA, _work)
