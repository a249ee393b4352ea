"""Removal of test items from training documents with a suffix automaton.

The normalised words of all test items form one generalised suffix automaton. Each
document's words stream through it; the automaton gives, at every word, the longest run
ending there that some item contains. Runs of at least ``window`` words, and complete
shorter items, are hits. A document whose hits reach the coverage limit is contaminated,
and ``clean_text`` is its text without them.

Texts without words (null, empty, punctuation only) have no hits and stay as they are. An
item without words matches nothing; equal items all count. Repeated documents are judged
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from kpiflow.llm import words

RESULT = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("longest", LongType()),
    StructField("item_ids", ArrayType(StringType())), StructField("contaminated", BooleanType()),
    StructField("clean_text", StringType())])

#: Words of items in one automaton; larger benchmarks use several, so each broadcast is bounded.
AUTOMATON_WORDS = 50_000


class SuffixAutomaton:
    """All runs of words of some items; a state stands for runs that end at the same places."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, list[str]] = {}
        self.whole: dict[int, list[str]] = {}
        self.near: list[int] = []

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, above: int, word: int, state: int) -> int:
        """The part of ``state`` whose runs are at most one word longer than those of ``above``."""
        if self.length[state] == self.length[above] + 1:
            return state
        part = self._state(self.length[above] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = part
        while above >= 0 and self.next[above].get(word) == state:
            self.next[above][word] = part
            above = self.link[above]
        return part

    def add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, above = self._state(self.length[last] + 1, 0, {}), last
            while above >= 0 and word not in self.next[above]:
                self.next[above][word] = new
                above = self.link[above]
            if above >= 0:
                self.link[new] = self._split(above, word, self.next[above][word])
            last = new

    def finish(self, items: list[tuple[str, list[int]]]) -> None:
        """Note the items of each state, once all of them are added."""
        for name, item in items:
            state, seen = 0, set()
            for word in item:
                state = at = self.next[state][word]
                while self.length[at] >= self.window and at not in seen:
                    seen.add(at)
                    self.items.setdefault(at, []).append(name)
                    at = self.link[at]
            if len(item) < self.window:
                self.whole.setdefault(state, []).append(name)
        self.near = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            above = self.link[state]
            self.near[state] = state if state in self.whole else self.near[above] if above >= 0 else -1

    def stream(self, document: list[int]) -> Iterator[tuple[int, int, int, list[str]]]:
        """For each word: its place, the longest match ending there, the words hit back from there, the items."""
        state, length = 0, 0
        for i, word in enumerate(document):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            hit, found = 0, []
            if length >= self.window:
                hit, at = length, state
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                found += self.items[at]
            at = self.near[state]
            if at >= 0 and self.length[at] > length:
                at = self.near[self.link[at]]
            while at >= 0:
                hit = max(hit, self.length[at])
                found += self.whole[at]
                at = self.near[self.link[at]]
            yield i, length, hit, found


class _Index:
    """An automaton, with sorted word and word-pair tables that pass over text no item shares."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.vocabulary = np.unique(np.concatenate([h for _, h in items]))
        numbered = [(name, np.searchsorted(self.vocabulary, h)) for name, h in items]
        self.pairs = np.unique(np.concatenate([w[:-1] * len(self.vocabulary) + w[1:] for _, w in numbered]))
        self.shortest = min(window, *(len(w) for _, w in numbered))
        self.automaton = SuffixAutomaton(window)
        listed = [(name, w.tolist()) for name, w in numbered]
        for _, w in listed:
            self.automaton.add(w)
        self.automaton.finish(listed)

    def runs(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers, and bounds of the runs whose neighbouring words all follow each other in some item."""
        numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[numbers] == hashes
        at = np.flatnonzero(known[:-1] & known[1:])
        pairs = numbers[at] * len(self.vocabulary) + numbers[at + 1]
        linked = np.zeros(len(hashes), bool)
        if len(self.pairs):
            linked[at] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        ends = firsts[1:][firsts[1:] > 0] - 1
        linked[ends] = False
        begins = known & ~np.concatenate([[False], linked[:-1]])
        lows, highs = np.flatnonzero(begins), np.flatnonzero(known & ~linked) + 1
        long = highs - lows >= self.shortest
        return numbers, lows[long], highs[long]


def _indexes(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[_Index]:
    group, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        data, offsets = words.text_buffer(pa.array([row[1]], pa.string()))
        starts, ends, _ = words.find_words(data, offsets, words.ALPHANUMERIC)
        if len(starts):
            group.append((row[0], words.span_hashes(data, starts, ends)))
            size += len(starts)
        if size >= AUTOMATON_WORDS:
            yield _Index(group, window)
            group, size = [], 0
    if group:
        yield _Index(group, window)


def _judge(indexes: list[_Index], coverage: float, data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
    starts, ends, firsts = words.find_words(data, offsets, words.ALPHANUMERIC)
    n = len(offsets) - 1
    counts = np.diff(firsts)
    hit = np.zeros(len(starts), bool)
    longest = np.zeros(n, np.int64)
    found: dict[int, set[str]] = {}
    hashes = words.span_hashes(data, starts, ends)
    for index in indexes if len(starts) else []:
        numbers, lows, highs = index.runs(hashes, firsts)
        for low, high in zip(lows.tolist(), highs.tolist()):
            doc = int(np.searchsorted(firsts, low, "right")) - 1
            for i, length, back, names in index.automaton.stream(numbers[low:high].tolist()):
                longest[doc] = max(longest[doc], length)
                if back:
                    hit[low + i + 1 - back:low + i + 1] = True
                    found.setdefault(doc, set()).update(names)
    hits = np.concatenate([[0], np.cumsum(hit)])
    hits = hits[firsts[1:]] - hits[firsts[:-1]]
    contaminated = (hits > 0) & (hits >= coverage * counts)
    clean = []
    for doc in range(n):
        text = data[offsets[doc]:offsets[doc + 1]].tobytes()
        if contaminated[doc]:
            text = _without(text, hit[firsts[doc]:firsts[doc + 1]], starts[firsts[doc]:firsts[doc + 1]] - offsets[doc],
                            ends[firsts[doc]:firsts[doc + 1]] - offsets[doc])
        clean.append(text.decode())
    return {"n_words": counts, "n_hit": hits, "longest": longest, "contaminated": contaminated,
            "item_ids": [sorted(x for x in found.get(d, ()) if x is not None) for d in range(n)], "clean_text": clean}


def _without(text: bytes, hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The text less each run of hit words, from its first word to its last."""
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    parts, at = [], 0
    for low, high in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
        parts.append(text[at:starts[low]])
        at = ends[high - 1]
    return b"".join([*parts, text[at:]])


def decontaminate(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 13, coverage: float = 0.05,
                  into: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``into``: words, hit words, longest match, item ids, verdict and clean text.

    A word is hit inside ``window`` consecutive words of an item, or inside a whole item that is
    shorter. ``contaminated`` holds when hits exist and make at least ``coverage`` of the words.
    ``clean_text`` differs from the text for contaminated documents only (a null reads as empty).
    """
    sc = docs.sparkSession.sparkContext
    shared = [sc.broadcast(index) for index in _indexes(items, item_id, item_text, window)]

    def work(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        return _judge([b.value for b in shared], coverage, data, offsets)

    return words.annotate(docs, text, into, RESULT, work)
