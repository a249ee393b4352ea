"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

The vocabularies meant here drop white space and never let a token cross it, so a text's
ids are the ids of its parts in turn. Each distinct part is encoded by the library once per
worker process and then looked up by its hash. Texts holding the marker ``<|``, which may
spell a special token, always go through the library whole.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left

import numpy as np

from kpiflow.llm import words

#: Distinct parts that a worker process keeps; beyond it the table starts anew.
KEPT_PARTS = 800_000
_GROUP = 64
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(","), ord(".")]] = True


def vocabulary(path: str | None = None) -> str:
    """Content of the vocabulary file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts; one per process and vocabulary, through :func:`encoder`."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content)
        self.known: dict[int, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, parts: dict[int, str]) -> None:
        """Encode new parts, many to a call; each token's place in the call's text tells its part."""
        hashes, texts = list(parts), list(parts.values())
        for i in range(0, len(texts), _GROUP):
            group = texts[i:i + _GROUP]
            found = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            ids, at, cuts = array("I", found.ids).tobytes(), [a for a, _ in found.offsets], [0]
            end = 0
            for text in group:
                end += len(text) + 1
                cuts.append(bisect_left(at, end, cuts[-1]))
            self.known.update((h, ids[4 * a:4 * b]) for h, a, b in zip(hashes[i:i + _GROUP], cuts, cuts[1:]))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the id ``end``, and the index of each text's first id."""
        starts, ends, firsts = words.find_words(data, offsets, words.NOT_SPACE)
        # a comma or full stop after an ASCII letter begins a part of its own, so that "word," and "word" share one
        cuts = np.flatnonzero(_STOP[data[1:]] & _LETTER[data[:-1]]) + 1
        cuts = np.setdiff1d(cuts, offsets, assume_unique=False)
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        firsts = np.searchsorted(starts, offsets)
        hashes = words.span_hashes(data, starts, ends)
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        new = {h: bytes(data[starts[i]:ends[i]]).decode() for h, i in zip(keys, at.tolist()) if h not in self.known}
        self._learn(new)
        found = [self.known[h] for h in keys]
        flat = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[back]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(begins[back] - total[:-1], counts) + np.arange(total[-1])]
        bounds = total[firsts]
        if b"<|" in data.tobytes():
            ids, bounds = self._with_markers(data, offsets, ids, bounds)
        return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))

    def _with_markers(self, data, offsets, ids, bounds):
        rows = []
        for i in range(len(offsets) - 1):
            text = data[offsets[i]:offsets[i + 1]].tobytes()
            rows.append(np.frombuffer(self._ids(text.decode()), np.uint32) if b"<|" in text else ids[bounds[i]:bounds[i + 1]])
        return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])


_encoders: dict[int, Encoder] = {}


def encoder(content: str) -> Encoder:
    """The process's encoder for a vocabulary's content."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = Encoder(content)
    return _encoders[key]
