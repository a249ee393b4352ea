"""Spelling variants against a comparison of all pairs of words, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kpiflow.llm import spelling_variants
from kpiflow.llm.spelling_variants import group_variants

LETTERS = "aeinrstéÀß"


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts: list[str | None]) -> set[tuple]:
    found = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v.encode())) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def corpus(seed: int) -> list[str | None]:
    """Frequent words, rarer misspellings of them, and misspellings of those."""
    draw, texts = random.Random(seed), [None, "", "Éé 12", "x" * 70_000 + " " + "x" * 70_001, "x" * 70_000 + " " + "X" * 70_001]
    for _ in range(60):
        word, times = "".join(draw.choices(LETTERS, k=draw.randint(6, 9))), draw.choice([2, 30, 600])
        while times > 1:
            texts.append(" ".join([draw.choice([word, word.capitalize() if word[0].isascii() else word])] * times))
            at, change = draw.randrange(len(word)), draw.choice(["", *LETTERS])
            word, times = word[:at] + change + word[at + draw.randint(0, 1):], times // draw.choice([3, 10, 20])
    return texts


@pytest.mark.parametrize("seed, most", [(1, 50_000), (2, 20), (3, 1)])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, seed, most):
    monkeypatch.setattr(spelling_variants, "SUBTREE_WORDS", most)
    texts = corpus(seed)
    got = group_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)).collect()
    want = plain(texts)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.root != r.form for r in got if r.form)


def test_searches_in_small_steps_find_the_same(spark, monkeypatch):
    words = ["".join(w) for w in {tuple(random.Random(i).choices("abe", k=7)) for i in range(900)}]
    import pyarrow as pa
    table = pa.table({"word": words, "n": [2] * len(words), "home": [True] * len(words)})
    whole = spelling_variants._near_in_subtree(table)
    monkeypatch.setattr(spelling_variants, "_STEP", 100)
    assert spelling_variants._near_in_subtree(table).equals(whole)
    near = {r["word"]: r["n_near"] for r in whole.to_pylist()}
    assert all(near.get(w, 0) == sum(one_apart(w, v) for v in words) for w in words[:100])


def test_an_empty_table_has_no_words(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
