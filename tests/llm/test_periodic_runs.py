"""Periodic runs against a plain search of every period, on words made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from kpiflow.llm.periodic_runs import mark_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(12, 2 * period) and j > i:
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((i, n, p) for (i, n), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for i, n, p in runs for k in range(i + p, i + n)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def texts() -> list[str | None]:
    draw = random.Random(11)
    fibonacci = ["a", "ab"]
    while len(fibonacci) < 13:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = " ".join("xy"[bin(i).count("1") & 1] for i in range(3000))
    out: list[str | None] = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "A a " * 12, " ".join(fibonacci[-1]), thue_morse,
                             thue_morse, "é b c\x1cd " * 9, "x" * 100_000, "l o n g " * 4_000]
    for _ in range(80):
        part = [draw.choice("abcdefgh"[:draw.choice([2, 8])]) for _ in range(draw.randint(1, 60))]
        words = (part * draw.randint(1, 6) + draw.choices("abc", k=draw.randint(0, 9))) * draw.randint(1, 3)
        out.append(draw.choice([" ", "\n", " \t"]).join(words))
    return out


def test_runs_equal_those_of_a_plain_search(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.repetition for r in mark_runs(docs).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        words = WORD.findall(text or "")
        runs = runs_of(words) if len(set(words)) != 4 or len(words) < 9_000 else [(0, len(words), 4)]
        assert [tuple(r) for r in got[doc].runs] == runs, doc
        assert (got[doc].n_words, got[doc].collapsed) == (len(words), collapsed(words, runs)), doc


@pytest.mark.parametrize("rows", [[], [(1, "a b " * 6, "kept"), (1, "a b " * 6, "kept"), (None, None, None)]])
def test_empty_tables_repeated_rows_and_clashing_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, repetition string").selectExpr("*", "repetition AS period")
    got = mark_runs(docs)
    assert got.columns == ["doc_id", "text", "period", "repetition"]
    assert sorted(len(r.repetition.runs) for r in got.collect()) == ([0, 1, 1] if rows else [])
