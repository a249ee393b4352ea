"""Language prediction: code lengths against a plain version, and accuracy on texts that were held out."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from kpiflow.llm.language_id import ORDER, learn_languages, name_language
from kpiflow.llm.queries import languages

#: Syllables of two languages made up for the tests.
SYLLABLES = {"aa": "ka to mi ne su ro li pa", "bb": "sch ung ver ich ein zu ßen ät"}


def plain_bits(training: list[str], text: str) -> float:
    """Code length of a text after the training texts, byte by byte."""
    followers: dict[bytes, Counter] = defaultdict(Counter)
    for t in training:
        data = bytes(ORDER) + t.lower().encode()
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                followers[data[i - k:i]][data[i]] += 1
    data, bits = bytes(ORDER) + text.lower().encode(), 0.0
    for i in range(ORDER, len(data)):
        for k in range(ORDER, -1, -1):
            seen = followers.get(data[i - k:i])
            if seen and data[i] in seen:
                bits -= math.log2(seen[data[i]] / (seen.total() + len(seen)))
                break
            if seen:
                bits -= math.log2(len(seen) / (seen.total() + len(seen)))
        else:
            bits += 8
    return bits


def written(lang: str, draw: random.Random) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 4))) for _ in range(draw.randint(3, 30)))


def test_scores_follow_from_the_code_lengths(spark):
    draw = random.Random(5)
    train = [(i, written(lang, draw), lang) for i, lang in enumerate(["aa", "bb"] * 15)]
    trees = learn_languages(spark.createDataFrame([*train, (98, None, "aa"), (99, "mi", None)], "doc_id bigint, text string, lang string"))
    assert list(trees) == ["aa", "bb"]
    asked = [written(draw.choice(["aa", "bb"]), draw)[:draw.choice([2, 5, 500])] for _ in range(40)] + ["É", "katoschung", "Katoschung"]
    rows = name_language(spark.createDataFrame([(t,) for t in asked], "text string"), trees).collect()
    for text, found in rows:
        a, b = (plain_bits([t for _, t, x in train if x == lang], text) for lang in ("aa", "bb"))
        assert found.lang == ("aa" if a <= b else "bb")
        assert found.score == pytest.approx(1 / (1 + 2 ** -abs(a - b)))


def test_texts_without_letters_empty_tables_and_clashing_columns(spark):
    kind = "doc_id bigint, text string, lang string, language string"
    train = spark.createDataFrame([(1, "ka to mi", "aa", None), (1, "ka to mi", "aa", None)], kind)
    trees = learn_languages(train)
    odd = spark.createDataFrame([(1, None, None, "x"), (2, "", None, None), (3, "12, 3!", "aa", None), (3, "12 x", "aa", None), (None, "ж" * 200_000, None, None)], kind)
    got = name_language(odd, trees)
    assert got.columns == ["doc_id", "text", "lang", "language"]
    assert sorted(r.language.lang for r in got.collect()) == ["aa", "aa", "und", "und", "und"]
    assert learn_languages(train.limit(0)) == {} and name_language(train.limit(0), trees).count() == 0
    assert {tuple(r.language) for r in name_language(odd, {}).collect()} == {("und", 0.0)}


def test_held_out_documents_are_named(spark, sf001):
    rows = languages(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    n, right = rows.selectExpr("count(*)", "count_if(lang = lang_pred)").first()
    assert n > 100 and right >= 0.97 * n
