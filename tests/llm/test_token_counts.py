"""Token totals against plain sums over made-up texts."""

from __future__ import annotations

import os

import pytest

from kpiflow.llm import token_counts
from kpiflow.llm.token_counts import context_totals, kept_at, length_histogram, length_quantile


@pytest.mark.parametrize("span", [1024, 3])
def test_totals_match_plain_sums(spark, monkeypatch, span):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_counts, "SPAN", span)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "one"] + ["a few words, " * (i % 13) for i in range(60)] + ["long " * 3000]
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, length int").repartition(3)
    totals = context_totals(length_histogram(docs)).cache()
    assert {r.length for r in totals.collect()} == set(lengths)
    for r in totals.collect():
        assert r.n_docs == lengths.count(r.length)
        assert r.docs_beyond == sum(x > r.length for x in lengths) == len(lengths) - r.docs_within
        assert r.tokens_beyond == sum(x for x in lengths if x > r.length)
        assert r.kept_tokens == sum(min(x, r.length) for x in lengths) and r.total_tokens == sum(lengths)
    assert kept_at(totals, 7) == sum(min(x, 7) for x in lengths)
    assert length_quantile(totals, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]


def test_empty_table(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    totals = context_totals(length_histogram(spark.createDataFrame([], "text string")))
    assert totals.count() == 0 and kept_at(totals, 5) == 0 and length_quantile(totals, 0.5) is None
