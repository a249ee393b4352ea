"""Embedding links against all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kpiflow.llm import embedding_links
from kpiflow.llm.components import components
from kpiflow.llm.embedding_links import link_embeddings


@pytest.mark.parametrize("side", [2000, 150])
def test_links_match_all_pairs(spark, monkeypatch, side):
    monkeypatch.setattr(embedding_links, "SIDE", side)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((600, 24))
    near = centres[draw.integers(0, 80, 1500)] + 0.18 * draw.standard_normal((1500, 24))
    vectors = np.concatenate([centres, near, np.repeat(centres[:1], 300, 0)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    rows += [(len(vectors) + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    assert len(got) == len(rows)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links <= linked.sum(1)).all()
    assert links.sum() >= 0.97 * linked.sum()
    for i in range(len(vectors), len(rows)):
        assert (got[i].n_links, got[i].component_id) == (0, i)


def test_no_link_is_left_out(spark, monkeypatch):
    """Pairs just above the threshold are found even when hardly any of them share a filter."""
    monkeypatch.setattr(embedding_links, "EXPECTED", 1)
    monkeypatch.setattr(embedding_links, "CODES", 1)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((2200, 24))
    vectors = np.concatenate([centres, centres[:800] + 0.3 * draw.standard_normal((800, 24))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    assert want.sum() > 500
    assert [got[i] for i in range(len(vectors))] == want.tolist()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
