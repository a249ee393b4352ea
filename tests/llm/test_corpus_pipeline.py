"""The pipeline's stages on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

KIND = "doc_id bigint, text string, n_chars int, toxicity string, Secrets string, contamination string, component_id string"


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    draw = random.Random(9)
    plain = ["".join(draw.choice("lmnoprst") for _ in range(5)) for _ in range(500)]

    def text(n: int) -> str:
        return " ".join(draw.choices(plain, k=n))

    found: dict[int | None, str | None] = {i: text(60) for i in range(300)}
    for i in range(0, 300, 5):  # made-up insults
        found[i] = f"{found[i]} you zigzagger {text(4)}."
    passage = text(30)
    found |= {1001: found[1], 1002: found[1] + " more", 1003: f"{text(50)} {passage} {text(50)}",
              1004: text(40) + " password = abcdefghijkl1234", 1005: None, 1006: "", 1007: " \n", 1008: text(60_000),
              1009: passage, None: text(20)}
    return found


@pytest.fixture(scope="module")
def folder(spark, scratch, texts) -> str:
    base = os.path.join(scratch, "corpus", uuid.uuid4().hex)
    rows = [(i, t, None if t is None else len(t), "own", "own", "own", None) for i, t in texts.items()]
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (1006, None)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{base}/labels.parquet")
    items = [("a", texts[1009]), ("b", None), (None, "..."), ("c", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def kept(df) -> dict[int | None, str | None]:
    assert df.columns == [c.split()[0] for c in KIND.split(", ")]
    assert df.filter("toxicity != 'own' OR Secrets != 'own' OR contamination != 'own' OR n_chars != length(text)").count() == 0
    return {r.doc_id: r.text for r in df.collect()}


def test_stages_change_only_what_they_are_for(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    insulting = {i for i in range(0, 300, 5)}
    assert kept(pipeline.drop_toxic(spark, docs, folder)) == {i: t for i, t in texts.items() if i not in insulting}
    assert kept(pipeline.keep_one_of_similar(spark, docs, folder)) == {i: t for i, t in texts.items() if i not in (1001, 1002)}

    clean = kept(pipeline.remove_benchmark_passages(spark, docs, folder))
    assert {i for i in texts if clean[i] != texts[i]} == {1003, 1009}
    assert texts[1009] not in clean[1003] and len(clean[1003].split()) == 100 and not clean[1009].strip()

    hidden = kept(pipeline.redact_secrets(spark, docs, folder))
    assert {i for i in texts if hidden[i] != texts[i]} == {1004} and hidden[1004].endswith(" [secret]")


def test_whole_pipeline_and_empty_documents(spark, folder, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = pipeline.run(spark, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {i for i in texts if i in (None, 1005) or i > 1002 or (i < 300 and i % 5)}
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(F.lit(False))
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
