"""Token totals for every context limit from an exact histogram of document lengths.

Documents are counted by encoded length, first in each task and then overall. Suffix sums over the
histogram, of documents and of tokens beyond a length, answer every question about truncation without
another look at the text. A null or empty text has length 0; an empty table gives an empty histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.llm import tokens, words

#: Lengths that are summed together before the sums of all such spans are combined.
SPAN = 1024


def length_histogram(docs: DataFrame, *, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``length`` in tokens and ``n_docs``, the number of documents of exactly that length."""
    content = tokens.vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(content)
        for batch in batches:
            for low, high in words.steps(batch.column(0)):
                _, bounds = encoder.encode(*words.text_buffer(batch.column(0).slice(low, high - low)), 0)
                length, count = np.unique(np.diff(bounds) - 1, return_counts=True)  # less the end id
                yield pa.RecordBatch.from_pydict({"length": length, "n_docs": count})

    return docs.select(text).mapInArrow(run, "length bigint, n_docs bigint").groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """The histogram with its suffix sums, for each length taken as context limit.

    ``docs_beyond`` and ``tokens_beyond`` count the documents longer than the limit and all their tokens;
    ``docs_within`` those that fit; ``total_tokens`` is the corpus and ``kept_tokens`` what is left of it
    when each document is cut at the limit.
    """
    rows = histogram.withColumn("span", F.floor(F.col("length") / SPAN)).withColumn("tokens", F.col("length") * F.col("n_docs"))
    later = Window.orderBy(F.desc("span"))  # one row per span of lengths
    spans = rows.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    every = Window.partitionBy()
    spans = spans.select("span", (F.sum("d").over(later) - F.col("d")).alias("d"), (F.sum("t").over(later) - F.col("t")).alias("t"),
                         F.sum("d").over(every).alias("all_docs"), F.sum("t").over(every).alias("total_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("length"))
    return (rows.join(F.broadcast(spans), "span")
            .withColumn("docs_beyond", F.col("d") + F.sum("n_docs").over(longer) - F.col("n_docs"))
            .withColumn("tokens_beyond", F.col("t") + F.sum("tokens").over(longer) - F.col("tokens"))
            .select("length", "n_docs", "docs_beyond", "tokens_beyond", (F.col("all_docs") - F.col("docs_beyond")).alias("docs_within"),
                    "total_tokens", (F.col("total_tokens") - F.col("tokens_beyond") + F.col("length") * F.col("docs_beyond")).alias("kept_tokens")))


def kept_at(totals: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``, which need not be a length that occurs."""
    longer = totals.filter(F.col("length") > limit).agg(
        F.sum(F.col("n_docs") * (F.col("length") - limit)).alias("cut")).first()[0] or 0
    return (totals.agg(F.max("total_tokens")).first()[0] or 0) - longer


def length_quantile(totals: DataFrame, share: float) -> int | None:
    """The least length that at least ``share`` of all documents do not exceed."""
    return totals.filter(F.col("docs_within") >= share * (F.col("docs_within") + F.col("docs_beyond"))).agg(F.min("length")).first()[0]
