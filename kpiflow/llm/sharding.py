"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together. A sample of the
text groups, drawn in proportion to their bytes, gives quantile boundaries; these cut the order
into many ranges that are summed independently. Running sums within and across the ranges give
each group its exact place in the whole, and so its shard. Texts so frequent that they would
overfill a range are first subdivided by document id; only those may span shards.

Only built-in functions are used. A null text is empty; repeated rows each get a slot of their
own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.llm import storage


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of splitters at or below ``key``, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _range_of(key, splitters[:middle], first)).otherwise(
        _range_of(key, splitters[middle + 1:], first + middle + 1))


def shard_by_bytes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shards: int = 16,
                   ranges: int = 256, unit_bytes: int = 64 << 20) -> DataFrame:
    """``doc_id``, ``size`` (bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` (gapless in the shard).

    ``ranges`` is the number of ranges aimed at. A text that holds more than a hundredth of a shard
    is subdivided into units of at most that share and about ``unit_bytes``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = storage.stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + F.lit(1).cast("bigint")).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("key")), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // (shards * 100))
    # at most 100 texts per shard can hold that much, which bounds the broadcast
    hot = (rows.groupBy("key").agg(F.sum("size").alias("held")).filter(F.col("held") > share)
           .select("key", F.ceil(F.col("held") / min(share, unit_bytes)).alias("units")))
    rows = rows.join(F.broadcast(hot), "key", "left").withColumn(
        "unit", F.when(F.col("units").isNotNull(), F.pmod(F.xxhash64("doc_id", F.lit(1)), "units")).otherwise(0)).drop("units")
    units = storage.stored(rows.groupBy("key", "unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("docs")), "shard-units")

    draw = F.pmod(F.xxhash64("key", "unit", F.lit(2)), F.lit(1 << 30)) / float(1 << 30)
    drawn = units.filter(draw * float(max(total, 1)) < F.col("bytes") * float(8 * ranges))
    sample = drawn.agg(F.sort_array(F.collect_list("key"))).first()[0]  # about 8 keys per range
    splitters = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    placed = units.withColumn("range", _range_of(F.col("key"), splitters))
    sums = placed.groupBy("range").agg(F.sum("bytes").alias("bytes"))  # one row per range
    before = sums.select("range", (F.sum("bytes").over(Window.orderBy("range")) - F.col("bytes")).alias("range_start"))
    ordered = Window.partitionBy("range").orderBy("key", "unit")
    middle = F.col("range_start") + F.sum("bytes").over(ordered) - F.col("bytes") / 2
    placed = placed.join(F.broadcast(before), "range").withColumn(
        "shard", F.least(F.floor(middle * shards / float(max(total, 1))), F.lit(shards - 1)).cast("int"))

    counts = placed.groupBy("shard", "range").agg(F.sum("docs").alias("docs"))  # a range meets few shards
    first = counts.select("shard", "range", (F.sum("docs").over(Window.partitionBy("shard").orderBy("range")) - F.col("docs")).alias("first"))
    inside = Window.partitionBy("range", "shard").orderBy("key", "unit")
    placed = placed.join(F.broadcast(first), ["shard", "range"]).select(
        "key", "unit", "shard", (F.col("first") + F.sum("docs").over(inside) - F.col("docs")).alias("first"))

    own = F.row_number().over(Window.partitionBy("key", "unit").orderBy("doc_id")) - 1
    return rows.withColumn("own", own).join(placed, ["key", "unit"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("own")).alias("slot"))
