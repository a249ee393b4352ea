"""Fields that JSON feed lines carry beyond the known ones.

They are kept beside the typed trip fields as a map of variants, so that nothing a sender adds is lost, whatever
its shape; a report over the stored lines then shows what there is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.operators.feed import FIELD_NAMES, parse_feed
from kpiflow.plans.lineage import materialize


def with_extras(feed: DataFrame) -> DataFrame:
    """Parsed lines with ``extra``, the unknown top-level fields of JSON lines by name; null if there are none."""
    parsed = parse_feed(feed, keep_raw=True)
    readable = F.when(F.col("parse_ok") & (F.col("fmt") == "json"), F.col("line"))
    fields = F.map_filter(F.from_json(readable, "map<string,variant>"), lambda k, _: ~k.isin(FIELD_NAMES))
    return parsed.withColumn("extra", fields).withColumn("extra", F.when(F.size("extra") > 0, F.col("extra"))).select(
        "line_id", "arrived_at", "fmt", "parse_ok", *FIELD_NAMES, "extra")


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "OBJECT", "object").when(kind == "ARRAY", "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number"))


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Every ``path`` below ``extra`` with the JSON types of its values and the number of lines that have them.

    A key inside an object adds ``.key`` to the path, the elements of a list add ``[]``. The walk goes down one
    level at a time, as deep as the lines do.
    """
    spark, found = lines.sparkSession, []
    level = lines.select("line_id", F.explode("extra").alias("path", "value"))
    while True:
        level = materialize(level.withColumn("value_type", _json_type(F.col("value"))))
        found.append(level.select("line_id", "path", "value_type").distinct())
        inner = level.filter(F.col("value_type").isin("object", "array"))
        if inner.isEmpty():
            break
        inside = inner.select("line_id", "path", F.col("value").alias("outer")).lateralJoin(spark.tvf.variant_explode(F.col("outer").outer()))
        step = F.when(F.col("key").isNull(), F.lit("[]")).otherwise(F.concat(F.lit("."), F.col("key")))
        level = inside.select("line_id", F.concat("path", step).alias("path"), "value")
    # a path made of a key with a dot may also be met a level deeper
    return reduce(DataFrame.unionByName, found).distinct().groupBy("path", "value_type").agg(F.count("*").alias("line_count"))
