"""Reading trip deliveries whose file layout changed over the years as one table.

Columns are matched by name whatever their case, missing ones are null, and numbers take their declared
type. Times stored without a time zone are UTC clock times, whatever the session's time zone is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.sources.schemas import TRIPS_SCHEMA


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, in its order and with its types; a value that does not fit is null."""
    own = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(own[f.name.lower()]).try_cast(f.dataType) if f.name.lower() in own
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])


def read_deliveries(spark: SparkSession, folders: list[str], schema: T.StructType = TRIPS_SCHEMA) -> DataFrame:
    """All rows of the Parquet folders; folders of one layout are read by one scan."""
    layouts: dict[str, tuple[T.StructType, list[str]]] = {}
    for folder in folders:
        stored = spark.read.parquet(folder).schema
        layouts.setdefault(stored.json(), (stored, []))[1].append(folder)
    if not layouts:
        return spark.createDataFrame([], schema)
    parts = []
    for stored, same in layouts.values():
        # read as an instant, a time without a zone keeps its clock time in UTC
        instants = T.StructType([T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
                                 for f in stored])
        parts.append(conform_columns(spark.read.schema(instants).parquet(*same), schema))
    return reduce(DataFrame.unionByName, parts)
