"""Dimension enrichment: attach zone attributes to trips.

The zone lookup is a small fixed-size table, so the default plan broadcasts it
and the join runs map-side with no shuffle of the fact table. The broadcast is
used only after a bounded check proves the dimension small (``limit(n+1).count()``
reads at most n+1 rows). A larger dimension falls back to a shuffle join in
which hot keys are salted: one pickup zone can carry a large share of all
trips, so its fact rows are spread over several salt values and its dimension
rows are copied once per salt. Other keys keep salt 0 and are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 100_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return dim.limit(max_rows + 1).count() <= max_rows


# A key holding more than this share of the fact rows is salted in a shuffle join.
HOT_KEY_SHARE = 0.01
SALTS = 32


def hot_keys(fact: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys carrying more than ``share`` of the rows; there are at most 1/share of them.

    One partially aggregated count per key; only keys above the share (at most
    1/share of them) reach the driver.
    """
    counts = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    hot = counts.filter(F.col("_n") > F.lit(share * total))
    return [r[0] for r in hot.collect()]


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                     keys: list, salts: int = SALTS) -> DataFrame:
    """Shuffle left join with the listed hot keys spread over ``salts`` salt values.

    A fact row's salt is a hash of the whole row, so it is the same on every
    retry; a dimension row of a hot key is copied once per salt, any other row
    once with salt 0. Results equal the plain left join.
    """
    hot = F.lit(keys) if keys else F.array().cast("array<bigint>")
    # NULL keys match nothing, so they are spread without copying any dimension row
    f_salt = F.when(F.col(fact_key).isNull() | F.array_contains(hot, F.col(fact_key)),
                    F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))).otherwise(F.lit(0))
    f = fact.withColumn("__salt", f_salt.cast("int"))
    d_salts = F.when(F.array_contains(hot, F.col(dim_key)), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0)))
    d = dim.withColumn("__dsalt", F.explode(d_salts))
    cond = (f[fact_key] == d[dim_key]) & (f["__salt"] == d["__dsalt"])
    return f.join(d, cond, "left").drop("__salt", "__dsalt")


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str = "PULocationID",
                   dim_key: str = "LocationID", broadcast: bool | None = None,
                   max_broadcast_rows: int = BROADCAST_ROW_LIMIT, salt_hot_keys: bool = True) -> DataFrame:
    """Left equi-join keeping every fact row and all columns of both sides.

    A fact row matching k dimension rows appears k times (a repeated key multiplies
    trips); an unmatched or NULL key gives one row with NULL dimension columns.
    ``broadcast=None`` decides by the bounded size check; without a broadcast,
    hot keys are salted unless ``salt_hot_keys`` is off.
    """
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    if broadcast:
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], "left")
    if salt_hot_keys:
        return salted_left_join(fact, dim, fact_key, dim_key, hot_keys(fact, fact_key))
    return fact.join(dim, fact[fact_key] == dim[dim_key], "left")


def attach_columns(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   columns: dict[str, str], broadcast: bool | None = None) -> DataFrame:
    """Left join that brings only selected dimension columns, renamed ``{dim_col: new_name}``.

    Used when a fact table joins the same dimension twice (pickup and drop-off).
    """
    slim = dim.select(F.col(dim_key).alias("__k"), *[F.col(c).alias(n) for c, n in columns.items()])
    return join_dimension(fact, slim, fact_key, "__k", broadcast=broadcast).drop("__k")


def duplicate_keys(dim: DataFrame, key: str = "LocationID") -> DataFrame:
    """Keys listed on more than one row; such keys multiply fact rows in every join."""
    return (dim.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))
