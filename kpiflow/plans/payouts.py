"""Driver payouts matched with the pay due, between tables stored for being matched again and again.

Both tables are stored once in buckets of the trip id, sorted, in Spark's catalog. A match then reads bucket by
bucket; neither table is redistributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest difference between due and paid that is not reported.
TOLERANCE = 0.005


def store_for_matching(rows: DataFrame, table: str, path: str, buckets: int, key: str = "trip_id") -> None:
    """Stores ``rows`` under ``path`` as the catalog table ``table``; tables matched with each other need equal ``buckets``.

    Choose them so that a bucket of the larger table has a few hundred megabytes.
    """
    # one task writes a bucket, in one file
    rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).format("parquet").saveAsTable(table)


def unmatched_payouts(spark: SparkSession, trips_table: str, payouts_table: str) -> DataFrame:
    """Trips whose payouts (``trip_id``, ``amount``) differ from their ``driver_pay``, and payouts without a trip.

    Copies of a trip count once. A trip without a usable pay is due nothing.
    """
    due = spark.table(trips_table).groupBy("trip_id").agg(F.first("driver_pay").alias("due"))
    paid = spark.table(payouts_table).groupBy("trip_id").agg(F.sum("amount").alias("paid"), F.count("*").alias("payouts"))
    both = due.join(paid, "trip_id", "full").withColumns({"paid": F.coalesce("paid", F.lit(0.0)), "payouts": F.coalesce("payouts", F.lit(0))})
    owed = F.coalesce(F.nanvl("due", F.lit(0.0)), F.lit(0.0))
    return both.filter(F.abs(owed - F.col("paid")) >= TOLERANCE).select("trip_id", "due", "paid", F.col("payouts").cast("bigint").alias("payouts"))
