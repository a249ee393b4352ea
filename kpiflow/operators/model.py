"""Fare estimation: a Spark ML regression of the base fare on trip features.

Features are distance and duration (missing or NaN values imputed with the
training median), one-hot pickup and drop-off zones, UTC pickup hour and the
licensed company. The model is a least-squares linear regression solved with
the normal equations: one distributed pass accumulates the (features x features)
Gram matrix, which stays small (a few hundred one-hot columns) however many
trips there are, so training costs one scan instead of one scan per iteration.
Training and scoring are Spark ML stages; nothing but that matrix is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.functions.expressions import utc_hour
from kpiflow.operators.enrich import attach_columns

LABEL = "base_passenger_fare"


def fare_features(trips: DataFrame, *keep: str) -> DataFrame:
    """Model inputs per trip, after the columns ``keep``; zone ids of NULL become 0, the unknown zone."""
    return trips.select(
        "trip_id", *keep,
        F.col("trip_miles").cast("double").alias("miles"),
        F.col("trip_time").cast("double").alias("seconds"),
        F.coalesce(F.col("PULocationID"), F.lit(0)).cast("double").alias("pu"),
        F.coalesce(F.col("DOLocationID"), F.lit(0)).cast("double").alias("do"),
        F.coalesce(utc_hour("pickup_datetime"), F.lit(0)).cast("double").alias("hour"),
        F.coalesce(F.col("hvfhs_license_num"), F.lit("")).alias("license"),
        F.col(LABEL).cast("double").alias("label"),
    )


def fare_pipeline() -> Pipeline:
    return Pipeline(stages=[
        Imputer(inputCols=["miles", "seconds"], outputCols=["miles_f", "seconds_f"], strategy="median"),
        StringIndexer(inputCol="license", outputCol="license_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["license_i", "hour", "pu", "do"],
                      outputCols=["license_v", "hour_v", "pu_v", "do_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["miles_f", "seconds_f", "license_v", "hour_v", "pu_v", "do_v"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0),
    ])


def finite(c) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def train_fare_model(train: DataFrame) -> PipelineModel:
    """Fits on rows with a finite fare."""
    rows = fare_features(train).filter(finite(F.col("label")))
    return fare_pipeline().fit(rows)


def predict_fares(model: PipelineModel, trips: DataFrame, *keep: str) -> DataFrame:
    """``trip_id``, the columns ``keep`` and a finite, non-negative ``predicted_fare`` per input row."""
    scored = model.transform(fare_features(trips, *keep))
    p = F.col("prediction")
    safe = F.when(finite(p), F.greatest(p, F.lit(0.0))).otherwise(F.lit(0.0))
    return scored.select("trip_id", *keep, safe.alias("predicted_fare"))


def fare_estimate(valid: DataFrame, split_at: str = "2021-07-01", *keep: str) -> DataFrame:
    """Trains on valid trips picked up before ``split_at`` (UTC) and predicts for the rest."""
    cut = F.try_make_timestamp(*[F.lit(int(x)) for x in split_at.split("-")], F.lit(0), F.lit(0), F.lit(0),
                               F.lit("UTC"))
    model = train_fare_model(valid.filter(F.col("pickup_datetime") < cut))
    return predict_fares(model, valid.filter(F.col("pickup_datetime") >= cut), *keep)


def fare_errors_by_borough_pair(valid: DataFrame, zones: DataFrame, split_at: str = "2021-07-01") -> DataFrame:
    """Size and direction of the fare estimate's error per pickup and drop-off borough, over later trips.

    A zone key listed more than once counts a trip once.
    """
    once = zones.dropDuplicates(["LocationID"])
    scored = fare_estimate(valid, split_at, "PULocationID", "DOLocationID", LABEL).filter(finite(F.col(LABEL)))
    placed = attach_columns(scored, once, "PULocationID", "LocationID", {"Borough": "pu_borough"})
    placed = attach_columns(placed, once, "DOLocationID", "LocationID", {"Borough": "do_borough"})
    error = F.col("predicted_fare") - F.col(LABEL)
    return placed.groupBy("pu_borough", "do_borough").agg(
        F.count("*").alias("test_trips"), F.avg(LABEL).alias("mean_fare"),
        F.avg(F.abs(error)).alias("mean_abs_error"), F.avg(error).alias("mean_error"))
