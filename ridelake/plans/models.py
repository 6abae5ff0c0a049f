"""Booking models trained with Spark MLlib on one row per booking.

* :func:`cancellation_risk` learns the chance that the customer cancels from what
  is known when the booking is made: vehicle type, hour and weekday, and the
  vehicle turnaround estimate (with a flag for when it is missing).
* :func:`booking_value` learns the fare from distance per vehicle type (a line per
  vehicle type through an interaction term) plus time of day.

Both train only on bookings dated before a cut-off and score those on or after
it. Training and scoring are distributed MLlib stages; nothing is collected.
The fitting passes read the training rows several times, so callers should hand
in written bookings (see :func:`ridelake.jobs.cancellation_risk_model`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = dt.date(2026, 10, 1)


def _time_features(df: DataFrame) -> DataFrame:
    return (df.withColumn("hour", F.coalesce(F.substring("booking_time", 1, 2).cast("double"), F.lit(12.0)))
              .withColumn("weekday", F.coalesce(((F.dayofweek("booking_date") + 5) % 7).cast("double"), F.lit(0.0)))
              .withColumn("vehicle", F.coalesce(F.col("vehicle_type"), F.lit("unknown"))))


def _split(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    c = F.lit(cutoff)
    return df.where(F.col("booking_date") < c), df.where(F.col("booking_date") >= c)


def cancellation_risk(bookings: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``(booking_id, cancel_probability)`` for bookings dated on or after ``cutoff``."""
    rows = _time_features(bookings.where(F.col("booking_status").isNotNull()))
    rows = (rows.withColumn("label", (F.col("booking_status") == "cancelled by customer").cast("double"))
                .withColumn("vtat", F.coalesce(F.col("avg_vtat").cast("double"), F.lit(0.0)))
                .withColumn("vtat_missing", F.col("avg_vtat").isNull().cast("double")))
    train, score = _split(rows, cutoff)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["vehicle"], outputCols=["vehicle_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["vehicle_ix", "hour", "weekday"], outputCols=["vehicle_oh", "hour_oh", "weekday_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["vtat", "vtat_missing", "vehicle_oh", "hour_oh", "weekday_oh"],
                        outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("booking_id", vector_to_array("probability")[1].alias("cancel_probability"))


def booking_value(bookings: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``(booking_id, predicted_value)`` for priced bookings dated on or after ``cutoff``."""
    rows = _time_features(bookings.where(F.col("booking_value").isNotNull() & F.col("ride_distance").isNotNull()))
    rows = (rows.withColumn("label", F.col("booking_value").cast("double"))
                .withColumn("distance", F.col("ride_distance").cast("double")))
    train, score = _split(rows, cutoff)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["vehicle"], outputCols=["vehicle_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["vehicle_ix", "hour"], outputCols=["vehicle_oh", "hour_oh"], dropLast=False,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["distance"], outputCol="distance_vec"),
        Interaction(inputCols=["vehicle_oh", "distance_vec"], outputCol="vehicle_distance"),
        VectorAssembler(inputCols=["vehicle_oh", "vehicle_distance", "hour_oh"], outputCol="features"),
        LinearRegression(regParam=0.0, fitIntercept=False),
    ])
    model = pipeline.fit(train)
    return model.transform(score).select("booking_id", F.col("prediction").alias("predicted_value"))
