"""Predictions for trips, learned from the month's earlier ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import address_borough, duration_seconds
from fareline.operators.trips import with_times
from fareline.plans.common import distinct_trips

#: Trips picked up from here on are scored, the ones before are learned from.
SCORED_FROM = datetime(2017, 11, 22)

# What is known of a trip besides its tip.  The total is left out, since it contains the tip.
CATEGORIES = ("payment_type", "rate_type", "vendor", "trip_type", "pickup_borough", "dropoff_borough", "hour", "weekday")
AMOUNTS = ("trip_distance", "fare_amount", "passenger_count")


def tip_features(trips: DataFrame) -> DataFrame:
    """``trips`` with their :data:`CATEGORIES` as text (``is_...``) and the logarithms of their
    :data:`AMOUNTS` (``log_...``).  A missing category is one of its own; a missing amount counts as 0."""
    time = F.col("lpep_pickup_datetime")
    derived = {"pickup_borough": address_borough("pu_location"), "dropoff_borough": address_borough("do_location"),
               "hour": F.hour(time), "weekday": F.weekday(time)}
    return trips.withColumns(
        {f"is_{c}": F.coalesce((derived[c] if c in derived else F.col(c)).cast("string"), F.lit("(missing)")) for c in CATEGORIES}
        | {f"log_{c}": F.log1p(F.abs(F.coalesce(F.col(c), F.lit(0.0)))) for c in AMOUNTS})


def fit_tip_model(trips: DataFrame) -> PipelineModel:
    """A logistic regression of ``tipped`` on :func:`tip_features`.

    It has a weight for each payment type and no penalty, so its mean probability over the learned
    trips of a payment type is the share that was tipped.  Values not seen here share one class."""
    codes, flags = [f"code_{c}" for c in CATEGORIES], [f"flags_{c}" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=[f"is_{c}" for c in CATEGORIES], outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, *(f"log_{c}" for c in AMOUNTS)], outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=50, probabilityCol="chances"),
    ]).fit(trips.withColumn("label", F.col("tipped").cast("double")))


def predict_tipped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a tip for each trip from :data:`SCORED_FROM` on, learned from the trips before.

    Without earlier trips of both kinds nothing can be learned; then each trip's chance is the share
    of tipped ones among the earlier trips, or one half without any."""
    trips = tip_features(with_times(distinct_trips(spark, data_dir)).where(
        "lpep_pickup_datetime is not null and tip_amount is not null").withColumn("tipped", F.col("tip_amount") != 0))
    time = F.col("lpep_pickup_datetime")
    border = F.lit(SCORED_FROM).cast("timestamp_ntz")
    earlier, later = trips.where(time < border), trips.where(time >= border)
    share = earlier.agg(F.avg(F.col("tipped").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        scored = later.withColumn("probability", F.lit(0.5 if share is None else share))
    else:
        scored = fit_tip_model(earlier).transform(later).withColumn("probability", vector_to_array("chances")[1])
    return scored.select("lpep_pickup_datetime", "pu_location", "do_location", "payment_type", "tipped", "probability")


#: Learned trips from which on a place has a range of its own, and the shares of trips below its bounds.
PLACE_TRIPS = 300
BOUNDS = (0.1, 0.5, 0.9)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected duration of each trip from :data:`SCORED_FROM` on, and a range that four in five keep to.

    They are the median and the outer tenths of the earlier trips from the same place at the same part of
    the day, of the place if those are fewer than :data:`PLACE_TRIPS`, or else of all earlier trips; an hour
    if there are none."""
    time, part = F.col("lpep_pickup_datetime"), F.floor(F.hour("lpep_pickup_datetime") / 4)
    trips = with_times(distinct_trips(spark, data_dir)).where("lpep_dropoff_datetime > lpep_pickup_datetime").select(
        "lpep_pickup_datetime", "pu_location", "do_location", part.alias("part"),
        duration_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime").alias("duration"))
    border = F.lit(SCORED_FROM).cast("timestamp_ntz")
    ranges = F.percentile_approx("duration", [float(b) for b in BOUNDS], 10000)
    earlier, scored = trips.where(time < border), trips.where(time >= border)
    overall = earlier.agg(ranges).first()[0] or [3600.0] * len(BOUNDS)
    found = []
    for name, keys in (("at_time", ["pu_location", "part"]), ("at_place", ["pu_location"])):
        own = earlier.where("pu_location is not null").groupBy(*keys).agg(ranges.alias(name), F.count("*").alias("n"))
        # A row for each place, or each place and part of the day.
        scored = scored.join(own.where(F.col("n") >= PLACE_TRIPS).drop("n"), keys, "left")
        found.append(F.col(name))
    chosen = F.coalesce(*found, F.array(*[F.lit(float(x)) for x in overall]))
    low, expected, high = (chosen[i] for i in range(3))
    return scored.select("lpep_pickup_datetime", "pu_location", "do_location", "duration", expected.alias("expected"),
                         low.alias("low"), high.alias("high"))
