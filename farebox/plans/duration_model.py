"""Trip duration from what is known at pickup: vendor, time, the two zones and the distance.

Boosted trees learn the logarithm of the duration from vendor, time and distance, so that long trips don't outweigh the
others and the estimate leans to the median.  What they leave is averaged per pair of zones and added, the less the
fewer trips a pair has; pairs without a trip in the training part keep the trees' estimate.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.quantiles import lower_median
from farebox.operators.relational import sized_broadcast
from farebox.session import work_dir
from farebox.sources.tables import read_table

log = logging.getLogger(__name__)

INPUTS = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]
ZONES = ["PULocationID", "DOLocationID"]
NUMBERS = ["vendor", "hour", "weekday", "miles"]
PAIR_EFFECTS = "PULocationID int, DOLocationID int, effect double"
# Trips up to a day long are learned from; others have a wrong time.
LONGEST_MINUTES = 1_440


def with_inputs(trips: DataFrame) -> DataFrame:
    """Model inputs as columns, none of them null."""
    time = F.col("lpep_pickup_datetime")
    miles = F.when(F.col("trip_distance").between(0, 1_000), F.log1p("trip_distance"))
    return trips.withColumns({
        "vendor": F.coalesce("VendorID", F.lit(0)).cast("double"),
        "hour": F.coalesce(F.hour(time) + F.minute(time) / 60, F.lit(-1)).cast("double"),
        "weekday": F.coalesce(F.dayofweek(time), F.lit(0)).cast("double"),
        "miles": F.coalesce(miles, F.lit(-1)).cast("double")})


@dataclass
class DurationModel:
    """The trees, and per pair of zones what to add to their estimate (PULocationID, DOLocationID, effect)."""

    trees: PipelineModel
    pairs: DataFrame

    def save(self, path: str) -> None:
        self.trees.write().save(f"{path}/trees")
        self.pairs.write.parquet(f"{path}/pairs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        return cls(PipelineModel.load(f"{path}/trees"), spark.read.schema(PAIR_EFFECTS).parquet(f"{path}/pairs"))

    def predict(self, trips: DataFrame) -> DataFrame:
        """``trips`` with ``predicted_duration`` in minutes; every row gets one."""
        scored = self.trees.transform(with_inputs(trips)).select(*trips.columns, "predicted_log")
        effects = sized_broadcast(self.pairs.select(F.col("PULocationID").alias("_from"), F.col("DOLocationID").alias("_to"), "effect"))
        same = F.col("PULocationID").eqNullSafe(F.col("_from")) & F.col("DOLocationID").eqNullSafe(F.col("_to"))
        return scored.join(effects, same, "left").select(
            *trips.columns, F.expm1(F.col("predicted_log") + F.coalesce("effect", F.lit(0.0))).alias("predicted_duration"))


def train(trips: DataFrame, trees: int = 15, depth: int = 4, usual_trips: int = 30, seed: int = 7) -> DurationModel:
    """Fit the model to trips with a ``duration``; only durations above 0 and up to a day are learned from.

    A pair of zones with ``usual_trips`` trips gets half of its average difference.
    """
    known = with_inputs(trips.where((F.col("duration") > 0) & (F.col("duration") <= LONGEST_MINUTES))) \
        .withColumn("log_minutes", F.log1p("duration"))
    boosted = GBTRegressor(labelCol="log_minutes", predictionCol="predicted_log", maxIter=trees, maxDepth=depth,
                           stepSize=0.3, minInstancesPerNode=20, seed=seed)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=NUMBERS, outputCol="features"), boosted]).fit(known)
    left = F.sum(F.col("log_minutes") - F.col("predicted_log"))
    pairs = fitted.transform(known).groupBy(*ZONES).agg((left / (F.count("*") + usual_trips)).alias("effect"))
    return DurationModel(fitted, pairs)


def errors_on_test_part(scored: DataFrame) -> tuple[float, float]:
    """Mean absolute error on the test part, and that of always giving the training part's median duration."""
    usual = scored.where((F.col("duration") > 0) & (F.col("duration") <= LONGEST_MINUTES))
    median = lower_median(usual.where("part = 'train'"), "duration")
    row = usual.where("part = 'test'").agg(F.avg(F.abs(F.col("predicted_duration") - F.col("duration"))).alias("model"),
                                           F.avg(F.abs(F.lit(median) - F.col("duration"))).alias("median")).first()
    return row["model"], row["median"]


def trip_duration_model(spark: SparkSession, data_dir: str, test_from: dt.datetime = dt.datetime(2021, 1, 1)) -> DataFrame:
    """Train on green trips before ``test_from``, save the model, and score all green trips with the saved one."""
    seconds = F.unix_micros("lpep_dropoff_datetime") - F.unix_micros("lpep_pickup_datetime")
    trips = read_table(spark, data_dir, "green_trips").select(
        *INPUTS, (seconds / 60e6).alias("duration"), F.when(F.col("lpep_pickup_datetime") < F.lit(test_from), "train").otherwise("test").alias("part"))
    path = f"{work_dir(spark, 'models', 'trip_duration')}/model"
    train(trips.where("part = 'train'")).save(path)
    scored = DurationModel.load(spark, path).predict(trips)
    log.warning("mean absolute error on the test part: %.2f minutes; always giving the median: %.2f", *errors_on_test_part(scored))
    return scored
