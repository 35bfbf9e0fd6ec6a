"""Tip model: feature table, category vocabulary, training, feature statistics, evaluation,
prediction with attributions, penalty tuning, export and request scoring, and a batch scorer.

The model is an MLlib pipeline: numeric inputs cast to double and imputed with their training mean,
categorical inputs indexed (null and unseen values share one extra index) and one-hot encoded with
that extra index dropped, so every category seen in training has its own weight and null or unseen
values share the weight 0.  Rows are split 80/20 by a seeded hash of the row, so the split does not
depend on partitioning and exact copies land on the same side.  Linear regression uses the normal
equations (one distributed pass to build a Gram matrix of a few hundred columns).
"""

from __future__ import annotations

import logging
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.quantiles import lower_median
from farebox.operators.relational import sized_broadcast
from farebox.session import file_system, ship_by_value, work_dir
from farebox.sinks.tables import write_table
from farebox.sources.tables import read_table, table_path

ship_by_value(__name__)
log = logging.getLogger(__name__)

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
FEATURES = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
            "tolls_amount"]
LABEL = "tip_amount"
FEATURE_COLUMNS = FEATURES + [LABEL]
UNSEEN = "__UNSEEN__"
INTERCEPT = "__INTERCEPT__"
SPLIT_SEED = 42
TRAIN_PERCENT = 80
RIDGE = 1e-4


# ---------------------------------------------------------------------------------------------
# Feature rows
# ---------------------------------------------------------------------------------------------

def feature_rows(yellow: DataFrame) -> DataFrame:
    """Yellow rows with a non-zero fare (null fares excluded): seven features and the tip."""
    return yellow.where(F.col("fare_amount") != 0).select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("string").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
    )


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(LABEL).isNotNull())


def split_flag(seed: int = SPLIT_SEED):
    """True for the training part: a seeded hash of the whole row, 80 of every 100 buckets."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in FEATURE_COLUMNS])
    return F.pmod(h, F.lit(100)) < TRAIN_PERCENT


def split(features: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    rows = labelled(features)
    return rows.where(split_flag(seed)), rows.where(~split_flag(seed))


def model_inputs(df: DataFrame) -> DataFrame:
    """Numeric inputs as double and categorical inputs as text, the pipeline's input types."""
    return df.withColumns({**{c: F.col(c).cast("double") for c in NUMERIC},
                           **{c: F.col(c).cast("string") for c in CATEGORICAL}})


# ---------------------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------------------

def tip_pipeline(reg_param: float = RIDGE, elastic_net: float = 0.0, standardize: bool = False) -> Pipeline:
    imputer = Imputer(strategy="mean", inputCols=NUMERIC, outputCols=[f"{c}_imputed" for c in NUMERIC])
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_index" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL],
                            outputCols=[f"{c}_onehot" for c in CATEGORICAL], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_imputed" for c in NUMERIC] + [f"{c}_onehot" for c in CATEGORICAL],
                                outputCol="features")
    solver = "normal" if elastic_net == 0.0 else "auto"
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="predicted_tip_amount",
                          regParam=reg_param, elasticNetParam=elastic_net, standardization=standardize,
                          solver=solver, maxIter=200)
    return Pipeline(stages=[imputer, indexer, encoder, assembler, lr])


@dataclass
class TipModel:
    pipeline: PipelineModel
    means: dict[str, float]
    labels: dict[str, list[str]]
    numeric_weights: dict[str, float]
    category_weights: dict[str, dict[str, float]]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Input columns plus ``predicted_tip_amount``."""
        return predict_with(self.pipeline, df)

    def weights(self, spark: SparkSession) -> DataFrame:
        """One row per weight: feature, category (null for numeric and intercept, '__UNSEEN__' for the
        shared null-or-unseen weight) and value."""
        rows = [(INTERCEPT, None, float(self.intercept))]
        rows += [(c, None, float(self.numeric_weights[c])) for c in NUMERIC]
        for c in CATEGORICAL:
            rows += [(c, label, float(w)) for label, w in self.category_weights[c].items()]
            rows.append((c, UNSEEN, 0.0))
        return spark.createDataFrame(rows, "processed_input string, category string, weight double")


def predict_with(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """``df``'s columns, with their own types, plus the pipeline's prediction."""
    scored = pipeline.transform(model_inputs(df))
    return scored.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in df.columns], "predicted_tip_amount")


def unpack(pipeline: PipelineModel) -> TipModel:
    """Read means, vocabularies and weights out of a fitted pipeline (model parameters only)."""
    imputer, indexer, _, _, lr = pipeline.stages
    surrogate = imputer.surrogateDF.first()
    means = {c: float(surrogate[c]) for c in NUMERIC}
    labels = dict(zip(CATEGORICAL, [list(a) for a in indexer.labelsArray]))
    coef = lr.coefficients.toArray()
    numeric_weights = {c: float(coef[i]) for i, c in enumerate(NUMERIC)}
    pos = len(NUMERIC)
    category_weights = {}
    for c in CATEGORICAL:
        category_weights[c] = {lab: float(coef[pos + j]) for j, lab in enumerate(labels[c])}
        pos += len(labels[c])
    return TipModel(pipeline, means, labels, numeric_weights, category_weights, float(lr.intercept))


def train(features: DataFrame, reg_param: float = RIDGE, elastic_net: float = 0.0, seed: int = SPLIT_SEED) -> TipModel:
    training, _ = split(features, seed)
    return unpack(tip_pipeline(reg_param, elastic_net).fit(model_inputs(training)))


_TRAINED: dict[tuple[int, str, str], TipModel] = {}


def trained_model(spark: SparkSession, data_dir: str) -> TipModel:
    """The model trained on a data folder's yellow trips, fitted once per session and state of the files."""
    fs, path = file_system(spark, table_path(data_dir, "yellow_trips"))
    files = fs.listStatus(path)
    state = ";".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))
    key = (id(spark), data_dir, state)
    if key not in _TRAINED:
        _TRAINED[key] = train(feature_rows(read_table(spark, data_dir, "yellow_trips")))
    return _TRAINED[key]


def save_model(model: TipModel, path: str) -> None:
    model.pipeline.write().overwrite().save(path)


def load_model(path: str) -> TipModel:
    return unpack(PipelineModel.load(path))


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(read_table(spark, data_dir, "yellow_trips"))


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(_features(spark, data_dir), "tip_features")


def tip_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per categorical feature over training rows (null is one value), with row counts."""
    rows = labelled(_features(spark, data_dir))
    stacked = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                               for c in CATEGORICAL])).alias("f")).select("f.*")
    return stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))


def tip_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    save_model(model, work_dir(spark, "models", "tip_model"))
    return model.weights(spark)


def feature_info(rows: DataFrame) -> DataFrame:
    """Per input: min, max, mean, lower median, sample stddev (numeric) or category count, and nulls."""
    spark = rows.sparkSession
    aggs = []
    for c in NUMERIC:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                 F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
    for c in CATEGORICAL:
        aggs.append(F.count_distinct(c).alias(f"{c}__cats"))
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in FEATURES]
    s = rows.agg(*aggs).first()
    out = []
    for c in FEATURES:
        if c in NUMERIC:
            med = lower_median(rows, c)
            out.append((c, s[f"{c}__min"], s[f"{c}__max"], s[f"{c}__mean"], None if med is None else float(med),
                        s[f"{c}__std"], None, s[f"{c}__nulls"]))
        else:
            out.append((c, None, None, None, None, None, s[f"{c}__cats"], s[f"{c}__nulls"]))
    return spark.createDataFrame(out, "input string, min double, max double, mean double, median double, "
                                      "stddev double, category_count bigint, null_count bigint")


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_info(labelled(_features(spark, data_dir)))


def regression_metrics(scored: DataFrame, y: str = LABEL, p: str = "predicted_tip_amount") -> DataFrame:
    """MAE, MSE, mean squared log error, median absolute error, R squared and explained variance."""
    spark = scored.sparkSession
    e = F.col(y) - F.col(p)
    logs_ok = (F.col(y) > -1) & (F.col(p) > -1)
    sq_log = F.when(logs_ok, F.pow(F.log1p(F.col(y)) - F.log1p(F.col(p)), 2))
    s = scored.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.avg(sq_log).alias("msle"),
                   F.var_pop(F.col(y)).alias("var_y"), F.var_pop(e).alias("var_e")).first()
    med = lower_median(scored.select(F.abs(e).alias("ae")), "ae")
    r2 = 1.0 - s["mse"] / s["var_y"] if s["var_y"] else None
    ev = 1.0 - s["var_e"] / s["var_y"] if s["var_y"] else None
    return spark.createDataFrame([(s["mae"], s["mse"], s["msle"], None if med is None else float(med), r2, ev)],
                                 "mean_absolute_error double, mean_squared_error double, "
                                 "mean_squared_log_error double, median_absolute_error double, r2_score double, "
                                 "explained_variance double")


def tip_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    return regression_metrics(model.predict(labelled(_features(spark, data_dir))))


def tip_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    return model.predict(labelled(_features(spark, data_dir)))


def _category_weight_table(spark: SparkSession, model: TipModel, c: str) -> DataFrame:
    rows = [(lab, w) for lab, w in model.category_weights[c].items()]
    return sized_broadcast(spark.createDataFrame(rows, f"_{c}_value string, _{c}_weight double"))


def explain(model: TipModel, rows: DataFrame, training: DataFrame, top_k: int = 3) -> DataFrame:
    """Prediction, baseline and per-feature attributions, with the ``top_k`` largest by magnitude.

    Numeric attribution: weight times (value, or the training mean when null, minus the training
    mean).  Categorical attribution: the row's category weight (0 for null or unseen) minus that
    feature's mean weight over the training rows.  Baseline plus attributions equals the prediction.
    """
    spark = rows.sparkSession
    tables = {c: _category_weight_table(spark, model, c) for c in CATEGORICAL}

    def with_weights(df: DataFrame) -> DataFrame:
        for c in CATEGORICAL:
            df = df.join(tables[c], F.col(c) == F.col(f"_{c}_value"), "left") \
                .withColumn(f"_{c}_w", F.coalesce(F.col(f"_{c}_weight"), F.lit(0.0))) \
                .drop(f"_{c}_value", f"_{c}_weight")
        return df

    mean_w = with_weights(training).agg(*[F.avg(f"_{c}_w").alias(c) for c in CATEGORICAL]).first()
    baseline = model.intercept + sum(model.numeric_weights[c] * model.means[c] for c in NUMERIC) + \
        sum(mean_w[c] for c in CATEGORICAL)
    scored = with_weights(model.predict(rows))
    attr = {c: F.lit(model.numeric_weights[c]) * (F.coalesce(F.col(c).cast("double"), F.lit(model.means[c]))
                                                 - F.lit(model.means[c])) for c in NUMERIC}
    attr.update({c: F.col(f"_{c}_w") - F.lit(mean_w[c]) for c in CATEGORICAL})
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), attr[c].alias("attribution")) for c in FEATURES])
    ranked = F.array_sort(pairs, lambda a, b: F.when(F.abs(a["attribution"]) > F.abs(b["attribution"]), -1)
                          .when(F.abs(a["attribution"]) < F.abs(b["attribution"]), 1)
                          .when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0))
    total = sum((attr[c] for c in FEATURES), F.lit(0.0))
    out = scored.withColumns({
        "top_feature_attributions": F.slice(ranked, 1, top_k),
        "baseline_prediction_value": F.lit(float(baseline)),
        "prediction_value": F.lit(float(baseline)) + total,
    }).withColumn("approximation_error",
                  F.round(F.abs(F.col("prediction_value") - F.col("predicted_tip_amount")), 9))
    return out.select(*FEATURE_COLUMNS, "predicted_tip_amount", "top_feature_attributions",
                      "baseline_prediction_value", "prediction_value", "approximation_error")


def tip_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    features = _features(spark, data_dir)
    training, _ = split(features)
    return explain(model, labelled(features), training)


# ---------------------------------------------------------------------------------------------
# Tuning
# ---------------------------------------------------------------------------------------------

L2_CHOICES = (0.0, 0.1, 1.0, 10.0)


def trial_parameters(trials: int = 5, seed: int = 7) -> list[tuple[float, float]]:
    """Seeded random search: l1 uniform in [0, 20], l2 from {0, 0.1, 1, 10}."""
    rng = random.Random(seed)
    return [(round(rng.uniform(0.0, 20.0), 4), rng.choice(L2_CHOICES)) for _ in range(trials)]


def spark_penalty(l1: float, l2: float, n: int) -> tuple[float, float]:
    """Penalties stated on the summed squared error, as MLlib's (regParam, elasticNetParam).

    MLlib minimises 1/(2n) SSE + r (a |w|_1 + (1 - a)/2 |w|^2); matching SSE + l1 |w|_1 + l2 |w|^2
    gives r a = l1 / (2n) and r (1 - a) = l2 / n.
    """
    a_part, b_part = l1 / (2 * n), l2 / n
    r = a_part + b_part
    return (r, a_part / r) if r > 0 else (RIDGE, 0.0)


def tune(features: DataFrame, trials: int = 5, parallel: int = 2, seed: int = 7) -> tuple[DataFrame, TipModel]:
    """Fit one model per trial (``parallel`` at a time) and score it by MSE on the evaluation part."""
    spark = features.sparkSession
    training, evaluation = split(features)
    n = training.count()
    params = trial_parameters(trials, seed)

    def run(i_params):
        i, (l1, l2) = i_params
        reg, en = spark_penalty(l1, l2, n)
        model = unpack(tip_pipeline(reg, en).fit(model_inputs(training)))
        scored = model.predict(evaluation)
        mse = scored.agg(F.avg(F.pow(F.col(LABEL) - F.col("predicted_tip_amount"), 2))).first()[0]
        return i + 1, l1, l2, float(mse), model

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, enumerate(params)))
    best = min(results, key=lambda r: (r[3], r[0]))
    rows = [(t, l1, l2, loss, t == best[0]) for t, l1, l2, loss, _ in results]
    table = spark.createDataFrame(rows, "trial_id int, l1_reg double, l2_reg double, eval_loss double, "
                                        "is_optimal boolean")
    return table, best[4]


def tip_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    table, best = tune(_features(spark, data_dir))
    save_model(best, work_dir(spark, "models", "tip_model_tuned"))
    return table


# ---------------------------------------------------------------------------------------------
# Export and request scoring
# ---------------------------------------------------------------------------------------------

INSTANCE_FIELDS = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
                   "fare_amount", "tolls_amount"]
REQUEST_SCHEMA = T.StructType([T.StructField("instances", T.ArrayType(T.StructType(
    [T.StructField(f, T.StringType()) for f in INSTANCE_FIELDS])))])


def request_instances(requests: DataFrame, retry_window: str = "1 hour", one_per_id: bool = True) -> tuple[DataFrame, DataFrame]:
    """Instances of well-formed scoring requests (one per request id, unless ``one_per_id`` is off), and the quarantined bodies.

    Every field is read as text first, so 1 and '1' are the same category; numbers are then cast.
    On a stream, retried requests are dropped within ``retry_window`` of event time (the state for
    a request id is kept only that long).
    """
    if not one_per_id:
        unique = requests
    elif requests.isStreaming:
        unique = requests.withWatermark("received_at", retry_window).dropDuplicatesWithinWatermark(["request_id"])
    else:
        unique = requests.dropDuplicates(["request_id"])
    parsed = unique.withColumn("_req", F.when(F.json_object_keys("body").isNotNull(),
                                              F.from_json("body", REQUEST_SCHEMA)))
    ok = F.col("_req.instances").isNotNull()
    bad = parsed.where(~ok).select("request_id", "received_at", "body",
                                   F.lit("body is not a JSON object with an instances list").alias("reason"))
    inst = parsed.where(ok).select("request_id", F.posexplode("_req.instances").alias("instance_index", "i"))
    rows = inst.select("request_id", F.col("instance_index").cast("int"),
                       *[F.col(f"i.{c}").try_cast("double").alias(c) for c in NUMERIC],
                       *[F.col(f"i.{c}").alias(c) for c in CATEGORICAL])
    return rows, bad


def score_requests(model: TipModel, requests: DataFrame, retry_window: str = "1 hour") -> tuple[DataFrame, DataFrame]:
    """Score request instances with a model; works on batch and streaming request frames."""
    rows, bad = request_instances(requests, retry_window)
    scored = model.pipeline.transform(model_inputs(rows))
    return scored.select("request_id", "instance_index", "predicted_tip_amount"), bad


def tip_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trained model, load it back, and score the incoming requests of a data folder."""
    root = work_dir(spark, "models", "tip_model_export")
    save_model(trained_model(spark, data_dir), f"{root}/model")
    model = load_model(f"{root}/model")
    scored, bad = score_requests(model, read_table(spark, data_dir, "tip_requests"))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return scored


# ---------------------------------------------------------------------------------------------
# Batch scoring with a user model
# ---------------------------------------------------------------------------------------------

DURATION_COLUMNS = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]


def stand_in_duration_model(batch: pd.DataFrame) -> pd.Series:
    """A stand-in duration model: five times the trip distance."""
    return batch["trip_distance"] * 5


def score_in_batches(df: DataFrame, model=stand_in_duration_model, output: str = "predicted_duration") -> DataFrame:
    """Apply a pandas model to each Arrow batch of every partition (``mapInPandas``)."""
    schema = T.StructType(df.schema.fields + [T.StructField(output, T.DoubleType())])

    def apply(batches):
        for pdf in batches:
            yield pdf.assign(**{output: model(pdf).astype("float64")})

    return df.mapInPandas(apply, schema)


def predicted_duration_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    green = read_table(spark, data_dir, "green_trips").select(*DURATION_COLUMNS)
    return score_in_batches(green)

