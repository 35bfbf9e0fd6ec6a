"""Tip requests scored as they arrive, each request once however often its sender tries again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.relational import sized_broadcast
from farebox.plans.tip_model import load_model, model_inputs, request_instances, save_model, trained_model
from farebox.session import work_dir
from farebox.sources.tables import table_path
from farebox.streaming import topics
from farebox.streaming.results import CarriedState, ResultTable

LAST_USES = T.StructType().add("request_id", "long").add("last_use", "timestamp")
ANSWERS = T.StructType().add("request_id", "long").add("instance_index", "integer").add("predicted_tip_amount", "double")
REFUSED = T.StructType().add("request_id", "long").add("received_at", "timestamp").add("body", "string").add("reason", "string")


def without_retries(requests: DataFrame, earlier: DataFrame, window_seconds: int) -> DataFrame:
    """Requests whose id did not come within the window before them, among these requests or ``earlier`` (request_id,
    last_use)."""
    # Copies become one row in each task first, so a request sent over and over is no burden.
    sent = requests.groupBy("request_id", "received_at").agg(F.min("body").alias("body"))
    before = F.lag("received_at").over(Window.partitionBy("request_id").orderBy("received_at"))
    timed = sent.withColumn("before", before).join(sized_broadcast(earlier), "request_id", "left") \
        .withColumn("before", F.coalesce("before", "last_use"))
    gap = F.unix_micros("received_at") - F.unix_micros("before")
    return timed.where(F.col("before").isNull() | (gap > window_seconds * 1_000_000)).select("request_id", "received_at", "body")


def answer_requests(stream: DataFrame, model_path: str, root: str, window_seconds: int = 3_600) -> ResultTable:
    """Score what the stream offers with the model saved at ``model_path``; goes on where an earlier run stopped.

    A request whose id came up to ``window_seconds`` earlier is a retry and gets no second answer.  Each batch takes over
    the last use of every id and passes on those still within the window.  Bodies that can't be read are kept
    below ``<root>/refused``.
    """
    spark, model = stream.sparkSession, load_model(model_path)
    keep_all = lambda rows: rows
    answers, refused = ResultTable(spark, f"{root}/answers", ANSWERS, keep_all), ResultTable(spark, f"{root}/refused", REFUSED, keep_all)
    uses = CarriedState(spark, f"{root}/last_uses", LAST_USES)

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = uses.before(batch_id)
        rows, bad = request_instances(without_retries(batch, earlier, window_seconds), one_per_id=False)
        answers.add(model.pipeline.transform(model_inputs(rows)), batch_id)
        refused.add(bad, batch_id)
        known = batch.select("request_id", F.col("received_at").alias("last_use")).union(earlier) \
            .groupBy("request_id").agg(F.max("last_use").alias("last_use"))
        newest = known.agg(F.max("last_use")).first()[0]
        uses.store(known.where(F.col("last_use") >= F.lit(newest) - F.expr(f"INTERVAL {window_seconds} SECONDS")), batch_id)

    topics.run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint"), "tip_requests")
    return answers


def tip_request_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tip model, then answer the table of requests as a stream.

    All files of the table come as one batch, in which requests are taken in order of their time.
    """
    root = work_dir(spark, "streams", "tip_requests")
    save_model(trained_model(spark, data_dir), f"{root}/model")
    return answer_requests(topics.topic_stream(spark, table_path(data_dir, "tip_requests")), f"{root}/model", root).read()
