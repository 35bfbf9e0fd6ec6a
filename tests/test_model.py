"""Tip model: planted weights are recovered, attributions add up, export and reload score the same."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from farebox.plans import tip_model as tm


def _planted(spark, n=3000, seed=11):
    rng = random.Random(seed)
    zone_effect = {"1": 0.5, "2": -0.5, "3": 0.0}
    rows = []
    for _ in range(n):
        fare = rng.uniform(5, 60)
        pu = rng.choice(list(zone_effect))
        pay = rng.choice(["1", "2", None])
        tip = 0.5 + 0.2 * fare + zone_effect[pu] + (1.0 if pay == "1" else 0.0) + rng.gauss(0, 0.05)
        rows.append((rng.choice([1, 2, None]), rng.uniform(0, 10), pu, rng.choice(["5", "6"]), pay, fare, 0.0, tip))
    return spark.createDataFrame(rows, "passenger_count bigint, trip_distance double, PULocationID string, "
                                       "DOLocationID string, payment_type string, fare_amount double, "
                                       "tolls_amount double, tip_amount double")


def test_planted_weights_are_recovered(spark):
    model = tm.train(_planted(spark))
    assert abs(model.numeric_weights["fare_amount"] - 0.2) < 0.01
    cats = model.category_weights["PULocationID"]
    assert abs((cats["1"] - cats["2"]) - 1.0) < 0.05
    pay = model.category_weights["payment_type"]
    assert abs(pay["1"] - pay["2"] - 1.0) < 0.05
    assert set(pay) == {"1", "2"}


def test_explanations_add_up_and_rank_by_magnitude(spark):
    rows = _planted(spark, 800)
    model = tm.train(rows)
    training, _ = tm.split(rows)
    out = tm.explain(model, rows, training).collect()
    for r in out[:50]:
        assert abs(r["prediction_value"] - r["predicted_tip_amount"]) < 1e-6
        mags = [abs(a["attribution"]) for a in r["top_feature_attributions"]]
        assert mags == sorted(mags, reverse=True) and len(mags) == 3
        assert r["approximation_error"] == 0.0


def test_unseen_and_null_categories_share_the_zero_weight(spark):
    rows = _planted(spark, 600)
    model = tm.train(rows)
    probe = rows.limit(1).withColumn("PULocationID", F.lit("999"))
    nulls = rows.limit(1).withColumn("PULocationID", F.lit(None).cast("string"))
    a = model.predict(probe).first()["predicted_tip_amount"]
    b = model.predict(nulls).first()["predicted_tip_amount"]
    assert abs(a - b) < 1e-9


def test_export_reload_and_request_scoring(spark):
    rows = _planted(spark, 600)
    model = tm.train(rows)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    tm.save_model(model, path)
    again = tm.load_model(path)
    a = [r["predicted_tip_amount"] for r in model.predict(rows.limit(20)).collect()]
    b = [r["predicted_tip_amount"] for r in again.predict(rows.limit(20)).collect()]
    assert a == b
    # Scoring requests made up for the test: one retried request, one cut short, one with a numeric category.
    body = '{"instances": [{"passenger_count": 1, "trip_distance": 2.0, "PULocationID": "1", "DOLocationID": "5", ' \
           '"payment_type": 1, "fare_amount": 20.0}, {"fare_amount": 10.0, "PULocationID": 1}]}'
    reqs = spark.createDataFrame([(1, body), (1, body), (2, '{"instances": [{"fare'), (3, '{"other": 1}')],
                                 "request_id long, body string").withColumn("received_at", F.current_timestamp())
    scored, bad = tm.score_requests(again, reqs)
    got = {(r["request_id"], r["instance_index"]): r["predicted_tip_amount"] for r in scored.collect()}
    assert sorted(got) == [(1, 0), (1, 1)] and sorted(r["request_id"] for r in bad.collect()) == [2, 3]
    direct = model.predict(spark.createDataFrame(
        [(1, 2.0, "1", "5", "1", 20.0, None, 0.0)], "passenger_count bigint, trip_distance double, "
        "PULocationID string, DOLocationID string, payment_type string, fare_amount double, tolls_amount double, "
        "tip_amount double")).first()["predicted_tip_amount"]
    assert abs(got[(1, 0)] - direct) < 1e-9


def test_tuning_marks_one_optimal_trial(spark):
    table, best = tm.tune(_planted(spark, 800), trials=3)
    rows = table.collect()
    assert len(rows) == 3 and sum(r["is_optimal"] for r in rows) == 1
    opt = [r for r in rows if r["is_optimal"]][0]
    assert opt["eval_loss"] == min(r["eval_loss"] for r in rows)
    assert all(0 <= r["l1_reg"] <= 20 and r["l2_reg"] in (0.0, 0.1, 1.0, 10.0) for r in rows)


def test_request_scoring_on_a_stream_equals_batch(spark, sf0001):
    import os
    from farebox.sources.tables import read_table, table_path
    from farebox.streaming.topics import run_available, topic_stream
    model = tm.train(tm.feature_rows(read_table(spark, sf0001, "yellow_trips")))
    batch, _ = tm.score_requests(model, read_table(spark, sf0001, "tip_requests"))
    stream = topic_stream(spark, table_path(sf0001, "tip_requests"))
    scored, _ = tm.score_requests(model, stream)
    out = tempfile.mkdtemp(prefix="scores-")
    w = scored.writeStream.format("parquet").option("path", os.path.join(out, "d")) \
        .option("checkpointLocation", os.path.join(out, "cp")).outputMode("append")
    run_available(w, "request_scoring_test")
    got = spark.read.parquet(os.path.join(out, "d")).collect()
    want = batch.collect()
    key = lambda r: (r["request_id"], r["instance_index"])
    assert sorted(map(key, got)) == sorted(map(key, want))
    w_map = {key(r): r["predicted_tip_amount"] for r in want}
    assert all(abs(r["predicted_tip_amount"] - w_map[key(r)]) < 1e-9 for r in got)
