"""Tip requests on a stream and the duration model.  Requests and trips are made up by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from test_live import deliver

from farebox.plans import duration_model, tip_model, tip_stream
from farebox.streaming import topics

START = dt.datetime(2021, 7, 1, 8)
REQUEST = "request_id long, received_at timestamp, body string"


def request(number, minutes, distance=2.0, body=None):
    instance = {"passenger_count": 1, "trip_distance": distance, "PULocationID": "74", "DOLocationID": "75", "payment_type": "1",
                "fare_amount": 9.0, "tolls_amount": 0.0}
    return number, START + dt.timedelta(minutes=minutes), body or json.dumps({"instances": [instance, instance]})


@pytest.fixture(scope="module")
def saved_model(spark, sf0001):
    path = f"{tempfile.mkdtemp(prefix='model-')}/model"
    tip_model.save_model(tip_model.trained_model(spark, sf0001), path)
    return path


def test_retries_are_answered_once_and_forgotten_after_an_hour(spark, saved_model):
    folder, root = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="run-")
    batches = [[request(1, 0), request(1, 0), request(2, 1), request(3, 5, body='{"instan')],
               [request(1, 50), request(2, 61), request(3, 6, body='{"instan')],
               # An hour and a minute after its last use, the first id counts as new.
               [request(1, 111), request(2, 122.5), request(4, 123)]]
    for i, rows in enumerate(batches):
        deliver(spark, spark.createDataFrame(rows, REQUEST), folder, i)
        answers = tip_stream.answer_requests(topics.topic_stream(spark, folder, max_files_per_trigger=1), saved_model, root)
    rows = answers.read().collect()
    assert sorted((r["request_id"], r["instance_index"]) for r in rows) == sorted((i, k) for i in (1, 1, 2, 2, 4) for k in (0, 1))
    assert len({r["predicted_tip_amount"] for r in rows}) == 1
    refused = spark.read.parquet(*[f"{root}/refused/deltas/{d}" for d in os.listdir(f"{root}/refused/deltas")])
    assert [r["request_id"] for r in refused.collect()] == [3]


def test_streamed_answers_equal_the_batch_ones(spark, saved_model, sf0001):
    requests = spark.read.parquet(f"{sf0001}/tip_requests.parquet")
    stream = topics.topic_stream(spark, f"{sf0001}/tip_requests.parquet")
    answers = tip_stream.answer_requests(stream, saved_model, tempfile.mkdtemp(prefix="run-")).read()
    expected, _ = tip_model.score_requests(tip_model.load_model(saved_model), requests)
    as_set = lambda df: {(r["request_id"], r["instance_index"], round(r["predicted_tip_amount"], 9)) for r in df.collect()}
    assert as_set(answers) == as_set(expected) and answers.count() == expected.count()


def test_durations_follow_distance_and_zones_and_odd_trips_get_one(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(3_000):
        zone, miles = int(rng.integers(1, 4)), float(rng.uniform(0.5, 10))
        minutes = 4 * miles * (1.6 if zone == 3 else 1.0) * float(rng.uniform(0.9, 1.1))
        rows.append((1, START + dt.timedelta(hours=int(rng.integers(0, 500))), zone, 7, miles, minutes))
    schema = "VendorID int, lpep_pickup_datetime timestamp, PULocationID int, DOLocationID int, trip_distance double, duration double"
    model = duration_model.train(spark.createDataFrame(rows + [(1, START, 1, 7, 5.0, 9_999.0), (1, START, 1, 7, 5.0, -3.0)], schema))
    asked = [(1, START, 1, 7, 5.0, None), (1, START, 3, 7, 5.0, None), (None, None, None, None, None, None),
             (1, START, 999, 7, 5.0, None), (1, START, 1, 7, float("nan"), None), (1, START, 1, 7, 5.0, None)]
    found = [r["predicted_duration"] for r in model.predict(spark.createDataFrame(asked, schema).coalesce(1)).collect()]
    assert len(found) == 6 and all(np.isfinite(found))
    assert abs(found[0] - 20) < 3 and abs(found[1] - 32) < 5 and found[0] == found[5]
