"""Learned reports on made-up traces with a planted signal."""

import json
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import make_lines
from tracescope.operators.validate import parse_traces
from tracescope.plans import models as M


def trace(tid, day, hour, spans, state=3):
    """A made-up trace: spans are (name, parent, start, end, returnCode)."""
    return json.dumps({
        "header": {"transactionID": tid, "entranceChannelCode": "001", "processDate": day,
                   "processTime": f"{hour:02d}1500", "processState": state, "screenCode": "S"},
        "services": [{"serviceName": n, "order": i + 2, "parent": p, "startTime": a, "endTime": b,
                      "returnCode": rc, "queries": [], "poms": []}
                     for i, (n, p, a, b, rc) in enumerate(spans)]})


def test_planted_latency_anomaly_is_flagged(spark):
    rng = random.Random(3)
    texts = []
    for d in range(1, 15):
        day = f"202403{d:02d}"
        for k in range(20):
            ms = 1000 if d == 9 else 100 + rng.randint(-5, 5)
            texts.append(trace(d * 100 + k, day, 10, [("PAY", 1, 0, ms, 0), ("LOG", 2, 0, 5, 0)]))
    out = M.latency_anomalies(parse_traces(make_lines(spark, texts))).collect()
    flagged = {(r.servicename, r.processdate, r.hour) for r in out if r.anomalous}
    assert flagged == {("PAY", "20240309", 10)}
    pay = {r.processdate: r for r in out if r.servicename == "PAY"}
    assert abs(pay["20240302"].baseline_ms - 100) <= 5


def test_failure_model_learns_a_planted_signal(spark):
    rng = random.Random(11)
    texts = []
    for i in range(1600):
        day = f"202403{1 + i // 100:02d}"
        n = rng.randint(2, 8)
        failing = rng.random() < 0.3
        spans = [("A", 1, 0, 50, 0)] + [
            ("B", 2, 0, 10, (7 if failing and j == 0 else 0)) for j in range(n - 1)]
        state = 9 if (failing if rng.random() < 0.95 else not failing) else 3
        texts.append(trace(i + 1, day, 10 + i % 8, spans, state))
    scored = M.failure_prediction(parse_traces(make_lines(spark, texts))).cache()
    assert scored.count() > 0
    # Only days after the training cut-off are scored.
    assert scored.agg(F.min("processdate")).first()[0] > "20240308"
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("failed").cast("double")))
    assert auc > 0.9
    probs = [r.failure_probability for r in scored.select("failure_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
