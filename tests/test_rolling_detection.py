"""Hourly predictions against plain loops over the earlier flows."""

import math
import random

import pytest

from flowforge.operators import classifier, rolling
from flowforge.plans.anomaly import rolling_attack_detection

SCHEMA = "id string, flow_start double, flow_end double, label string, a double, b int"


def _bin(x):
    if x is None or x != x:
        return None
    return x and (math.copysign(1, x), math.floor(2 * math.log2(abs(x))))


def _told(flow, flows):
    """Label and its probability from all flows that ended before the hour of ``flow``."""
    begin = flow[1] // 3600 * 3600
    known = [f for f in flows if f[3] is not None and f[2] < begin]
    scores = {}
    for label in {f[3] for f in known}:
        own = [f for f in known if f[3] == label]
        scores[label] = math.log(len(own)) + sum(
            rolling.FEATURE_WEIGHT * math.log((sum(_bin(f[i]) == _bin(flow[i]) for f in own) + 0.1) / (len(own) + 1)) for i in (4, 5))
    if not scores:
        return None, None
    best = max(scores, key=scores.get)
    return best, 1 / sum(math.exp(s - scores[best]) for s in scores.values())


def _made_up_flows(n=300):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        start = rng.uniform(-3600, 4 * 3600)
        label = rng.choice(["Normal", "DoS", None, "Theft" if start > 7200 else "Normal"])
        a = rng.choice([None, float("nan"), 0.0, -rng.random(), 100 * rng.random() + 300 * (label == "DoS")])
        rows.append((f"f{i}", start, start + rng.choice([0, 10, 5000]), label, a, rng.choice([None, 0, -3, 7, 70000])))
    return rows


def test_predictions_follow_from_earlier_flows(spark):
    rows = _made_up_flows()
    got = {r["id"]: r for r in rolling.predict_hours(spark.createDataFrame(rows, SCHEMA), "id", "label", ["a", "b"]).collect()}
    assert len(got) == len(rows)
    for flow in rows:
        label, confidence = _told(flow, rows)
        r = got[flow[0]]
        assert (r["hour"], r["label"]) == (flow[1] // 3600, flow[3])
        assert r["confidence"] == (confidence and pytest.approx(confidence, abs=1e-4))
        assert r["predicted_label"] == label or confidence < 0.5001
    early = [f for f in rows if f[1] < 7200]
    again = rolling.predict_hours(spark.createDataFrame(early, SCHEMA), "id", "label", ["a", "b"]).collect()
    assert all(tuple(r) == tuple(got[r["id"]]) for r in again) and len(again) == len(early)


def test_tables_without_labels_or_rows(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0, None, 1.0, 1)], SCHEMA)
    assert [tuple(r) for r in rolling.predict_hours(df, "id", "label", ["a", "b"]).collect()] == [("x", 0, None, None, None)]
    assert rolling.predict_hours(df.limit(0), "id", "label", ["a", "b"]).count() == 0


def test_hours_of_packets_are_told_well(spark, sf001):
    told = rolling_attack_detection(spark, sf001).toPandas()
    first = told["hour"].min()
    assert told.loc[told["hour"] == first, "predicted_label"].isna().all()
    judged = told[told["hour"] > first]
    assert judged["predicted_label"].notna().all() and judged["confidence"].between(0, 1, inclusive="right").all()
    assert (judged["label"] == judged["predicted_label"]).mean() > 0.65
    quality = classifier.quality(spark.createDataFrame(judged), "label", by=["hour"]).toPandas()
    assert quality["flows"].sum() == len(judged) and quality["hour"].nunique() == judged["hour"].nunique()
