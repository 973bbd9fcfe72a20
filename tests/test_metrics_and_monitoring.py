"""Score metrics on tied and degenerate inputs; monitoring against direct formulas."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskloom.operators import metrics as m
from riskloom.operators import monitoring as mon


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "s double, y int")


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_rank_metrics_with_ties(spark):
    random.seed(3)
    rows = [(round(random.random(), 1), int(random.random() < 0.3)) for _ in range(300)]
    rows += [(0.3, 1), (0.5, 0), (0.7, 1)]
    got = m._one_row(_pairs(spark, rows)).collect()[0]
    assert math.isclose(got["auc_roc"], _brute_auc(rows), rel_tol=1e-12)
    P = sum(y for _, y in rows)
    N = len(rows) - P
    ks = max(abs(sum(1 for s, y in rows if y == 1 and s <= v) / P
                 - sum(1 for s, y in rows if y == 0 and s <= v) / N) for v, _ in rows)
    assert math.isclose(got["ks_statistic"], ks, rel_tol=1e-12)


def test_single_class_and_empty(spark):
    one = m._one_row(_pairs(spark, [(0.2, 0), (0.4, 0)])).collect()[0]
    assert one["auc_roc"] is None and one["n_pos"] == 0
    empty = m._one_row(_pairs(spark, [])).collect()[0]
    assert empty["auc_roc"] is None and empty["ks_statistic"] == 0.0


def _pav(xs, ys, ws):
    blocks = []
    for x, y, w in sorted(zip(xs, ys, ws)):
        blocks.append([y * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            a, b = blocks[-2], blocks.pop()
            a[0] += b[0]; a[1] += b[1]; a[2] += b[2]
    return {x: s / w for s, w, members in blocks for x in members}


def test_isotonic_matches_pool_adjacent_violators(spark):
    random.seed(5)
    rows = [(round(random.random(), 2), int(random.random() < 0.4)) for _ in range(400)]
    got = {r["risk_score"]: r["calibrated"] for r in m.isotonic_calibration(_pairs(spark, rows)).collect()}
    per = {}
    for s, y in rows:
        per.setdefault(s, []).append(y)
    want = _pav(list(per), [np.mean(v) for v in per.values()], [len(v) for v in per.values()])
    for s, v in want.items():
        assert math.isclose(got[s], v, abs_tol=1e-9)
    ordered = [got[s] for s in sorted(got)]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_label_drift_p_value(spark):
    import datetime as dt
    rows = ([("A%d" % i, dt.date(2024, 3, 1), i < 10) for i in range(100)]
            + [("B%d" % i, dt.date(2024, 6, 1), i < 25) for i in range(100)])
    labels = spark.createDataFrame(rows, "customer_id string, event_date date, is_default boolean")
    r = mon.label_drift(labels, ("2024-03-01", "2024-04-01"), ("2024-06-01", "2024-07-01")).collect()[0]
    obs = np.array([[10, 90], [25, 75]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi = ((obs - exp) ** 2 / exp).sum()
    assert math.isclose(r["chi_square"], chi, rel_tol=1e-12)
    assert math.isclose(r["p_value"], math.erfc(math.sqrt(chi / 2)), rel_tol=1e-12)
    assert r["drift_detected"]


def test_approx_quantiles_rank_error(spark, small_dir):
    from riskloom.plans import monitoring_jobs
    from riskloom.sources import feature_store as fs
    from riskloom.sources.tables import FEATURE_ROWS, read_table
    got = {r["feature_name"]: r for r in monitoring_jobs.approx_feature_quantiles(spark, small_dir).collect()}
    latest = fs.latest_features(read_table(spark, small_dir, FEATURE_ROWS)).toPandas()
    for f in fs.FEATURE_COLUMNS:
        vals = np.sort(latest[f].astype(float).dropna().to_numpy())
        n = len(vals)
        assert got[f]["n_values"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[f][col]
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_unique_merchants_within_five_percent(spark, small_dir):
    from riskloom.plans import monitoring_jobs
    from riskloom.plans.temporal_jobs import load_transactions
    from pyspark.sql import functions as F
    got = {r["customer_id"]: r["approx_unique_merchants"]
           for r in monitoring_jobs.approx_unique_merchants(spark, small_dir).collect()}
    txns = load_transactions(spark, small_dir, ["customer_id", "merchant_id", "txn_time"])
    exact = {r[0]: r[1] for r in txns.groupBy("customer_id").agg(F.countDistinct("merchant_id")).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * max(v, 1)
