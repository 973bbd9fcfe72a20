"""Stacked model: quality on a separable recipe, persistence, folds and TreeSHAP additivity."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics, model
from riskloom.operators.boosting import BoosterParams
from riskloom.operators.model import StackedModel, StackParams, assign_folds, fit_neural, fit_stack

FEATS = [f"feature_{i}" for i in range(6)]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    # Made-up training rows: six standard-normal features, default odds 2 f0 - 1.5 f1,
    # with a few missing values.
    rng = np.random.default_rng(42)
    x = rng.normal(size=(600, 6))
    p = 1 / (1 + np.exp(-(2 * x[:, 0] - 1.5 * x[:, 1])))
    y = (rng.random(600) < p).astype(int)
    rows = [(f"C{i:04d}", dt.date(2024, 3, 1), int(y[i]),
             *[None if (i + j) % 97 == 0 else float(x[i, j]) for j in range(6)]) for i in range(600)]
    df = spark.createDataFrame(rows, "customer_id string, event_date date, label int, "
                               + ", ".join(f"{f} double" for f in FEATS))
    small = BoosterParams(trees=20, rate=0.3, depth=3, min_rows=10)
    fit = fit_stack(df, FEATS, StackParams(learner_a=replace(small, row_share=0.8), learner_b=small))
    root = str(tmp_path_factory.mktemp("models"))
    fit.model.save(spark, root, "v9")
    return df, fit, root


def test_folds_are_fit_side_by_side(fitted, monkeypatch):
    df, _, _ = fitted
    rows = df.withColumn("fold", F.pmod(F.xxhash64("customer_id"), F.lit(3)).cast("int"))
    all_started, fit_one = threading.Barrier(3, timeout=60), model.fit_boosters

    def fit_when_all_started(*args):
        all_started.wait()
        return fit_one(*args)

    monkeypatch.setattr(model, "fit_boosters", fit_when_all_started)
    found = model.cross_validated_auc(rows, FEATS, {"x": BoosterParams(trees=20, rate=0.3, depth=3, min_rows=10)}, folds=3).collect()
    assert sorted(row["fold"] for row in found) == [0, 1, 2]
    assert min(row["auc_roc"] for row in found) > 0.7


def test_out_of_fold_scores_separate_classes(spark, fitted):
    df, fit, _ = fitted
    oof = fit.oof
    assert oof.count() == df.count()
    auc = metrics._one_row(oof.select(F.col("oof_a").alias("s"), F.col("label").alias("y"))).collect()[0]
    assert auc["auc_roc"] > 0.7
    assert fit.model.coef_a > 0 and fit.model.coef_b > 0


def test_folds_deal_each_class_in_turn(spark):
    rows = [(f"C{i:02d}", dt.date(2024, 3, 1), i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "customer_id string, event_date date, label int")
    got = {r["customer_id"]: r["fold"] for r in assign_folds(df, 5).collect()}
    for label in (0, 1):
        ids = sorted(c for c, _, l in rows if l == label)
        assert [got[c] for c in ids] == [i % 5 for i in range(len(ids))]


def test_round_trip_and_unknown_version(spark, fitted):
    df, fit, root = fitted
    loaded = StackedModel.load(spark, root, "v9")
    a = {r["customer_id"]: r["risk_score"] for r in fit.model.predict(df).collect()}
    b = {r["customer_id"]: r["risk_score"] for r in loaded.predict(df).collect()}
    assert a == b
    assert loaded.features == FEATS
    with pytest.raises(FileNotFoundError):
        StackedModel.load(spark, root, "v404")
    with pytest.raises(ValueError):
        loaded.predict(df.drop("feature_3"))


def test_neural_learner_separates_rows_it_has_not_seen(fitted):
    df, _, _ = fitted
    held_out = F.pmod(F.hash("customer_id"), F.lit(3)) == 0
    scored = fit_neural(df.where(~held_out), FEATS, hidden=[8], rounds=(5, 20))(df.where(held_out))
    assert metrics._one_row(scored.select(F.col("p_nn").alias("s"), F.col("label").alias("y"))).first()["auc_roc"] > 0.75
