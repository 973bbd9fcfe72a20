"""The model jobs from training to the prediction log, on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.boosting import BoosterParams
from riskloom.operators.model import cross_validated_auc


def test_cross_validation_prefers_trees_that_learn(spark):
    rows = spark.range(600).select(
        F.concat(F.lit("C"), "id").alias("customer_id"), F.lit("2024-03-01").alias("event_date"), (F.col("id") % 3).cast("int").alias("fold"),
        F.when(F.col("id") % 50 > 0, F.pmod(F.hash("id"), F.lit(100)).cast("double")).alias("a")).withColumn(
        "label", (F.coalesce("a", F.lit(0.0)) + F.pmod(F.hash(F.col("customer_id")), F.lit(60)) > 90).cast("int"))
    candidates = {"learns": BoosterParams(trees=20, depth=2, feature_share=1.0), "guesses": BoosterParams(trees=0)}
    found = cross_validated_auc(rows, ["a"], candidates, folds=3).collect()
    assert len(found) == 6
    assert all(row["auc_roc"] > 0.8 if row["learner"] == "learns" else row["auc_roc"] == 0.5 for row in found)
