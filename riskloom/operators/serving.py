"""Daily health of the scoring service: throughput, latency, age of its inputs and rolling AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import epoch_micros
from riskloom.operators.metrics import rank_metrics, scored_pairs

HOUR_MICROS = 3_600_000_000
STALE_AFTER_HOURS = 24


def newest_known_features(rows: DataFrame) -> DataFrame:
    """Per customer, the newest feature time known from ``known_from`` until before ``known_until``.

    A feature row is known once both its feature time and its write have passed. The last
    interval of a customer has no end.
    """
    known = (rows.groupBy("customer_id", F.greatest("feature_timestamp", "created_at").alias("known_from"))
             .agg(F.max("feature_timestamp").alias("newest")))
    by_time = Window.partitionBy("customer_id").orderBy("known_from")
    return (known.withColumn("known_until", F.lead("known_from").over(by_time))
            .withColumn("newest", F.max("newest").over(by_time)))


def serving_dashboard(scores: DataFrame, rows: DataFrame, events: DataFrame, auc_days: int = 30) -> DataFrame:
    """One row per model version and calendar date with predictions.

    Each prediction meets exactly one interval of its customer's features, so nothing is
    grouped per prediction, and customers who are scored very often can be split. The
    rolling AUC counts outcomes per score and day before anything is shuffled. It is null
    where the days up to a date lack defaulters or non-defaulters.
    """
    key = ["model_version", "metric_date"]
    at = F.col("prediction_timestamp")
    features = newest_known_features(rows).withColumnRenamed("customer_id", "_customer")
    in_force = ((F.col("customer_id") == F.col("_customer")) & (at >= F.col("known_from"))
                & (F.col("known_until").isNull() | (at < F.col("known_until"))))
    age = (epoch_micros("prediction_timestamp") - epoch_micros("newest")) / HOUR_MICROS
    latency = (epoch_micros("created_at") - epoch_micros("prediction_timestamp")) / 1000
    dated = scores.withColumn("metric_date", F.to_date("prediction_timestamp"))
    daily = (dated.join(features, in_force, "left").groupBy(*key)
             .agg(F.count(F.lit(1)).alias("n_predictions"),
                  F.percentile(latency, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("_latency"),
                  F.percentile(age, 0.5).alias("median_feature_age_hours"),
                  F.avg((age.isNull() | (age > STALE_AFTER_HOURS)).cast("double")).alias("stale_share")))
    peaks = (dated.groupBy(*key, F.floor(epoch_micros("prediction_timestamp") / 1_000_000).alias("_second"))
             .agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(F.max("n").alias("peak_per_second")))
    first = F.to_date("prediction_timestamp")
    rolling = (scored_pairs(scores, events)
               .select("model_version", "s", "y",
                       F.explode(F.sequence(first, F.date_add(first, auc_days - 1))).alias("metric_date")))
    auc = rank_metrics(rolling, key).select(*key, F.col("auc_roc").alias("rolling_auc_30d"))
    return (daily.join(peaks, key).join(auc, key, "left")
            .select(*key, "n_predictions", "peak_per_second", F.col("_latency")[0].alias("p50_latency_ms"),
                    F.col("_latency")[1].alias("p95_latency_ms"), F.col("_latency")[2].alias("p99_latency_ms"),
                    "median_feature_age_hours", "stale_share", "rolling_auc_30d"))
