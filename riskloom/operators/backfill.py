"""Behaviour features as they would have been known at past dates.

The landing table keeps every version of a transaction. A version counts from its own
landing until the next one, so a join on that interval sees each label date's state of the
table without rebuilding the table once per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import epoch_micros
from riskloom.sources.transactions import normalise_transactions

WINDOW_DAYS = 30
DAY_MICROS = 86_400_000_000
LABEL_KEY = ["customer_id", "event_date"]


def landed_versions(raw: DataFrame) -> DataFrame:
    """Landed rows, normalised, with ``replaced_at``: when the transaction landed again, or null.

    Of rows that landed at the same time, all but one are replaced at once and never count.
    """
    landings = Window.partitionBy("transaction_id").orderBy("ingested_at")
    return normalise_transactions(raw.withColumn("replaced_at", F.lead("ingested_at").over(landings)))


def features_at_labels(labels: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per label with the 30-day behaviour known at midnight of its date.

    Labels need ``customer_id``, ``event_date`` and ``is_default``; repeated ones count once
    and those without an outcome are dropped. Labels without transactions stay, with
    counts of 0. Transactions meet labels on customer and 30-day period, so a busy
    customer's history is spread over its periods and each row meets few labels.
    """
    period = WINDOW_DAYS * DAY_MICROS
    labels = (labels.where(F.col("is_default").isNotNull()).select(*LABEL_KEY, "is_default")
              .dropDuplicates(LABEL_KEY))
    cuts = (labels.select(*LABEL_KEY, F.col("event_date").cast("timestamp_ntz").alias("cut"))
            .withColumn("_last", F.floor(epoch_micros("cut") / period))
            .withColumn("_period", F.explode(F.array(F.col("_last") - 1, F.col("_last")))))
    versions = landed_versions(raw).withColumn("_period", F.floor(epoch_micros("txn_time") / period))
    age = epoch_micros("cut") - epoch_micros("txn_time")
    known = (cuts.join(versions, ["customer_id", "_period"])
             .where((F.col("ingested_at") <= F.col("cut"))
                    & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("cut")))
                    & (age >= 0) & (age < period)))

    hour = F.hour("txn_time")
    behaviour = known.groupBy(*LABEL_KEY).agg(
        F.count_if(age < 7 * DAY_MICROS).alias("txn_count_7d"), F.count(F.lit(1)).alias("txn_count_30d"),
        F.avg("amount").alias("avg_amount_30d"), F.max("amount").alias("max_amount_30d"),
        F.stddev_samp("amount").alias("std_amount_30d"), F.sum("amount").alias("total_amount_30d"),
        F.count_distinct("merchant_category").alias("unique_categories_30d"),
        F.avg(F.dayofweek("txn_time").isin(1, 7).cast("double")).alias("weekend_ratio_30d"),
        F.avg(((hour >= 22) | (hour < 6)).cast("double")).alias("night_ratio_30d"))
    merchants = (known.where(F.col("merchant_id").isNotNull()).groupBy(*LABEL_KEY, "merchant_id")
                 .agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy(*LABEL_KEY)
                 .agg(F.count(F.lit(1)).alias("unique_merchants_30d"),
                      (F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).alias("merchant_concentration_30d")))
    zero_if_none = ["txn_count_7d", "txn_count_30d", "std_amount_30d", "unique_merchants_30d", "unique_categories_30d"]
    return (labels.join(behaviour, LABEL_KEY, "left").join(merchants, LABEL_KEY, "left").fillna(0, zero_if_none)
            .select(*LABEL_KEY, "is_default", "txn_count_7d", "txn_count_30d", "avg_amount_30d", "max_amount_30d",
                    "std_amount_30d", "total_amount_30d", "unique_merchants_30d", "unique_categories_30d",
                    "merchant_concentration_30d", "weekend_ratio_30d", "night_ratio_30d"))
