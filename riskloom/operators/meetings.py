"""Customers who pay right after one another at the same merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import epoch_micros


def neighbouring_payments(txns: DataFrame, gap_minutes: int) -> DataFrame:
    """Each merchant's neighbouring payments, by time and then id, at most ``gap_minutes`` apart.

    Returns ``merchant_id``, ``earlier`` and ``later`` (structs of time, id and customer). A
    merchant's payments are ordered in blocks as long as the gap, so one with a large share of
    all rows is many small tasks. Across a border only the last payment of one block and the
    first of the next can be neighbours: with an empty block between them they are too far apart.
    """
    gap = gap_minutes * 60_000_000
    rows = txns.select("merchant_id", F.floor(epoch_micros("txn_time") / gap).alias("_block"),
                       F.struct("txn_time", "transaction_id", "customer_id").alias("later"))
    inside = rows.withColumn("earlier", F.lag("later").over(Window.partitionBy("merchant_id", "_block").orderBy("later")))
    edges = rows.groupBy("merchant_id", "_block").agg(F.min("later").alias("later"), F.max("later").alias("last"))
    before = edges.select("merchant_id", (F.col("_block") + 1).alias("_block"), F.col("last").alias("earlier"))
    across = edges.join(before, ["merchant_id", "_block"])
    columns = ["merchant_id", "earlier", "later"]
    return (inside.where(F.col("earlier").isNotNull()).select(*columns).unionByName(across.select(*columns))
            .where(epoch_micros("later.txn_time") - epoch_micros("earlier.txn_time") <= gap))


def linked_customers(txns: DataFrame, gap_minutes: int = 30, min_meetings: int = 2) -> DataFrame:
    """Pairs of customers who met on at least ``min_meetings`` distinct merchant days.

    Two customers meet when neighbouring payments of one calendar date belong to one each.
    ``overlap`` is the share of merchant days with a meeting, for the customer with fewer of them.
    ``txns`` holds clean card-present payments, one row per transaction, with a
    customer, merchant and time each. An empty table gives no pairs.
    """
    day = F.to_date("later.txn_time")
    one, other = F.col("earlier.customer_id"), F.col("later.customer_id")
    meetings = (neighbouring_payments(txns, gap_minutes)
                .where((one != other) & (F.to_date("earlier.txn_time") == day))
                .select(F.least(one, other).alias("customer_a"), F.greatest(one, other).alias("customer_b"),
                        "merchant_id", day.alias("day")).distinct())
    pairs = (meetings.groupBy("customer_a", "customer_b")
             .agg(F.count(F.lit(1)).alias("n_meetings"), F.count_distinct("merchant_id").alias("n_merchants"),
                  F.min("day").alias("first_met"), F.max("day").alias("last_met"))
             .where(F.col("n_meetings") >= min_meetings))
    days = (txns.select("customer_id", "merchant_id", F.to_date("txn_time").alias("day")).distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("days")))
    for side in ("a", "b"):
        pairs = pairs.join(days.select(F.col("customer_id").alias(f"customer_{side}"), F.col("days").alias(f"days_{side}")),
                           f"customer_{side}")
    return pairs.select("customer_a", "customer_b", "n_meetings", "n_merchants", "first_met", "last_met",
                        (F.col("n_meetings") / F.least("days_a", "days_b")).alias("overlap"))
