"""Trailing-window features per event on the transaction stream.

A late event changes the features of its customer's later events. So transactions
are kept in a table, and each micro-batch computes the customers that it touches
again, from the earliest touched time on, with the batch operator
(``riskloom.operators.temporal``). The whole-history z-score would change every row
of a customer with each event and is not computed on the stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.temporal import trailing_features
from riskloom.session import checkpoint_root
from riskloom.sources.feature_store import latest_per_key
from riskloom.streaming.messages import CLEAN_COLUMNS, MESSAGE_ORDER, merge_into_buckets, parse_messages

FAMILIES = ("count", "velocity", "amount", "volatility", "calendar", "pattern")


def start_trailing_features(spark: SparkSession, messages: DataFrame, table_path: str, checkpoint_path: str,
                            windows: Iterable[str | tuple[str, int]] | None = None, n_buckets: int = 16,
                            available_now: bool = True) -> StreamingQuery:
    """Trailing features of every valid transaction of the topic, however late it comes.

    All copies of a transaction are kept beside the result (``table_path`` +
    ``_transactions``); the one with the smallest (kafka_partition, msg_offset) counts.
    When it replaces another copy, that copy's customer is computed again too.
    Replays change nothing.
    """
    checkpoint_root(spark)
    copies_path = table_path.rstrip("/") + "_transactions"
    order = [F.col(c).asc() for c in MESSAGE_ORDER]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            merge_into_buckets(spark, batch, copies_path, ["transaction_id", *MESSAGE_ORDER], order, n_buckets)
            copies = spark.read.parquet(copies_path)
            touched = (copies.join(batch.select("transaction_id"), "transaction_id", "left_semi")
                       .groupBy("customer_id").agg(F.min("txn_time").alias("_from")))
            txns = latest_per_key(copies, ["transaction_id"], order).join(touched, "customer_id")
            features = (trailing_features(txns, windows, FAMILIES, keep_columns=["_from"])
                        .where(F.col("txn_time") >= F.col("_from")).drop("_from")
                        .withColumn("_batch", F.lit(batch_id).cast("long")))
            merge_into_buckets(spark, features, table_path, ["transaction_id"], [F.col("_batch").desc()], n_buckets)
        finally:
            batch.unpersist()

    valid = parse_messages(messages).filter(F.col("valid")).select(*CLEAN_COLUMNS, *MESSAGE_ORDER)
    writer = valid.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def features_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("_bucket", "_batch")
