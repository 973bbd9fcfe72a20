"""Hourly spend that tells late events apart, whatever order the topics are read in.

An event is late if its time is more than a given delay before the greatest event time
published ahead of it. A stream that reads in publish order would keep that greatest time
as one running value. Here older messages may be read after newer ones, so the job stores
its steps instead: the messages that set a new greatest event time within their publish hour.
They answer the question for any message at any time, and messages read later only add steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import EPOCH_NTZ, epoch_micros
from riskloom.session import checkpoint_root
from riskloom.sources.feature_store import latest_per_key
from riskloom.streaming.messages import merge_into_buckets, parse_messages

PUBLISH_ORDER = ["published_at", "topic", "kafka_partition", "msg_offset"]
HOUR_MICROS = 3_600_000_000


def _publish_hour() -> Column:
    return F.floor(F.unix_micros("published_at") / HOUR_MICROS)


def time_steps(events: DataFrame) -> DataFrame:
    """The first message of each publish hour and those that exceed all event times before them in it.

    Returns ``publish_hour``, ``event_us`` and ``published`` (the message's place in publish
    order). Messages are first reduced to one per event time, so an hour with a bulk upload
    costs no more than the distinct times in it. An empty table gives none.
    """
    firsts = (events.groupBy(_publish_hour().alias("publish_hour"), epoch_micros("txn_time").alias("event_us"))
              .agg(F.min(F.struct(*PUBLISH_ORDER)).alias("published")))
    earlier = (Window.partitionBy("publish_hour").orderBy("published")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    return (firsts.withColumn("_before", F.max("event_us").over(earlier))
            .where(F.col("_before").isNull() | (F.col("event_us") > F.col("_before"))).drop("_before"))


def with_lateness(events: DataFrame, steps: DataFrame, delay_micros: int) -> DataFrame:
    """Adds ``is_late``: a message published earlier has an event time over ``delay_micros`` later.

    The greatest times before and after an event's publish hour settle nearly all events. For
    the rest, the first step of that hour beyond their limit is looked up once per
    distinct limit. One task orders the publish hours, about 9,000 rows a year.
    """
    events = (events.withColumn("_hour", _publish_hour())
              .withColumn("_limit", epoch_micros("txn_time") + F.lit(delay_micros)))
    hours = (events.select("_hour", F.lit(None).cast("long").alias("_top")).distinct()
             .unionByName(steps.select(F.col("publish_hour").alias("_hour"), F.col("event_us").alias("_top")))
             .groupBy("_hour").agg(F.max("_top").alias("_top")))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    placed = events.join(hours.withColumn("_before", F.max("_top").over(earlier)), "_hour")

    surely = F.coalesce(F.col("_before") > F.col("_limit"), F.lit(False))
    maybe = ~surely & F.coalesce(F.col("_top") > F.col("_limit"), F.lit(False))
    place = steps.schema["published"].dataType
    asked = (placed.where(maybe).select(F.col("_hour").alias("publish_hour"), F.col("_limit").alias("event_us"))
             .distinct().withColumn("published", F.lit(None).cast(place)).withColumn("_asked", F.lit(True)))
    beyond = (Window.partitionBy("publish_hour").orderBy(F.col("event_us").desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    answers = (steps.select("publish_hour", "event_us", "published").withColumn("_asked", F.lit(False))
               .unionByName(asked).withColumn("_exceeded", F.min("published").over(beyond)).where("_asked")
               .select(F.col("publish_hour").alias("_hour"), F.col("event_us").alias("_limit"), "_exceeded"))
    after_it = F.coalesce(F.col("_exceeded") < F.struct(*PUBLISH_ORDER), F.lit(False))
    return (placed.join(answers, ["_hour", "_limit"], "left").withColumn("is_late", surely | (maybe & after_it))
            .drop("_hour", "_limit", "_top", "_before", "_exceeded"))


def start_hourly_spend_with_late(spark: SparkSession, messages: DataFrame, table_path: str, checkpoint_path: str,
                                 delay_days: int = 7, n_buckets: int = 16,
                                 available_now: bool = True) -> StreamingQuery:
    """Per customer and clock hour: count, total and max amount, and count and total of late events.

    Each transaction counts once, by its first valid message in publish order. Beside the
    result, the job keeps all copies (``table_path`` + ``_transactions``) and the time steps
    (``table_path`` + ``_steps``). A micro-batch computes again the customer-hours of its own
    transactions, in all their copies, and of stored ones that its messages make late. Read
    in publish order, it makes no stored one late. Replays change nothing.
    """
    checkpoint_root(spark)
    copies_path, steps_path = (table_path.rstrip("/") + end for end in ("_transactions", "_steps"))
    delay = delay_days * 24 * HOUR_MICROS
    published = [F.col(c).asc() for c in PUBLISH_ORDER]
    hour_key = ["customer_id", "hour_start"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            oldest = batch.agg(F.min("published_at")).first()[0]
            if oldest is None:
                return
            steps = time_steps(batch)
            merge_into_buckets(spark, batch, copies_path, ["transaction_id", *PUBLISH_ORDER], published, n_buckets)
            merge_into_buckets(spark, steps, steps_path, ["publish_hour", "event_us"],
                               [F.col("published").asc()], n_buckets)
            copies = spark.read.parquet(copies_path).drop("_bucket")
            made_late = with_lateness(copies.where(F.col("published_at") >= F.lit(oldest)), steps, delay).where("is_late")
            touched = (copies.join(batch.select("transaction_id"), "transaction_id", "left_semi").select(*hour_key)
                       .unionByName(made_late.select(*hour_key)).distinct().checkpoint())
            ids = copies.join(touched, hour_key, "left_semi").select("transaction_id")
            firsts = latest_per_key(copies.join(ids, "transaction_id", "left_semi"), "transaction_id", published)
            flagged = with_lateness(firsts.join(touched, hour_key, "left_semi"),
                                    spark.read.parquet(steps_path).drop("_bucket"), delay)
            hourly = flagged.groupBy(*hour_key).agg(
                F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
                F.max("amount").alias("max_amount"), F.count_if("is_late").alias("late_txn_count"),
                F.sum(F.when(F.col("is_late"), F.col("amount")).otherwise(0.0)).alias("late_amount"))
            # An hour whose only transaction turned out to be a later copy stays as a row without a count.
            rows = touched.join(hourly, hour_key, "left").withColumn("_batch", F.lit(batch_id).cast("long"))
            merge_into_buckets(spark, rows, table_path, hour_key, [F.col("_batch").desc()], n_buckets)
        finally:
            batch.unpersist()

    hour = F.floor(epoch_micros("txn_time") / HOUR_MICROS).cast("long") * HOUR_MICROS
    valid = (parse_messages(messages).where("valid")
             .select("transaction_id", "customer_id", "amount", "txn_time", *PUBLISH_ORDER,
                     F.timestamp_add("MICROSECOND", hour, F.expr(EPOCH_NTZ)).alias("hour_start")))
    writer = valid.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_table_with_late(spark: SparkSession, table_path: str) -> DataFrame:
    return (spark.read.parquet(table_path).where("txn_count > 0")
            .select("customer_id", "hour_start", "txn_count", "total_amount", "max_amount",
                    "late_txn_count", "late_amount"))
