"""Merchant ids recovered from the text that card statements show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import clean_id
from riskloom.sources.transactions import latest_landing


def statement_name(descriptor: str) -> Column:
    """The merchant's name in a statement text: no ``REF``, references or store numbers, one case.

    A null text, or one without any other word, has an empty name.
    """
    words = F.split(F.upper(F.coalesce(descriptor, F.lit(""))), r"\s+")
    named = F.filter(words, lambda w: (w != "") & (w != "REF") & ~w.rlike("[0-9]"))
    return F.array_join(named, " ")


def with_recovered_merchants(raw: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per transaction, its missing or unlisted merchant id filled in where its name tells.

    The name stands for the merchant that most transactions with a listed id and the same name
    have, the smallest id among equals. Adds ``stated_merchant_id`` (as landed), ``is_listed``,
    ``statement_name``, ``recovered_merchant_id``, ``n_matches`` (transactions that the choice
    rests on) and ``match_share`` (the part of them that agrees). ``merchant_id`` keeps the
    stated id where nothing was recovered. Names are counted before they are joined, so that a
    name which many transactions share is one row there.
    """
    listed = merchants.select(F.col("merchant_id").alias("stated_merchant_id"), F.lit(True).alias("is_listed")).distinct()
    txns = (latest_landing(raw).withColumn("stated_merchant_id", clean_id("merchant_id"))
            .withColumn("statement_name", statement_name("descriptor"))
            .join(listed, "stated_merchant_id", "left").withColumn("is_listed", F.coalesce("is_listed", F.lit(False))))
    names = (txns.where(F.col("is_listed") & (F.col("statement_name") != ""))
             .groupBy("statement_name", "stated_merchant_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("statement_name")
             .agg(F.min_by("stated_merchant_id", F.struct(-F.col("n"), "stated_merchant_id")).alias("_merchant"),
                  F.sum("n").alias("_matches"), F.max("n").alias("_agree")))
    unlisted = ~F.col("is_listed")
    return (txns.join(names, "statement_name", "left")
            .withColumn("recovered_merchant_id", F.when(unlisted, F.col("_merchant")))
            .withColumn("merchant_id", F.coalesce("recovered_merchant_id", "stated_merchant_id"))
            .withColumn("n_matches", F.when(unlisted, F.coalesce("_matches", F.lit(0))))
            .withColumn("match_share", F.when(unlisted, F.col("_agree") / F.col("_matches")))
            .select(*raw.columns, "stated_merchant_id", "is_listed", "statement_name", "recovered_merchant_id",
                    "n_matches", "match_share"))
