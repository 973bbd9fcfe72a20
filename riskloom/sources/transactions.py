"""Card transactions: from the landed table to the clean transaction table.

The landed table repeats whole rows, restates some transactions later with a
corrected amount, carries ids in mixed case and padding, and has NaN amounts
and placeholder times. ``clean_transactions`` gives the table every feature
job reads: one row per transaction id (its latest landing), normalised ids and
categories, NaN amounts as null, and only rows with a customer and a
plausible time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import clean_category, clean_id, nan_to_null, trim_ws

EARLIEST_VALID_TIME = "2000-01-01 00:00:00"

TXN_COLUMNS = ["transaction_id", "customer_id", "merchant_id", "merchant_category", "amount",
               "currency", "txn_time", "is_online", "descriptor", "ingested_at"]

REJECT_MISSING_CUSTOMER = "missing_customer"
REJECT_MISSING_TIME = "missing_time"
REJECT_MISSING_AMOUNT = "missing_amount"


def latest_landing(raw: DataFrame, key: str = "transaction_id",
                   version_col: str = "ingested_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version_col``.

    A later landing of a transaction replaces the original. Rows tied on both
    columns are copies, so which one survives does not matter. Spark turns the
    rank filter into a per-partition group limit; columns not used later are
    pruned below the window.
    """
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return (raw.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def normalise_transactions(df: DataFrame) -> DataFrame:
    """Normalise whichever of the transaction columns are present."""
    cols = set(df.columns)
    out = df
    if "customer_id" in cols:
        out = out.withColumn("customer_id", clean_id("customer_id"))
    if "merchant_id" in cols:
        out = out.withColumn("merchant_id", clean_id("merchant_id"))
    if "merchant_category" in cols:
        out = out.withColumn("merchant_category", clean_category("merchant_category"))
    if "currency" in cols:
        cur = F.upper(trim_ws("currency"))
        out = out.withColumn("currency", F.when(cur == "", None).otherwise(cur))
    if "amount" in cols:
        out = out.withColumn("amount", nan_to_null("amount"))
    return out


def valid_time(c: str = "txn_time"):
    return F.col(c).isNotNull() & (F.col(c) >= F.lit(EARLIEST_VALID_TIME).cast("timestamp_ntz"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The transaction table the feature jobs read.

    One row per transaction id, its latest landing; ids trimmed and
    upper-cased, categories trimmed, lower-cased and NFC; NaN amounts null;
    rows without a customer, without a time, or dated before 2000 dropped.
    Rows with a null amount stay: they count as transactions in frame counts.
    """
    df = normalise_transactions(latest_landing(raw))
    return df.filter(F.col("customer_id").isNotNull() & valid_time("txn_time"))


def reject_reason() -> F.Column:
    """First failed check of a normalised row, or null when it passes."""
    return (F.when(F.col("customer_id").isNull(), F.lit(REJECT_MISSING_CUSTOMER))
            .when(~valid_time("txn_time"), F.lit(REJECT_MISSING_TIME))
            .when(F.col("amount").isNull(), F.lit(REJECT_MISSING_AMOUNT)))


def split_landed(raw: DataFrame) -> DataFrame:
    """Latest landing per transaction, normalised, with a ``reject_reason`` column."""
    return normalise_transactions(latest_landing(raw)).withColumn("reject_reason", reject_reason())


def ingest_transactions(spark: SparkSession, raw: DataFrame, clean_path: str,
                        quarantine_path: str) -> DataFrame:
    """Write the clean transaction table and the quarantine table.

    Both writes replace their folder with a table computed only from the
    input, so running the job again, or again after a failed run, leaves the
    same two tables. Rows are clustered by customer within files so that
    per-customer reads prune row groups. Returns the clean table as written.
    """
    staged = split_landed(raw).select(*TXN_COLUMNS, "reject_reason")
    staged = staged.persist()
    try:
        (staged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
         .sortWithinPartitions("customer_id", "txn_time")
         .write.mode("overwrite").parquet(clean_path))
        (staged.filter(F.col("reject_reason").isNotNull())
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        staged.unpersist()
    return spark.read.parquet(clean_path)


# DuckDB statement of ``clean_transactions`` over a ``card_txns`` view, as a
# CTE named ``tx``; the reference SQL of the transaction jobs starts with it.
CLEAN_TXNS_SQL = r"""
WITH landed AS (
  SELECT transaction_id,
         NULLIF(upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')), '') AS customer_id,
         NULLIF(upper(regexp_replace(merchant_id, '^\s+|\s+$', '', 'g')), '') AS merchant_id,
         NULLIF(nfc_normalize(lower(regexp_replace(merchant_category, '^\s+|\s+$', '', 'g'))), '')
           AS merchant_category,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency,
         txn_time, is_online, descriptor, ingested_at
  FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
tx AS (
  SELECT * FROM landed
  WHERE customer_id IS NOT NULL AND txn_time IS NOT NULL
    AND txn_time >= TIMESTAMP '2000-01-01 00:00:00'
)
"""
