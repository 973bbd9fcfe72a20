"""Jobs over the feature store, the labels and the transaction landing table."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import prepare
from riskloom.operators.erasure import customers_in_row, erase_from_table
from riskloom.operators.statement_names import with_recovered_merchants
from riskloom.session import fresh_path, job_path
from riskloom.sources import feature_store as fs
from riskloom.sources.tables import (BORROWERS, CARD_TXNS, DEFAULT_EVENTS, FEATURE_ROWS, MERCHANTS,
                                     OFFLINE_MESSAGES, SCORE_LOG, TXN_MESSAGES, read_table)
from riskloom.sources.transactions import TXN_COLUMNS, ingest_transactions as _ingest

log = logging.getLogger(__name__)

ERASED_CUSTOMERS = ("C00000104729", "C00010000003", "C00010000010")
CUSTOMER_TABLES = (CARD_TXNS, BORROWERS, FEATURE_ROWS, DEFAULT_EVENTS, SCORE_LOG)
MESSAGE_TABLES = (TXN_MESSAGES, OFFLINE_MESSAGES)

TRAIN_START, TRAIN_END = "2024-03-01", "2024-06-01"

# The one read path into the transactions: a customer and an inclusive date
# range, bound as named parameters. The plain range on txn_time reaches the
# Parquet scan as a pushed filter; the exact calendar-date test follows it.
CUSTOMER_RANGE_SCAN = """
SELECT transaction_id, upper(regexp_replace(customer_id, '^\\\\s+|\\\\s+$', '')) AS customer_id,
       merchant_id, merchant_category,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       currency, txn_time, is_online, descriptor, ingested_at
FROM {txns}
WHERE txn_time >= CAST(:from_date AS TIMESTAMP_NTZ)
  AND txn_time < CAST(date_add(CAST(:to_date AS DATE), 1) AS TIMESTAMP_NTZ)
  AND CAST(txn_time AS DATE) BETWEEN CAST(:from_date AS DATE) AND CAST(:to_date AS DATE)
  AND upper(regexp_replace(customer_id, '^\\\\s+|\\\\s+$', '')) =
      upper(regexp_replace(:customer, '^\\\\s+|\\\\s+$', ''))
"""


def scan_customer_range(spark: SparkSession, txns: DataFrame, customer: str, from_date: str,
                        to_date: str) -> DataFrame:
    """One customer's transactions dated ``from_date`` to ``to_date`` inclusive.

    Parameters are bound, never spliced into the query text. A customer given
    in another case or with padding matches the same rows. Per transaction id
    the matching row with the greatest ``ingested_at`` is kept.
    """
    hits = spark.sql(CUSTOMER_RANGE_SCAN, args={"customer": customer, "from_date": from_date,
                                                "to_date": to_date}, txns=txns)
    return fs.latest_per_key(hits, "transaction_id", [F.col("ingested_at").desc()])


def parameterised_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of customer C00000104729 in March 2024."""
    txns = read_table(spark, data_dir, CARD_TXNS, TXN_COLUMNS)
    return scan_customer_range(spark, txns, "C00000104729", "2024-03-01", "2024-03-31")


def _rows(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_ROWS)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feature-store row per customer."""
    return fs.latest_features(_rows(spark, data_dir))


def _requested_ids(spark, data_dir) -> DataFrame:
    ev = read_table(spark, data_dir, DEFAULT_EVENTS, ["customer_id", "event_date"])
    asked = ev.filter(F.col("event_date") == F.lit("2024-06-01").cast("date")).select("customer_id")
    return asked.unionByName(spark.createDataFrame([("C99999999999",)], "customer_id string"))


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rows of the customers labelled on 2024-06-01, plus one unknown id.

    Requested ids without a feature row are written to the table ``feature_lookup_missing``.
    """
    found, missing = fs.feature_lookup(_rows(spark, data_dir), _requested_ids(spark, data_dir))
    missing.write.mode("overwrite").parquet(job_path(spark, data_dir, "feature_lookup_missing"))
    return found


def feature_lookup_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested ids of ``feature_lookup`` that have no feature row."""
    _, missing = fs.feature_lookup(_rows(spark, data_dir), _requested_ids(spark, data_dir))
    return missing


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each customer's newest row at 2024-07-01, stale beyond 24 hours."""
    return fs.feature_freshness(_rows(spark, data_dir), "2024-07-01 00:00:00", 24.0)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, min and max of every stored feature over the latest rows."""
    return fs.feature_stats(fs.latest_features(_rows(spark, data_dir)))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known label with the newest feature row at its date."""
    labels = fs.labels_once(read_table(spark, data_dir, DEFAULT_EVENTS))
    return fs.point_in_time_join(labels, _rows(spark, data_dir))


def upsert_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the store rows, by day of writing, into the folder's latest-features table; goes on after a stop."""
    path = job_path(spark, data_dir, "latest_features")
    return fs.upsert_latest_features(spark, _rows(spark, data_dir), path, batches_per_commit=8)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land card_txns as clean and quarantine tables in a fresh folder; return the clean one."""
    root = fresh_path(spark, "ingest")
    raw = read_table(spark, data_dir, CARD_TXNS)
    return _ingest(spark, raw, f"{root}/transactions", f"{root}/quarantine")


def select_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, velocity and graph groups without degree centrality."""
    return prepare.select_feature_groups(_rows(spark, data_dir),
                                         ["amount", "velocity", "graph", "unknown_group"],
                                         exclude=["degree_centrality"])


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.training_rows(read_table(spark, data_dir, DEFAULT_EVENTS),
                                 _rows(spark, data_dir), TRAIN_START, TRAIN_END)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time training rows for labels of March to June 2024; fails when empty."""
    return prepare.require_rows(training_rows(spark, data_dir))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with missing features filled by their medians, which are kept beside the models."""
    rows = training_rows(spark, data_dir)
    filled, fills = prepare.impute(rows, fs.MODEL_FEATURES, "median")
    (spark.createDataFrame(list(fills.items()), "feature_name string, median double")
     .write.mode("overwrite").parquet(job_path(spark, data_dir, "models/medians")))
    return filled


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, feature count, missing share and default share of the training rows."""
    return prepare.dataset_profile(training_rows(spark, data_dir), fs.MODEL_FEATURES)


def _labels(spark, data_dir) -> DataFrame:
    return fs.labels_once(read_table(spark, data_dir, DEFAULT_EVENTS,
                                     ["customer_id", "event_date", "is_default"]))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 80/20 train/test assignment of the labels by key hash."""
    return prepare.holdout_split(_labels(spark, data_dir)).select("customer_id", "event_date", "split")


def date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (Mar-May 2024), validation (Jun) and test (Jul) labels by date."""
    ranges = {"train": ("2024-03-01", "2024-05-01"), "validation": ("2024-06-01", "2024-06-01"),
              "test": ("2024-07-01", "2024-07-01")}
    return prepare.date_split(_labels(spark, data_dir), ranges).select(
        "customer_id", "event_date", "split")


def recover_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions with recovered merchant ids; return those whose id was missing or unlisted."""
    path = job_path(spark, data_dir, "recovered_transactions")
    (with_recovered_merchants(read_table(spark, data_dir, CARD_TXNS, TXN_COLUMNS), read_table(spark, data_dir, MERCHANTS))
     .write.mode("overwrite").parquet(path))
    return (spark.read.parquet(path).where(~F.col("is_listed"))
            .select("transaction_id", "stated_merchant_id", "statement_name",
                    F.col("recovered_merchant_id").alias("merchant_id"), "n_matches", "match_share"))


def erase_customers(spark: SparkSession, data_dir: str, customers: tuple[str, ...] = ERASED_CUSTOMERS) -> DataFrame:
    """Write every table without the given customers and report what was removed, one row per table."""
    root = job_path(spark, data_dir, "erased_customers")
    by_id, by_message = customers_in_row(customers), customers_in_row(customers, "msg_key", "payload")
    listed = {name: by_id for name in CUSTOMER_TABLES} | {name: by_message for name in MESSAGE_TABLES}
    reports = [erase_from_table(read_table(spark, data_dir, name), found, f"{root}/{name}.parquet")
               .withColumn("table_name", F.lit(name)) for name, found in listed.items()]
    return reduce(DataFrame.unionByName, reports).select(
        "table_name", "n_rows", "n_erased", (F.col("n_rows") - F.col("n_erased")).alias("n_kept"), "n_customers_found")


# ---------------------------------------------------------------- reference SQL

_FEATS = ", ".join(fs.FEATURE_COLUMNS)
_MODEL = ", ".join(fs.MODEL_FEATURES)

PARAMETERISED_SCAN_SQL = r"""
SELECT transaction_id, upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS customer_id,
       merchant_id, merchant_category, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       currency, txn_time, is_online, descriptor, ingested_at
FROM card_txns
WHERE upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) = 'C00000104729'
  AND txn_time::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
"""

LATEST_FEATURES_SQL = """
SELECT * FROM feature_rows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_timestamp DESC, created_at DESC) = 1
"""

FEATURE_LOOKUP_SQL = """
SELECT * FROM feature_rows
WHERE customer_id IN (SELECT customer_id FROM default_events WHERE event_date = DATE '2024-06-01'
                      UNION ALL SELECT 'C99999999999')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_timestamp DESC, created_at DESC) = 1
"""

FEATURE_FRESHNESS_SQL = """
SELECT customer_id, max(feature_timestamp) AS newest_feature_timestamp,
  (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max(feature_timestamp))) / 3600000000.0 AS age_hours,
  (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max(feature_timestamp))) / 3600000000.0 > 24 AS is_stale
FROM feature_rows WHERE feature_timestamp <= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY customer_id
"""

FEATURE_STATS_SQL = ("WITH latest AS (" + LATEST_FEATURES_SQL + "), long AS (\n"
                     + "\nUNION ALL\n".join(
                         f"SELECT '{f}' AS feature_name, CASE WHEN isnan({f}::DOUBLE) THEN NULL "
                         f"ELSE {f}::DOUBLE END AS v FROM latest" for f in fs.FEATURE_COLUMNS)
                     + """)
SELECT feature_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, max(v) AS max_value
FROM long GROUP BY feature_name
""")

_LABELS_SQL = """
labels AS (SELECT DISTINCT ON (customer_id, event_date) * FROM default_events
           WHERE is_default IS NOT NULL ORDER BY customer_id, event_date)
"""

POINT_IN_TIME_JOIN_SQL = "WITH " + _LABELS_SQL + f"""
SELECT l.customer_id, l.event_date, l.is_default, l.default_amount, l.days_past_due, l.label_type,
       f.feature_timestamp, f.feature_version, {", ".join("f." + c for c in fs.FEATURE_COLUMNS)}
FROM labels l JOIN feature_rows f
  ON f.customer_id = l.customer_id AND f.feature_timestamp <= l.event_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY l.customer_id, l.event_date
                           ORDER BY f.feature_timestamp DESC, f.created_at DESC) = 1
"""

UPSERT_LATEST_FEATURES_SQL = LATEST_FEATURES_SQL

INGEST_TRANSACTIONS_SQL = r"""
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
)
SELECT * FROM landed
WHERE customer_id IS NOT NULL AND txn_time IS NOT NULL
  AND txn_time >= TIMESTAMP '2000-01-01 00:00:00' AND amount IS NOT NULL
"""

SELECT_FEATURE_GROUPS_SQL = """
SELECT customer_id, feature_timestamp, avg_amount_7d, avg_amount_30d, max_amount_30d, std_amount_30d,
       total_amount_30d, txn_velocity_change_7d, amount_velocity_change_7d, pagerank_score,
       community_size, num_merchants
FROM feature_rows
"""

TRAINING_ROWS_SQL = "WITH " + _LABELS_SQL + f"""
, joined AS (
SELECT l.customer_id, l.event_date, l.is_default::INTEGER AS label,
       {", ".join("f." + c for c in fs.MODEL_FEATURES)}
FROM labels l JOIN feature_rows f
  ON f.customer_id = l.customer_id AND f.feature_timestamp <= l.event_date::TIMESTAMP
WHERE l.event_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-01'
QUALIFY row_number() OVER (PARTITION BY l.customer_id, l.event_date
                           ORDER BY f.feature_timestamp DESC, f.created_at DESC) = 1)
"""

TRAINING_DATASET_SQL = TRAINING_ROWS_SQL + "SELECT * FROM joined"

IMPUTE_MISSING_SQL = TRAINING_ROWS_SQL + ", med AS (SELECT " + ", ".join(
    f"median(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS m_{c}"
    for c in fs.MODEL_FEATURES) + " FROM joined)\nSELECT customer_id, event_date, label, " + ", ".join(
    f"coalesce(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END, m_{c}) AS {c}"
    for c in fs.MODEL_FEATURES) + " FROM joined, med"

DATASET_PROFILE_SQL = TRAINING_ROWS_SQL + "SELECT count(*) AS n_rows, 26::INTEGER AS n_features, (" + " + ".join(
    f"avg(CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 1.0 ELSE 0.0 END)"
    for c in fs.MODEL_FEATURES) + ") / 26.0 AS null_rate, avg(label::DOUBLE) AS positive_rate FROM joined"

HOLDOUT_SPLIT_SQL = "WITH " + _LABELS_SQL + """
SELECT customer_id, event_date,
  CASE WHEN ('0x' || substr(sha256(customer_id || '|' || strftime(event_date, '%Y-%m-%d')), 1, 8))::UBIGINT % 100 < 80
       THEN 'train' ELSE 'test' END AS split
FROM labels
"""

DATE_SPLIT_SQL = "WITH " + _LABELS_SQL + """
SELECT customer_id, event_date,
  CASE WHEN event_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-01' THEN 'train'
       WHEN event_date = DATE '2024-06-01' THEN 'validation'
       WHEN event_date = DATE '2024-07-01' THEN 'test' END AS split
FROM labels
WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-01'
   OR event_date IN (DATE '2024-06-01', DATE '2024-07-01')
"""

RECOVER_MERCHANTS_SQL = r"""
WITH t AS (
  SELECT transaction_id, NULLIF(upper(regexp_replace(merchant_id, '^\s+|\s+$', '', 'g')), '') AS stated,
         array_to_string(list_filter(regexp_split_to_array(upper(coalesce(descriptor, '')), '\s+'),
                                     lambda w: w <> '' AND w <> 'REF' AND NOT regexp_matches(w, '[0-9]')), ' ') AS name
  FROM card_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
), votes AS (
  SELECT name, stated AS merchant_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY name) AS total
  FROM t WHERE stated IN (SELECT merchant_id FROM merchants) AND name <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, merchant_id) = 1
)
SELECT transaction_id, stated AS stated_merchant_id, name AS statement_name, merchant_id,
       coalesce(total, 0)::BIGINT AS n_matches, n / total AS match_share
FROM t LEFT JOIN votes USING (name)
WHERE stated IS NULL OR stated NOT IN (SELECT merchant_id FROM merchants)
"""

_ERASED_ROWS_SQL = """
SELECT '{table}' AS table_name, count(DISTINCT t.row) AS n_rows, count(DISTINCT t.row) FILTER (id IS NOT NULL) AS n_erased,
       n_rows - n_erased AS n_kept, count(DISTINCT id) AS n_customers_found
FROM (SELECT *, row_number() OVER () AS row FROM {table}) t LEFT JOIN erased ON {match}
"""
_SAME_ID_SQL = r"upper(regexp_replace({column}, '^\s+|\s+$', '', 'g')) = id"

ERASE_CUSTOMERS_SQL = (
    "WITH erased AS (SELECT unnest([" + ", ".join(f"'{c}'" for c in ERASED_CUSTOMERS) + "]) AS id)"
    + "UNION ALL".join(
        [_ERASED_ROWS_SQL.format(table=t, match=_SAME_ID_SQL.format(column="customer_id")) for t in CUSTOMER_TABLES]
        + [_ERASED_ROWS_SQL.format(table=t, match=_SAME_ID_SQL.format(column="msg_key") + " OR contains(upper(payload), id)")
           for t in MESSAGE_TABLES]))
