"""Jobs computing trailing-window behaviour features from the card transactions.

Each job reads ``card_txns`` from a data folder, cleans it with
``clean_transactions`` and applies one temporal operator. The ``*_SQL``
constants state the same results in DuckDB SQL, as brute-force self-joins
over a ``card_txns`` view; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import temporal
from riskloom.sources.tables import CARD_TXNS, read_table
from riskloom.sources.transactions import CLEAN_TXNS_SQL, clean_transactions

KEYS = ["transaction_id", "customer_id", "txn_time"]
WINDOWS = temporal.DEFAULT_WINDOWS


def load_transactions(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Clean transactions with only ``columns`` (plus the dedup columns) read."""
    cols = sorted(set(columns) | {"transaction_id", "ingested_at", "customer_id", "txn_time"})
    return clean_transactions(read_table(spark, data_dir, CARD_TXNS, cols))


def _features(spark, data_dir, families, cols, windows=WINDOWS, **kw) -> DataFrame:
    txns = load_transactions(spark, data_dir, cols)
    return temporal.trailing_features(txns, windows, families, **kw)


def txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions in each trailing window (1h to 30d) ending at each transaction."""
    return _features(spark, data_dir, ["count"], KEYS)


def rolling_time_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour trailing mean amount, null with fewer than two amounts in the frame."""
    txns = load_transactions(spark, data_dir, KEYS + ["amount"])
    return temporal.rolling_time_agg(txns, "6h", "mean", min_periods=2)


def rolling_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, max, sample std and total amount per window."""
    return _features(spark, data_dir, ["amount"], KEYS + ["amount"])


def txn_velocity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of each window's count against the previous transaction."""
    return _features(spark, data_dir, ["velocity"], KEYS)


def spending_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing coefficient of variation of amount per window."""
    return _features(spark, data_dir, ["volatility"], KEYS + ["amount"])


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard score of each amount within the customer's whole history."""
    return _features(spark, data_dir, ["zscore"], KEYS + ["amount"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday and day-of-month flags per transaction."""
    txns = load_transactions(spark, data_dir, KEYS)
    return temporal.add_calendar_features(txns.select(*KEYS))


def pattern_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and night shares of the 24h, 7d and 30d frames."""
    return _features(spark, data_dir, ["pattern"], KEYS, windows=("24h", "7d", "30d"))


def amount_velocity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of the 7d and 30d trailing totals against the previous transaction."""
    return _features(spark, data_dir, ["amount_velocity"], KEYS + ["amount"], windows=("7d", "30d"))


def rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchants (7d, 30d) and categories (30d) in the trailing frames."""
    return _features(spark, data_dir, ["distinct"], KEYS + ["merchant_id", "merchant_category"],
                     windows=("30d",))


def concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl concentration of the 30d frame across merchants, and 1 minus it."""
    return _features(spark, data_dir, ["concentration"], KEYS + ["merchant_id"], windows=("30d",))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trailing feature for the five default windows in one plan."""
    return _features(spark, data_dir,
                     ["count", "velocity", "amount", "volatility", "zscore", "calendar", "pattern"],
                     KEYS + ["amount"])


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 24h and 7d summary at their latest transaction, with account age."""
    txns = load_transactions(spark, data_dir, KEYS + ["amount"])
    return temporal.customer_summary(txns, ("24h", "7d"))


def _frame_join(max_window: str) -> str:
    return f"""
, pairs AS (
  SELECT r.transaction_id, r.customer_id, r.txn_time, s.txn_time AS s_time, s.amount AS s_amount,
         s.merchant_id AS s_merchant, s.merchant_category AS s_category, r.amount AS r_amount
  FROM tx r JOIN tx s ON s.customer_id = r.customer_id
   AND (s.txn_time < r.txn_time OR (s.txn_time = r.txn_time AND s.transaction_id <= r.transaction_id))
   AND s.txn_time > r.txn_time - INTERVAL {max_window}
)
"""


_W_SQL = {"1h": "1 HOUR", "6h": "6 HOUR", "24h": "24 HOUR", "7d": "7 DAY", "30d": "30 DAY"}


def _in(w: str) -> str:
    return f"s_time > txn_time - INTERVAL {_W_SQL[w]}"


TXN_COUNT_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
SELECT transaction_id, customer_id, txn_time,
""" + ",\n".join(f"  count(*) FILTER (WHERE {_in(w)}) AS txn_count_{w}" for w in WINDOWS) + """
FROM pairs GROUP BY transaction_id, customer_id, txn_time
"""

ROLLING_TIME_AGG_SQL = CLEAN_TXNS_SQL + _frame_join("6 HOUR") + """
SELECT transaction_id, customer_id, txn_time,
  CASE WHEN count(s_amount) >= 2 THEN avg(s_amount) END AS value
FROM pairs GROUP BY transaction_id, customer_id, txn_time
"""

ROLLING_AMOUNT_STATS_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
SELECT transaction_id, customer_id, txn_time,
""" + ",\n".join(
    f"  avg(s_amount) FILTER (WHERE {_in(w)}) AS avg_amount_{w},\n"
    f"  max(s_amount) FILTER (WHERE {_in(w)}) AS max_amount_{w},\n"
    f"  coalesce(stddev_samp(s_amount) FILTER (WHERE {_in(w)}), 0) AS std_amount_{w},\n"
    f"  sum(s_amount) FILTER (WHERE {_in(w)}) AS total_amount_{w}" for w in WINDOWS) + """
FROM pairs GROUP BY transaction_id, customer_id, txn_time
"""

SPENDING_CV_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
, st AS (
SELECT transaction_id, customer_id, txn_time,
""" + ",\n".join(
    f"  avg(s_amount) FILTER (WHERE {_in(w)}) AS m_{w},\n"
    f"  coalesce(stddev_samp(s_amount) FILTER (WHERE {_in(w)}), 0) AS s_{w}" for w in WINDOWS) + """
FROM pairs GROUP BY transaction_id, customer_id, txn_time)
SELECT transaction_id, customer_id, txn_time,
""" + ",\n".join(
    f"  CASE WHEN m_{w} IS NULL THEN 0.0 WHEN m_{w} = 0 THEN 1.0 ELSE s_{w} / m_{w} END"
    f" AS spending_cv_{w}" for w in WINDOWS) + """
FROM st
"""

TXN_VELOCITY_CHANGE_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
, n AS (
SELECT transaction_id, customer_id, txn_time,
""" + ",\n".join(f"  count(*) FILTER (WHERE {_in(w)}) AS n_{w}" for w in WINDOWS) + """
FROM pairs GROUP BY transaction_id, customer_id, txn_time)
SELECT transaction_id, customer_id, txn_time,
""" + ",\n".join(
    f"  (n_{w} - coalesce(lag(n_{w}) OVER o, 1)) / coalesce(lag(n_{w}) OVER o, 1)::DOUBLE"
    f" AS txn_velocity_change_{w}" for w in WINDOWS) + """
FROM n WINDOW o AS (PARTITION BY customer_id ORDER BY txn_time, transaction_id)
"""

AMOUNT_VELOCITY_CHANGE_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
, n AS (
SELECT transaction_id, customer_id, txn_time,
  coalesce(sum(s_amount) FILTER (WHERE s_time > txn_time - INTERVAL 7 DAY), 0) AS t_7d,
  coalesce(sum(s_amount), 0) AS t_30d
FROM pairs GROUP BY transaction_id, customer_id, txn_time)
SELECT transaction_id, customer_id, txn_time,
  CASE WHEN coalesce(lag(t_7d) OVER o, 0) = 0 THEN 0.0
       ELSE (t_7d - lag(t_7d) OVER o) / lag(t_7d) OVER o END AS amount_velocity_change_7d,
  CASE WHEN coalesce(lag(t_30d) OVER o, 0) = 0 THEN 0.0
       ELSE (t_30d - lag(t_30d) OVER o) / lag(t_30d) OVER o END AS amount_velocity_change_30d
FROM n WINDOW o AS (PARTITION BY customer_id ORDER BY txn_time, transaction_id)
"""

AMOUNT_ZSCORE_SQL = CLEAN_TXNS_SQL + """
, st AS (SELECT customer_id, avg(amount) AS m, stddev_samp(amount) AS s FROM tx GROUP BY customer_id)
SELECT transaction_id, tx.customer_id, txn_time,
  coalesce((amount - m) / CASE WHEN s IS NULL OR s = 0 THEN 1.0 ELSE s END, 0.0) AS amount_zscore
FROM tx JOIN st USING (customer_id)
"""

CALENDAR_FEATURES_SQL = CLEAN_TXNS_SQL + """
SELECT transaction_id, customer_id, txn_time,
  hour(txn_time)::INTEGER AS hour_of_day,
  ((dayofweek(txn_time) + 6) % 7)::INTEGER AS day_of_week,
  dayofmonth(txn_time)::INTEGER AS day_of_month,
  CASE WHEN (dayofweek(txn_time) + 6) % 7 >= 5 THEN 1 ELSE 0 END::INTEGER AS is_weekend,
  CASE WHEN hour(txn_time) >= 22 OR hour(txn_time) <= 5 THEN 1 ELSE 0 END::INTEGER AS is_night,
  CASE WHEN hour(txn_time) BETWEEN 9 AND 17 THEN 1 ELSE 0 END::INTEGER AS is_business_hours
FROM tx
"""

PATTERN_RATIOS_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
SELECT transaction_id, customer_id, txn_time,
""" + ",\n".join(
    f"  avg(CASE WHEN (dayofweek(s_time) + 6) % 7 >= 5 THEN 1.0 ELSE 0.0 END)"
    f" FILTER (WHERE {_in(w)}) AS weekend_ratio_{w},\n"
    f"  avg(CASE WHEN hour(s_time) >= 22 OR hour(s_time) <= 5 THEN 1.0 ELSE 0.0 END)"
    f" FILTER (WHERE {_in(w)}) AS night_ratio_{w}" for w in ("24h", "7d", "30d")) + """
FROM pairs GROUP BY transaction_id, customer_id, txn_time
"""

ROLLING_DISTINCT_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
SELECT transaction_id, customer_id, txn_time,
  count(DISTINCT s_merchant) FILTER (WHERE s_time > txn_time - INTERVAL 7 DAY) AS unique_merchants_7d,
  count(DISTINCT s_merchant) AS unique_merchants_30d,
  count(DISTINCT s_category) AS unique_categories_30d
FROM pairs GROUP BY transaction_id, customer_id, txn_time
"""

CONCENTRATION_SQL = CLEAN_TXNS_SQL + _frame_join("30 DAY") + """
, per_m AS (
  SELECT transaction_id, customer_id, txn_time, s_merchant, count(*) AS c
  FROM pairs WHERE s_merchant IS NOT NULL GROUP BY ALL
), hhi AS (
  SELECT transaction_id, sum(c * c) / (sum(c) * sum(c)) AS h FROM per_m GROUP BY transaction_id
)
SELECT tx.transaction_id, tx.customer_id, tx.txn_time,
  h AS merchant_concentration_30d, 1 - h AS merchant_diversity_score
FROM tx LEFT JOIN hhi USING (transaction_id)
"""

CUSTOMER_SUMMARY_SQL = CLEAN_TXNS_SQL + """
, last_row AS (
  SELECT customer_id, transaction_id, txn_time,
         min(txn_time) OVER (PARTITION BY customer_id) AS first_time,
         max(txn_time) OVER (PARTITION BY customer_id) AS last_time
  FROM tx
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY txn_time DESC, transaction_id) = 1
), pairs AS (
  SELECT r.*, s.txn_time AS s_time, s.amount AS s_amount
  FROM last_row r JOIN tx s ON s.customer_id = r.customer_id
   AND (s.txn_time < r.txn_time OR (s.txn_time = r.txn_time AND s.transaction_id <= r.transaction_id))
   AND s.txn_time > r.txn_time - INTERVAL 7 DAY
)
SELECT customer_id, transaction_id, txn_time,
  count(*) FILTER (WHERE s_time > txn_time - INTERVAL 24 HOUR) AS txn_count_24h,
  count(*) AS txn_count_7d,
  sum(s_amount) FILTER (WHERE s_time > txn_time - INTERVAL 24 HOUR) AS total_amount_24h,
  avg(s_amount) FILTER (WHERE s_time > txn_time - INTERVAL 24 HOUR) AS avg_amount_24h,
  max(s_amount) FILTER (WHERE s_time > txn_time - INTERVAL 24 HOUR) AS max_amount_24h,
  coalesce(stddev_samp(s_amount) FILTER (WHERE s_time > txn_time - INTERVAL 24 HOUR), 0) AS std_amount_24h,
  sum(s_amount) AS total_amount_7d, avg(s_amount) AS avg_amount_7d, max(s_amount) AS max_amount_7d,
  coalesce(stddev_samp(s_amount), 0) AS std_amount_7d,
  ((epoch_us(last_time) - epoch_us(first_time)) // 86400000000)::BIGINT AS account_age_days
FROM pairs GROUP BY customer_id, transaction_id, txn_time, first_time, last_time
"""
