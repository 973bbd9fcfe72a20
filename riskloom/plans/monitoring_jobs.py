"""Monitoring jobs over the feature store, the score log and the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import monitoring as mon
from riskloom.operators import serving
from riskloom.plans.metric_jobs import PAIRS_SQL
from riskloom.plans.temporal_jobs import load_transactions
from riskloom.session import job_path
from riskloom.sources import feature_store as fs
from riskloom.sources.tables import (BORROWERS, CARD_TXNS, DEFAULT_EVENTS, FEATURE_ROWS, MERCHANTS, SCORE_LOG,
                                     read_table)
from riskloom.sources.transactions import CLEAN_TXNS_SQL

FEATURE_BASELINE = ("2024-02-01", "2024-03-31")
FEATURE_CURRENT = ("2024-06-01", "2024-07-01")
SCORE_BASELINE = ("2024-03-01", "2024-03-31")
SCORE_CURRENT = ("2024-06-01", "2024-06-30")
LABEL_BASELINE = ("2024-03-01", "2024-04-01")
LABEL_CURRENT = ("2024-06-01", "2024-07-01")
REPORT_DATE = "2024-07-01"


def _rows(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_ROWS)


def feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distribution summary of every stored feature."""
    return mon.feature_distribution(_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every feature, Feb-Mar 2024 against June 2024."""
    return mon.feature_drift(_rows(spark, data_dir), FEATURE_BASELINE, FEATURE_CURRENT)


def feature_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS distance of every feature between the same periods."""
    return mon.feature_drift_ks(_rows(spark, data_dir), FEATURE_BASELINE, FEATURE_CURRENT)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of logged scores, March 2024 against June 2024."""
    return mon.score_drift(read_table(spark, data_dir, SCORE_LOG), SCORE_BASELINE, SCORE_CURRENT)


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of the default rate, Mar-Apr 2024 labels against Jun-Jul."""
    labels = fs.labels_once(read_table(spark, data_dir, DEFAULT_EVENTS,
                                       ["customer_id", "event_date", "is_default"]))
    return mon.label_drift(labels, LABEL_BASELINE, LABEL_CURRENT)


def write_drift_report(spark: SparkSession, rows: DataFrame, path: str, metric_date: str,
                       baseline=FEATURE_BASELINE, current=FEATURE_CURRENT) -> DataFrame:
    """Write the drift table under its metric date, replacing an earlier run of that date."""
    report = mon.drift_report(rows, baseline, current, metric_date)
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric_date").parquet(path))
    return spark.read.parquet(path).select(*report.columns)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature drift table for 2024-07-01; a rerun replaces it."""
    return write_drift_report(spark, _rows(spark, data_dir), job_path(spark, data_dir, "feature_drift"),
                              REPORT_DATE)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and p99 of every feature over the latest rows."""
    return mon.approx_feature_quantiles(fs.latest_features(_rows(spark, data_dir)))


def approx_unique_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct merchants per customer."""
    txns = load_transactions(spark, data_dir, ["customer_id", "merchant_id", "txn_time"])
    return mon.approx_unique_merchants(txns)


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of the landed transactions, to catch a broken feed."""
    raw = read_table(spark, data_dir, CARD_TXNS, ["transaction_id", "ingested_at", "customer_id", "merchant_id",
                                                  "txn_time", "amount"])
    return mon.landing_quality(raw, read_table(spark, data_dir, MERCHANTS), read_table(spark, data_dir, BORROWERS))


def merchant_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure of each merchant to customers who default."""
    txns = load_transactions(spark, data_dir, ["customer_id", "merchant_id", "amount", "txn_time"])
    return mon.merchant_default_exposure(txns, read_table(spark, data_dir, DEFAULT_EVENTS),
                                         read_table(spark, data_dir, MERCHANTS))


def serving_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily throughput, latency, feature age and 30-day AUC of the scoring service per model version."""
    scores = read_table(spark, data_dir, SCORE_LOG, ["prediction_id", "customer_id", "prediction_timestamp",
                                                     "risk_score", "model_version", "created_at"])
    rows = read_table(spark, data_dir, FEATURE_ROWS, ["customer_id", "feature_timestamp", "created_at"])
    events = read_table(spark, data_dir, DEFAULT_EVENTS, ["customer_id", "event_date", "is_default"])
    return serving.serving_dashboard(scores, rows, events)


# ---------------------------------------------------------------- reference SQL

_DEDUP = """
WITH fr AS (SELECT * FROM feature_rows
            QUALIFY row_number() OVER (PARTITION BY customer_id, feature_timestamp ORDER BY created_at DESC) = 1),
long AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature_name, feature_timestamp, "
    f"CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f}::DOUBLE END AS value FROM fr"
    for f in fs.FEATURE_COLUMNS) + ")\n"

FEATURE_DISTRIBUTION_SQL = _DEDUP + """
SELECT feature_name, feature_timestamp::DATE AS metric_date, count(value) AS n_values,
  avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  quantile_cont(value, 0.99) AS p99
FROM long GROUP BY 1, 2
"""

_PERIODS = _DEDUP + """
, pv AS (SELECT feature_name, value,
           CASE WHEN feature_timestamp::DATE BETWEEN DATE '2024-02-01' AND DATE '2024-03-31' THEN 'baseline'
                WHEN feature_timestamp::DATE BETWEEN DATE '2024-06-01' AND DATE '2024-07-01' THEN 'current' END AS period
         FROM long WHERE value IS NOT NULL),
names AS (SELECT DISTINCT feature_name FROM long)
"""


def _psi_sql(src: str) -> str:
    """PSI over a long ``(feature_name, period, value)`` relation named ``src``."""
    return f"""
, cuts AS (SELECT feature_name, list_sort(list_distinct(quantile_cont(value, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]))) AS c
           FROM {src} WHERE period = 'baseline' GROUP BY 1),
nb AS (SELECT feature_name, count(*) FILTER (WHERE period = 'baseline') AS b,
              count(*) FILTER (WHERE period = 'current') AS c FROM {src} GROUP BY 1),
binned AS (SELECT v.feature_name, period, len(list_filter(c, lambda x: x < value)) AS bin
           FROM {src} v JOIN cuts USING (feature_name)),
allbins AS (SELECT feature_name, unnest(range(0, len(c) + 1)) AS bin FROM cuts),
sh AS (SELECT a.feature_name, a.bin,
         greatest(count(*) FILTER (WHERE period = 'baseline') / any_value(nb.b)::DOUBLE, 0.0001) AS pb,
         greatest(count(*) FILTER (WHERE period = 'current') / any_value(nb.c)::DOUBLE, 0.0001) AS pc
       FROM allbins a JOIN nb USING (feature_name)
       LEFT JOIN binned x ON x.feature_name = a.feature_name AND x.bin = a.bin
       GROUP BY 1, 2),
ps AS (SELECT sh.feature_name, CASE WHEN any_value(nb.b) > 0 AND any_value(nb.c) > 0
                                    THEN sum((pc - pb) * ln(pc / pb)) END AS psi
       FROM sh JOIN nb USING (feature_name) GROUP BY 1)
"""


_PSI = _psi_sql("pv")


FEATURE_DRIFT_SQL = _PERIODS + _PSI + """
SELECT names.feature_name, ps.psi, coalesce(ps.psi > 0.2, false) AS drift_detected
FROM names LEFT JOIN ps USING (feature_name)
"""

_KS = """
, nb2 AS (SELECT feature_name, count(*) FILTER (WHERE period = 'baseline') AS b,
                 count(*) FILTER (WHERE period = 'current') AS c FROM pv GROUP BY 1),
pts AS (SELECT feature_name, value,
          count(*) FILTER (WHERE period = 'baseline') AS kb, count(*) FILTER (WHERE period = 'current') AS kc
        FROM pv GROUP BY 1, 2),
cdf AS (SELECT pts.feature_name,
          sum(kb) OVER w / nb2.b::DOUBLE AS fb, sum(kc) OVER w / nb2.c::DOUBLE AS fc, nb2.b, nb2.c
        FROM pts JOIN nb2 USING (feature_name)
        WINDOW w AS (PARTITION BY pts.feature_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ks AS (SELECT feature_name, CASE WHEN max(b) > 0 AND max(c) > 0 THEN max(abs(fb - fc)) END AS ks_statistic
       FROM cdf GROUP BY 1)
"""

FEATURE_DRIFT_KS_SQL = _PERIODS + _KS + """
SELECT names.feature_name, ks.ks_statistic FROM names LEFT JOIN ks USING (feature_name)
"""

DRIFT_REPORT_SQL = _PERIODS + _PSI + _KS + """
, cur AS (SELECT feature_name, avg(value) AS mean_value, stddev_samp(value) AS std_value,
            min(value) AS min_value, max(value) AS max_value,
            quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
            quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.99) AS p99
          FROM pv WHERE period = 'current' GROUP BY 1)
SELECT sha256(names.feature_name || '|2024-07-01') AS metric_id, names.feature_name,
  DATE '2024-07-01' AS metric_date, mean_value, std_value, min_value, max_value, p25, p50, p75, p99,
  ps.psi AS psi_score, ks.ks_statistic, coalesce(ps.psi > 0.2, false) AS drift_detected
FROM names LEFT JOIN cur USING (feature_name) LEFT JOIN ps USING (feature_name) LEFT JOIN ks USING (feature_name)
"""

SCORE_DRIFT_SQL = """
WITH pv AS (SELECT 'risk_score' AS feature_name, risk_score AS value,
              CASE WHEN prediction_timestamp::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' THEN 'baseline'
                   WHEN prediction_timestamp::DATE BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' THEN 'current' END AS period
            FROM score_log),
scored AS (SELECT * FROM pv WHERE period IS NOT NULL)
""" + _psi_sql("scored") + """
SELECT nb.b AS n_baseline, nb.c AS n_current, ps.psi, coalesce(ps.psi > 0.2, false) AS drift_detected
FROM nb LEFT JOIN ps USING (feature_name)
"""

LANDING_QUALITY_REPORT_SQL = r"""
WITH rows_per_day AS (
  SELECT ingested_at::DATE AS landing_date, count(*) AS n_rows,
         count(*) - count(DISTINCT (transaction_id, ingested_at)) AS n_repeats
  FROM card_txns GROUP BY 1),
landing AS (
  SELECT DISTINCT ON (transaction_id, ingested_at) transaction_id, ingested_at, txn_time, amount,
         NULLIF(upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')), '') AS customer,
         NULLIF(upper(regexp_replace(merchant_id, '^\s+|\s+$', '', 'g')), '') AS merchant
  FROM card_txns),
lagged AS (
  SELECT *, ingested_at::DATE AS landing_date,
         CASE WHEN txn_time >= TIMESTAMP '2000-01-01' THEN epoch_us(ingested_at - txn_time) / 3.6e9 END AS lag
  FROM landing)
SELECT landing_date, any_value(n_rows) AS n_rows, any_value(n_repeats) AS n_repeats,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM landing e WHERE e.transaction_id = l.transaction_id
                                 AND e.ingested_at < l.ingested_at)) AS n_corrections,
  count(*) FILTER (WHERE customer IS NULL) AS n_missing_customer,
  count(*) FILTER (WHERE txn_time IS NULL OR txn_time < TIMESTAMP '2000-01-01') AS n_missing_time,
  count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS n_missing_amount,
  count(*) FILTER (WHERE customer IS NOT NULL AND customer NOT IN (SELECT customer_id FROM borrowers)) AS n_unknown_customer,
  count(*) FILTER (WHERE merchant IS NOT NULL AND merchant NOT IN (SELECT merchant_id FROM merchants)) AS n_unknown_merchant,
  quantile_cont(lag, 0.5) AS p50_lag_hours, quantile_cont(lag, 0.95) AS p95_lag_hours,
  avg((lag > 24)::INTEGER) AS late_share
FROM lagged l JOIN rows_per_day USING (landing_date) GROUP BY 1
"""

MERCHANT_RISK_ROLLUP_SQL = CLEAN_TXNS_SQL + """
, spent AS (
  SELECT merchant_id, customer_id, CASE WHEN amount > 0 THEN amount ELSE 0 END AS spend,
         customer_id IN (SELECT customer_id FROM default_events WHERE is_default) AS defaults
  FROM tx WHERE merchant_id IS NOT NULL),
r AS (
  SELECT merchant_id, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT customer_id) FILTER (WHERE defaults) AS n_defaulting_customers,
    sum(spend) AS total_spend, coalesce(sum(spend) FILTER (WHERE defaults), 0) AS defaulter_spend
  FROM spent GROUP BY 1)
SELECT r.merchant_id, merchant_name, merchant_category, risk_score, n_customers, n_defaulting_customers,
  total_spend, defaulter_spend, defaulter_spend / NULLIF(total_spend, 0) AS defaulter_spend_share
FROM r LEFT JOIN merchants m ON m.merchant_id = r.merchant_id
"""

SERVING_DASHBOARD_SQL = PAIRS_SQL + """
, p AS (
  SELECT s.prediction_id, s.model_version, s.prediction_timestamp AS scored_at, s.prediction_timestamp::DATE AS metric_date,
         epoch_us(s.created_at) / 1000.0 - epoch_us(s.prediction_timestamp) / 1000.0 AS latency,
         (epoch_us(s.prediction_timestamp) - epoch_us(max(f.feature_timestamp))) / 3600000000.0 AS age
  FROM score_log s LEFT JOIN feature_rows f ON f.customer_id = s.customer_id
   AND f.feature_timestamp <= s.prediction_timestamp AND f.created_at <= s.prediction_timestamp
  GROUP BY s.prediction_id, s.model_version, s.prediction_timestamp, s.created_at
), day AS (
  SELECT model_version, metric_date, count(*) AS n_predictions,
         quantile_cont(latency, 0.5) AS p50_latency_ms, quantile_cont(latency, 0.95) AS p95_latency_ms,
         quantile_cont(latency, 0.99) AS p99_latency_ms, quantile_cont(age, 0.5) AS median_feature_age_hours,
         avg((age IS NULL OR age > 24)::INT) AS stale_share
  FROM p GROUP BY ALL
), peak AS (
  SELECT model_version, metric_date, max(n) AS peak_per_second
  FROM (SELECT model_version, metric_date, date_trunc('second', scored_at), count(*) AS n FROM p GROUP BY ALL) GROUP BY ALL
), ranked AS (
  SELECT d.model_version, d.metric_date, sp.y,
         rank() OVER (PARTITION BY d.model_version, d.metric_date ORDER BY sp.s)
         + (count(*) OVER (PARTITION BY d.model_version, d.metric_date, sp.s) - 1) / 2.0 AS place
  FROM day d JOIN sp ON sp.model_version = d.model_version
   AND sp.prediction_timestamp::DATE BETWEEN d.metric_date - 29 AND d.metric_date
), auc AS (
  SELECT model_version, metric_date, sum(y) AS pos, count(*) - sum(y) AS neg, sum(place) FILTER (y = 1) AS places
  FROM ranked GROUP BY ALL
)
SELECT model_version, metric_date, n_predictions, peak_per_second, p50_latency_ms, p95_latency_ms, p99_latency_ms,
       median_feature_age_hours, stale_share,
       CASE WHEN pos > 0 AND neg > 0 THEN (places - pos * (pos + 1) / 2) / (pos * neg) END AS rolling_auc_30d
FROM day JOIN peak USING (model_version, metric_date) LEFT JOIN auc USING (model_version, metric_date)
"""
