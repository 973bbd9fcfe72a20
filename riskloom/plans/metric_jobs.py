"""Jobs measuring logged scores against later default outcomes.

Scored pairs join each ``score_log`` row to the customer's first known label
dated after the prediction's calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import confidence as confidence_of
from riskloom.functions.columns import risk_level as band_of
from riskloom.operators import metrics as m
from riskloom.session import fresh_path
from riskloom.sources.tables import BORROWERS, DEFAULT_EVENTS, SCORE_LOG, read_table


def _scores(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, SCORE_LOG)


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, DEFAULT_EVENTS,
                      ["customer_id", "event_date", "is_default"])


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.scored_pairs(_scores(spark, data_dir), _events(spark, data_dir))


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve, ties counting one half."""
    return m.auc_roc(pairs(spark, data_dir))


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient, 2 AUC - 1."""
    return m.gini(pairs(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gap between the score distributions of defaulters and non-defaulters."""
    return m.ks_statistic(pairs(spark, data_dir))


def precision_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate at or above the 0.9 score quantile."""
    return m.precision_at(pairs(spark, data_dir), 0.9)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, KS and Gini against their gates."""
    return m.quality_gate(pairs(spark, data_dir))


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision."""
    return m.auc_pr(pairs(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and F1 at a cut of 0.5, recall above the top-decile cut."""
    return m.threshold_metrics(pairs(spark, data_dir), 0.5, 0.9)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate per score decile bin."""
    return m.calibration_curve(pairs(spark, data_dir), 10)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone recalibration of the logged scores."""
    return m.isotonic_calibration(pairs(spark, data_dir))


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions per risk band."""
    return m.risk_level_counts(_scores(spark, data_dir))


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band of each logged score."""
    return _scores(spark, data_dir).select("prediction_id", "risk_score",
                                           band_of("risk_score").alias("risk_level"))


def confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence figure of each logged score."""
    return _scores(spark, data_dir).select("prediction_id", "risk_score",
                                           confidence_of("risk_score").alias("confidence"))


def write_daily_performance(spark: SparkSession, scores: DataFrame, events: DataFrame,
                            path: str) -> DataFrame:
    """Write the performance table partitioned by metric date.

    Dynamic partition overwrite replaces only the dates being written, so a
    rerun for a date replaces that date's rows and leaves the others.
    """
    table = m.daily_performance(scores, events)
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric_date").parquet(path))
    cols = table.columns
    return spark.read.parquet(path).select(*cols)


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and day: band volumes, AUC, KS, Gini and alerts, written by date."""
    return write_daily_performance(spark, _scores(spark, data_dir), _events(spark, data_dir),
                                   fresh_path(spark, "daily_performance"))


def segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and mean score per region and income band."""
    return m.segment_default_rates(read_table(spark, data_dir, DEFAULT_EVENTS),
                                   read_table(spark, data_dir, BORROWERS),
                                   _scores(spark, data_dir))


def model_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each age, income and region group is flagged, and how often wrongly."""
    return m.bias_report(pairs(spark, data_dir), read_table(spark, data_dir, BORROWERS))


# ---------------------------------------------------------------- reference SQL
# Brute-force statements over all positive-negative pairs, independent of the
# cumulative tables the jobs use.

PAIRS_SQL = """
WITH labels AS (SELECT DISTINCT customer_id, event_date, is_default FROM default_events
                WHERE is_default IS NOT NULL),
sp AS (
  SELECT s.prediction_id, s.customer_id, s.prediction_timestamp, s.model_version, s.risk_score AS s,
         arg_min(l.is_default::INTEGER, l.event_date) AS y
  FROM score_log s JOIN labels l ON l.customer_id = s.customer_id
   AND l.event_date > s.prediction_timestamp::DATE
  GROUP BY ALL
)
"""

_AUC = """
, cls AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM sp),
pp AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
       FROM sp GROUP BY s),
auc AS (
  SELECT (SELECT p FROM cls) AS n_pos, (SELECT n FROM cls) AS n_neg,
         CASE WHEN (SELECT p FROM cls) > 0 AND (SELECT n FROM cls) > 0 THEN
           (SELECT sum(a.pos * b.neg * CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END)
            FROM pp a, pp b) / ((SELECT p FROM cls) * (SELECT n FROM cls)) END AS auc_roc
)
"""

_KS = """
, ksd AS (
  SELECT DISTINCT v.s AS v,
    abs((SELECT count(*) FROM sp WHERE y = 1 AND s <= v.s) / greatest((SELECT count(*) FROM sp WHERE y = 1), 1)::DOUBLE
      - (SELECT count(*) FROM sp WHERE y = 0 AND s <= v.s) / greatest((SELECT count(*) FROM sp WHERE y = 0), 1)::DOUBLE) AS d
  FROM sp v
)
"""

AUC_ROC_SQL = PAIRS_SQL + _AUC + "SELECT n_pos, n_neg, auc_roc FROM auc"
GINI_SQL = PAIRS_SQL + _AUC + "SELECT 2 * auc_roc - 1 AS gini FROM auc"
KS_STATISTIC_SQL = PAIRS_SQL + _KS + "SELECT coalesce(max(d), 0.0) AS ks_statistic FROM ksd"

PRECISION_AT_10_SQL = PAIRS_SQL + """
, q AS (SELECT quantile_cont(s, 0.9) AS q FROM sp)
SELECT (SELECT q FROM q) AS q, count(*) AS n_selected, avg(y::DOUBLE) AS precision_at_10
FROM sp WHERE s >= (SELECT q FROM q)
"""

QUALITY_GATE_SQL = PAIRS_SQL + _AUC + _KS + """
, v AS (SELECT (SELECT auc_roc FROM auc) AS a, (SELECT coalesce(max(d), 0.0) FROM ksd) AS k)
SELECT metric, value, threshold, coalesce(value >= threshold, false) AS passed FROM (
  SELECT 'auc_roc' AS metric, a AS value, 0.75 AS threshold FROM v
  UNION ALL SELECT 'ks_statistic', k, 0.40 FROM v
  UNION ALL SELECT 'gini', 2 * a - 1, 0.50 FROM v)
"""

AUC_PR_SQL = PAIRS_SQL + """
, d AS (SELECT DISTINCT s AS v FROM sp),
steps AS (
  SELECT v,
    (SELECT avg(y::DOUBLE) FROM sp WHERE s >= v) AS prec,
    (SELECT count(*) FROM sp WHERE s >= v AND y = 1) / nullif((SELECT count(*) FROM sp WHERE y = 1), 0)::DOUBLE AS rec
  FROM d)
SELECT sum((rec - coalesce(prev_rec, 0)) * prec) AS auc_pr
FROM (SELECT *, lag(rec) OVER (ORDER BY v DESC) AS prev_rec FROM steps)
"""

THRESHOLD_METRICS_SQL = PAIRS_SQL + """
, c AS (SELECT count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp,
               count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS fp,
               count(*) FILTER (WHERE s < 0.5 AND y = 0) AS tn,
               count(*) FILTER (WHERE s < 0.5 AND y = 1) AS fn,
               count(*) FILTER (WHERE y = 1 AND s >= (SELECT quantile_cont(s, 0.9) FROM sp)) AS top
        FROM sp)
SELECT tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1,
  CASE WHEN tp + fn > 0 THEN top / (tp + fn)::DOUBLE END AS recall_at_10
FROM c
"""

CALIBRATION_CURVE_SQL = PAIRS_SQL + """
SELECT least(floor(s * 10), 9)::INTEGER AS bin, count(*) AS n, avg(s) AS mean_score,
       avg(y::DOUBLE) AS observed_rate
FROM sp GROUP BY 1
"""

RISK_LEVEL_COUNTS_SQL = """
SELECT CASE WHEN risk_score < 0.3 THEN 'low' WHEN risk_score < 0.7 THEN 'medium' ELSE 'high' END AS risk_level,
       count(*) AS n_predictions
FROM score_log GROUP BY 1
"""

RISK_LEVEL_SQL = """
SELECT prediction_id, risk_score,
  CASE WHEN risk_score < 0.3 THEN 'low' WHEN risk_score < 0.7 THEN 'medium' ELSE 'high' END AS risk_level
FROM score_log
"""

CONFIDENCE_SQL = """
SELECT prediction_id, risk_score, 1 - 2 * abs(0.5 - risk_score) AS confidence FROM score_log
"""

DAILY_PERFORMANCE_SQL = PAIRS_SQL + """
, vol AS (
  SELECT model_version, prediction_timestamp::DATE AS metric_date, count(*) AS total_predictions,
    count(*) FILTER (WHERE risk_score >= 0.7) AS high_risk_count,
    count(*) FILTER (WHERE risk_score >= 0.3 AND risk_score < 0.7) AS medium_risk_count,
    count(*) FILTER (WHERE risk_score < 0.3) AS low_risk_count
  FROM score_log GROUP BY 1, 2),
g AS (SELECT *, prediction_timestamp::DATE AS metric_date FROM sp),
cls AS (SELECT model_version, metric_date, count(*) FILTER (WHERE y = 1) AS p,
               count(*) FILTER (WHERE y = 0) AS n FROM g GROUP BY 1, 2),
auc AS (
  SELECT a.model_version, a.metric_date,
    sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS num
  FROM g a JOIN g b ON a.model_version = b.model_version AND a.metric_date = b.metric_date
   AND a.y = 1 AND b.y = 0
  GROUP BY 1, 2),
ks AS (
  SELECT v.model_version, v.metric_date,
    max(abs(
      (SELECT count(*) FROM g x WHERE x.model_version = v.model_version AND x.metric_date = v.metric_date AND x.y = 1 AND x.s <= v.s)
        / greatest(c.p, 1)::DOUBLE
      - (SELECT count(*) FROM g x WHERE x.model_version = v.model_version AND x.metric_date = v.metric_date AND x.y = 0 AND x.s <= v.s)
        / greatest(c.n, 1)::DOUBLE)) AS k
  FROM g v JOIN cls c USING (model_version, metric_date) GROUP BY 1, 2),
m AS (
  SELECT c.model_version, c.metric_date,
    CASE WHEN c.p > 0 AND c.n > 0 THEN coalesce(a.num, 0) / (c.p * c.n) END AS auc_roc,
    CASE WHEN c.p > 0 AND c.n > 0 THEN k.k END AS ks_statistic
  FROM cls c LEFT JOIN auc a USING (model_version, metric_date) LEFT JOIN ks k USING (model_version, metric_date))
SELECT vol.model_version, vol.metric_date, total_predictions, high_risk_count, medium_risk_count,
  low_risk_count, auc_roc, ks_statistic, 2 * auc_roc - 1 AS gini,
  coalesce(auc_roc < 0.70, false) OR coalesce(ks_statistic < 0.35, false) AS alert
FROM vol LEFT JOIN m USING (model_version, metric_date)
"""

SEGMENT_DEFAULT_RATES_SQL = r"""
WITH labels AS (SELECT DISTINCT customer_id, event_date, is_default FROM default_events
                WHERE is_default IS NOT NULL),
seg AS (SELECT customer_id, lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
               lower(regexp_replace(income_band, '^\s+|\s+$', '', 'g')) AS income_band FROM borrowers),
lab AS (SELECT seg.region, seg.income_band, count(*) AS n_labels,
               count(DISTINCT labels.customer_id) AS n_customers, avg(is_default::INTEGER::DOUBLE) AS default_rate
        FROM labels LEFT JOIN seg USING (customer_id) GROUP BY 1, 2),
sc AS (SELECT seg.region, seg.income_band, avg(risk_score) AS mean_score
       FROM score_log LEFT JOIN seg USING (customer_id) GROUP BY 1, 2)
SELECT lab.region, lab.income_band, n_labels, n_customers, default_rate, mean_score
FROM lab LEFT JOIN sc ON lab.region IS NOT DISTINCT FROM sc.region
  AND lab.income_band IS NOT DISTINCT FROM sc.income_band
"""

MODEL_BIAS_REPORT_SQL = PAIRS_SQL + r"""
, long AS (
  SELECT sp.model_version, s, y, a.attribute,
    coalesce(NULLIF(lower(regexp_replace(
      CASE a.attribute WHEN 'age_band' THEN age_band WHEN 'income_band' THEN income_band ELSE region END,
      '^\s+|\s+$', '', 'g')), ''), 'unknown') AS group_value
  FROM sp LEFT JOIN borrowers USING (customer_id)
  CROSS JOIN (VALUES ('age_band'), ('income_band'), ('region')) a(attribute)),
overall AS (SELECT model_version, avg((s >= 0.5)::INTEGER) AS rate FROM sp GROUP BY 1),
auc AS (
  SELECT p.model_version, p.attribute, p.group_value,
         avg(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS auc_roc
  FROM long p JOIN long n ON p.model_version = n.model_version AND p.attribute = n.attribute
   AND p.group_value = n.group_value AND p.y = 1 AND n.y = 0
  GROUP BY 1, 2, 3),
shares AS (
  SELECT model_version, attribute, group_value, count(*) AS n_scored, avg(y) AS default_rate,
    avg((s >= 0.5)::INTEGER) AS flagged_rate,
    avg((s >= 0.5)::INTEGER) FILTER (WHERE y = 0) AS false_positive_rate,
    avg((s >= 0.5)::INTEGER) FILTER (WHERE y = 1) AS true_positive_rate
  FROM long GROUP BY 1, 2, 3)
SELECT shares.*, auc_roc, flagged_rate / NULLIF(rate, 0) AS flagged_ratio
FROM shares LEFT JOIN auc USING (model_version, attribute, group_value) JOIN overall USING (model_version)
"""
