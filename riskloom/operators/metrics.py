"""Quality metrics of risk scores against later default outcomes.

Every metric starts from a table of ``(score, label)`` pairs, optionally with
grouping keys. Rank metrics (AUC, KS, average precision) need, for each
distinct score, how many positives and negatives score at or below it. That
cumulative table is built without an unpartitioned window: pairs are first
reduced to one row per distinct score, scores are cut into fixed ranges, the
per-range totals (at most ``SCORE_RANGES`` rows per group, a proven bound) give
offsets, and the running sums are taken within each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import risk_level, trim_ws
from riskloom.operators.quantiles import exact_quantiles
from riskloom.sources.feature_store import labels_once

SCORE_RANGES = 1024

# Score quality gates: a model passes when every metric reaches its threshold.
QUALITY_GATES = {"auc_roc": 0.75, "ks_statistic": 0.40, "gini": 0.50}
# Daily monitoring alerts: AUC below 0.70 or KS below 0.35.
ALERT_AUC_BELOW = 0.70
ALERT_KS_BELOW = 0.35


def scored_pairs(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Each logged score with the customer's first known label dated after it.

    The label must be dated after the calendar date of the prediction.
    Labels are few per customer, so the equi-join multiplies each score by at
    most the number of label dates; a partially aggregated ``min_by`` per
    prediction then keeps the earliest. A customer scored very often is a hot
    join key, which adaptive execution's skew join splits.
    """
    labels = labels_once(events).select(
        "customer_id", "event_date", F.col("is_default").cast("int").alias("y"))
    s = scores.select("prediction_id", "customer_id", "prediction_timestamp", "risk_score",
                      *[c for c in ("model_version",) if c in scores.columns])
    joined = s.join(labels, "customer_id").filter(
        F.col("event_date") > F.to_date("prediction_timestamp"))
    keep = [c for c in s.columns if c != "prediction_id"]
    return (joined.groupBy("prediction_id")
            .agg(*[F.first(c).alias(c) for c in keep],
                 F.min_by("y", "event_date").alias("y"),
                 F.min("event_date").alias("event_date"))
            .withColumnRenamed("risk_score", "s"))


def cumulative_by_score(pairs: DataFrame, score_col: str = "s", label_col: str = "y",
                        group_cols: Sequence[str] = (), ranges: int = SCORE_RANGES) -> DataFrame:
    """Per group and distinct score: ``pos``, ``neg``, their running totals at or
    below it (``pos_le``, ``neg_le``) and the group's class totals ``P`` and ``N``.

    Scores are expected in [0, 1] for the range cut; values outside fall in
    the first or last range, which keeps the result exact, only less spread.
    """
    g = list(group_cols)
    per = (pairs.groupBy(*g, score_col)
           .agg(F.sum(F.col(label_col)).cast("long").alias("pos"),
                F.sum(1 - F.col(label_col)).cast("long").alias("neg")))
    rng = F.least(F.greatest(F.floor(F.col(score_col) * ranges), F.lit(0)),
                  F.lit(ranges - 1)).cast("int")
    per = per.withColumn("_r", rng)
    totals = per.groupBy(*g, "_r").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    ow = Window.partitionBy(*g).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    gw = Window.partitionBy(*g)
    offsets = (totals.withColumn("_op", F.coalesce(F.sum("_rp").over(ow), F.lit(0)))
               .withColumn("_on", F.coalesce(F.sum("_rn").over(ow), F.lit(0)))
               .withColumn("P", F.sum("_rp").over(gw).cast("long"))
               .withColumn("N", F.sum("_rn").over(gw).cast("long"))
               .select(*g, "_r", "_op", "_on", "P", "N"))
    iw = Window.partitionBy(*g, "_r").orderBy(score_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = per.join(offsets, [*g, "_r"])
    return (out.withColumn("pos_le", (F.sum("pos").over(iw) + F.col("_op")).cast("long"))
            .withColumn("neg_le", (F.sum("neg").over(iw) + F.col("_on")).cast("long"))
            .drop("_r", "_op", "_on"))


def rank_metrics(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """AUC (ties count one half), KS (class totals floored at 1) and average precision."""
    g = list(group_cols)
    cum = cumulative_by_score(pairs, group_cols=g)
    n_ge = (F.col("P") + F.col("N")) - (F.col("pos_le") + F.col("neg_le")) + F.col("pos") + F.col("neg")
    pos_ge = F.col("P") - F.col("pos_le") + F.col("pos")
    agg = cum.groupBy(*g).agg(
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_le") - 0.5 * F.col("neg"))).alias("_auc_num"),
        F.max(F.abs(F.col("pos_le") / F.greatest(F.col("P"), F.lit(1))
                    - F.col("neg_le") / F.greatest(F.col("N"), F.lit(1)))).alias("_ks"),
        F.sum(F.col("pos").cast("double") * pos_ge / n_ge).alias("_ap_num"))
    pn = F.col("n_pos") * F.col("n_neg")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_auc_num") / pn)
    return agg.select(*g, F.col("n_pos").cast("long").alias("n_pos"),
                      F.col("n_neg").cast("long").alias("n_neg"),
                      auc.alias("auc_roc"),
                      F.col("_ks").cast("double").alias("ks_statistic"),
                      F.when(F.col("n_pos") > 0, F.col("_ap_num") / F.col("n_pos")).alias("auc_pr"))


def _one_row(pairs: DataFrame) -> DataFrame:
    """Overall rank metrics as exactly one row, also when there are no pairs."""
    m = rank_metrics(pairs).select("n_pos", "n_neg", "auc_roc", "ks_statistic", "auc_pr")
    empty = pairs.agg(F.lit(0).cast("long").alias("n_pos"), F.lit(0).cast("long").alias("n_neg"),
                      F.lit(None).cast("double").alias("auc_roc"),
                      F.lit(0.0).alias("ks_statistic"), F.lit(None).cast("double").alias("auc_pr"))
    return m.unionByName(empty).agg(*[F.max(c).alias(c) for c in m.columns])


def auc_roc(pairs: DataFrame) -> DataFrame:
    return _one_row(pairs).select("n_pos", "n_neg", "auc_roc")


def gini(pairs: DataFrame) -> DataFrame:
    return auc_roc(pairs).select((2 * F.col("auc_roc") - 1).alias("gini"))


def ks_statistic(pairs: DataFrame) -> DataFrame:
    return _one_row(pairs).select("ks_statistic")


def auc_pr(pairs: DataFrame) -> DataFrame:
    return _one_row(pairs).select("auc_pr")


def score_quantile(pairs: DataFrame, q: float, score_col: str = "s") -> float | None:
    """Exact quantile with linear interpolation at position q (n - 1); a scalar."""
    row = exact_quantiles(pairs.withColumn("everyone", F.lit(0)), ["everyone"], score_col, [q]).first()
    return row["quantiles"][0] if row else None


def precision_at(pairs: DataFrame, q: float = 0.9) -> DataFrame:
    """Default rate among pairs scoring at or above the q quantile."""
    cut = score_quantile(pairs, q)
    sel = pairs.filter(F.col("s") >= F.lit(cut)) if cut is not None else pairs.limit(0)
    return sel.agg(F.lit(cut).cast("double").alias("q"),
                   F.count(F.lit(1)).cast("long").alias("n_selected"),
                   F.avg(F.col("y").cast("double")).alias("precision_at_10"))


def threshold_metrics(pairs: DataFrame, t: float = 0.5, q: float = 0.9) -> DataFrame:
    """Confusion matrix, precision, recall, F1 at ``score >= t``; recall above the q quantile."""
    cut = score_quantile(pairs, q)
    pred = F.col("s") >= F.lit(t)
    pos = F.col("y") == 1

    def cnt(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    top = (F.col("s") >= F.lit(cut)) if cut is not None else F.lit(False)
    m = pairs.agg(cnt(pred & pos).alias("tp"), cnt(pred & ~pos).alias("fp"),
                  cnt(~pred & ~pos).alias("tn"), cnt(~pred & pos).alias("fn"),
                  cnt(top & pos).alias("_top_pos"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return m.select(
        F.coalesce(tp, F.lit(0)).alias("tp"), F.coalesce(fp, F.lit(0)).alias("fp"),
        F.coalesce(F.col("tn"), F.lit(0)).alias("tn"), F.coalesce(fn, F.lit(0)).alias("fn"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).alias("f1"),
        F.when(tp + fn > 0, F.col("_top_pos") / (tp + fn)).alias("recall_at_10"))


def quality_gate(pairs: DataFrame, gates: dict[str, float] = QUALITY_GATES) -> DataFrame:
    """One row per gated metric with its value, threshold and pass flag; never raises."""
    one = _one_row(pairs).withColumn("gini", 2 * F.col("auc_roc") - 1)
    return gate_rows(one, gates)


def gate_rows(metrics_row: DataFrame, gates: dict[str, float] = QUALITY_GATES) -> DataFrame:
    rows = [F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"),
                     F.lit(float(th)).alias("threshold")) for name, th in gates.items()]
    out = metrics_row.select(F.explode(F.array(*rows)).alias("m")).select("m.*")
    return out.withColumn("passed", F.coalesce(F.col("value") >= F.col("threshold"), F.lit(False)))


def calibration_curve(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Observed default rate per equal-width score bin on [0, 1]; a score of 1 is in the top bin."""
    b = F.least(F.floor(F.col("s") * bins), F.lit(bins - 1)).cast("int")
    return (pairs.withColumn("bin", b).groupBy("bin")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("s").alias("mean_score"),
                 F.avg(F.col("y").cast("double")).alias("observed_rate")))


def isotonic_calibration(pairs: DataFrame) -> DataFrame:
    """Least-squares non-decreasing fit of the label on the score, one value per distinct score.

    Pairs are first reduced to one weighted row per distinct score; Spark ML's
    isotonic regression (pool-adjacent-violators per partition, then across
    the pooled blocks) fits on those, and its prediction at each observed
    score is the fitted value there.
    """
    from pyspark.ml.regression import IsotonicRegression

    per = (pairs.groupBy("s").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                  F.avg(F.col("y").cast("double")).alias("rate")))
    per = per.withColumn("w", F.col("n").cast("double"))
    model = IsotonicRegression(featuresCol="s", labelCol="rate", weightCol="w",
                               isotonic=True).fit(per)
    out = model.transform(per)
    return out.select(F.col("s").alias("risk_score"), "n",
                      F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
                      .alias("calibrated"))


def risk_level_counts(scores: DataFrame, score_col: str = "risk_score") -> DataFrame:
    return (scores.groupBy(risk_level(score_col).alias("risk_level"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_predictions")))


def daily_performance(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Per model version and prediction date: band volumes, AUC, KS, Gini and an alert flag."""
    day = F.to_date("prediction_timestamp")
    band = risk_level("risk_score")
    vol = (scores.withColumn("metric_date", day).withColumn("_band", band)
           .groupBy("model_version", "metric_date")
           .agg(F.count(F.lit(1)).cast("long").alias("total_predictions"),
                F.sum(F.when(F.col("_band") == "high", 1).otherwise(0)).cast("long").alias("high_risk_count"),
                F.sum(F.when(F.col("_band") == "medium", 1).otherwise(0)).cast("long").alias("medium_risk_count"),
                F.sum(F.when(F.col("_band") == "low", 1).otherwise(0)).cast("long").alias("low_risk_count")))
    pairs = scored_pairs(scores, events).withColumn("metric_date", day)
    m = rank_metrics(pairs, ["model_version", "metric_date"])
    out = vol.join(m.select("model_version", "metric_date", "auc_roc", "ks_statistic", "n_pos",
                            "n_neg"), ["model_version", "metric_date"], "left")
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    out = (out.withColumn("auc_roc", F.when(both, F.col("auc_roc")))
           .withColumn("ks_statistic", F.when(both, F.col("ks_statistic")))
           .withColumn("gini", 2 * F.col("auc_roc") - 1))
    # A null on one side of the OR must not hide a breach on the other.
    alert = (F.coalesce(F.col("auc_roc") < ALERT_AUC_BELOW, F.lit(False))
             | F.coalesce(F.col("ks_statistic") < ALERT_KS_BELOW, F.lit(False)))
    return out.withColumn("alert", alert).select(
        "model_version", "metric_date", "total_predictions", "high_risk_count",
        "medium_risk_count", "low_risk_count", "auc_roc", "ks_statistic", "gini", "alert")


def segment_default_rates(events: DataFrame, borrowers: DataFrame, scores: DataFrame) -> DataFrame:
    """Default rate and mean logged score per (region, income band).

    Scores are summed per customer before meeting the borrower table, so a
    customer scored very often adds one row to the join, not thousands.
    """
    seg = borrowers.select(
        "customer_id",
        F.lower(F.regexp_replace("region", r"^\s+|\s+$", "")).alias("region"),
        F.lower(F.regexp_replace("income_band", r"^\s+|\s+$", "")).alias("income_band"))
    labels = labels_once(events).select("customer_id", "is_default")
    lab = (labels.join(seg, "customer_id", "left").groupBy("region", "income_band")
           .agg(F.count(F.lit(1)).cast("long").alias("n_labels"),
                F.countDistinct("customer_id").cast("long").alias("n_customers"),
                F.avg(F.col("is_default").cast("double")).alias("default_rate")))
    per_cust = scores.groupBy("customer_id").agg(F.sum("risk_score").alias("_ss"),
                                                 F.count("risk_score").alias("_sn"))
    sc = (per_cust.join(seg, "customer_id", "left").groupBy("region", "income_band")
          .agg((F.sum("_ss") / F.sum("_sn")).alias("mean_score")))
    cond = (lab["region"].eqNullSafe(sc["region"])) & (lab["income_band"].eqNullSafe(sc["income_band"]))
    return lab.join(sc, cond, "left").select(lab["region"], lab["income_band"], "n_labels",
                                             "n_customers", "default_rate", "mean_score")


FLAGGED_FROM = 0.5
BIAS_ATTRIBUTES = ["age_band", "income_band", "region"]


def bias_report(pairs: DataFrame, borrowers: DataFrame, attributes: Sequence[str] = BIAS_ATTRIBUTES,
                flagged_from: float = FLAGGED_FROM) -> DataFrame:
    """How often each borrower group is flagged, and how often wrongly, per model version.

    A pair is flagged from a score of ``flagged_from``. Attributes are trimmed and
    lower-cased; a missing one, or an unregistered customer, counts as 'unknown'.
    ``flagged_ratio`` compares a group with all pairs of its model version.
    Shares of nothing are null.
    """
    groups = ["model_version", "attribute", "group_value"]
    traits = borrowers.select("customer_id", *[F.lower(trim_ws(a)).alias(a) for a in attributes])
    known = [F.when(F.col(a) != "", F.col(a)).alias(a) for a in attributes]
    long = (pairs.join(traits, "customer_id", "left").select("model_version", "s", "y", *known)
            .unpivot(["model_version", "s", "y"], list(attributes), "attribute", "group_value")
            .fillna("unknown", ["group_value"]))
    flagged = (F.col("s") >= flagged_from).cast("double")
    shares = long.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("y").alias("default_rate"),
        F.avg(flagged).alias("flagged_rate"), F.sum(flagged).alias("n_flagged"),
        F.avg(F.when(F.col("y") == 0, flagged)).alias("false_positive_rate"),
        F.avg(F.when(F.col("y") == 1, flagged)).alias("true_positive_rate"))
    everyone = Window.partitionBy("model_version", "attribute")
    overall = F.sum("n_flagged").over(everyone) / F.sum("n_scored").over(everyone)
    return (shares.withColumn("flagged_ratio", F.try_divide("flagged_rate", overall))
            .join(rank_metrics(long, groups).select(*groups, "auc_roc"), groups)
            .select(*groups, "n_scored", "default_rate", "flagged_rate", "false_positive_rate",
                    "true_positive_rate", "auc_roc", "flagged_ratio"))
