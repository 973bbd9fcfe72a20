"""Monitoring: feature distributions, drift between periods, approximate sketches.

Features are handled in long form ``(feature_name, ..., value)`` so that every
(feature, day) or (feature, period) group is its own aggregation key and the
work spreads over tasks. Bin edges (nine deciles per feature) are the only
values collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import clean_id, epoch_micros, nan_to_null, sha256_hex
from riskloom.operators.quantiles import VALUE_RANGES, exact_quantiles, with_value_range
from riskloom.session import stored
from riskloom.sources.feature_store import FEATURE_COLUMNS, latest_per_key
from riskloom.sources.transactions import valid_time

PSI_FLOOR = 1e-4
PSI_DRIFT_ABOVE = 0.2
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
SUMMARY_QUANTILES = [0.25, 0.5, 0.75, 0.99]


def dedup_rows(rows: DataFrame) -> DataFrame:
    """One row per (customer_id, feature_timestamp): the latest write."""
    return latest_per_key(rows, ["customer_id", "feature_timestamp"], [F.col("created_at").desc()])


def long_features(rows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot features to ``(*keep, feature_name, value)``; NaN and null values are dropped."""
    wide = rows.select(*keep, *[nan_to_null(f).alias(f) for f in features])
    long = wide.unpivot(list(keep), list(features), "feature_name", "value")
    return long.filter(F.col("value").isNotNull())


def summarise(long: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count, mean, standard deviation, extremes and exact quantiles of ``value`` per group."""
    v = F.col("value")
    out = long.groupBy(*groups).agg(
        F.count(v).cast("long").alias("n_values"), F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("std_value"), F.min(v).alias("min_value"), F.max(v).alias("max_value"))
    return _expand_quantiles(out.join(exact_quantiles(long, groups, "value", SUMMARY_QUANTILES),
                                      list(groups), "left"))


def _expand_quantiles(df: DataFrame) -> DataFrame:
    """One column per summary quantile from the array ``quantiles``."""
    names = [f"p{int(round(x * 100))}" for x in SUMMARY_QUANTILES]
    return df.withColumns({n: F.col("quantiles")[i] for i, n in enumerate(names)}).drop("quantiles")


def feature_distribution(rows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature and calendar date of feature_timestamp: count, mean, std, min, max and
    interpolated p25, p50, p75, p99 of the non-null values."""
    deduped = dedup_rows(rows).withColumn("metric_date", F.to_date("feature_timestamp"))
    wide = deduped.select("metric_date", *[nan_to_null(f).alias(f) for f in features])
    long = wide.unpivot(["metric_date"], list(features), "feature_name", "value")
    return summarise(long, ["feature_name", "metric_date"]).select(
        "feature_name", "metric_date", "n_values", "mean_value", "std_value", "min_value",
        "max_value", "p25", "p50", "p75", "p99")


def period_values(rows: DataFrame, baseline: tuple[str, str], current: tuple[str, str],
                  features: Sequence[str] = FEATURE_COLUMNS,
                  date_col: Column | None = None) -> DataFrame:
    """Long ``(feature_name, period, value)`` rows of the two inclusive date ranges."""
    d = date_col if date_col is not None else F.to_date("feature_timestamp")
    period = (F.when(d.between(F.lit(baseline[0]).cast("date"), F.lit(baseline[1]).cast("date")),
                     F.lit("baseline"))
              .when(d.between(F.lit(current[0]).cast("date"), F.lit(current[1]).cast("date")),
                    F.lit("current")))
    tagged = rows.withColumn("period", period).filter(F.col("period").isNotNull())
    return long_features(tagged, features, keep=["period"])


def decile_edges(values: DataFrame, group_col: str = "feature_name") -> DataFrame:
    """Distinct baseline deciles per group, ``(group, cuts array<double>)`` (one row per group)."""
    base = values.filter(F.col("period") == "baseline")
    q = exact_quantiles(base, [group_col], "value", DECILES)
    return q.select(group_col, F.array_sort(F.array_distinct("quantiles")).alias("cuts"))


def psi(values: DataFrame, group_col: str = "feature_name") -> DataFrame:
    """Population stability index per group between the baseline and current periods.

    Bins are ``(-inf, c1], (c1, c2], ..., (ck, +inf)`` on the distinct baseline
    deciles; shares are floored at 1e-4. The edge table has one row per group
    (a known, small bound), so it is broadcast to the values.
    """
    edges = decile_edges(values, group_col)
    tagged = values.join(F.broadcast(edges), group_col)
    tagged = tagged.withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    counts = tagged.groupBy(group_col, "bin").agg(
        F.sum(F.when(F.col("period") == "baseline", 1).otherwise(0)).alias("_b"),
        F.sum(F.when(F.col("period") == "current", 1).otherwise(0)).alias("_c"))
    totals = values.groupBy(group_col).agg(
        F.sum(F.when(F.col("period") == "baseline", 1).otherwise(0)).alias("_nb"),
        F.sum(F.when(F.col("period") == "current", 1).otherwise(0)).alias("_nc"))
    bins = edges.select(group_col, F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("bin"))
    full = (bins.join(counts, [group_col, "bin"], "left").fillna({"_b": 0, "_c": 0})
            .join(totals, group_col))
    b = F.greatest(F.try_divide("_b", "_nb"), F.lit(PSI_FLOOR))
    c = F.greatest(F.try_divide("_c", "_nc"), F.lit(PSI_FLOOR))
    per = full.withColumn("_t", (c - b) * F.log(c / b))
    out = per.groupBy(group_col).agg(F.sum("_t").alias("psi"), F.first("_nb").alias("_nb"),
                                     F.first("_nc").alias("_nc"))
    ok = (F.col("_nb") > 0) & (F.col("_nc") > 0)
    return out.select(group_col, F.when(ok, F.col("psi")).alias("psi"))


def ks_distance(values: DataFrame, group_col: str = "feature_name",
                ranges: int = VALUE_RANGES) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance per group between the two periods.

    The empirical distribution functions are compared at every distinct
    value. Running counts are built per group without one task per group:
    values are cut into ``ranges`` of about equal size, range totals give offsets
    (at most ``ranges`` rows per group), and running sums are taken within each range.
    """
    g = group_col
    per = values.groupBy(g, "value").agg(
        F.sum(F.when(F.col("period") == "baseline", 1).otherwise(0)).alias("_b"),
        F.sum(F.when(F.col("period") == "current", 1).otherwise(0)).alias("_c"))
    sizes = per.groupBy(g).agg(F.sum("_b").alias("_nb"), F.sum("_c").alias("_nc"))
    per = with_value_range(per, [g], ranges).withColumnRenamed("range", "_r").join(sizes, g)
    tot = per.groupBy(g, "_r").agg(F.sum("_b").alias("_rb"), F.sum("_c").alias("_rc"))
    ow = Window.partitionBy(g).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    off = (tot.withColumn("_ob", F.coalesce(F.sum("_rb").over(ow), F.lit(0)))
           .withColumn("_oc", F.coalesce(F.sum("_rc").over(ow), F.lit(0))).drop("_rb", "_rc"))
    iw = Window.partitionBy(g, "_r").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per.join(off, [g, "_r"])
           .withColumn("_fb", F.try_divide(F.sum("_b").over(iw) + F.col("_ob"), F.col("_nb")))
           .withColumn("_fc", F.try_divide(F.sum("_c").over(iw) + F.col("_oc"), F.col("_nc"))))
    out = cum.groupBy(g).agg(F.max(F.abs(F.col("_fb") - F.col("_fc"))).alias("ks_statistic"),
                             F.first("_nb").alias("_nb"), F.first("_nc").alias("_nc"))
    ok = (F.col("_nb") > 0) & (F.col("_nc") > 0)
    return out.select(g, F.when(ok, F.col("ks_statistic")).alias("ks_statistic"))


def with_all_features(df: DataFrame, features: Sequence[str], fills: dict | None = None) -> DataFrame:
    """One row per feature name, also for features without any value."""
    spark = df.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature_name string")
    out = names.join(df, "feature_name", "left")
    return out.fillna(fills) if fills else out


def feature_drift(rows: DataFrame, baseline: tuple[str, str], current: tuple[str, str],
                  features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    vals = period_values(dedup_rows(rows), baseline, current, features)
    out = with_all_features(psi(vals), features)
    return out.select("feature_name", "psi",
                      F.coalesce(F.col("psi") > PSI_DRIFT_ABOVE, F.lit(False)).alias("drift_detected"))


def feature_drift_ks(rows: DataFrame, baseline: tuple[str, str], current: tuple[str, str],
                     features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    vals = period_values(dedup_rows(rows), baseline, current, features)
    return with_all_features(ks_distance(vals), features).select("feature_name", "ks_statistic")


def score_drift(scores: DataFrame, baseline: tuple[str, str], current: tuple[str, str]) -> DataFrame:
    """PSI of logged risk scores between two periods of prediction dates."""
    d = F.to_date("prediction_timestamp")
    period = (F.when(d.between(F.lit(baseline[0]).cast("date"), F.lit(baseline[1]).cast("date")),
                     F.lit("baseline"))
              .when(d.between(F.lit(current[0]).cast("date"), F.lit(current[1]).cast("date")),
                    F.lit("current")))
    vals = (scores.select(F.lit("risk_score").alias("feature_name"), period.alias("period"),
                          nan_to_null("risk_score").alias("value"))
            .filter(F.col("period").isNotNull() & F.col("value").isNotNull()))
    counts = vals.groupBy("feature_name").agg(
        F.sum(F.when(F.col("period") == "baseline", 1).otherwise(0)).cast("long").alias("n_baseline"),
        F.sum(F.when(F.col("period") == "current", 1).otherwise(0)).cast("long").alias("n_current"))
    out = counts.join(psi(vals), "feature_name", "left")
    return out.select("n_baseline", "n_current", "psi",
                      F.coalesce(F.col("psi") > PSI_DRIFT_ABOVE, F.lit(False)).alias("drift_detected"))


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail_1dof(x: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return x.map(lambda v: math.erfc(math.sqrt(v / 2.0)) if v is not None and v == v and v >= 0
                 else None)


def label_drift(labels: DataFrame, baseline: tuple[str, str], current: tuple[str, str]) -> DataFrame:
    """Pearson chi-square (no continuity correction) of period x default, with its p-value."""
    d = F.col("event_date")
    period = (F.when(d.between(F.lit(baseline[0]).cast("date"), F.lit(baseline[1]).cast("date")),
                     F.lit("baseline"))
              .when(d.between(F.lit(current[0]).cast("date"), F.lit(current[1]).cast("date")),
                    F.lit("current")))
    t = labels.withColumn("period", period).filter(F.col("period").isNotNull())
    y = F.col("is_default").cast("int")
    cnt = t.agg(
        F.sum(F.when(F.col("period") == "baseline", 1).otherwise(0)).cast("long").alias("n_baseline"),
        F.sum(F.when(F.col("period") == "current", 1).otherwise(0)).cast("long").alias("n_current"),
        F.sum(F.when(F.col("period") == "baseline", y).otherwise(0)).cast("long").alias("_db"),
        F.sum(F.when(F.col("period") == "current", y).otherwise(0)).cast("long").alias("_dc"))
    nb, nc, db, dc = (F.col("n_baseline").cast("double"), F.col("n_current").cast("double"),
                      F.col("_db").cast("double"), F.col("_dc").cast("double"))
    n = nb + nc
    d_all = db + dc
    cells = [(db, nb * d_all / n), (nb - db, nb * (n - d_all) / n),
             (dc, nc * d_all / n), (nc - dc, nc * (n - d_all) / n)]
    chi = None
    for obs, exp in cells:
        term = F.when(exp > 0, (obs - exp) * (obs - exp) / exp).otherwise(F.lit(0.0))
        chi = term if chi is None else chi + term
    valid = (nb > 0) & (nc > 0) & (d_all > 0) & (d_all < n)
    out = cnt.select("n_baseline", "n_current",
                     F.when(nb > 0, db / nb).alias("default_rate_baseline"),
                     F.when(nc > 0, dc / nc).alias("default_rate_current"),
                     F.when(valid, chi).alias("chi_square"))
    out = out.withColumn("p_value", chi2_upper_tail_1dof(F.col("chi_square")))
    return out.withColumn("drift_detected", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


def drift_report(rows: DataFrame, baseline: tuple[str, str], current: tuple[str, str],
                 metric_date: str, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature: current-period summary, PSI and KS against the baseline, drift flag."""
    vals = stored(period_values(dedup_rows(rows), baseline, current, features), "period_values")
    cur = summarise(vals.filter(F.col("period") == "current"), ["feature_name"])
    out = (with_all_features(cur, features).join(psi(vals), "feature_name", "left")
           .join(ks_distance(vals), "feature_name", "left"))
    return out.select(
        sha256_hex(F.col("feature_name"), F.lit(metric_date)).alias("metric_id"),
        "feature_name", F.lit(metric_date).cast("date").alias("metric_date"),
        "mean_value", "std_value", "min_value", "max_value", "p25", "p50", "p75", "p99",
        F.col("psi").alias("psi_score"), "ks_statistic",
        F.coalesce(F.col("psi") > PSI_DRIFT_ABOVE, F.lit(False)).alias("drift_detected"))


def approx_feature_quantiles(latest: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
                             accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate p25, p50, p75, p99 per feature (rank error about n / accuracy)."""
    long = long_features(latest, features)
    qs = F.percentile_approx("value", F.array(*[F.lit(x) for x in SUMMARY_QUANTILES]), accuracy)
    out = long.groupBy("feature_name").agg(F.count("value").cast("long").alias("n_values"),
                                           qs.alias("quantiles"))
    out = _expand_quantiles(out)
    out = with_all_features(out, features, {"n_values": 0})
    return out.select("feature_name", "n_values", "p25", "p50", "p75", "p99")


def approx_unique_merchants(txns: DataFrame, log_size: int = 14) -> DataFrame:
    """Per customer: exact transaction count and a HyperLogLog estimate of distinct merchants.

    Small sketches list their values, so small counts are exact.
    """
    return txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_txn"),
        F.hll_sketch_estimate(F.hll_sketch_agg("merchant_id", log_size)).cast("double").alias("approx_unique_merchants"))


LATE_AFTER_HOURS = 24


def landing_quality(raw: DataFrame, merchants: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Daily volume, repeats, corrections, missing fields, unknown parties and lag of landed transactions.

    Rows equal in ``transaction_id`` and ``ingested_at`` are copies: only
    ``n_rows`` and ``n_repeats`` see them. A correction is a later landing of a
    transaction, on any date. Lags are measured where the card event has a
    valid time, and are null on days without one.
    """
    landings = (raw.repartition("transaction_id").groupBy("transaction_id", "ingested_at")
                .agg(F.count(F.lit(1)).alias("copies"),
                     *[F.first(c).alias(c) for c in ("customer_id", "merchant_id", "txn_time", "amount")]))
    first_landing = F.min("ingested_at").over(Window.partitionBy("transaction_id"))
    lag = (epoch_micros("ingested_at") - epoch_micros("txn_time")) / 3.6e9
    known_customers = borrowers.select(F.col("customer_id").alias("known_customer"))
    known_merchants = merchants.select(F.col("merchant_id").alias("known_merchant"))
    checked = stored(
        landings.withColumn("correction", F.col("ingested_at") > first_landing)
        .withColumns({"customer_id": clean_id("customer_id"), "merchant_id": clean_id("merchant_id")})
        .join(known_customers, F.col("customer_id") == F.col("known_customer"), "left")
        .join(known_merchants, F.col("merchant_id") == F.col("known_merchant"), "left")
        .select(F.to_date("ingested_at").alias("landing_date"), "copies", "correction",
                F.col("customer_id").isNull().alias("missing_customer"),
                (~valid_time()).alias("missing_time"),
                nan_to_null("amount").isNull().alias("missing_amount"),
                (F.col("customer_id").isNotNull() & F.col("known_customer").isNull()).alias("unknown_customer"),
                (F.col("merchant_id").isNotNull() & F.col("known_merchant").isNull()).alias("unknown_merchant"),
                F.when(valid_time(), lag).alias("lag")), "landings")
    flags = ["missing_customer", "missing_time", "missing_amount", "unknown_customer", "unknown_merchant"]
    daily = checked.groupBy("landing_date").agg(
        F.sum("copies").alias("n_rows"), F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if("correction").alias("n_corrections"),
        *[F.count_if(f).alias(f"n_{f}") for f in flags],
        F.avg((F.col("lag") > LATE_AFTER_HOURS).cast("double")).alias("late_share"))
    lags = exact_quantiles(checked, ["landing_date"], "lag", [0.5, 0.95])
    return daily.join(lags, "landing_date", "left").select(
        "landing_date", "n_rows", "n_repeats", "n_corrections", *[f"n_{f}" for f in flags],
        F.col("quantiles")[0].alias("p50_lag_hours"), F.col("quantiles")[1].alias("p95_lag_hours"), "late_share")


def merchant_default_exposure(txns: DataFrame, events: DataFrame, merchants: DataFrame) -> DataFrame:
    """Share of each merchant's card spend that comes from customers who default, on any date.

    Spend sums the positive amounts. It is first summed per merchant and
    customer, so a merchant with very many transactions stays cheap.
    """
    defaulters = (events.where("is_default").select(F.col("customer_id").alias("defaulter")).distinct())
    spend = F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0.0))
    by_customer = (txns.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "customer_id")
                   .agg(spend.alias("spend"))
                   .join(defaulters, F.col("customer_id") == F.col("defaulter"), "left"))
    defaults = F.col("defaulter").isNotNull()
    exposure = by_customer.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if(defaults).alias("n_defaulting_customers"),
        F.sum("spend").alias("total_spend"),
        F.sum(F.when(defaults, F.col("spend")).otherwise(0.0)).alias("defaulter_spend"))
    return exposure.join(merchants, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "merchant_category", "risk_score", "n_customers",
        "n_defaulting_customers", "total_spend", "defaulter_spend",
        F.try_divide("defaulter_spend", "total_spend").alias("defaulter_spend_share"))
