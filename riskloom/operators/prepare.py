"""Training-set preparation: feature groups, labelled rows, imputation, splits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import hash_bucket_100, nan_to_null
from riskloom.operators.quantiles import exact_quantiles
from riskloom.sources.feature_store import MODEL_FEATURES, labels_once, point_in_time_join

# Named groups of stored features, in the order models consume them.
FEATURE_GROUPS: dict[str, list[str]] = {
    "temporal": ["txn_count_1h", "txn_count_24h", "txn_count_7d", "txn_count_30d"],
    "amount": ["avg_amount_7d", "avg_amount_30d", "max_amount_30d", "std_amount_30d",
               "total_amount_30d"],
    "velocity": ["txn_velocity_change_7d", "amount_velocity_change_7d"],
    "volatility": ["spending_cv_30d", "amount_zscore"],
    "diversity": ["unique_merchants_7d", "unique_merchants_30d", "unique_categories_30d",
                  "merchant_concentration_30d"],
    "pattern": ["weekend_ratio_30d", "night_ratio_30d"],
    "graph": ["pagerank_score", "degree_centrality", "community_size", "num_merchants"],
    "risk_propagation": ["merchant_risk_exposure", "max_merchant_risk", "peer_risk_exposure"],
}


def feature_list(groups: Iterable[str], exclude: Iterable[str] = ()) -> list[str]:
    """Columns of the named groups in group order, minus ``exclude``; unknown groups ignored."""
    drop = set(exclude)
    out: list[str] = []
    for g in groups:
        for c in FEATURE_GROUPS.get(g, []):
            if c not in drop and c not in out:
                out.append(c)
    return out


def select_feature_groups(rows: DataFrame, groups: Iterable[str], exclude: Iterable[str] = (),
                          keys: Sequence[str] = ("customer_id", "feature_timestamp")) -> DataFrame:
    return rows.select(*keys, *feature_list(groups, exclude))


def training_rows(events: DataFrame, rows: DataFrame, start: str, end: str,
                  features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Point-in-time labelled rows for labels dated ``start`` to ``end`` inclusive.

    ``label`` is 1 for a default, else 0; features are as stored.
    """
    labels = labels_once(events).filter(
        F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    joined = point_in_time_join(labels, rows, label_cols=("is_default",),
                                feature_cols=tuple(features))
    return joined.select("customer_id", "event_date",
                         F.col("is_default").cast("int").alias("label"), *features)


def require_rows(df: DataFrame, what: str = "training rows") -> DataFrame:
    """Fail when ``df`` is empty (checked with a one-row probe, not a full count)."""
    if not df.take(1):
        raise ValueError(f"no {what} for the requested range")
    return df


def as_double_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features as doubles with NaN turned into null."""
    return df.withColumns({f: nan_to_null(f) for f in features})


def fit_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each feature's non-missing values (mean of the middle two).

    Only one value per feature reaches the driver.
    """
    long = df.select(*[nan_to_null(f).alias(f) for f in features]).unpivot([], list(features), "name", "value")
    found = {r["name"]: r["quantiles"][0] for r in exact_quantiles(long, ["name"], "value", [0.5]).collect()}
    return {f: found.get(f) for f in features}


def fit_means(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(nan_to_null(f)).alias(f) for f in features]).collect()[0]
    return {f: (None if row[f] is None else float(row[f])) for f in features}


def apply_fill(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace missing (null or NaN) values by the fitted fill; values as doubles."""
    return df.withColumns({f: F.coalesce(nan_to_null(f), F.lit(v).cast("double"))
                           for f, v in fills.items()})


def impute(df: DataFrame, features: Sequence[str], strategy: str = "median"
           ) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill missing features by median (default, also for an unknown strategy), mean,
    zero, or drop rows with any missing feature. Returns the rows and the fills."""
    if strategy == "drop":
        out = as_double_features(df, features).dropna(subset=list(features))
        return out, {}
    if strategy == "zero":
        fills = {f: 0.0 for f in features}
    elif strategy == "mean":
        fills = fit_means(df, features)
    else:
        fills = fit_medians(df, features)
    return apply_fill(df, fills), fills


def dataset_profile(df: DataFrame, features: Sequence[str], label_col: str = "label") -> DataFrame:
    """Rows, feature count, mean per-feature missing share and positive share, before imputation."""
    n = F.count(F.lit(1))
    missing = [F.avg((F.col(f).isNull() | F.isnan(F.col(f).cast("double"))).cast("double"))
               for f in features]
    null_rate = missing[0]
    for m in missing[1:]:
        null_rate = null_rate + m
    null_rate = null_rate / F.lit(float(len(features)))
    return df.agg(n.cast("long").alias("n_rows"),
                  F.lit(len(features)).cast("int").alias("n_features"),
                  null_rate.alias("null_rate"),
                  F.avg(F.col(label_col).cast("double")).alias("positive_rate"))


def holdout_split(labels: DataFrame, train_share: int = 80,
                  keys: Sequence[str] = ("customer_id", "event_date")) -> DataFrame:
    """Stable split: bucket = SHA-256 of ``customer_id|YYYY-MM-DD`` mod 100, train below 80."""
    b = hash_bucket_100(*[F.date_format(k, "yyyy-MM-dd") if k == "event_date" else F.col(k)
                          for k in keys])
    return labels.withColumn("split", F.when(b < train_share, "train").otherwise("test"))


def date_split(labels: DataFrame, ranges: Mapping[str, tuple[str, str]],
               date_col: str = "event_date") -> DataFrame:
    """Name each row's split by inclusive date range; rows outside every range drop."""
    expr = None
    for name, (lo, hi) in ranges.items():
        cond = F.col(date_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return labels.withColumn("split", expr).filter(F.col("split").isNotNull())
