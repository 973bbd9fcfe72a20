"""Reads of the customer feature store.

The store keeps one row per customer and as-of time (``feature_timestamp``),
restated rows carrying a later ``created_at``. Scoring reads the newest row
per customer; training reads, for each label, the newest row known at the
label date (an as-of join), so that no label sees features from its future.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskloom.functions.columns import nan_to_null

# The stored feature columns, in table order (between feature_version and created_at).
FEATURE_COLUMNS = [
    "txn_count_1h", "txn_count_24h", "txn_count_7d", "txn_count_30d",
    "avg_amount_7d", "avg_amount_30d", "max_amount_30d", "std_amount_30d", "total_amount_30d",
    "txn_velocity_change_7d", "amount_velocity_change_7d", "spending_cv_30d", "amount_zscore",
    "unique_merchants_7d", "unique_merchants_30d", "unique_categories_30d",
    "merchant_concentration_30d", "weekend_ratio_30d", "night_ratio_30d",
    "pagerank_score", "degree_centrality", "community_size", "num_merchants",
    "merchant_risk_exposure", "max_merchant_risk", "peer_risk_exposure",
    "community_id", "account_age_days",
]
# Stored columns that are identifiers or bookkeeping rather than model inputs.
NON_MODEL_FEATURES = ["community_id", "account_age_days"]
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in NON_MODEL_FEATURES]

STORE_COLUMNS = ["customer_id", "feature_timestamp", "feature_version", *FEATURE_COLUMNS,
                 "created_at"]


def newest_first(ts_col: str = "feature_timestamp", version_col: str = "created_at") -> list[Column]:
    return [F.col(ts_col).desc(), F.col(version_col).desc()]


def latest_per_key(rows: DataFrame, key: str | Sequence[str] = "customer_id",
                   order: Sequence[Column] | None = None) -> DataFrame:
    """The first row per key under ``order`` (newest as-of time, then newest write).

    Written as ``row_number() == 1``, which Spark runs as a per-partition group
    limit before the final window, so only a few rows per key are shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*(order or newest_first()))
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_features(rows: DataFrame) -> DataFrame:
    """Newest store row per customer: greatest feature_timestamp, then created_at.

    Values stay as stored, nulls and NaN included. Older rows and duplicate
    rows never change the result.
    """
    return latest_per_key(rows, "customer_id")


def feature_lookup(rows: DataFrame, ids: DataFrame, id_col: str = "customer_id"
                   ) -> tuple[DataFrame, DataFrame]:
    """Latest features of the requested ids, and the requested ids that have none.

    Ids match exactly as stored. Repeated ids collapse. The request is applied
    as a semi join before the latest-row window, so only requested customers'
    rows are ranked.
    """
    wanted = ids.select(F.col(id_col).alias("customer_id")).distinct()
    found = latest_features(rows.join(wanted, "customer_id", "left_semi"))
    missing = wanted.join(rows.select("customer_id"), "customer_id", "left_anti")
    return found, missing


def feature_freshness(rows: DataFrame, as_of: str, stale_hours: float = 24.0) -> DataFrame:
    """Age in hours of each customer's newest row at ``as_of``, and a stale flag."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    newest = (rows.filter(F.col("feature_timestamp") <= as_of_col)
              .groupBy("customer_id")
              .agg(F.max("feature_timestamp").alias("newest_feature_timestamp")))
    age = (F.timestamp_diff("MICROSECOND", F.col("newest_feature_timestamp"), as_of_col)
           .cast("double") / F.lit(3_600_000_000.0))
    return (newest.withColumn("age_hours", age)
            .withColumn("is_stale", F.col("age_hours") > F.lit(float(stale_hours))))


def feature_stats(latest: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min and max of every feature, in one scan.

    All aggregates run in a single global aggregation (partial per task, one
    row per task shuffled); the one-row result is then unpivoted to one row
    per feature. NaN counts as null.
    """
    aggs = []
    for f in features:
        v = nan_to_null(f)
        aggs += [F.count(v).alias(f"{f}__n"), F.avg(v).alias(f"{f}__mean"),
                 F.stddev_samp(v).alias(f"{f}__std"), F.min(v).alias(f"{f}__min"),
                 F.max(v).alias(f"{f}__max")]
    wide = latest.agg(*aggs)
    structs = [F.struct(F.lit(f).alias("feature_name"),
                        F.col(f"{f}__n").cast("long").alias("n_values"),
                        F.col(f"{f}__mean").alias("mean_value"),
                        F.col(f"{f}__std").alias("std_value"),
                        F.col(f"{f}__min").cast("double").alias("min_value"),
                        F.col(f"{f}__max").cast("double").alias("max_value")) for f in features]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def labels_once(events: DataFrame, drop_unknown: bool = True) -> DataFrame:
    """One label per (customer_id, event_date); unknown outcomes dropped."""
    out = events.dropDuplicates(["customer_id", "event_date"])
    if drop_unknown:
        out = out.filter(F.col("is_default").isNotNull())
    return out


def point_in_time_join(labels: DataFrame, rows: DataFrame,
                       label_cols: Sequence[str] = ("is_default", "default_amount",
                                                    "days_past_due", "label_type"),
                       feature_cols: Sequence[str] = ("feature_timestamp", "feature_version",
                                                      *FEATURE_COLUMNS)) -> DataFrame:
    """As-of join: each label gets the newest row with feature_timestamp <= event_date.

    The event date means midnight, so a row at exactly midnight counts and a
    later one that day does not; among rows with the same as-of time the
    latest write wins. Labels without an earlier row drop out.

    Both sides are unioned into one time line per customer, ordered by time,
    with feature rows before labels at equal times; each label takes the last
    feature row seen so far. This is linear in the input, where a range join
    would pair every label with every snapshot of its customer.
    """
    lab = labels.select(
        "customer_id", "event_date", *label_cols,
        F.col("event_date").cast("timestamp_ntz").alias("_t"),
        F.lit(1).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("_created"),
        F.lit(None).alias("_f"))
    feat_struct = F.struct(*[F.col(c) for c in feature_cols])
    fr = rows.select(
        "customer_id", F.lit(None).cast("date").alias("event_date"),
        *[F.lit(None).cast(labels.schema[c].dataType).alias(c) for c in label_cols],
        F.col("feature_timestamp").alias("_t"), F.lit(0).alias("_kind"),
        F.col("created_at").alias("_created"), feat_struct.alias("_f"))
    lab = lab.withColumn("_f", F.lit(None).cast(fr.schema["_f"].dataType))
    both = lab.unionByName(fr)
    w = (Window.partitionBy("customer_id").orderBy("_t", "_kind", "_created")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = both.withColumn("_asof", F.last("_f", ignorenulls=True).over(w))
    out = both.filter((F.col("_kind") == 1) & F.col("_asof").isNotNull())
    return out.select("customer_id", "event_date", *label_cols,
                      *[F.col(f"_asof.{c}").alias(c) for c in feature_cols])


def _merged_batches(spark: SparkSession, state_path: str) -> dict[str, tuple[int, int]]:
    try:
        return {row["batch"]: (row["n_rows"], row["digest"]) for row in spark.read.parquet(state_path).collect()}
    except AnalysisException:
        return {}


def upsert_latest_features(spark: SparkSession, rows: DataFrame, table_path: str,
                           batch_col: Column | None = None, n_buckets: int = 16,
                           batches_per_commit: int = 1) -> DataFrame:
    """Keep a latest-features table current by merging the rows batch by batch.

    Batches are the calendar dates of ``created_at`` (or ``batch_col``), merged
    oldest first. The table is stored partitioned by a hash bucket of the
    customer id; a commit reads only the buckets its batches touch, merges,
    cuts the lineage with a checkpoint and replaces just those buckets (dynamic
    partition overwrite). After each commit the merged batches are recorded
    beside the table with a digest of their rows, so a restarted job resumes after
    them, and merges a batch again if rows have come late for it. That changes
    nothing else. Returns the table.
    """
    from riskloom.session import checkpoint_root

    checkpoint_root(spark)
    state_path = table_path.rstrip("/") + "_state"
    bcol = batch_col if batch_col is not None else F.to_date("created_at")
    staged = rows.withColumn("_batch", bcol.cast("string")).withColumn(
        "_bucket", F.pmod(F.xxhash64("customer_id"), F.lit(n_buckets)).cast("int"))
    digest = F.bit_xor(F.xxhash64(*sorted(rows.columns)))
    found = {r["_batch"]: (r["n"], r["digest"]) for r in staged.where("_batch is not null").groupBy("_batch")
             .agg(F.count("*").alias("n"), digest.alias("digest")).collect()}
    done = _merged_batches(spark, state_path)
    todo = sorted(batch for batch, seen in found.items() if done.get(batch) != seen)
    cols = [c for c in rows.columns]
    for i in range(0, len(todo), max(1, batches_per_commit)):
        group = todo[i:i + max(1, batches_per_commit)]
        batch = staged.filter(F.col("_batch").isin(group)).drop("_batch")
        touched = [r["_bucket"] for r in batch.select("_bucket").distinct().collect()]
        try:
            current = spark.read.parquet(table_path).filter(F.col("_bucket").isin(touched))
            current = current.select(*cols, "_bucket")
        except AnalysisException:
            current = batch.limit(0)
        merged = latest_per_key(current.unionByName(batch), ["_bucket", "customer_id"])
        merged = merged.checkpoint()
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(table_path))
        done |= {name: found[name] for name in group}
        (spark.createDataFrame([(name, *seen) for name, seen in done.items()], "batch string, n_rows long, digest long")
         .coalesce(1).write.mode("overwrite").parquet(state_path))
    return spark.read.parquet(table_path).select(*cols)
