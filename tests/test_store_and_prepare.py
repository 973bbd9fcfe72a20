"""Feature-store reads, point-in-time correctness, upserts, splits and imputation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.operators import prepare
from riskloom.sources import feature_store as fs
from riskloom.sources.tables import DEFAULT_EVENTS, FEATURE_ROWS, read_table


def _rows(spark, rows):
    schema = ", ".join(["customer_id string", "feature_timestamp timestamp_ntz", "feature_version string"]
                       + [f"{c} double" for c in ("txn_count_1h",)] + ["created_at timestamp_ntz"])
    return spark.createDataFrame(rows, schema)


def test_midnight_boundary_and_no_leak(spark):
    t = dt.datetime
    rows = _rows(spark, [("A", t(2024, 3, 1, 0, 0), "v1", 1.0, t(2024, 3, 1, 1)),
                         ("A", t(2024, 3, 1, 0, 0), "v2", 2.0, t(2024, 3, 5)),
                         ("A", t(2024, 3, 1, 0, 1), "v1", 3.0, t(2024, 3, 1, 2)),
                         ("B", t(2024, 3, 2), "v1", 4.0, t(2024, 3, 2))])
    labels = spark.createDataFrame([("A", dt.date(2024, 3, 1), True), ("B", dt.date(2024, 3, 1), False)],
                                   "customer_id string, event_date date, is_default boolean")
    out = fs.point_in_time_join(labels, rows, label_cols=("is_default",),
                                feature_cols=("feature_timestamp", "feature_version", "txn_count_1h")).collect()
    assert len(out) == 1
    assert out[0]["customer_id"] == "A" and out[0]["txn_count_1h"] == 2.0
    later = rows.unionByName(_rows(spark, [("A", t(2024, 3, 2), "v1", 9.0, t(2024, 3, 2))]))
    again = fs.point_in_time_join(labels, later, label_cols=("is_default",),
                                  feature_cols=("feature_timestamp", "feature_version", "txn_count_1h")).collect()
    assert again[0]["txn_count_1h"] == 2.0


def test_latest_and_lookup_laws(spark, small_dir):
    rows = read_table(spark, small_dir, FEATURE_ROWS)
    latest = fs.latest_features(rows)
    doubled = fs.latest_features(rows.unionByName(rows))
    assert latest.exceptAll(doubled).count() == 0
    ids = rows.select("customer_id").limit(3)
    found, missing = fs.feature_lookup(rows, ids.unionByName(ids).unionByName(
        spark.createDataFrame([("NOPE",)], "customer_id string")))
    assert found.count() == 3
    assert [r[0] for r in missing.collect()] == ["NOPE"]


def test_upsert_is_idempotent_and_resumes(spark, small_dir, scratch_dir):
    rows = read_table(spark, small_dir, FEATURE_ROWS)
    want = fs.latest_features(rows)
    path = f"{scratch_dir}/latest"
    first = fs.upsert_latest_features(spark, rows, path, batches_per_commit=3)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    again = fs.upsert_latest_features(spark, rows, path)
    assert again.exceptAll(want).count() == 0
    other = fs.upsert_latest_features(spark, rows, f"{scratch_dir}/other", batches_per_commit=50)
    assert other.exceptAll(want).count() == 0


def test_training_rows_fail_when_empty(spark, small_dir):
    ev = read_table(spark, small_dir, DEFAULT_EVENTS)
    rows = read_table(spark, small_dir, FEATURE_ROWS)
    empty = prepare.training_rows(ev, rows, "1990-01-01", "1990-02-01")
    with pytest.raises(ValueError):
        prepare.require_rows(empty)


def test_holdout_split_is_row_local(spark):
    labels = spark.createDataFrame([("C1", dt.date(2024, 3, 1)), ("C2", dt.date(2024, 4, 1))],
                                   "customer_id string, event_date date")
    alone = prepare.holdout_split(labels.limit(1)).collect()[0]["split"]
    both = {r["customer_id"]: r["split"] for r in prepare.holdout_split(labels).collect()}
    assert both["C1"] == alone


def test_feature_groups_ignore_unknown(spark):
    assert prepare.feature_list(["velocity", "nope"], ["amount_velocity_change_7d"]) == ["txn_velocity_change_7d"]


def test_impute_strategies(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (4.0,), (5.0,)], "x double")
    med, fills = prepare.impute(df, ["x"], "median")
    assert fills["x"] == 4.0 and sorted(r[0] for r in med.collect()) == [1.0, 4.0, 4.0, 4.0, 5.0]
    dropped, _ = prepare.impute(df, ["x"], "drop")
    assert dropped.count() == 3
