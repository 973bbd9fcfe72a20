"""Jobs that keep a table go on after a stop: nothing is lost, nothing counts twice."""

from __future__ import annotations

import pytest
from riskloom.sources import feature_store
from riskloom.sources.tables import FEATURE_ROWS, read_table


def test_upsert_goes_on_and_takes_late_rows(spark, small_dir, scratch_dir):
    rows = read_table(spark, small_dir, FEATURE_ROWS)
    path = f"{scratch_dir}/latest"
    early = rows.where("created_at < '2024-04-01' and pmod(hash(customer_id), 3) > 0")
    feature_store.upsert_latest_features(spark, early, path, batches_per_commit=100)
    # Rows of dates that were merged before come late, beside those of new dates.
    got = feature_store.upsert_latest_features(spark, rows, path, batches_per_commit=100)
    expected = feature_store.latest_features(rows)
    columns = ["customer_id", "feature_timestamp", "created_at"]
    assert got.count() == expected.count()
    assert got.select(columns).exceptAll(expected.select(columns)).isEmpty()
