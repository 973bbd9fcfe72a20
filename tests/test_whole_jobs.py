"""Jobs that put many features into one row give what the single jobs give."""

from __future__ import annotations

import pandas as pd

from riskloom.plans import temporal_jobs


def table(df, key):
    return df.toPandas().set_index(key).sort_index()


def assert_has(whole, part, names=None):
    names = names or [name for name in part.columns if name in whole.columns]
    assert names
    pd.testing.assert_frame_equal(whole.loc[part.index, names], part[names], check_dtype=False, rtol=1e-6, atol=1e-9)


def test_temporal_features_join_all_families(spark, small_dir):
    whole = table(temporal_jobs.temporal_features(spark, small_dir), "transaction_id")
    for job in (temporal_jobs.txn_count, temporal_jobs.txn_velocity_change, temporal_jobs.rolling_amount_stats,
                temporal_jobs.spending_cv, temporal_jobs.amount_zscore, temporal_jobs.calendar_features, temporal_jobs.pattern_ratios):
        part = table(job(spark, small_dir), "transaction_id")
        assert len(part) == len(whole)
        assert_has(whole, part)
