"""Trailing-window features: frame edges, ties, odd values and partition-independence."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import epoch_micros
from riskloom.operators import temporal
from riskloom.operators.block_frames import block_frames
from riskloom.operators.frame_totals import range_totals, single_totals
from riskloom.sources.transactions import clean_transactions

SCHEMA = ("transaction_id string, customer_id string, merchant_id string, "
          "merchant_category string, amount double, txn_time timestamp_ntz")


def _txns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_window():
    assert temporal.parse_window("24h") == ("24h", 86400)
    assert temporal.parse_window("1m") == ("1m", 30 * 86400)
    assert temporal.parse_windows([]) == [temporal.parse_window(w) for w in temporal.DEFAULT_WINDOWS]
    with pytest.raises(ValueError):
        temporal.parse_window("5x")


def test_frame_edges_and_ties(spark):
    t = dt.datetime
    rows = [("1", "A", "M1", "x", 10.0, t(2024, 1, 6, 0, 0)),
            ("2", "A", "M1", "x", 20.0, t(2024, 1, 6, 0, 30)),
            ("3", "A", "M2", "x", 30.0, t(2024, 1, 6, 0, 30)),
            ("4", "A", "M1", "x", 40.0, t(2024, 1, 6, 1, 0)),
            ("5", "A", "M1", "x", 50.0, t(2024, 1, 7, 0, 30)),
            ("6", "A", "M1", "x", 70.0, t(2024, 1, 7, 0, 30))]
    out = temporal.trailing_features(_txns(spark, rows), ["1h", "24h"], ["count", "amount", "zscore"])
    got = {r["transaction_id"]: r for r in out.collect()}
    expect = {"1": (1, 10, 0, 1, 10, -1.234427), "2": (2, 30, 7.071068, 2, 30, -0.771517),
              "3": (3, 60, 10, 3, 60, -0.308607), "4": (3, 90, 10, 4, 100, 0.154303),
              "5": (1, 50, 0, 2, 90, 0.617213), "6": (2, 120, 14.142136, 3, 160, 1.543033)}
    for tid, (c1, s1, sd1, c24, s24, z) in expect.items():
        r = got[tid]
        assert r["txn_count_1h"] == c1 and r["txn_count_24h"] == c24
        assert math.isclose(r["total_amount_1h"], s1) and math.isclose(r["total_amount_24h"], s24)
        assert math.isclose(r["std_amount_1h"], sd1, abs_tol=1e-6)
        assert math.isclose(r["amount_zscore"], z, abs_tol=1e-6)
    summary = temporal.customer_summary(_txns(spark, rows), ["24h"]).collect()[0]
    assert summary["transaction_id"] == "5" and summary["account_age_days"] == 1


def _pandas_frames(pdf: pd.DataFrame, w_seconds: int) -> pd.DataFrame:
    """Brute-force frame statistics straight from the definition."""
    out = []
    for _, r in pdf.iterrows():
        same = pdf[pdf.customer_id == r.customer_id]
        lo = r.txn_time - pd.Timedelta(seconds=w_seconds)
        inside = same[(same.txn_time > lo) & ((same.txn_time < r.txn_time) |
                                               ((same.txn_time == r.txn_time) &
                                                (same.transaction_id <= r.transaction_id)))]
        vals = inside.amount.dropna()
        out.append({"transaction_id": r.transaction_id, "n": len(inside),
                    "sum": vals.sum() if len(vals) else None,
                    "max": vals.max() if len(vals) else None,
                    "std": vals.std(ddof=1) if len(vals) >= 2 else 0.0,
                    "uniq": inside.merchant_id.dropna().nunique()})
    return pd.DataFrame(out).set_index("transaction_id")


@pytest.mark.parametrize("bucket", [None, 3600, 7 * 86400])
def test_against_brute_force_with_ties_and_nulls(spark, bucket):
    # Made-up transactions: many tied times, null and NaN amounts, null merchants,
    # one dominant customer and rows exactly one window apart.
    rng = np.random.default_rng(7)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(400):
        cust = "HOT" if i % 3 else f"C{i % 7}"
        minutes = int(rng.integers(0, 20)) * 180
        amt = None if i % 17 == 0 else (float("nan") if i % 19 == 0 else float(rng.integers(-5, 50)))
        merch = None if i % 23 == 0 else f"M{int(rng.integers(0, 6))}"
        rows.append((f"t{i:04d}", cust, merch, "c", amt, base + dt.timedelta(minutes=minutes)))
    df = _txns(spark, rows).withColumn("amount", F.when(F.isnan("amount"), None).otherwise(F.col("amount")))
    out = temporal.trailing_features(df, ["6h", "24h"], ["count", "amount", "distinct"],
                                     distinct_merchant_windows=["24h"], distinct_category_windows=[],
                                     bucket_seconds=bucket).toPandas().set_index("transaction_id")
    pdf = df.toPandas()
    for name, secs in (("6h", 6 * 3600), ("24h", 86400)):
        want = _pandas_frames(pdf, secs)
        got = out.loc[want.index]
        assert (got[f"txn_count_{name}"].to_numpy() == want["n"].to_numpy()).all()
        np.testing.assert_allclose(got[f"total_amount_{name}"].astype(float).to_numpy(),
                                   want["sum"].astype(float).to_numpy(), rtol=1e-9, equal_nan=True)
        np.testing.assert_allclose(got[f"max_amount_{name}"].astype(float).to_numpy(),
                                   want["max"].astype(float).to_numpy(), rtol=1e-9, equal_nan=True)
        np.testing.assert_allclose(got[f"std_amount_{name}"].to_numpy(), want["std"].to_numpy(),
                                   rtol=1e-7, atol=1e-9)
    want = _pandas_frames(pdf, 86400)
    assert (out.loc[want.index, "unique_merchants_24h"].to_numpy() == want["uniq"].to_numpy()).all()


def test_bucket_size_does_not_change_velocity(spark, small_dir):
    from riskloom.plans.temporal_jobs import load_transactions
    txns = load_transactions(spark, small_dir, ["transaction_id", "customer_id", "txn_time", "amount"])
    cols = ["transaction_id", "txn_velocity_change_7d", "amount_velocity_change_7d"]
    a = temporal.trailing_features(txns, ["7d"], ["velocity", "amount_velocity"],
                                   amount_velocity_windows=["7d"]).select(*cols)
    b = temporal.trailing_features(txns, ["7d"], ["velocity", "amount_velocity"],
                                   amount_velocity_windows=["7d"], bucket_seconds=86400).select(*cols)
    pa = a.toPandas().set_index("transaction_id").sort_index()
    pb = b.toPandas().set_index("transaction_id").sort_index()
    np.testing.assert_allclose(pa.to_numpy(), pb.to_numpy(), rtol=1e-12)


def test_busy_customers_get_the_same_features(spark, small_dir):
    from riskloom.plans.temporal_jobs import load_transactions
    txns = load_transactions(spark, small_dir, ["transaction_id", "customer_id", "txn_time", "amount"])
    families = ["count", "velocity", "amount", "volatility", "pattern", "amount_velocity", "zscore", "calendar"]

    def features(busy_rows):
        found = temporal.trailing_features(txns, None, families, busy_rows=busy_rows).toPandas()
        return found.set_index("transaction_id").sort_index().drop(columns=["customer_id", "txn_time"]).astype(float)

    usual = features(10**9)
    for busy_rows in (0, 20):  # all customers, and some of them
        pd.testing.assert_frame_equal(features(busy_rows)[usual.columns], usual, rtol=1e-9, atol=1e-7)


def test_busy_customers_get_the_same_merchant_counts_beside_amounts(spark, small_dir):
    from riskloom.plans.temporal_jobs import load_transactions
    txns = load_transactions(spark, small_dir, ["transaction_id", "customer_id", "txn_time", "amount", "merchant_id", "merchant_category"])
    usual, busy = (temporal.trailing_features(txns, ["7d"], ["amount", "distinct", "concentration"], busy_rows=limit)
                   .toPandas().set_index("transaction_id").sort_index().drop(columns=["customer_id", "txn_time"]).astype(float)
                   for limit in (10**9, 20))
    pd.testing.assert_frame_equal(busy[usual.columns], usual, rtol=1e-9, atol=1e-7)


def test_rows_of_busy_customers_carry_no_lists(spark):
    # Made-up transactions. A list of the hours in a 30-day frame would make every row hundreds of times larger.
    rows = _txns(spark, [(f"t{i}", "A", "m", "c", 1.0, dt.datetime(2024, 3, 1) + dt.timedelta(hours=i)) for i in range(50)])
    out = block_frames(rows.withColumn("_us", epoch_micros("txn_time")), [("30d", 30 * 86400)], customer_col="customer_id",
                       id_col="transaction_id", value_col="amount")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan[:plan.index("Join ")]
    assert "aggregate(" not in above_join and "collect_list(" not in above_join
    assert sorted(row["_f_30d"]["rows"] for row in out.collect()) == list(range(1, 51))


@pytest.mark.parametrize("families", [["amount"], ["volatility"], ["pattern"], ["count"], ["velocity"]])
def test_no_frame_is_read_whole(spark, families):
    # Made-up transactions. With sliding windows the work grows with the rows times the rows in their frames.
    rows = _txns(spark, [(f"t{i}", "A", "m", "c", 1.0, dt.datetime(2024, 3, 1) + dt.timedelta(hours=i)) for i in range(50)])
    plan = temporal.trailing_features(rows, ["30d"], families)._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RangeFrame" not in plan


def test_frames_reach_over_batches(spark, small_dir):
    from riskloom.plans.temporal_jobs import load_transactions
    txns = load_transactions(spark, small_dir, ["transaction_id", "customer_id", "txn_time", "amount"])
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual, found = spark.conf.get(size), []
    try:
        for rows in (usual, "7"):
            spark.conf.set(size, rows)
            found.append(temporal.trailing_features(txns, ["24h", "30d"], ["velocity", "amount", "pattern", "amount_velocity"])
                         .toPandas().set_index("transaction_id").sort_index())
    finally:
        spark.conf.set(size, usual)
    pd.testing.assert_frame_equal(*found, rtol=1e-9)


def test_range_totals_lose_nothing_to_large_values():
    values = np.array([1e15, 1.0, 2.0, np.nan, 4.0, 7.0])
    low, high = np.array([0, 1, 1, 3, 6]), np.array([2, 3, 6, 4, 6])
    found, = range_totals(single_totals(pa.array(values, from_pandas=True)), [(low, high)])
    for i, (a, b) in enumerate(zip(low, high)):
        own = values[a:b][~np.isnan(values[a:b])]
        want = [len(own), own.sum(), ((own - own.mean()) ** 2).sum() if len(own) else 0, min(own, default=np.inf), max(own, default=-np.inf)]
        np.testing.assert_allclose(found[:5, i], want, rtol=1e-12)


def test_the_same_amounts_give_the_same_total(spark):
    # Made-up transactions. A missing amount changes no total, so the change is 0 and not what rounding leaves.
    rng = np.random.default_rng(4)
    rows = _txns(spark, [(f"t{i:03d}", "A", "m", "c", None if i % 2 else float(rng.integers(1, 99999)) / 100,
                          dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i)) for i in range(300)])
    found = temporal.trailing_features(rows, ["7d"], ["amount_velocity"], amount_velocity_windows=["7d"]).toPandas()
    odd = found["transaction_id"].str[1:].astype(int) % 2 == 1
    assert (found.loc[odd, "amount_velocity_change_7d"] == 0).all()


@pytest.mark.parametrize("agg", ["mean", "sum", "max", "min", "std", "count"])
def test_busy_customers_get_the_same_aggregates(spark, agg):
    # Made-up transactions with tied times, missing amounts and one amount that dwarfs the others.
    rng = np.random.default_rng(3)
    rows = [(f"t{i:03d}", "A", "m", "c", None if i % 9 == 0 else 1e12 if i == 50 else float(rng.integers(1, 9)),
             dt.datetime(2024, 3, 1) + dt.timedelta(minutes=int(rng.integers(0, 100)) * 30)) for i in range(200)]
    df = _txns(spark, rows)
    usual, busy = (temporal.rolling_time_agg(df, "6h", agg, 2, busy_rows=limit).toPandas().set_index("transaction_id").sort_index()
                   for limit in (10**9, 0))
    pd.testing.assert_series_equal(busy["value"], usual["value"], rtol=1e-9)


def test_clean_transactions_keeps_latest_landing(spark):
    t = dt.datetime
    raw = spark.createDataFrame(
        [("a", " c1 ", "m1", " Café\t", 5.0, t(2024, 1, 1), t(2024, 1, 1, 1)),
         ("a", "C1", "m1", "café", 7.0, t(2024, 1, 1), t(2024, 1, 2)),
         ("b", None, "m1", "x", 1.0, t(2024, 1, 1), t(2024, 1, 1)),
         ("c", "c2", None, None, float("nan"), t(1970, 1, 1), t(2024, 1, 1))],
        "transaction_id string, customer_id string, merchant_id string, merchant_category string, "
        "amount double, txn_time timestamp_ntz, ingested_at timestamp_ntz")
    rows = {r["transaction_id"]: r for r in clean_transactions(raw).collect()}
    assert set(rows) == {"a"}
    assert rows["a"]["amount"] == 7.0 and rows["a"]["customer_id"] == "C1"
    assert rows["a"]["merchant_category"] == "café"
