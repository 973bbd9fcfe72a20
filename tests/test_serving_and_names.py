"""Hand-made cases of merchant names on statements and of the features known at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators import serving, statement_names


def test_store_numbers_references_and_case_do_not_matter(spark):
    texts = ["Cafe  Nero #12", "CAFE NERO REF A77", " cafe\tnero ", "REF 9", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, descriptor string")
    names = [r[0] for r in rows.orderBy("i").select(statement_names.statement_name("descriptor")).collect()]
    assert names == ["CAFE NERO"] * 3 + [""] * 3


def test_a_name_stands_for_its_most_frequent_merchant(spark):
    """M2 and M1 tie, so the smaller id is taken; an unknown name leaves the stated id."""
    day = dt.datetime(2024, 3, 1)
    rows = [("t1", "M2", "Shop 1", day), ("t2", " m1", "SHOP 2", day), ("t3", None, "shop", day),
            ("t4", "gone", "Other", day), ("t4", "M1", "Other", day - dt.timedelta(days=1)), ("t5", None, None, day)]
    raw = spark.createDataFrame(rows, "transaction_id string, merchant_id string, descriptor string, ingested_at timestamp_ntz")
    merchants = spark.createDataFrame([("M1",), ("M2",)], "merchant_id string")
    got = {r.transaction_id: (r.merchant_id, r.is_listed, r.n_matches, r.match_share)
           for r in statement_names.with_recovered_merchants(raw, merchants).collect()}
    assert got == {"t1": ("M2", True, None, None), "t2": ("M1", True, None, None), "t3": ("M1", False, 2, 0.5),
                   "t4": ("GONE", False, 0, None), "t5": (None, False, 0, None)}
    assert statement_names.with_recovered_merchants(raw.limit(0), merchants).isEmpty()


def test_features_count_once_both_times_have_passed(spark):
    """The second row is written late, after a newer one; it never becomes the newest."""
    day = lambda d: dt.datetime(2024, 3, d)
    rows = spark.createDataFrame([("A", day(1), day(2)), ("A", day(3), day(9)), ("A", day(5), day(6)), ("A", day(5), day(6))],
                                 "customer_id string, feature_timestamp timestamp_ntz, created_at timestamp_ntz")
    got = serving.newest_known_features(rows).orderBy("known_from").select("known_from", "known_until", "newest").collect()
    assert [tuple(r) for r in got] == [(day(2), day(6), day(1)), (day(6), day(9), day(5)), (day(9), None, day(5))]


def test_a_service_without_predictions_has_no_rows(spark):
    scores = spark.createDataFrame([], "prediction_id string, customer_id string, prediction_timestamp timestamp_ntz, "
                                       "risk_score double, model_version string, created_at timestamp_ntz")
    rows = scores.select("customer_id", F.col("created_at").alias("feature_timestamp"), "created_at")
    events = spark.createDataFrame([], "customer_id string, event_date date, is_default boolean")
    assert serving.serving_dashboard(scores, rows, events).isEmpty()
