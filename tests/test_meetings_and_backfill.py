"""Hand-made cases of customers who meet and of features known at a past date."""

from __future__ import annotations

import datetime as dt
import random

from riskloom.operators import backfill, meetings

TXNS = "transaction_id string, customer_id string, merchant_id string, txn_time timestamp_ntz"
LANDED = (TXNS + ", merchant_category string, amount double, ingested_at timestamp_ntz")


def test_neighbours_equal_a_sorted_list(spark):
    """Made-up payments at two merchants, with equal times and times on the borders of blocks."""
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    rows = [(f"t{i:03}", f"c{rng.randrange(9)}", rng.choice("mn"), start + dt.timedelta(minutes=15 * rng.randrange(900)))
            for i in range(300)]
    expected = set()
    for merchant in "mn":
        paid = sorted((r[3], r[0]) for r in rows if r[2] == merchant)
        expected |= {(a[1], b[1]) for a, b in zip(paid, paid[1:]) if b[0] - a[0] <= dt.timedelta(minutes=30)}
    got = meetings.neighbouring_payments(spark.createDataFrame(rows, TXNS), 30).collect()
    assert len(got) == len(expected) > 100
    assert {(r.earlier.transaction_id, r.later.transaction_id) for r in got} == expected


def test_no_payments_give_no_links(spark):
    assert meetings.linked_customers(spark.createDataFrame([], TXNS)).isEmpty()


def test_only_what_had_landed_counts(spark):
    """A correction after the label date changes nothing; one before it replaces the first landing."""
    day = dt.datetime(2024, 4, 1)
    at = lambda days: day + dt.timedelta(days=days)
    landed = [("t1", " a ", "m", at(-3), "x", 10.0, at(-2)), ("t1", "A", "m", at(-3), "x", 99.0, at(1)),
              ("t2", "A", "n", at(-9), "x", 5.0, at(-8)), ("t2", "A", "n", at(-9), "x", 7.0, at(-7)),
              ("t2", "A", "n", at(-9), "x", 7.0, at(-7)), ("t3", "A", "m", at(-1), "y", 1.0, at(2)),
              ("t4", "A", "m", at(-30), "y", 1.0, at(-29)), ("t5", "A", None, at(0), None, None, at(0))]
    labels = spark.createDataFrame([("A", day.date(), True), ("A", day.date(), True), ("B", day.date(), False),
                                    ("C", day.date(), None)], "customer_id string, event_date date, is_default boolean")
    rows = {r.customer_id: r for r in backfill.features_at_labels(labels, spark.createDataFrame(landed, LANDED)).collect()}
    assert set(rows) == {"A", "B"}
    a, b = rows["A"], rows["B"]
    assert (a.txn_count_7d, a.txn_count_30d, a.total_amount_30d, a.max_amount_30d) == (2, 3, 17.0, 10.0)
    assert (a.unique_merchants_30d, a.unique_categories_30d, a.merchant_concentration_30d) == (2, 1, 0.5)
    assert (b.txn_count_30d, b.std_amount_30d, b.total_amount_30d, b.night_ratio_30d) == (0, 0.0, None, None)
