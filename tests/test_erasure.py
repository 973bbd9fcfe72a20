"""Erasure finds customers in damaged messages, keeps other rows as they are and can be repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators.erasure import customers_in_row, erase_from_table


def test_messages_of_listed_customers_go(spark, scratch_dir):
    """Made-up messages, one of them cut off in the middle."""
    rows = [(" c1", "{}"), ("C2", '{"customer_id": "c1", "amou'), (None, None), ("C2", "{}"), ("C2", "{}"), ("C9", "{}")]
    table = spark.createDataFrame(rows, "msg_key string, payload string")
    listed = customers_in_row(["C1", "c9", "C5"], "msg_key", "payload")
    report = erase_from_table(table, listed, f"{scratch_dir}/kept").first()
    assert (report.n_rows, report.n_erased, report.n_customers_found) == (6, 3, 2)
    kept = spark.read.parquet(f"{scratch_dir}/kept")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, None), ("C2", "{}"), ("C2", "{}")], key=str)
    assert erase_from_table(kept, listed, f"{scratch_dir}/again").first().n_erased == 0
    assert erase_from_table(table.where(F.lit(False)), listed, f"{scratch_dir}/none").first().n_rows == 0
