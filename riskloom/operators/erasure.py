"""Removal of given customers from stored tables, for requests to be forgotten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import clean_id


def customers_in_row(customers: Sequence[str], id_col: str = "customer_id", text_col: str | None = None) -> Column:
    """Which of ``customers`` a row belongs to, as an array, empty for a row of nobody listed.

    Ids match whatever their case and padding. In ``text_col`` an id counts wherever it stands,
    so a message that cannot be parsed still gives its customer away.
    """
    ids = F.array(*[F.lit(c.strip().upper()) for c in customers])

    def named(customer: Column) -> Column:
        match = F.coalesce(clean_id(id_col) == customer, F.lit(False))
        if text_col:
            match = match | F.coalesce(F.contains(F.upper(text_col), customer), F.lit(False))
        return match

    return F.filter(ids, named)


def erase_from_table(table: DataFrame, listed: Column, path: str) -> DataFrame:
    """Write the rows of nobody listed to ``path``, unchanged; return one row of counts.

    Raises ``ValueError`` if the written table still holds a listed customer or lacks kept rows.
    """
    table.where(F.size(listed) == 0).write.mode("overwrite").parquet(path)
    written = table.sparkSession.read.schema(table.schema).parquet(path)
    counts = table.select(listed.alias("found")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size("found") > 0).alias("n_erased"),
        F.size(F.array_distinct(F.flatten(F.collect_set("found")))).cast("long").alias("n_customers_found"))
    report = counts.first()
    left = written.select(listed.alias("found")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("found") > 0).alias("held")).first()
    if left["held"] or left["n"] != report["n_rows"] - report["n_erased"]:
        raise ValueError(f"{path} holds {left['n']} rows, {left['held']} of them of erased customers")
    return table.sparkSession.createDataFrame([report], counts.schema)
