"""Exact quantiles of large groups, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import stored

VALUE_RANGES = 64


def with_value_range(counts: DataFrame, groups: Sequence[str], ranges: int = VALUE_RANGES) -> DataFrame:
    """Add ``range``: which of about ``ranges`` equally filled ranges of its group a ``value`` lies in.

    ``counts`` holds each distinct value of a group once. The ranges are ordered and
    cut at approximate quantiles, so a few huge values do not press the rest into one.
    """
    cuts = counts.groupBy(*groups).agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 1000).alias("cuts"))
    cut = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    return counts.join(cuts, list(groups)).withColumn("range", cut).drop("cuts")


def exact_quantiles(rows: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    ranges: int = VALUE_RANGES) -> DataFrame:
    """Quantiles of each group's non-null values, ``(*groups, quantiles array<double>)``.

    A quantile ``q`` of ``n`` values lies at position ``q (n - 1)`` of the sorted
    values, interpolated linearly. Rows are first counted per distinct value.
    Each group is cut into ``ranges``; the counts of whole ranges give each range
    its offset, so that running counts need one range at a time. Any cuts give the
    same result.
    Groups without values, or with a null in a group column, have no row.
    """
    groups = list(groups)
    counts = (rows.where(F.col(value).isNotNull())
              .groupBy(*groups, F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n")))
    counts = stored(with_value_range(counts, groups, ranges), "value_counts")

    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy(*groups, "range").agg(F.sum("n").alias("in_range"))
               .select(*groups, "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"),
                       F.sum("in_range").over(Window.partitionBy(*groups)).alias("total")))
    within = Window.partitionBy(*groups, "range").orderBy("value")
    ranked = (counts.join(offsets, [*groups, "range"])
              .withColumn("upto", F.col("before") + F.sum("n").over(within)))

    picks = []
    for i, q in enumerate(probs):
        position = F.lit(float(q)) * (F.col("total") - 1)
        picks += [F.min(F.when(F.col("upto") > F.floor(position), F.col("value"))).alias(f"low{i}"),
                  F.min(F.when(F.col("upto") > F.ceil(position), F.col("value"))).alias(f"high{i}"),
                  F.max(position - F.floor(position)).alias(f"part{i}")]
    between = [F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * F.col(f"part{i}")
               for i in range(len(probs))]
    return ranked.groupBy(*groups).agg(*picks).select(*groups, F.array(*between).alias("quantiles"))
