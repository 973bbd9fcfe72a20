"""Trailing-window totals for customers with very many transactions.

A customer's time is cut into short blocks, and every window is a whole number of
blocks. The frame of a row then has three parts:

* the rows of its own block up to it;
* the whole blocks in between, added up in a table with one row per block;
* the rows of the block in which the frame starts, without those at or before its start.

For the last part each row is also sent one window length ahead, where it leaves the
frames: there it counts for the rows that come before it. A task holds single blocks,
however full a frame is. Parts are only ever added, never subtracted, so large amounts that have left a
frame leave no rounding error behind.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.frame_totals import HIGH, LOST, LOW, M2, N, TOTAL, merged, range_totals, single_totals

BLOCK_SECONDS = 3600
#: Totals of a part: rows, weekend and night rows, and number, sum, mean, squared deviations and range of the values.
KINDS = dict.fromkeys(("rows", "weekend", "night", "n"), "long") | dict.fromkeys(("total", "mean", "m2", "low", "high"), "double")
FIELDS = tuple(KINDS)


def _totals(value: Column | None, weekend: Column | None, night: Column | None) -> Column:
    """Totals of a group. What is None is not added up."""
    def add_up(how: Callable[[Column], Column], what: Column | None, kind: str = "double") -> Column:
        return F.lit(None).cast(kind) if what is None else how(what)

    zero = F.lit(0).cast("long")
    rows = add_up(F.count, F.lit(1))
    n_weekend, n_night = add_up(F.sum, weekend, "long"), add_up(F.sum, night, "long")
    n = add_up(F.count, value) if value is not None else zero
    total, mean, variance, low, high = (add_up(how, value) for how in (F.sum, F.avg, F.var_pop, F.min, F.max))
    return F.struct(
        rows.alias("rows"), F.coalesce(n_weekend, zero).alias("weekend"), F.coalesce(n_night, zero).alias("night"), n.alias("n"),
        F.coalesce(total, F.lit(0.0)).alias("total"), F.coalesce(mean, F.lit(0.0)).alias("mean"),
        F.coalesce(variance * n, F.lit(0.0)).alias("m2"), low.alias("low"), high.alias("high"))


def _joined(a: Column, b: Column) -> Column:
    """Totals of two parts together."""
    n = a["n"] + b["n"]
    gap = b["mean"] - a["mean"]
    some = F.greatest(n, F.lit(1))
    sums = [(a[name] + b[name]).alias(name) for name in ("rows", "weekend", "night", "n", "total")]
    return F.struct(*sums, (a["mean"] + gap * b["n"] / some).alias("mean"),
                    (a["m2"] + b["m2"] + gap * gap * a["n"] * b["n"] / some).alias("m2"),
                    F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))


def std_of(frame: Column) -> Column:
    """Sample standard deviation of a frame, null below two values."""
    return F.when(frame["n"] > 1, F.sqrt(frame["m2"] / (frame["n"] - 1)))


def _open_parts(rows: pa.Table, n_windows: int) -> list[pa.Array]:
    """For each window, the totals of both open parts of each row's frame.

    ``rows`` are one block's: first its own, then those that leave the frames of each window, each in order of time.
    """
    leaves, us = rows["_leaves"].to_numpy(), rows["_us"].to_numpy()
    edges = np.searchsorted(leaves, np.arange(n_windows + 1))
    n_own, until = edges[0], np.append(edges[1:], len(rows))[:n_windows]
    high = np.arange(n_own) + 1
    # A row that leaves just then no longer counts.
    low = [first + np.searchsorted(us[first:last], us[:n_own], "right") for first, last in zip(edges, until)]
    lows, highs = np.concatenate([np.zeros(n_own, int), *low]), np.concatenate([high, np.repeat(until, n_own)])
    totals = range_totals(single_totals(rows["_v"].combine_chunks()), [(lows, highs)])[0].reshape(6, n_windows + 1, n_own)
    counted = [np.concatenate([[0], np.cumsum(rows[name].to_numpy())]).astype(np.int64) if name in rows.column_names
               else np.zeros(len(rows) + 1, np.int64) for name in ("_wk", "_nt")]
    return [_as_struct([last - start + high, *(own[high] + own[last] - own[start] for own in counted)], merged(totals[:, i + 1], totals[:, 0]))
            for i, (start, last) in enumerate(zip(low, until))]


def _as_struct(counts: Sequence[np.ndarray], totals: np.ndarray) -> pa.Array:
    n = totals[N]
    values = [*counts, n.astype(np.int64), totals[TOTAL] + totals[LOST], totals[TOTAL] / np.maximum(n, 1), totals[M2]]
    return pa.StructArray.from_arrays([*map(pa.array, values), *(pa.array(totals[i], mask=n < 1) for i in (LOW, HIGH))], FIELDS)


def _between(blocks: pa.Table, lengths: Sequence[int]) -> list[pa.Array]:
    """For frames of each length in blocks, the totals of the whole blocks before each block, which are in order."""
    at, until = blocks["_pb"].to_numpy(), np.arange(len(blocks))
    n, total, m2 = (blocks[name].to_numpy().astype(float) for name in ("n", "total", "m2"))
    low, high = (blocks[name].fill_null(none).to_numpy() for name, none in (("low", np.inf), ("high", -np.inf)))
    counted = [np.concatenate([[0], np.cumsum(blocks[name].to_numpy())]) for name in ("rows", "weekend", "night")]
    starts = [np.searchsorted(at, at - length + 1) for length in lengths]
    return [_as_struct([own[until] - own[start] for own in counted], totals)
            for start, totals in zip(starts, range_totals(np.stack([n, total, m2, low, high, np.zeros(len(n))]), [(start, until) for start in starts]))]


def block_frames(rows: DataFrame, windows: Sequence[tuple[str, int]], *, customer_col: str, id_col: str,
                 value_col: str | None) -> DataFrame:
    """Add ``_f_{name}``, the totals of the row's frame, for each window ``(name, seconds)``.

    ``rows`` has ``_us`` (time in microseconds) and, where weekend and night rows are to be
    counted, 0/1 flags ``_wk`` and ``_nt``. Also added are ``_pb``, the row's block, and ``_k``, its place in the block's order.
    """
    block = math.gcd(BLOCK_SECONDS, *(seconds for _, seconds in windows))
    value = F.col(value_col).cast("double") if value_col else F.lit(None).cast("double")
    rows = rows.withColumn("_v", value).withColumn("_leaves", F.lit(-1))
    us = F.col("_us")
    ahead = F.explode(F.array(*[F.struct(F.lit(i).alias("leaves"), F.lit(seconds * 1_000_000).alias("by"))
                                for i, (_, seconds) in enumerate(windows)]))
    flags = [name for name in ("_wk", "_nt") if name in rows.columns]
    leaving = (rows.select(customer_col, "_us", *flags, "_v", ahead.alias("_a"))
               .select(customer_col, (us + F.col("_a.by")).alias("_us"), *flags, "_v", F.col("_a.leaves").alias("_leaves")))
    events = rows.unionByName(leaving, allowMissingColumns=True).withColumn(
        "_pb", F.floor(us / F.lit(block * 1_000_000)).cast("long"))
    schema = StructType([field for field in events.schema if field.name not in ("_v", "_leaves")]).add("_k", "long")
    kept = schema.names[:-1]
    for name, _ in windows:
        schema = schema.add("_ends_" + name, StructType.fromDDL(", ".join(f"{field} {kind}" for field, kind in KINDS.items())))

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_leaves", "ascending"), ("_us", "ascending"), (id_col, "ascending")])
        parts = _open_parts(table, len(windows))
        own = table.select(kept).slice(0, len(parts[0]))
        return pa.Table.from_arrays([*own.columns, pa.array(np.arange(len(own))), *parts], names=schema.names)

    events = events.groupBy(customer_col, "_pb").applyInArrow(add_up, schema)

    values = (F.col("_v") if value_col else None, *(F.col(name) if name in flags else None for name in ("_wk", "_nt")))
    blocks = rows.groupBy(customer_col, F.floor(us / F.lit(block * 1_000_000)).cast("long").alias("_pb")).agg(
        _totals(*values).alias("_b"))
    # One total per block: the rows that join it must not carry the hundreds of blocks in their frames.
    middle = {"_middle_" + name: seconds // block for name, seconds in windows if seconds > block}
    blocks = blocks.select(customer_col, "_pb", "_b.*")
    totals_of = StructType([blocks.schema[customer_col], blocks.schema["_pb"]])
    for name in middle:
        totals_of = totals_of.add(name, schema["_ends_" + windows[0][0]].dataType)

    def add_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("_pb")
        return pa.Table.from_arrays([table[customer_col], table["_pb"], *_between(table, list(middle.values()))], names=totals_of.names)

    blocks = blocks.groupBy(customer_col).applyInArrow(add_blocks, totals_of)
    out = events.join(blocks, [customer_col, "_pb"])
    frames = {}
    for name, _ in windows:
        ends = F.col("_ends_" + name)
        frames["_f_" + name] = _joined(F.col("_middle_" + name), ends) if "_middle_" + name in middle else ends
    return out.withColumns(frames).drop(*middle, *["_ends_" + name for name, _ in windows])
