"""Totals of trailing frames, worked out for many rows at once.

A frame is a range of rows in the customer's order. Its totals are put together from
totals of 1, 2, 4, 8, ... rows in a row, so a row costs the logarithm of its frame's
length. Parts are only ever added, never subtracted, so a large amount that has left a
frame leaves no rounding error behind.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

#: Totals of a range, one row each: number, sum, squared deviations, smallest and largest of the values, and what
#: rounding took from the sum. With that, the same values give the same sum wherever their frame starts.
N, TOTAL, M2, LOW, HIGH, LOST = range(6)
COUNTS = ("n", "nv", "wkn", "ntn")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Totals of two parts together, each (6, rows)."""
    n, total = a[N] + b[N], a[TOTAL] + b[TOTAL]
    added = total - a[TOTAL]
    lost = (a[TOTAL] - (total - added)) + (b[TOTAL] - added)
    gap = b[TOTAL] / np.maximum(b[N], 1) - a[TOTAL] / np.maximum(a[N], 1)
    return np.stack([n, total, a[M2] + b[M2] + gap * gap * (a[N] * b[N] / np.maximum(n, 1)),
                     np.fmin(a[LOW], b[LOW]), np.maximum(a[HIGH], b[HIGH]),
                     a[LOST] + b[LOST] + np.where(np.isfinite(total), lost, 0)])


def single_totals(values: pa.Array) -> np.ndarray:
    """Totals (6, rows) of each value alone; a null counts for nothing."""
    there = values.is_valid().to_numpy(zero_copy_only=False)
    value = values.fill_null(0.0).to_numpy(zero_copy_only=False)
    return np.stack([there.astype(float), value, np.zeros(len(value)), np.where(there, value, np.inf), np.where(there, value, -np.inf),
                     np.zeros(len(value))])


def range_totals(part: np.ndarray, ranges: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Totals of the parts from ``low`` up to but without ``high``, for each pair in ``ranges``."""
    found = [np.stack([np.zeros(len(low))] * 3 + [np.full(len(low), np.inf), np.full(len(low), -np.inf), np.zeros(len(low))]) for low, _ in ranges]
    at, length = [low.copy() for low, _ in ranges], [high - low for low, high in ranges]
    longest, step = max((int(own.max(initial=0)) for own in length), default=0), 1
    with np.errstate(invalid="ignore", over="ignore"):
        while step <= longest:
            for own, start, rows in zip(found, at, length):
                some = np.flatnonzero(rows & step)
                own[:, some] = merged(own[:, some], part[:, start[some]])
                start[some] += step
            part = merged(part[:, :-step], part[:, step:]) if len(part[0]) > step else part[:, :0]
            step *= 2
    return found


def column_of(kind: str, totals: np.ndarray) -> pa.Array:
    """The sum, largest value or sample standard deviation of frames; null where there are too few values."""
    n = totals[N]
    if kind == "std":
        return pa.array(np.sqrt(totals[M2] / np.maximum(n - 1, 1)), mask=n < 2)
    return pa.array(totals[HIGH] if kind == "max" else totals[TOTAL] + totals[LOST], mask=n < 1)


def running_frames(rows: DataFrame, wanted: Sequence[str], windows: dict[str, int], previous: Sequence[str], *,
                   customer_col: str, id_col: str, value_col: str | None) -> DataFrame:
    """Add the ``wanted`` totals of each row's frames, such as ``_sum_7d``, with ``windows`` giving seconds.

    Kinds are ``n`` (rows), ``nv``, ``sum``, ``amvsum``, ``max`` and ``std`` (of the non-null values), ``wkn`` and ``ntn``
    (rows with the flags ``_wk`` and ``_nt``). Those in ``previous`` are also given for the customer's previous row, as
    ``_prev_<name>``, and ``_has_prev`` says whether there is one. ``rows`` has its time in microseconds in ``_us``.

    Each customer's rows pass one task in order. It keeps no more of them than the longest window holds.
    """
    kinds = {name: name.removeprefix("_").split("_") for name in wanted}
    longest = max(windows.values()) * 1_000_000
    valued = [window for window in windows if any(kind not in ("n", "wkn", "ntn") and own == window for kind, own in kinds.values())]
    kept = ["_us", customer_col, *([value_col] if valued else []), *(name for name in ("_wk", "_nt") if name in rows.columns)]
    schema = StructType(list(rows.schema.fields))
    for name in wanted:
        schema = schema.add(name, LongType() if kinds[name][0] in COUNTS else DoubleType())
    for name in previous:
        schema = schema.add(f"_prev_{name}", schema[name].dataType)
    if previous:
        schema = schema.add("_has_prev", BooleanType())

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch]).select(kept)
            seen = (new if before is None else pa.concat_tables([before, new])).combine_chunks()
            n_before = len(seen) - len(new)
            column = {name: pa.concat_arrays(seen[name].chunks) for name in kept}
            customer = column[customer_col].dictionary_encode(null_encoding="encode").indices.to_numpy()
            us = column["_us"].to_numpy()
            # Time between rows, cut where it is longer than any window, so that one order holds for all customers.
            same = customer[1:] == customer[:-1]
            order = np.concatenate([[0], np.cumsum(np.where(same, np.minimum(np.diff(us), longest + 1), longest + 1))])
            high = np.arange(n_before, len(seen)) + 1
            low = {name: np.searchsorted(order, order[n_before:] - seconds * 1_000_000, "right") for name, seconds in windows.items()}
            totals = dict(zip(valued, range_totals(single_totals(column[value_col]), [(low[name], high) for name in valued]))) if valued else {}
            flagged = {kind: np.concatenate([[0], np.cumsum(column[name].to_numpy())]) for kind, name in (("wkn", "_wk"), ("ntn", "_nt"))
                       if name in column}
            out = {}
            for name, (kind, window) in kinds.items():
                if kind == "n":
                    out[name] = pa.array(high - low[window])
                elif kind == "nv":
                    out[name] = pa.array(totals[window][N].astype(np.int64))
                elif kind in flagged:
                    out[name] = pa.array((flagged[kind][high] - flagged[kind][low[window]]).astype(np.int64))
                else:
                    out[name] = column_of(kind, totals[window])
            if previous:
                for name in previous:
                    first = pa.array([last[name] if last else None], out[name].type)
                    out[f"_prev_{name}"] = pa.concat_arrays([first, out[name].slice(0, len(new) - 1)])
                out["_has_prev"] = pa.array(np.concatenate([[False], same])[n_before:])
                last = {name: out[name][-1].as_py() for name in previous}
            yield pa.RecordBatch.from_arrays([*batch.columns, *(out[field.name] for field in schema.fields[len(batch.columns):])],
                                             names=schema.names)
            # The last row stays in any case: the next one may be the same customer's.
            before = seen.slice(min(int(np.searchsorted(order, order[-1] - longest, "right")), len(seen) - 1))

    return rows.repartition(customer_col).sortWithinPartitions(customer_col, "_us", id_col).mapInArrow(add_up, schema)
