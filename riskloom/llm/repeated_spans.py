"""Remove passages that an earlier document has already: a depth-limited radix sort of suffixes.

Suffixes are ordered only as far as the threshold length, in passes from a coarse
digit to a fine one. The first digit of a suffix is the smallest hash among the short
byte n-grams within its first ``length`` bytes; neighbouring suffixes mostly share it,
so one row stands for many of them. Suffixes whose digit occurs in one document alone
drop out. The second pass sorts the rows by their bytes, which settles runs of suffixes
that equal an earlier document's. The last pass sorts what is still open by a
fingerprint of all ``length`` bytes: equal groups are exactly the repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.parity_sketch import mix
from riskloom.llm.tables import id_and_bytes, stored

GRAM = 20
SEGMENT = 1 << 16
#: Slots of the digit filter; its size is fixed, and a fuller one only lets more suffixes pass.
SLOTS = 1 << 27
SLOTS_PER_ROW = 1 << 16
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


class Windows:
    """Hashes of all windows of a text, one segment of start positions at a time."""

    def __init__(self, length: int):
        self.length = length
        n = SEGMENT + length
        self.powers, self.inverse = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

    def segments(self, text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first start, digit of each window, fingerprint of each window)."""
        data = np.frombuffer(text, np.uint8)
        for first in range(0, len(data) - self.length + 1, SEGMENT):
            own = data[first:first + SEGMENT + self.length - 1]
            sums = np.append(np.uint64(0), np.cumsum(self.values[own] * self.powers[:len(own)]))
            hashes = lambda k: mix((sums[k:] - sums[:-k]) * self.inverse[:len(own) - k + 1])
            digit, width, target = hashes(GRAM), 1, self.length - GRAM + 1
            while width < target:
                step = min(width, target - width)
                digit = np.minimum(digit[:-step], digit[step:])
                width += step
            yield first, digit, hashes(self.length)


def _shared_digits(rows: DataFrame, length: int) -> np.ndarray:
    """Bitmap of fixed size with the slots of all digits that two or more documents have."""
    def digits(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        windows = Windows(length)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found = []
                for text in batch.column(1).slice(first, 500):
                    own = [np.unique(digit) for _, digit, _ in windows.segments(text.as_py())]
                    found += own if len(own) < 2 else [np.unique(np.concatenate(own))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], names=["digit"])

    def mark(table: pa.Table) -> pa.Table:
        bits = np.zeros(SLOTS_PER_ROW, bool)
        bits[table.column("slot").to_numpy() % SLOTS_PER_ROW] = True
        return pa.table({"part": table.column("part").slice(0, 1), "bits": [np.packbits(bits).tobytes()]})

    slots = (rows.mapInArrow(digits, "digit long").groupBy("digit").count().where("count > 1")
             .select(F.pmod("digit", F.lit(SLOTS)).alias("slot")).distinct()
             .withColumn("part", F.floor(F.col("slot") / SLOTS_PER_ROW)))
    bitmap = np.zeros((SLOTS // SLOTS_PER_ROW, SLOTS_PER_ROW // 8), np.uint8)
    for row in slots.groupBy("part").applyInArrow(mark, "part long, bits binary").toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _runs(rows: DataFrame, length: int) -> DataFrame:
    """Neighbouring windows with one shared digit: (digit, content, doc_id, at, n), ``n`` windows from ``at``."""
    shared = rows.sparkSession.sparkContext.broadcast(_shared_digits(rows, length))

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        windows, bitmap = Windows(length), shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                for first, digit, _ in windows.segments(text):
                    start = np.flatnonzero(np.append(True, digit[1:] != digit[:-1]))
                    n = np.diff(np.append(start, len(digit)))
                    slot = digit[start] & np.uint64(SLOTS - 1)
                    left = np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1)
                    if len(left):
                        at, n = start[left] + first, n[left]
                        content = [text[a:b] for a, b in zip(at.tolist(), (at + n + length - 1).tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(digit[start[left]].view(np.int64)), pa.array(content, pa.binary()),
                             batch.column(0).take(pa.array(np.full(len(at), i))), pa.array(at), pa.array(n)],
                            names=["digit", "content", "doc_id", "at", "n"])

    return rows.mapInArrow(remaining, "digit long, content binary, doc_id long, at long, n long")


def _settled_and_open(runs: DataFrame) -> DataFrame:
    """Runs that equal one of an earlier document are settled: their ``content`` becomes null.

    Of the others, those whose digit has no different content occur nowhere else and are
    dropped. The rest stay open, with their content.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        digit = content = smallest = None
        waiting: list[tuple] = []  # runs of one document, while their digit has one content
        mixed = False
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != digit:
                    digit, content, smallest, waiting, mixed = row[0], row[1], row[2], [], False
                elif row[1] != content:
                    content, smallest, mixed = row[1], row[2], True
                    out += waiting
                    waiting = []
                if row[2] != smallest:
                    out.append((None, *row[2:]))
                else:
                    (out if mixed else waiting).append(row[1:])
            columns = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, [pa.binary(), *[pa.int64()] * 3])],
                names=["content", "doc_id", "at", "n"])

    return (runs.repartition("digit").sortWithinPartitions("digit", "content", "doc_id")
            .mapInArrow(settle, "content binary, doc_id long, at long, n long"))


def _repeated_windows(rows: DataFrame, length: int) -> DataFrame:
    """(doc_id, at, n): runs of windows that also start in a document with a smaller id."""
    runs = stored(_settled_and_open(_runs(rows, length)), "suffix_runs")

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        windows = Windows(length)
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                at, n = part.column(2).to_numpy(), part.column(3).to_numpy()
                sizes = n + length - 1
                begin = np.cumsum(sizes) - sizes
                found = [own for _, _, own in windows.segments(b"".join(part.column(0).to_pylist()))]
                row = np.repeat(np.arange(len(n)), n)
                step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)[begin[row] + step].view(np.int64)),
                     part.column(1).take(pa.array(row)), pa.array(at[row] + step)], names=["fingerprint", "doc_id", "at"])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        group, smallest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc_id = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            start = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), np.arange(len(key)), 0))
            least = doc_id[start]
            if key[0] == group:
                least[start == 0] = smallest
            group, smallest = key[-1], least[-1]
            keep = pa.array(doc_id > least)
            yield pa.RecordBatch.from_arrays([column.filter(keep) for column in batch.columns[1:]], names=["doc_id", "at"])

    windows = (runs.where("content is not null").mapInArrow(fingerprints, "fingerprint long, doc_id long, at long")
               .repartition("fingerprint").sortWithinPartitions("fingerprint", "doc_id")
               .mapInArrow(later, "doc_id long, at long"))
    return (runs.where("content is null").select("doc_id", "at", "n")
            .unionByName(windows.withColumn("n", F.lit(1).cast("long"))))


def _spans(repeated: DataFrame, length: int) -> DataFrame:
    """Merge windows into maximal spans, one row per document: (span_id, starts, ends)."""
    def merge(table: pa.Table) -> pa.Table:
        at, n = table.column("at").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(at)
        starts, ends = at[order], np.maximum.accumulate((at + n + length - 1)[order])
        cut = np.flatnonzero(starts[1:] > ends[:-1])
        return pa.table({"span_id": table.column("doc_id").slice(0, 1),
                         "starts": [starts[np.append(0, cut + 1)]], "ends": [ends[np.append(cut, len(at) - 1)]]})

    return repeated.groupBy("doc_id").applyInArrow(merge, "span_id long, starts array<long>, ends array<long>")


def remove_repeated_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in an earlier document.

    Earlier means a smaller id. Strings are judged on the input and never cross
    documents. Result, one row per input row: ``doc_id``, ``n_bytes``, ``starts`` and
    ``ends`` of the removed spans, and ``kept`` (the other bytes, joined; they may end
    inside a character).

    Ids are integers. Null and empty texts stay empty. A row with a null id is left as
    it is, and so are repeats within one document or between rows that share an id. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    digest = F.sha2("text", 256)
    first = stored(rows.where(F.octet_length("text") >= length).groupBy(digest.alias("digest"))
                   .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"), "equal_texts")
    copies = stored(rows.select("doc_id", digest.alias("digest")).join(first, "digest")
                    .where("doc_id > first_id").select(F.col("doc_id").alias("copy_id")).distinct(), "whole_copies")
    unique = rows.where("doc_id is not null").join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")
    spans = stored(_spans(_repeated_windows(unique, length), length), "repeated_spans")
    whole = copies.select(F.col("copy_id").alias("span_id"), F.array(F.lit(0).cast("long")).alias("starts"),
                          F.lit(None).cast("array<long>").alias("ends"))
    found = stored(spans.unionByName(whole), "removed_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            sizes, all_starts, all_ends, kept = [], [], [], []
            for text, starts, ends in zip(batch.column(1), batch.column(2), batch.column(3)):
                text, starts = text.as_py(), starts.as_py() or []
                ends = ends.as_py() or [len(text)] * len(starts)  # a whole copy has a start alone
                sizes.append(len(text))
                all_starts.append(starts)
                all_ends.append(ends)
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(all_starts, pa.list_(pa.int64())),
                 pa.array(all_ends, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "starts", "ends", "kept"])

    return (rows.join(found, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"))
