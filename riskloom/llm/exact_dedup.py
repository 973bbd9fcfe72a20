"""Exact deduplication of document batches against immutable snapshots.

Texts are equal when they are identical after lower-casing A-Z. Each finished
batch becomes a snapshot: its distinct digests in buckets, and one static
binary-fuse filter per shard of digests. A later batch is first grouped by digest
on its own; its distinct digests then stream past the filters, and only those that
pass are joined with the buckets and compared byte by byte.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from riskloom.llm.fuse_filter import FuseFilter, build_filter
from riskloom.llm.tables import id_and_bytes, stored

KEYS_PER_FILTER = 16_384


def folded_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each text after lower-casing A-Z: columns ``doc_id`` and ``digest``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(text.as_py().lower()).digest() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())],
                                             names=["doc_id", "digest"])

    return rows.mapInArrow(digest, T.StructType([rows.schema["doc_id"],
                                                 T.StructField("digest", T.BinaryType())]))


def build_filters(groups: DataFrame, n_shards: int) -> DataFrame:
    """One filter per shard of a snapshot's digests: (shard, seed, segment, starts, filter)."""
    def build(table: pa.Table) -> pa.Table:
        made = build_filter(table.column("key").to_numpy())
        return pa.table({"shard": table.column("shard").slice(0, 1), "seed": [made.seed],
                         "segment": [made.segment], "starts": [made.starts],
                         "filter": [made.table.tobytes()]})

    return (_sharded(groups, n_shards).select("shard", "key").groupBy("shard")
            .applyInArrow(build, "shard long, seed long, segment long, starts long, filter binary"))


def _sharded(groups: DataFrame, n_shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumn("key", key).withColumn("shard", F.pmod(F.hash("digest"), F.lit(n_shards)).cast("long"))


def screen(groups: DataFrame, filters: DataFrame, n_shards: int) -> DataFrame:
    """The batch's digests that a snapshot may hold.

    A shard's filter and the digests to test meet in one task, filter first, and
    stream through it: the task holds one filter and one batch of rows.
    """
    tests = _sharded(groups, n_shards).select("shard", "key", "digest", *[
        F.lit(None).cast(kind).alias(name) for name, kind in filters.dtypes if name != "shard"])
    both = filters.select("shard", F.lit(None).cast("long").alias("key"),
                          F.lit(None).cast("binary").alias("digest"), *filters.columns[1:])

    def test(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        shard, known = None, None
        for batch in batches:
            shards = batch.column(0).to_numpy()
            keys = batch.column(1)
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            passed = np.zeros(len(shards), bool)
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if shards[first] != shard:
                    shard, known = shards[first], None
                if not keys[first].is_valid:
                    seed, segment, starts, table = (batch.column(i)[first].as_py() for i in range(3, 7))
                    known = FuseFilter(seed, segment, starts, np.frombuffer(table, np.uint8))
                    first += 1
                if known is not None and first < last:
                    own = keys.slice(first, last - first).to_numpy(zero_copy_only=False)
                    passed[first:last] = known.might_contain(own.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(2).filter(pa.array(passed))], names=["digest"])

    return (both.unionByName(tests).repartition("shard")
            .sortWithinPartitions("shard", F.col("key").asc_nulls_first())
            .mapInArrow(test, "digest binary"))


def _same_bytes(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The digests whose documents, one of each batch, have equal bytes after folding.

    The join carries ids alone: while those are few, Spark sends them to the texts
    instead of shuffling the texts.
    """
    wanted = stored(pairs.select(F.explode(F.array("newest", "known_newest")).alias("wanted_id"))
                    .distinct(), "byte_checks")
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (texts.join(wanted, F.col("doc_id") == F.col("wanted_id"))
            .select(folded.alias("text"))
            .groupBy(F.unhex(F.sha2("text", 256)).alias("digest"))
            .agg(F.min("text").alias("low"), F.max("text").alias("high"))
            .where("low = high").select("digest"))


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     batches: int = 2) -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    The table is dealt into ``batches`` by a hash of the id, as if they had arrived
    one after another. Result, one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest`` (SHA-256 of the folded text).

    A null text counts as empty. Rows that share an id and a text are each counted
    and stay or go together. A row with a null id is never matched: it stays, in a
    group of its own. An empty table gives an empty result; other columns are ignored.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    digests = stored(folded_digests(rows).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "digests")
    groups = stored(digests.where("doc_id is not null").groupBy("batch", "digest")
                    .agg(F.max("doc_id").alias("newest"), F.count("*").alias("copies")), "digest_groups")
    n_shards = 1 + groups.count() // (batches * KEYS_PER_FILTER)

    matched = []
    for later in range(1, batches):
        incoming = groups.where(F.col("batch") == later)
        for earlier in range(later):
            snapshot = groups.where(F.col("batch") == earlier)
            positives = screen(incoming, build_filters(snapshot, n_shards), n_shards)
            matched.append(positives.join(incoming, "digest").select("digest", "newest").join(
                snapshot.select("digest", F.col("newest").alias("known_newest")), "digest"))
    group = [F.max("newest").alias("keep_id"), F.sum("copies").alias("group_size")]
    repeated = groups.where("copies > 1")
    if matched:
        equal = stored(_same_bytes(reduce(DataFrame.unionByName, matched), docs, id_col, text_col), "equal_digests")
        across = groups.join(equal, "digest", "left_semi")
        classes = (across.select("batch", "digest").join(across.groupBy("digest").agg(*group), "digest")
                   .unionByName(repeated.join(equal, "digest", "left_anti").groupBy("batch", "digest").agg(*group)))
    else:
        classes = repeated.groupBy("batch", "digest").agg(*group)
    classes = stored(classes.select("batch", "digest", "keep_id", "group_size"), "digest_classes")
    own = F.col("doc_id").isNull() | F.col("keep_id").isNull()
    return (digests.join(classes, ["batch", "digest"], "left")
            .select("doc_id", F.when(own, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.when(own, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
                    (own | (F.col("doc_id") == F.col("keep_id"))).alias("kept"), "digest"))
