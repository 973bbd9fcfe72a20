"""Groups of near-duplicate texts: an exact Jaccard join of shingle sets on parity sketches.

1. Texts with equal shingle sets collapse to one representative.
2. Representatives publish the blocks of their parity sketches as join keys. Keys that
   only one set has are dropped while the sorted keys stream by.
3. In each group of sets with an equal block, the set that shares most blocks overall is
   compared with the others. This links most of a large group of copies without
   comparing all of its pairs.
4. What is not yet in one component is compared sketch against sketch, in blocks of a
   fixed number of sets. Only pairs that the sketches cannot rule out become rows, and
   their shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.parity_sketch import (SizeBands, aligned_sketches, block_keys, folded_sketch, may_be_similar,
                                         shingle_set, sketch_of_set)
from riskloom.llm.tables import id_and_bytes, stored

SETS_PER_BLOCK = 1024


def _set_summaries(rows: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, sketch) of every text."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            sets = ((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), sketch_of_set(own))
                    for own in (shingle_set(text.as_py(), words_each) for text in batch.column(1)))
            size, digest, sketch = zip(*sets) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(sketch, pa.binary())], names=["doc_id", "n_shingles", "set_hash", "sketch"])

    return rows.mapInArrow(summarise, "doc_id long, n_shingles long, set_hash binary, sketch binary")


def _published_keys(rows: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(key, doc_id) for each published sketch block."""
    def publish(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        bands = SizeBands(percent)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = [shingle_set(text.as_py(), words_each) for text in part.column(1)]
                keys = [block_keys(own, bands) if len(own) else own for own in sets]
                ids = np.repeat(part.column(0).to_numpy(), list(map(len, keys)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], names=["key", "doc_id"])

    return rows.mapInArrow(publish, "key long, doc_id long")


def _shared_only(keys: DataFrame) -> DataFrame:
    """Drop keys with one row, and number the rows of the others from 0: (key, place, doc_id)."""
    def share(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        held_key, held_id, held_place = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in _with_end(batches):
            last = batch is None
            key = held_key if last else np.concatenate([held_key, batch.column(0).to_numpy()])
            doc_id = held_id if last else np.concatenate([held_id, batch.column(1).to_numpy()])
            if not len(key):
                continue
            new = np.append(True, key[1:] != key[:-1])
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
            place = np.arange(len(key)) - start
            place[start == 0] += held_place
            shared = (place > 0) | np.append(~new[1:], False)
            done = len(key) if last else len(key) - 1  # the last row waits for its successor
            held_key, held_id, held_place = key[done:], doc_id[done:], 0 if last else int(place[-1])
            keep = np.flatnonzero(shared[:done])
            yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(place[keep]), pa.array(doc_id[keep])],
                                             names=["key", "place", "doc_id"])

    return (keys.repartition("key").sortWithinPartitions("key")
            .mapInArrow(share, "key long, place long, doc_id long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _complete_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[list[np.ndarray | pa.Array]]:
    """Regroup a stream sorted by its first ``n_keys`` columns so that no group is cut."""
    held: pa.Table | None = None
    for batch in _with_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
        elif held is None:
            return
        else:
            table = held
        table = table.combine_chunks()
        end = table.num_rows
        if batch is not None:
            changed = np.zeros(max(end - 1, 0), bool)
            for name in table.column_names[:n_keys]:
                values = table.column(name).to_numpy()
                changed |= values[1:] != values[:-1]
            cuts = np.flatnonzero(changed)
            end = cuts[-1] + 1 if len(cuts) else 0
        held = table.slice(end) if batch is not None else None
        if end:
            yield table.slice(0, end)


def _similar_pairs(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    pairs = stored(pairs, "candidate_pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("wanted_id")).distinct(), "candidate_sets")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words_each).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    sets = stored(docs.join(wanted, docs["doc_id"] == F.col("wanted_id")).select("doc_id", "text")
                  .mapInArrow(collect, "id long, shingles binary"), "shingle_sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([column.filter(pa.array(similar, pa.bool_())) for column in batch.columns[:2]],
                                             names=["a", "b"])

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
            .mapInArrow(verify, "a long, b long"))


def _central_pairs(shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """In each group, the set that shares most blocks overall with each other set, if sketches allow it."""
    size = shared.groupBy("key").agg(F.count("*").alias("size"))
    support = shared.join(size, "key").groupBy("doc_id").agg(F.sum("size").alias("support"))
    centre = (shared.join(support, "doc_id").groupBy("key")
              .agg(F.max(F.struct("support", "doc_id")).alias("centre")).select("key", F.col("centre.doc_id").alias("a")))
    pairs = (shared.join(centre, "key").where("doc_id != a")
             .select(F.greatest("a", "doc_id").alias("a"), F.least("a", "doc_id").alias("b")).distinct())
    return _ruled_by_sketches(pairs, sketches, percent)


def _ruled_by_sketches(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    def rule(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keep = []
            for a_size, b_size, *both in zip(*(column.to_pylist() for column in batch.columns[2:])):
                a, b = aligned_sketches(both)
                keep.append(bool(may_be_similar(a_size, a, b_size, b, percent)))
            keep = pa.array(keep)
            yield pa.RecordBatch.from_arrays([column.filter(keep) for column in batch.columns[:2]], names=["a", "b"])

    a = sketches.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("a_size"), F.col("sketch").alias("a_sketch"))
    b = sketches.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_size"), F.col("sketch").alias("b_sketch"))
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "a_size", "b_size", "a_sketch", "b_sketch")
            .mapInArrow(rule, "a long, b long"))


def _open_pairs(shared: DataFrame, sketches: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs with an equal block, in different components, that the sketches cannot rule out.

    A set goes with each of its shared keys, so it carries a folded sketch. Whole ones
    are fetched for the pairs that are left.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            folded = pa.array([folded_sketch(sketch.as_py()) for sketch in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], folded], names=["doc_id", "n_shingles", "sketch"])

    folded = sketches.mapInArrow(fold, sketches.schema)
    placed = (shared.join(components, F.col("doc_id") == F.col("node"), "left")
              .select("key", "place", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("size")).where("low != high").select("key", "size"))
    block = F.floor(F.col("place") / SETS_PER_BLOCK)
    others = F.sequence(F.lit(0), F.floor((F.col("size") - 1) / SETS_PER_BLOCK).cast("int"))
    dealt = (placed.join(split, "key").join(folded, "doc_id")
             .withColumn("block", block.cast("int")).withColumn("other", F.explode(others))
             .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "doc_id", "component", "n_shingles", "sketch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for table in _complete_groups(batches, 3):
            key, low, high, block, doc_id, component, size = (table.column(i).to_numpy() for i in range(7))
            sketches = table.column(7).to_pylist()
            new = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            edges = [0, *(np.flatnonzero(new) + 1), len(key)]
            found = []
            for first, last in zip(edges, edges[1:]):
                sketch = aligned_sketches(sketches[first:last])
                for i in range(first, last):
                    # within one block each pair once; between two, the first block's sets against the second's
                    if low[i] == high[i]:
                        rest = slice(i + 1, last)
                    elif block[i] == low[i]:
                        rest = slice(first + int(np.searchsorted(block[first:last], high[i])), last)
                    else:
                        break
                    near = (component[rest] != component[i]) & may_be_similar(
                        size[i], sketch[i - first], size[rest], sketch[rest.start - first:], percent)
                    found += [(max(doc_id[i], other), min(doc_id[i], other)) for other in doc_id[rest][near]]
            a, b = zip(*set(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    pairs = (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "block")
             .mapInArrow(compare, "a long, b long").distinct())
    return _ruled_by_sketches(pairs, sketches, percent)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words_each: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Result, one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links. No link is lost; only components are listed, not
    the links within a group.

    Ids are integers. Null and empty texts have no shingles and are linked with nothing;
    neither is a row with a null id. Rows that share an id count as linked. An empty
    table gives an empty result; other columns are ignored.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    summaries = stored(_set_summaries(rows, words_each), "set_summaries")
    filled = summaries.where("doc_id is not null and n_shingles > 0")
    sets = stored(filled.groupBy("set_hash").agg(F.min("doc_id").alias("representative"),
                                                 F.count("*").alias("copies")).where("copies > 1"), "equal_sets")
    copies = stored(filled.join(sets, "set_hash").select("doc_id", "representative"), "set_copies")
    spare = stored(copies.where("doc_id != representative").select(F.col("doc_id").alias("spare_id")).distinct(), "spare_sets")

    unique = rows.where("doc_id is not null").join(spare, F.col("doc_id") == F.col("spare_id"), "left_anti")
    shared = stored(_shared_only(_published_keys(unique, words_each, percent)), "shared_blocks")
    sketches = stored(summaries.join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketch"), "sketches")
    links = stored(_similar_pairs(_central_pairs(shared, sketches, percent), unique, words_each, percent), "links")
    components = stored(connected_components(links), "components")
    more = _similar_pairs(_open_pairs(shared, sketches, components, percent), unique, words_each, percent)
    all_links = links.unionByName(more).unionByName(
        copies.where("doc_id != representative").select(F.col("doc_id").alias("a"), F.col("representative").alias("b")))
    components = stored(connected_components(all_links), "components")
    return (summaries.join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
