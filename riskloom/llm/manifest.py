"""Merkle manifest of a table: one root that commits to every row, and a proof per row.

Each row's leaf is a digest of its columns. Leaves are placed by group (such as the
language) and id. Places come from bitmaps: each group's ids, 32,768 to a bitmap, with
the number of ids before it. The rank of an id is that number plus the bits below its
own, so nothing is sorted. Leaves then fill slot arrays of 4,096 neighbours, which one
task reduces twelve levels at a time; the group roots are reduced in the same way.

A node is the hex SHA-256 of its children's hex digests, joined. Where the last node of
a level has no neighbour, its parent has one child.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.llm.tables import stored

BITMAP_IDS = 32_768  # what one of Spark's bitmaps holds
LEVELS = 12
PROOF = "array<struct<left: binary, right: binary>>"


def row_digest(columns: list[str]) -> Column:
    """Digest of a row: each value as its size in bytes, a colon and its text; ``-`` for a null."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def _bits_below(bits: Column, position: Column) -> Column:
    """How many of the first ``position`` bits are set."""
    whole = F.expr(f"{position} div 8").cast("int")
    last = F.conv(F.hex(F.substring(bits, whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.bit_count(last.bitwiseAND(F.expr(f"shiftleft(1, cast({position} % 8 as int)) - 1")))
    return F.bitmap_count(F.substring(bits, F.lit(1), whole)) + below


def leaf_places(leaves: DataFrame) -> DataFrame:
    """Give each row of ``leaves`` (group, doc_id, node) its ``place`` among its group's ids, from 0, and ``n_leaves``."""
    leaves = leaves.withColumn("bit", F.pmod("doc_id", F.lit(BITMAP_IDS))).withColumn(
        "bucket", F.expr(f"(doc_id - bit) div {BITMAP_IDS}"))
    # Ids of one bucket meet first, so that each bitmap is filled in one task.
    bitmaps = (leaves.select("group", "bucket", "bit").repartition("bucket").groupBy("group", "bucket")
               .agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmaps = stored(bitmaps, "id_bitmaps")
    counts = bitmaps.select("group", "bucket", F.bitmap_count("bits").alias("n"))
    of_group = Window.partitionBy("group")
    directory = counts.select(
        F.col("group").alias("g"), F.col("bucket").alias("b"), F.sum("n").over(of_group).alias("n_leaves"),
        (F.sum("n").over(of_group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    bitmaps = bitmaps.join(directory, F.col("group").eqNullSafe(F.col("g")) & (F.col("bucket") == F.col("b"))).select(
        "g", "b", "bits", "before", "n_leaves")
    return leaves.join(bitmaps, (F.col("bucket") == F.col("b")) & F.col("group").eqNullSafe(F.col("g"))).select(
        "group", "doc_id", "node", (F.col("before") + _bits_below(F.col("bits"), "bit")).alias("place"), "n_leaves")


def _digest(*hashes: bytes) -> bytes:
    return hashlib.sha256("".join(h.hex() for h in hashes).encode()).digest()


def _reduced(slots: list[bytes], n_levels: int) -> tuple[list[list[dict]], bytes]:
    """The siblings of each slot, level by level, and the top node."""
    steps = [[] for _ in slots]
    nodes = slots
    for level in range(n_levels):
        for i, own in enumerate(steps):
            at = i >> level
            sibling = nodes[at ^ 1] if at ^ 1 < len(nodes) else b""
            own.append({"left": sibling, "right": b""} if at & 1 else {"left": b"", "right": sibling})
        nodes = [_digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return steps, nodes[0]


def _reduce_slots(table: pa.Table) -> pa.Table:
    """Reduce one slot array up to its top level, or to the root where that comes first."""
    table = table.sort_by("place")
    n_levels = min(LEVELS, (table.column("n_nodes")[0].as_py() - 1).bit_length())
    steps, top = _reduced(table.column("node").to_pylist(), n_levels)
    n = len(table)
    step = pa.struct([("left", pa.binary()), ("right", pa.binary())])
    return pa.table({"group": table.column("group"), "doc_id": table.column("doc_id"), "place": table.column("place"),
                     "node": table.column("node"), "proof": pa.array(steps, pa.list_(step)),
                     "top": pa.array([top] * n, pa.binary()), "n_nodes": table.column("n_nodes")})


def tree_proofs(nodes: DataFrame) -> DataFrame:
    """Reduce each group's nodes (group, doc_id, node, place, n_nodes) to a root.

    Adds ``proof``, the siblings from the node up to the root, and ``root``.
    """
    kinds = dict(nodes.dtypes)
    schema = (f"group {kinds['group']}, doc_id {kinds['doc_id']}, place long, node binary, proof {PROOF}, "
              "top binary, n_nodes long")
    block = F.expr(f"place div {1 << LEVELS}")
    rounds, most = [], None
    while most is None or most > 1:
        rounds.append(stored(nodes.withColumn("block", block).groupBy("group", "block").applyInArrow(_reduce_slots, schema),
                             "manifest_levels"))
        tops = rounds[-1].where(f"place % {1 << LEVELS} = 0")
        nodes = tops.select("group", F.lit(None).cast(kinds["doc_id"]).alias("doc_id"), F.col("top").alias("node"),
                            block.alias("place"), F.ceil(F.col("n_nodes") / (1 << LEVELS)).cast("long").alias("n_nodes"))
        most = nodes.agg(F.max("n_nodes")).first()[0] or 0

    def below(upper: DataFrame, lower: DataFrame) -> DataFrame:
        upper = upper.select(F.col("group").alias("g"), F.col("place").alias("p"), F.col("proof").alias("rest"), F.col("top").alias("r"))
        joined = lower.join(upper, F.col("group").eqNullSafe(F.col("g")) & (block == F.col("p")))
        return joined.select("group", "doc_id", "place", "node", F.concat("proof", "rest").alias("proof"), F.col("r").alias("top"))

    return reduce(below, reversed(rounds)).select("group", "doc_id", "node", "proof", F.col("top").alias("root"))


def build_manifest(docs: DataFrame, columns: list[str], *, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Proofs of all rows: ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    Digests are bytes. ``proof`` lists, from the leaf up, what stands left and right of
    the row's own node; both are empty where it had no neighbour. Groups are ordered by
    their bytes, null first.

    ``columns`` are the ones the leaf covers, in order; others are ignored, and nulls in
    them differ from empty text. An id stands for one row: of rows that share it, the
    one with the smallest digest is in the manifest, and others only verify if they are
    equal to it. Rows without an id are not in it. An empty table gives an empty result.
    There should be few groups: one task orders their roots.
    """
    leaf = F.struct(row_digest(columns).alias("node"), F.col(group_col).cast("string").alias("group"))
    leaves = stored(docs.select(docs[id_col].cast("long").alias("doc_id"), leaf.alias("leaf")).where("doc_id is not null")
                    .groupBy("doc_id").agg(F.min("leaf").alias("leaf")).select("doc_id", "leaf.group", "leaf.node"), "leaves")
    in_groups = stored(tree_proofs(leaf_places(leaves).withColumnRenamed("n_leaves", "n_nodes")), "group_proofs")
    subroots = in_groups.groupBy("group").agg(F.first("root").alias("node"))
    every = Window.partitionBy(F.lit(0))
    tops = tree_proofs(subroots.select(
        F.lit(0).alias("group"), F.col("group").alias("doc_id"), "node",
        (F.row_number().over(every.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("place"),
        F.count("*").over(every).alias("n_nodes")))
    tops = tops.select(F.col("doc_id").alias("g"), F.col("proof").alias("rest"), F.col("root").alias("whole"))
    return in_groups.join(F.broadcast(tops), F.col("group").eqNullSafe(F.col("g"))).select(
        "doc_id", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("proof", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    def digest(node: Column, step: Column) -> Column:
        return F.unhex(F.sha2(F.lower(F.concat(F.hex(step["left"]), F.hex(node), F.hex(step["right"]))), 256))

    return F.aggregate(proof, leaf, digest)


def verify_rows(docs: DataFrame, manifest: DataFrame, columns: list[str], *, id_col: str = "doc_id") -> DataFrame:
    """Check rows against a manifest: all its columns, ``folded_root`` and ``verified``, one row per row of ``docs``.

    A row that was changed, or that is not in the manifest, has ``verified`` false; for
    the latter, and for a null id, the manifest's columns are null.
    """
    found = docs.select(docs[id_col].cast("long").alias("row_id"), row_digest(columns).alias("found_leaf"))
    return (found.join(manifest, F.col("row_id") == F.col("doc_id"), "left")
            .withColumn("folded_root", folded(F.col("found_leaf"), F.col("proof")))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
            .drop("doc_id", "found_leaf").withColumnRenamed("row_id", "doc_id"))
