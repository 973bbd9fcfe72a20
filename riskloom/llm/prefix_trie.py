"""Trie of the openings that conversations share.

Each node is a distinct sequence of first turns. Its counts tell how often a prefix
cache would be hit, and which conversations repeat others.

Conversations are sorted by their turns and cut into shards of neighbours. A shard
keeps vertical bitmaps: for each position and turn the set of conversations that have
that turn there, as the bits of one integer. Intersecting a node's set with them depth
first gives its children, their sizes and the conversations that end there. Only the
openings that two neighbouring shards share are counted twice, and one pass over the
places between shards takes those back.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.llm.tables import stored

TURNS_PER_CONVERSATION = 16
ROOT = bytes(16)

SHARD_SCHEMA = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_bytes long, ends array<long>, first_id long, first_path array<binary>, "
                "last_path array<binary>, last_sizes array<long>")
SHARD_COLUMNS = [column.split()[0] for column in SHARD_SCHEMA.split(", ")]
ARROW_SCHEMA = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()),
                                  "array<binary>": pa.list_(pa.binary())}[kind])
                          for name, kind in map(str.split, SHARD_SCHEMA.split(", "))])


class Conversation(NamedTuple):
    conv_id: int
    path: list[bytes]
    sizes: list[int]


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node. ``ends``: the conversations that end at a node, in lists that ascend by ``first_id``."""

    nodes: DataFrame
    ends: DataFrame


def child_key(parent: bytes, turn: bytes) -> bytes:
    return hashlib.sha256(parent + turn).digest()[:16]


def shard_nodes(shard: list[Conversation]) -> list[dict]:
    """The trie of one shard: a row per node, each parent before its children."""
    shard = sorted(shard)
    having, ending = defaultdict(int), defaultdict(int)
    for i, conversation in enumerate(shard):
        for turn in enumerate(conversation.path):
            having[turn] |= 1 << i
        ending[len(conversation.path)] |= 1 << i

    nodes, parents = [], []
    open_nodes = [((1 << len(shard)) - 1, None, ROOT, 0, 0)]
    while open_nodes:
        members, parent, key, depth, size = open_nodes.pop()
        here = len(nodes)
        ends = members & ending[depth]
        rest, n_children = members ^ ends, 0
        while rest:
            one = shard[_lowest(rest)]
            turn = one.path[depth]
            child = rest & having[depth, turn]
            open_nodes.append((child, here, child_key(key, turn), depth + 1, one.sizes[depth]))
            rest ^= child
            n_children += 1
        n_convs = members.bit_count()
        parents.append(parent)
        nodes.append({"node": key, "parent": None if parent is None else nodes[parent]["node"], "depth": depth,
                      "conv_id": shard[_lowest(members)].conv_id, "n_convs": n_convs, "n_children": n_children,
                      "n_leaves": int(not n_children), "saved_bytes": (n_convs - 1) * size,
                      "ends": [shard[i].conv_id for i in _bits(ends)] or None})
    for node, parent in zip(reversed(nodes), reversed(parents)):
        if parent is not None:
            nodes[parent]["n_leaves"] += node["n_leaves"]
            nodes[parent]["saved_bytes"] += node["saved_bytes"]
    return nodes


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def counted_twice(last_path: list[bytes], last_sizes: list[int], next_path: list[bytes]) -> list[dict]:
    """Corrections for the nodes that the last conversation of a shard shares with the first of the next.

    A shared node was one child too many for its parent. It missed one saving of its
    size, as each shard takes one member for the original. Where the last conversation
    ends at the deepest shared node, its shard took that node for a leaf, which the next
    shard has either counted again or gone on from.
    """
    shared = 0
    for mine, other in zip(last_path, next_path):
        if mine != other:
            break
        shared += 1
    keys = [ROOT]
    for turn in last_path[:shared]:
        keys.append(child_key(keys[-1], turn))
    rows, saved = [], 0
    for depth in range(shared, -1, -1):
        saved += last_sizes[depth - 1] if depth else 0
        rows.append({"node": keys[depth], "depth": depth, "n_convs": 0, "n_children": -int(depth < shared),
                     "n_leaves": -int(len(last_path) == shared), "saved_bytes": saved})
    return rows


def _as_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


def _shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[list[Conversation]]:
    shard, n_turns = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if shard and (len(shard) == size or n_turns + len(row[1]) > size * TURNS_PER_CONVERSATION):
                yield shard
                shard, n_turns = [], 0
            shard.append(Conversation(*row))
            n_turns += len(row[1])
    if shard:
        yield shard


def _trie_of_part(batches: Iterable[pa.RecordBatch], shard_size: int) -> Iterator[pa.RecordBatch]:
    """Node rows of all shards of one sorted part, and a row with the part's first and last conversation."""
    first = last = None
    for shard in _shards(batches, shard_size):
        if last:
            yield _as_batch(counted_twice(last.path, last.sizes, shard[0].path))
        first, last = first or shard[0], shard[-1]
        yield _as_batch(shard_nodes(shard))
    if last:
        yield _as_batch([{"first_id": first.conv_id, "first_path": first.path,
                          "last_path": last.path, "last_sizes": last.sizes}])


def _between_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _as_batch(counted_twice(row["last_path"], row["last_sizes"], row["next_path"]))


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order, as digests of role and text, and the texts' sizes in bytes."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select("conv_id", F.struct(F.col("turn"), digest.alias("digest"),
                                            F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes")))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, *, shard_size: int = 4096) -> PrefixTrie:
    """All distinct openings of the conversations in ``turns`` (conv_id, turn, role, text).

    ``members`` (conv_id) may name conversations without any turn; they end at the root.
    ``nodes`` has, for each node, ``node`` (its key), ``depth``, ``conv_id`` (smallest
    member), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below, or the node itself) and ``saved_bytes``: text
    that need not be processed again below and at the node when each opening is kept
    after its first use. ``ends`` has ``node``, ``first_id`` and ``conv_ids``.

    A null role or text counts as empty. Turns come in the order of their number, null
    first, and those of equal number in an order that depends on their content alone;
    repeated rows are turns of their own. Rows without a conversation id are left out,
    other columns ignored, and without any conversation both tables are empty. One task
    holds a shard of at most ``shard_size`` conversations, or a single very long one, as
    24 bytes a turn; the size does not change the result.
    """
    parts = (conversation_paths(turns, members).repartitionByRange("path", "conv_id")
             .sortWithinPartitions("path", "conv_id")
             .mapInArrow(lambda batches: _trie_of_part(batches, shard_size), SHARD_SCHEMA))
    parts = stored(parts, "trie_shards")
    # One row per part of the sorted table.
    edges = (parts.where("node is null")
             .withColumn("next_path", F.lead("first_path").over(Window.orderBy("first_path", "first_id")))
             .where("next_path is not null").select("last_path", "last_sizes", "next_path")
             .mapInArrow(_between_parts, SHARD_SCHEMA))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    nodes = stored(parts.where("node is not null").unionByName(edges).groupBy("node")
                   .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"),
                        F.min("conv_id").alias("conv_id"), *sums), "trie_nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = parts.where("ends is not null").select("node", F.col("ends")[0].alias("first_id"), F.col("ends").alias("conv_ids"))
    return PrefixTrie(nodes.join(parents, "parent", "left").drop("parent"), ends)
