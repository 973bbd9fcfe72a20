"""Gradient-boosted trees for many learners at once.

Features are cut into quantile bins once. All learners then grow level by level from
sums of slopes per node, feature and bin. Where the rows fit one task, each learner is a
task of its own (with up to thousands of levels in a row, the start of a Spark job per level
would take longer than the levels themselves). Beyond that, all learners grow together: each part of the rows, kept in memory, adds up its sums for every
learner, Spark merges them per node, and only the chosen splits reach the driver.

Slopes are whole numbers, so sums do not depend on how rows are dealt to tasks, and both
ways, like a repeated task, give the same trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.operators.quantiles import exact_quantiles
from riskloom.session import checkpoint_root, stored

BINS = 32
UNIT = 2.0 ** 20
#: A learner with more rows is fit by many tasks.
ROWS_PER_LEARNER = 2 ** 22
ROWS_PER_TASK = 200_000
ROWS_PER_BLOCK = 2 ** 15
SLOTS_PER_SUM = 16
SLOTS_PER_TASK = 64
TREES_PER_PASS = 20
#: Above any sum of curvatures of a block, and small enough that sums of both stay exact.
COUNT_UNIT = 2.0 ** 34
NODE_SCHEMA = ("learner string, tree long, node long, feature long, threshold double, left long, right long, "
               "value double, gain double, n_rows long")


@dataclass(frozen=True)
class BoosterParams:
    trees: int = 500
    rate: float = 0.05
    depth: int = 6
    row_share: float = 1.0
    feature_share: float = 0.8
    min_rows: int = 20
    l2: float = 1.0
    #: Rows of this fold are left out.
    without_fold: int | None = None
    seed: int = 42


class Tree:
    """A growing tree. ``open`` lists the nodes of the newest level."""

    def __init__(self):
        self.feature, self.bin, self.left, self.right, self.gain = [-1], [0], [-1], [-1], [0.0]
        self.sums = [np.zeros(3)]
        self.open = [0]

    def slots(self) -> np.ndarray:
        """Each node's position among the open ones, -1 for others."""
        slots = np.full(len(self.feature), -1)
        slots[self.open] = np.arange(len(self.open))
        return slots

    def split(self, splits: np.ndarray) -> None:
        """Split the open nodes; a row of ``splits`` is feature, bin, gain, the left sums and all sums."""
        opened = []
        for node, (feature, cut, gain, *sums) in zip(self.open, splits.tolist()):
            left, whole = np.array(sums[:3]), np.array(sums[3:])
            self.sums[node] = whole
            if feature < 0:
                continue
            child = len(self.feature)
            self.feature[node], self.bin[node], self.gain[node] = int(feature), int(cut), gain
            self.left[node], self.right[node] = child, child + 1
            for own in (left, whole - left):
                for column, start in ((self.feature, -1), (self.bin, 0), (self.left, -1), (self.right, -1), (self.gain, 0.0)):
                    column.append(start)
                self.sums.append(own)
            opened += [child, child + 1]
        self.open = opened

    def values(self, params: BoosterParams) -> np.ndarray:
        slope, curve, _ = np.array(self.sums).T
        return np.where(np.array(self.feature) < 0, -params.rate * slope / (curve + params.l2 * UNIT), 0.0)


def slopes(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-margin))
    return np.rint((p - label) * UNIT), np.rint(p * (1 - p) * UNIT)


def drawn(draw: np.ndarray, tree: int, share: float) -> np.ndarray:
    """Which rows a tree learns from, by a hash of each row's own number."""
    mixed = (draw.astype(np.uint64) ^ np.uint64(tree * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)).astype(np.float64) < share * 2**24


def node_sums(bins: np.ndarray, slot: np.ndarray, slope: np.ndarray, curve: np.ndarray, n_slots: int) -> np.ndarray:
    """Slope, curvature and rows by (slot, feature, bin), for up to ``ROWS_PER_BLOCK`` rows; those with slot -1 do not count."""
    rows = np.flatnonzero(slot >= 0)
    first, slope, curve = slot[rows] * BINS, slope[rows], curve[rows] + COUNT_UNIT
    sums = np.empty((n_slots, bins.shape[1], BINS, 3))
    for j in range(bins.shape[1]):
        cell = first + bins[:, j].take(rows)
        both = np.bincount(cell, curve, n_slots * BINS).reshape(n_slots, BINS)
        count = np.floor(both / COUNT_UNIT)
        sums[:, j, :, 0] = np.bincount(cell, slope, n_slots * BINS).reshape(n_slots, BINS)
        sums[:, j, :, 1] = both - count * COUNT_UNIT
        sums[:, j, :, 2] = count
    return sums


def offered(params: BoosterParams, tree: int, n_features: int) -> np.ndarray:
    """The features that a tree may split on."""
    kept = max(1, round(params.feature_share * n_features))
    return np.random.default_rng([params.seed, tree]).permutation(n_features)[:kept]


def best_splits(sums: np.ndarray, params: BoosterParams, tree: int) -> np.ndarray:
    """The split of most gain of each slot, as ``Tree.split`` takes them; feature -1 where none helps."""
    n_slots, n_features = sums.shape[:2]
    whole = sums[:, 0].sum(axis=1)
    left = sums.cumsum(axis=2)[:, :, :-1]
    right = whole[:, None, None] - left

    def fit(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / (part[..., 1] + params.l2 * UNIT) / UNIT

    gain = fit(left) + fit(right) - fit(whole)[:, None, None]
    gain[np.minimum(left[..., 2], right[..., 2]) < params.min_rows] = 0
    gain[:, np.setdiff1d(np.arange(n_features), offered(params, tree, n_features))] = 0
    best = gain.reshape(n_slots, -1).argmax(axis=1)
    feature, cut = np.divmod(best, BINS - 1)
    slot = np.arange(n_slots)
    most = gain[slot, feature, cut]
    return np.column_stack([np.where(most > 1e-9, feature, -1), cut, most, left[slot, feature, cut], whole])


def for_all_features(sums: np.ndarray, kept: np.ndarray, n_features: int) -> np.ndarray:
    """Sums over the ``kept`` features as ``best_splits`` takes them. It passes over the others, which need some sums."""
    place = np.zeros(n_features, int)
    place[kept] = np.arange(len(kept))
    return sums[:, place]


def grow_alone(bins: np.ndarray, label: np.ndarray, draw: np.ndarray, params: BoosterParams, start: float) -> Iterator[Tree]:
    """All trees of one learner whose rows are at hand, with a line of ``bins`` per feature.

    Rows are gone through in blocks small enough to stay in the processor's cache.
    """
    blocks = [slice(i, i + ROWS_PER_BLOCK) for i in range(0, len(label), ROWS_PER_BLOCK)]
    lines = [np.ascontiguousarray(bins[:, block]) for block in blocks]
    margin, at = np.full(len(label), start), np.zeros(len(label), int)
    slope, curve, used = np.zeros(len(label)), np.zeros(len(label)), np.zeros(len(label), bool)
    for number in range(params.trees):
        kept = np.sort(offered(params, number, len(bins)))
        for block in blocks:
            slope[block], curve[block] = slopes(margin[block], label[block])
            used[block] = drawn(draw[block], number, params.row_share)
        tree, at[:], sums = Tree(), 0, None
        for _ in range(params.depth):
            # Of two new nodes, the smaller is added up; the other has the rest of their parent's sums.
            counted, smaller = np.array([0]), None
            if sums is not None:
                pairs = np.reshape(tree.open, (-1, 2))
                smaller = np.array(tree.sums)[pairs, 2].argmin(axis=1)
                counted = pairs[np.arange(len(pairs)), smaller]
            slots = np.full(len(tree.feature), -1)
            slots[counted] = np.arange(len(counted))
            found = np.zeros((len(counted), len(kept), BINS, 3))
            for block, own in zip(blocks, lines):
                slot = np.where(used[block], slots[at[block]], -1)
                found += node_sums(own[kept].T, slot, slope[block], curve[block], len(counted))
            if smaller is not None:
                left = (smaller == 0)[:, None, None, None]
                rest = sums[splits[:, 0] >= 0] - found
                found = np.stack([np.where(left, found, rest), np.where(left, rest, found)], axis=1).reshape(-1, *found.shape[1:])
            sums = found
            splits = best_splits(for_all_features(sums, kept, len(bins)), params, number)
            tree.split(splits)
            if not tree.open:
                break
            steps = _Steps.of(tree, 1)
            for block, own in zip(blocks, lines):
                at[block] = steps.leaves(own, at[block])
        margin += tree.values(params)[at]
        yield tree


def _rows_of(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Bins, a line per feature, with label, draw and fold of each row."""
    batches = [batch for batch in table.to_batches() if batch.num_rows]
    bins = [np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(batch.num_rows, -1).T for batch in batches]
    return np.concatenate(bins, axis=1), *(table.column(name).to_numpy() for name in ("label", "draw", "fold"))


def _in_fit(fold: np.ndarray, params: BoosterParams) -> np.ndarray:
    return np.ones(len(fold), bool) if params.without_fold is None else fold != params.without_fold


def _node_rows(learner: str, trees: Sequence[Tree], params: BoosterParams, cuts: np.ndarray, start: float) -> pd.DataFrame:
    """The node table of a learner. Tree 0 is a single leaf, the log-odds of a default before any tree."""
    parts = [pd.DataFrame({"tree": [0], "node": 0, "feature": -1, "threshold": 0.0, "left": -1, "right": -1,
                           "value": start, "gain": 0.0, "n_rows": 1})]
    for number, tree in enumerate(trees, 1):
        feature = np.array(tree.feature)
        parts.append(pd.DataFrame({
            "tree": number, "node": np.arange(len(feature)), "feature": feature,
            "threshold": np.where(feature < 0, 0.0, cuts[feature, np.minimum(tree.bin, BINS - 2)]),
            "left": tree.left, "right": tree.right, "value": tree.values(params), "gain": tree.gain,
            "n_rows": np.array(tree.sums)[:, 2].astype(int)}))
    return pd.concat(parts).assign(learner=learner)[[column.split()[0] for column in NODE_SCHEMA.split(", ")]]


def bin_cuts(rows: DataFrame, features: Sequence[str]) -> np.ndarray:
    """The values between bins, ``BINS - 1`` per feature: a few numbers, whatever the rows."""
    long = rows.select(*features).unpivot([], list(features), "name", "value")
    shares = [i / BINS for i in range(1, BINS)]
    found = {row["name"]: row["quantiles"] for row in exact_quantiles(long, ["name"], "value", shares).collect()}
    return np.array([found[name] for name in features])


def binned(rows: DataFrame, features: Sequence[str], cuts: np.ndarray, keys: Sequence[str]) -> DataFrame:
    """Rows as one byte per feature, the number of cuts below its value, with label, fold and a number from the keys."""
    def cut_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.searchsorted(cuts[i], batch.column(name).to_numpy(zero_copy_only=False))
                       for i, name in enumerate(features)]
            bins = [row.tobytes() for row in np.column_stack(columns).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([pa.array(bins, pa.binary()), *(batch.column(c) for c in ("label", "draw", "fold"))],
                                             names=["bins", "label", "draw", "fold"])

    fold = F.col("fold") if "fold" in rows.columns else F.lit(-1)
    return rows.select(*features, F.col("label").cast("int").alias("label"), F.xxhash64(*keys).alias("draw"),
                       fold.cast("int").alias("fold")).mapInArrow(cut_up, "bins binary, label int, draw long, fold int")


def fit_boosters(rows: DataFrame, features: Sequence[str], learners: Mapping[str, BoosterParams], *,
                 keys: Sequence[str] = ("customer_id", "event_date"), rows_per_task: int = ROWS_PER_LEARNER) -> DataFrame:
    """Fit all ``learners`` on ``rows`` (keys, 0/1 ``label``, features without nulls, ``fold`` if one leaves any out).

    The result is a table of their nodes. A row goes left where its feature is at most
    ``threshold``; its log-odds are the sum of its leaves' ``value`` over all trees.
    """
    cuts = bin_cuts(rows, features)
    data = stored(binned(rows, features, cuts, keys), "binned_rows")
    counts = data.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("n_positive")).collect()
    starts = {}
    for name, params in learners.items():
        own = [row for row in counts if row["fold"] != params.without_fold or params.without_fold is None]
        n, n_positive = sum(row["n"] for row in own), sum(row["n_positive"] for row in own)
        starts[name] = float(np.log((n_positive + 0.5) / (n - n_positive + 0.5)))
    n_rows = sum(row["n"] for row in counts)
    if n_rows > rows_per_task:
        return _fit_together(data, learners, starts, cuts, n_rows)

    names = list(learners)

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        name = names[key[0].as_py()]
        bins, label, draw, fold = _rows_of(table)
        own = _in_fit(fold, learners[name])
        trees = list(grow_alone(bins[:, own], label[own], draw[own], learners[name], starts[name]))
        return pa.Table.from_pandas(_node_rows(name, trees, learners[name], cuts, starts[name]), preserve_index=False)

    numbered = data.withColumn("number", F.explode(F.array(*map(F.lit, range(len(names))))))
    return numbered.repartitionById(len(names), F.col("number")).groupBy("number").applyInArrow(fit, NODE_SCHEMA)


class _Block(NamedTuple):
    """Rows of one fold, a line per feature, with a line per learner of log-odds so far and of what its next tree learns from."""
    fold: int
    bins: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    margins: np.ndarray
    slope: np.ndarray
    #: Curvature, plus ``COUNT_UNIT`` where the tree learns from the row, so that one sum gives both.
    curve: np.ndarray


class _Steps(NamedTuple):
    """Where rows go in a tree: from a node to ``left``, or to the node after it where the bin is above ``cut``."""
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    @staticmethod
    def of(tree: Tree, depth: int) -> _Steps:
        feature, node = np.array(tree.feature), np.arange(len(tree.feature))
        return _Steps(np.maximum(feature, 0), np.where(feature < 0, BINS, tree.bin).astype(np.uint8),
                      np.where(feature < 0, node, tree.left), depth)

    def leaves(self, bins: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Where rows end up, from the root or from the nodes that they are ``at``."""
        n_rows = bins.shape[1]
        flat, row, first = bins.ravel(), np.arange(n_rows), self.feature * n_rows
        at = np.zeros(n_rows, int) if at is None else at
        for _ in range(self.depth):
            at = self.left.take(at) + (flat.take(first.take(at) + row) > self.cut.take(at))
        return at


def _blocks(data: DataFrame, n_parts: int) -> RDD:
    def cut_up(rows: Iterable) -> Iterator[_Block]:
        waiting = {}

        def block(fold: int) -> _Block:
            bins, label, draw = zip(*waiting.pop(fold))
            lines = np.frombuffer(b"".join(bins), np.uint8).reshape(len(bins), -1).T
            none = np.zeros((0, len(bins)))
            return _Block(fold, np.ascontiguousarray(lines), np.array(label, np.int8), np.array(draw), none, none, none)

        for bins, label, draw, fold in rows:
            waiting.setdefault(fold, []).append((bytes(bins), label, draw))
            if len(waiting[fold]) == ROWS_PER_BLOCK:
                yield block(fold)
        for fold in list(waiting):
            yield block(fold)

    return data.select("bins", "label", "draw", "fold").repartition(n_parts).rdd.mapPartitions(cut_up)


def _fit_together(data: DataFrame, learners: Mapping[str, BoosterParams], starts: Mapping[str, float],
                  cuts: np.ndarray, n_rows: int) -> DataFrame:
    """Grow one tree of every learner at a time, a Spark job per level.

    Blocks of rows stay in the executors' memory with what the current tree learns from, so
    a job only follows that tree and adds up. They are checkpointed every ``TREES_PER_PASS`` trees.
    """
    spark, n_features, all_params = data.sparkSession, len(cuts), list(learners.values())
    checkpoint_root(spark)
    blocks = _blocks(data, max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)))
    grown = [[] for _ in all_params]
    last = {}
    for number in range(max(params.trees for params in all_params)):
        growing = {i: Tree() for i, params in enumerate(all_params) if number < params.trees}
        before = blocks
        blocks = before.map(_with_slopes(all_params, list(starts.values()), last, number)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if number % TREES_PER_PASS == TREES_PER_PASS - 1:
            blocks.checkpoint()
        for level in range(max(params.depth for params in all_params)):
            still = {i: tree for i, tree in growing.items() if tree.open and level < all_params[i].depth}
            if not still:
                break
            found = (blocks.mapPartitions(_level_sums(all_params, still, number, level, n_features))
                     .reduceByKey(np.add, -(-sum(len(tree.open) for tree in still.values()) // SLOTS_PER_TASK))
                     .map(_chosen(all_params, number, n_features)).collect())
            for i, tree in still.items():
                tree.split(np.concatenate([splits for (own, _), splits in sorted(found, key=lambda part: part[0]) if own == i]))
        before.unpersist()
        last = {i: (_Steps.of(tree, all_params[i].depth), tree.values(all_params[i])) for i, tree in growing.items()}
        for i, tree in growing.items():
            grown[i].append(tree)
    blocks.unpersist()
    nodes = pd.concat([_node_rows(name, trees, learners[name], cuts, starts[name]) for name, trees in zip(learners, grown)])
    return spark.createDataFrame(nodes, NODE_SCHEMA)


def _learns_from(params: BoosterParams, block: _Block) -> bool:
    return params.without_fold is None or params.without_fold != block.fold


def _with_slopes(all_params: Sequence[BoosterParams], starts: Sequence[float], last: Mapping[int, tuple[_Steps, np.ndarray]],
                 number: int) -> Callable[[_Block], _Block]:
    """Adds the last trees to a block's log-odds and works out what tree ``number`` learns from."""
    def advance(block: _Block) -> _Block:
        margins = block.margins.copy() if len(block.margins) else np.repeat(np.array(starts)[:, None], len(block.label), axis=1)
        slope, curve = np.zeros(margins.shape, np.float32), np.zeros(margins.shape)
        for i, params in enumerate(all_params):
            if number >= params.trees or not _learns_from(params, block):
                continue
            if i in last:
                steps, values = last[i]
                margins[i] += values[steps.leaves(block.bins)]
            used = drawn(block.draw, number, params.row_share)
            own_slope, own_curve = slopes(margins[i], block.label)
            slope[i], curve[i] = own_slope * used, (own_curve + COUNT_UNIT) * used
        return block._replace(margins=margins, slope=slope, curve=curve)

    return advance


def _level_sums(all_params: Sequence[BoosterParams], growing: Mapping[int, Tree], number: int, level: int,
                n_features: int) -> Callable[[Iterable[_Block]], Iterator[tuple[tuple[int, int], np.ndarray]]]:
    """Sums of the open nodes of each learner over the features that the tree may use, ``SLOTS_PER_SUM`` nodes at a time."""
    plans = {}
    for i, tree in growing.items():
        slots = tree.slots()
        # Rows in closed nodes are added to one more slot, which is dropped.
        plans[i] = (_Steps.of(tree, level), np.where(slots < 0, len(tree.open), slots) * BINS, len(tree.open),
                    np.sort(offered(all_params[i], number, n_features)))

    def add_up(blocks: Iterable[_Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        totals = {i: np.zeros((n_open, len(kept), BINS, 3)) for i, (_, _, n_open, kept) in plans.items()}
        for block in blocks:
            for i, (steps, first_cell, n_open, kept) in plans.items():
                if not _learns_from(all_params[i], block):
                    continue
                first, size = first_cell.take(steps.leaves(block.bins)), (n_open + 1) * BINS
                slope = block.slope[i].astype(float)
                for j, feature in enumerate(kept):
                    cell = first + block.bins[feature]
                    both = np.bincount(cell, block.curve[i], size)[:-BINS].reshape(n_open, BINS)
                    count = np.floor(both / COUNT_UNIT)
                    totals[i][:, j, :, 0] += np.bincount(cell, slope, size)[:-BINS].reshape(n_open, BINS)
                    totals[i][:, j, :, 1] += both - count * COUNT_UNIT
                    totals[i][:, j, :, 2] += count
        for i, sums in totals.items():
            for start in range(0, len(sums), SLOTS_PER_SUM):
                yield (i, start), sums[start:start + SLOTS_PER_SUM]

    return add_up


def _chosen(all_params: Sequence[BoosterParams], number: int, n_features: int) -> Callable[[tuple], tuple]:
    def choose(part: tuple) -> tuple:
        (i, start), sums = part
        kept = np.sort(offered(all_params[i], number, n_features))
        return (i, start), best_splits(for_all_features(sums, kept, n_features), all_params[i], number)

    return choose


class Forest:
    """One fitted learner, for scoring. Its size depends on its parameters, not on the data."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        first = nodes.groupby("tree")["node"].transform("size").groupby(nodes["tree"]).first().cumsum().shift(fill_value=0)
        offset = nodes["tree"].map(first).to_numpy()
        self.nodes = nodes
        self.roots = first.to_numpy()
        leaf = nodes["feature"].to_numpy() < 0
        here = np.arange(len(nodes))
        self.feature = np.where(leaf, 0, nodes["feature"])
        self.threshold = nodes["threshold"].to_numpy()
        self.left = np.where(leaf, here, nodes["left"] + offset)
        self.right = np.where(leaf, here, nodes["right"] + offset)
        self.value = nodes["value"].to_numpy()

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, at = np.arange(len(x))[:, None], np.tile(self.roots, (len(x), 1))
        while True:
            below = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            if (below == at).all():
                return self.value[at].sum(axis=1)
            at = below

    @staticmethod
    def load(spark: SparkSession, path: str, learner: str) -> Forest:
        nodes = spark.read.schema(NODE_SCHEMA).parquet(path).where(F.col("learner") == learner).toPandas()
        if nodes.empty:
            raise FileNotFoundError(f"no learner {learner!r} in {path}")
        return Forest(nodes)


def probability(forest: Forest, features: Sequence[str]) -> Column:
    """The learner's probability of default for each row, whose features must not be null."""
    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        x = rows.to_numpy(dtype=float)
        parts = [forest.log_odds(x[i:i + 2000]) for i in range(0, len(x), 2000)]
        return pd.Series(1 / (1 + np.exp(-np.concatenate(parts))) if parts else [], dtype=float)

    return score(F.struct(*features))


def without_fold(params: BoosterParams, fold: int) -> BoosterParams:
    return replace(params, without_fold=fold)
