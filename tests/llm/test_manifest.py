"""Merkle manifests against a tree built from plain lists."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.manifest import build_manifest, verify_rows

SCHEMA = "doc_id long, text string, lang string, node string, place int, group string, proof string"
COLUMNS = ["doc_id", "text", "lang"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root and, for each leaf, its siblings up to the root."""
    level, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, own in enumerate(at):
            proofs[i] += [level[own ^ 1]] if own ^ 1 < len(level) else []
        level, at = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)], [own // 2 for own in at]
    return level[0], proofs


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda row: row[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([plain_leaf(row[:3]) for row in groups[name]]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    return {row[0]: (plain_leaf(row[:3]), trees[name][0], root, proof + above)
            for name, above in zip(names, upper) for row, proof in zip(groups[name], trees[name][1])}


def found(manifest):
    return {row["doc_id"]: (row["leaf"].hex(), row["subroot"].hex(), row["root"].hex(),
                            [(step["left"] + step["right"]).hex() for step in row["proof"] if step["left"] or step["right"]])
            for row in manifest.collect()}


def test_equals_plain_tree(spark):
    rng = random.Random(3)
    # Ids from three bitmaps; one group fills more than two slot arrays, others have one, two or three leaves.
    ids = rng.sample(range(-40_000, 50_000), 9_000)
    rows = [(i, rng.choice([None, "", "a", "é"]), "en" if n > 8 else [None, "", "zu", "zu", "é", "é", "é", "de", "Z"][n],
             "x", 1, "x", "x") for n, i in enumerate(ids)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    manifest = build_manifest(table, COLUMNS)
    assert found(manifest) == plain_manifest(rows)
    changed = table.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.concat(F.coalesce("text", F.lit("")), F.lit("!"))).otherwise(F.col("text")))
    assert all(row["verified"] == (row["doc_id"] % 5 > 0) for row in verify_rows(changed, manifest, COLUMNS).collect())


@pytest.mark.parametrize("n", [1, 2, 4096, 4097])
def test_sizes(spark, n):
    rows = [(i, "a", "en", "", 0, "", "") for i in range(n)]
    assert found(build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)) == plain_manifest(rows)


def test_odd_rows(spark):
    copies = [(1, "a", "en", "", 0, "", "")] * 3
    rows = [*copies, (-5, "b", None, "", 0, "", ""), (None, "c", "en", "", 0, "", ""), (7, "x" * 1_000_000, "en", "", 0, "", "")]
    table = spark.createDataFrame([*rows, (1, "other", "de", "", 0, "", "")], SCHEMA)
    manifest = build_manifest(table, COLUMNS)
    assert set(found(manifest)) == {1, -5, 7}
    verified = verify_rows(table, manifest, COLUMNS).groupBy("doc_id").agg(F.sum(F.col("verified").cast("int"))).collect()
    assert {row[0]: row[1] for row in verified} in ({1: 3, -5: 1, 7: 1, None: 0}, {1: 1, -5: 1, 7: 1, None: 0})
    assert build_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
