"""Boosted trees: one way of fitting against the other, against plain sums, and on rows they have not seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import boosting
from riskloom.operators.boosting import BINS, BoosterParams, Forest, best_splits, fit_boosters, node_sums, probability

FEATS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: a default is likelier where a is high and b low, and c says nothing.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1200, 3))
    label = rng.random(1200) < 1 / (1 + np.exp(-2 * x[:, 0] + 2 * x[:, 1]))
    frame = pd.DataFrame(x, columns=FEATS).assign(
        customer_id=[f"C{i}" for i in range(1200)], event_date="2024-03-01", label=label.astype(int), fold=np.arange(1200) % 3)
    return spark.createDataFrame(frame).repartition(4)


def test_both_ways_give_the_same_trees(rows):
    learners = {"shallow": BoosterParams(trees=12, depth=2, rate=0.3), "deep": BoosterParams(trees=3, depth=4, row_share=0.7),
                "part": BoosterParams(trees=3, depth=3, without_fold=1)}
    order = ["learner", "tree", "node"]
    alone, together = (fit_boosters(rows, FEATS, learners, rows_per_task=limit).toPandas().sort_values(order, ignore_index=True)
                       for limit in (10_000, 100))
    pd.testing.assert_frame_equal(alone, together)
    assert alone.groupby("learner")["tree"].max().to_dict() == {"deep": 3, "part": 3, "shallow": 12}


def test_full_blocks_add_up_exactly():
    # As many made-up rows as a block holds, all of the greatest curvature, so that sums are as large as they get.
    n_rows, params = boosting.ROWS_PER_BLOCK, BoosterParams(feature_share=1.0, row_share=0.7)
    rng = np.random.default_rng(2)
    bins, draw = rng.integers(0, 2, (2, n_rows)).astype(np.uint8), rng.integers(0, 2**62, n_rows)
    none = np.zeros((0, n_rows))
    block = boosting._Block(-1, bins, np.zeros(n_rows, np.int8), draw, none, none, none)
    tree = boosting.Tree()
    tree.split(np.array([[1, 0, 1.0, *[0.0] * 6]]))
    ready = boosting._with_slopes([params], [0.0], {}, 5)(block)
    (_, found), = boosting._level_sums([params], {0: tree}, 5, 1, 2)([ready, ready])
    slot = np.where(boosting.drawn(draw, 5, 0.7), bins[1].astype(int), -1)
    plain = node_sums(bins.T, slot, np.full(n_rows, 2.0**19), np.full(n_rows, 2.0**18), 2)
    np.testing.assert_array_equal(found, 2 * plain)


def test_one_task_goes_through_its_rows_in_blocks(monkeypatch):
    # Made-up rows that fill several blocks; the trees are those of a single block.
    rng = np.random.default_rng(4)
    bins, label, draw = rng.integers(0, BINS, (3, 2500)).astype(np.uint8), rng.integers(0, 2, 2500), rng.integers(0, 2**62, 2500)
    params = BoosterParams(trees=4, depth=5, row_share=0.8, min_rows=5)
    whole = list(boosting.grow_alone(bins, label, draw, params, 0.0))
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 700)
    for one, other in zip(whole, boosting.grow_alone(bins, label, draw, params, 0.0), strict=True):
        assert (one.feature, one.bin, one.left, one.gain) == (other.feature, other.bin, other.left, other.gain)
        np.testing.assert_array_equal(one.sums, other.sums)


def test_learners_of_a_million_rows_need_no_job_per_level(rows, monkeypatch):
    monkeypatch.setattr(boosting, "_fit_together", lambda *_: pytest.fail("a job per level"))
    cuts = np.tile(np.linspace(-2, 2, BINS - 1), (1, 1))
    monkeypatch.setattr(boosting, "bin_cuts", lambda *_: cuts)
    many = rows.sparkSession.range(1_000_000).selectExpr(
        "id customer_id", "1 event_date", "cast(id % 7 = 0 as int) label", "randn(3) a")
    assert fit_boosters(many, ["a"], {"x": BoosterParams(trees=1, depth=2)}).count() > 1


def test_best_split_is_the_best(rows):
    rng = np.random.default_rng(1)
    bins, slope = rng.integers(0, BINS, (300, 2)).astype(np.uint8), rng.integers(-9, 9, 300) * 2.0**20
    curve, slot = np.full(300, 2.0**20), rng.integers(-1, 2, 300)
    params = BoosterParams(min_rows=10, feature_share=1.0)
    found = best_splits(node_sums(bins, slot, slope, curve, 2), params, 0)
    for node in (0, 1):
        def fit(part):
            return (slope[part].sum() / 2**20) ** 2 / (part.sum() + 1)
        own = slot == node
        gains = {(f, cut): fit(own & (bins[:, f] <= cut)) + fit(own & (bins[:, f] > cut)) - fit(own)
                 for f in (0, 1) for cut in range(BINS - 1)
                 if min((own & (bins[:, f] <= cut)).sum(), (own & (bins[:, f] > cut)).sum()) >= 10}
        assert found[node][2] == pytest.approx(max(gains.values()))
        assert gains[tuple(found[node][:2].astype(int))] == pytest.approx(max(gains.values()))


def test_scores_rows_it_has_not_seen(rows):
    nodes = fit_boosters(rows, FEATS, {"x": BoosterParams(trees=60, depth=3, rate=0.1, without_fold=0)}).toPandas()
    scored = rows.where("fold = 0").withColumn("p", probability(Forest(nodes), FEATS)).toPandas()
    positive, negative = (scored.loc[scored["label"] == label, "p"].to_numpy() for label in (1, 0))
    assert (positive[:, None] > negative).mean() > 0.85
    assert abs(scored["p"].mean() - scored["label"].mean()) < 0.08
