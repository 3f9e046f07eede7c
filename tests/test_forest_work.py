"""Forest training minimises per-row work while producing the same trees as an exhaustive split search."""

import numpy as np
import pytest

from skillharbor.functions.batches import IdLists
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.models import splitting, trees, trunks
from skillharbor.models.splitting import TreeSettings
from skillharbor.runtime import create_local_dataframe
from tests import dense


@pytest.mark.parametrize("bootstrap, root_sums", [(False, 1), (True, 6)])
def test_root_is_aggregated_once_per_distinct_sample(
    spark, monkeypatch, bootstrap, root_sums
):
    # Generate synthetic offers.
    rng = np.random.default_rng(5)
    root_counts = []
    original_sum_sides = trunks._sum_sides
    rows = [
        (5, [skill for skill in "ABCDEF" if rng.random() < 0.4], 9000 * rng.random())
        for _ in range(300)
    ]
    offers_df = create_local_dataframe(
        spark, rows, "seniority int, skills array<string>, salary_mean double"
    )

    def sum_sides_spy(blocks, trunk, nodes, condition_ids, width, row_sums):
        root_counts.append((condition_ids == width).sum())
        return original_sum_sides(blocks, trunk, nodes, condition_ids, width, row_sums)

    monkeypatch.setattr(trunks, "_sum_sides", sum_sides_spy)
    settings = TreeSettings(trees=6, max_depth=5, split_features=3, bootstrap=bootstrap)
    unpartitioned, partitioned = (
        trees.fit_forest(offers_df, Vocabulary("ABCDEF"), settings, region_rows=n)
        for n in (1000, 10)
    )
    assert (
        partitioned.predict(offers_df).collect()
        == unpartitioned.predict(offers_df).collect()
    )
    assert sum(root_counts) == root_sums


@pytest.mark.parametrize("share", [0.05, 0.95])
def test_split_moves_only_smaller_side(monkeypatch, share):
    rng = np.random.default_rng(6)
    moved_counts = []
    original_split_off = splitting._NodeRowGroups.split_off
    indicators = rng.random((1500, 40)) < share
    salaries = rng.integers(10**6, size=1500) / 64

    def split_off_spy(*args):
        positions, pairs = original_split_off(*args)
        moved_counts.append(len(positions))
        return positions, pairs

    monkeypatch.setattr(splitting._NodeRowGroups, "split_off", split_off_spy)
    fit_spec = trunks.FitSpec(TreeSettings(trees=1, max_depth=32, min_leaf=3))
    sums = np.array([[np.ones(1500)], [salaries]])
    tree = splitting.grow_trees(
        IdLists.of_dense(indicators),
        indicators,
        sums,
        fit_spec.root_keys(0),
        fit_spec.splitter(np.arange(40)),
        32,
    )
    (leaf_ids,) = splitting.leaves(tree.questions, tree.children, indicators, [0])
    expected = dense.tree(
        indicators.astype(float), salaries, np.ones(1500, bool), 32, 3, np.zeros(40)
    )
    assert tree.values[leaf_ids] == pytest.approx(expected)
    assert sum(moved_counts) < tree.depths[leaf_ids].sum() / 10
