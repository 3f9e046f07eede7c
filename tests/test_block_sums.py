"""Aggregations over bitset blocks are exact, and the fits in a grid search share one pass over their root nodes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.models import blocks, trees, trunks
from skillharbor.models.questions import SplitConditions, aggregate_training_rows
from skillharbor.models.splitting import TreeSettings
from skillharbor.runtime import create_local_dataframe

WIDTH = 40


def build_block(indicators: np.ndarray) -> blocks.Block:
    true_indices = pa.array(
        [np.flatnonzero(row) for row in indicators], pa.list_(pa.int64())
    )
    return blocks.Block(blocks.to_compact_block(pa.table({"yes": true_indices}), WIDTH))


def test_grid_search_splits_two_levels_in_first_pass_regardless_of_row_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    offers = []
    conditions = SplitConditions.about_skills(Vocabulary("ABCDEF"))
    # Generate synthetic offers.
    for i in range(600):
        skills = [skill for skill in "ABCDEF" if rng.random() < 0.4]
        offers.append(
            (i % 9 + 1, skills, 1000 * len(skills) + 5000 * rng.random(), i % 5)
        )
    offers_df = create_local_dataframe(
        spark,
        offers,
        "seniority int, skills array<string>, salary_mean double, fold int",
    )
    rows = aggregate_training_rows(offers_df, conditions, F.col("fold"))
    learning_rates = np.linspace(0.1, 1, 14).tolist()
    fit_specs = [
        trunks.FitSpec(TreeSettings(3, 2, 3, learning_rate=rate), fold)
        for rate in learning_rates
        for fold in range(5)
    ]
    expected = trees.held_out_scores(rows, conditions.owners, fit_specs)
    calls = []
    original_sum_sides = trunks._sum_sides

    monkeypatch.setattr(trunks, "LOOKAHEAD_ROWS", 0)
    monkeypatch.setattr(
        trunks,
        "_sum_sides",
        lambda *args: calls.append(args) or original_sum_sides(*args),
    )
    scores = trees.held_out_scores(rows, conditions.owners, fit_specs, task_rows=1)
    assert np.array(scores) == pytest.approx(np.array(expected), rel=1e-9)
    assert len(calls) == fit_specs[0].settings.trees


@pytest.mark.parametrize("size", [1, 64, 203])
def test_condition_pair_sums_are_exact_across_chunks(monkeypatch, size):
    monkeypatch.setattr(blocks, "PRODUCT_CELLS", 1000)
    rng = np.random.default_rng(size)
    condition_ids = np.array([0, 7, WIDTH])
    indicators = rng.random((size, WIDTH)) < 0.2
    values = rng.integers(-(2**40), 2**40, (3, size))
    augmented = np.column_stack([indicators, np.ones(size, int)])
    actual = build_block(indicators).sum_pairs(
        condition_ids, lambda row_indices: values[:, row_indices] / 1024
    )
    assert np.array_equal(
        actual * 1024,
        np.einsum("ra,lr,rq->alq", augmented[:, condition_ids], values, augmented),
    )


def test_rows_are_routed_to_correct_leaves_for_any_tree_size():
    rng = np.random.default_rng(6)
    block = build_block(indicators := rng.random((3001, WIDTH)) < 0.5)
    for n_splits in (0, 2, 255, 1, 300):
        trunk = np.zeros(2 * n_splits + 1, trunks.NODE)
        trunk["child"][:n_splits], trunk["depth"][1:] = 1 + 2 * np.arange(n_splits), 1
        trunk["question"] = rng.integers(WIDTH, size=len(trunk))
        [route] = blocks.build_routes(
            trunk, leaf_ids := np.arange(n_splits, len(trunk))
        )
        assert np.array_equal(
            leaf_ids[block.leaf_numbers(route)],
            *trunks.find_trunk_leaves(trunk, indicators),
        )
