"""Boosted fits that grow identical trees share aggregation passes over the data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.models import trees, trunks
from skillharbor.models.questions import SplitConditions, aggregate_training_rows
from skillharbor.models.splitting import TreeSettings
from skillharbor.runtime import create_local_dataframe

# Salary premium of each skill in the synthetic offers.
SKILL_PREMIUMS = {"A": 4000, "B": 0, "C": 2500, "D": 0, "E": 1500, "F": 0}


@pytest.mark.parametrize("lookahead_rows", [0, trunks.LOOKAHEAD_ROWS])
def test_fits_share_aggregations_until_trees_diverge(
    spark, monkeypatch, lookahead_rows
):
    rng = np.random.default_rng(4)
    offers = []
    conditions = SplitConditions.about_skills(Vocabulary(SKILL_PREMIUMS))
    for i in range(600):
        skills = [skill for skill in SKILL_PREMIUMS if rng.random() < 0.4]
        offers.append(
            (
                5,
                skills,
                sum(map(SKILL_PREMIUMS.get, skills)) + 100 * rng.random(),
                i % 4,
            )
        )
    offers_df = create_local_dataframe(
        spark,
        offers,
        "seniority int, skills array<string>, salary_mean double, fold int",
    )
    aggregated_df = aggregate_training_rows(offers_df, conditions, F.col("fold"))
    settings = TreeSettings(4, 2, learning_rate=0.5)
    fit_specs = [
        trunks.FitSpec(settings, fold, tuple(range(k)))
        for fold in (1, 2)
        for k in range(1, 8)
    ]
    expected = trees.held_out_scores(aggregated_df, conditions.owners, fit_specs)
    root_counts = []
    original_sum_sides = trunks._sum_sides

    def sum_sides_spy(blocks, trunk, nodes, candidates, width, row_sums):
        root_counts.append((candidates == width).sum())
        return original_sum_sides(blocks, trunk, nodes, candidates, width, row_sums)

    monkeypatch.setattr(trunks, "LOOKAHEAD_ROWS", lookahead_rows)
    monkeypatch.setattr(trunks, "_sum_sides", sum_sides_spy)
    scores = trees.held_out_scores(
        aggregated_df, conditions.owners, fit_specs, task_rows=1
    )
    assert np.array(scores) == pytest.approx(np.array(expected), rel=1e-9)
    assert root_counts[0] == 2 and max(root_counts) == len(
        {round(mse, 2) for mse, _ in expected}
    ) < len(fit_specs)
