"""Batched bundle sampling matches weighted sampling with exponential keys computed one skill at a time."""

from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillharbor.advice import bundles
from skillharbor.functions.hashing import xxhash64
from skillharbor.runtime import create_local_dataframe
from tests.support import group_rows_by, collect_records


def test_xxhash64_seeded_with_spark_hash_matches_multi_column_hash(spark):
    pairs_df = spark.range(-300, 300).selectExpr(
        "xxhash64(id) as key", "hash(id) as number"
    )
    hashed = pairs_df.select(
        F.xxhash64("key"), "number", F.xxhash64("key", "number")
    ).toArrow()
    seeds, numbers, expected = (column.to_numpy() for column in hashed.columns)
    assert np.array_equal(
        xxhash64(seeds.view(np.uint64), numbers).view(np.int64), expected
    )


@pytest.mark.parametrize("size", [1, 3])
def test_batched_sampling_selects_skills_with_smallest_keys(spark, monkeypatch, size):
    weights = 1 + 9 * np.random.default_rng(7).random((9, 30))
    plans = []
    original_materialize = bundles.materialize
    rows = [(1, []), (4, [2, 29]), (9, [0, 1, 7]), (2, list(range(30)))]
    profiles_df = create_local_dataframe(
        spark, rows, "seniority int, skill_ids array<int>"
    )

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(bundles, "materialize", materialize_spy)
    actual = (
        bundles.BundleSampler(weights, size, count=12)
        .with_bundles(profiles_df)
        .collect()
    )
    hash_expr = f"shiftrightunsigned(xxhash64(xxhash64({bundles.SEED}, seniority, skill_ids, -draw), skill), 12) as ticket"
    candidates_df = profiles_df.selectExpr(
        "*", "explode(array_except(sequence(0, 29), skill_ids)) as skill"
    )
    hashed_rows = collect_records(
        candidates_df.selectExpr("*", "explode(sequence(1, 60)) as draw").selectExpr(
            "*", hash_expr
        )
    )

    def compute_sampling_key(row: dict) -> int:
        exponential_variate = (
            -log((row["ticket"] + 0.5) / 2**52)
            / weights[row["seniority"] - 1, row["skill"]]
        )
        return floor(log(exponential_variate) * bundles.TIME_STEPS)

    assert len(actual) == len(rows)
    for profile in actual:
        by_draw = group_rows_by(
            (row for row in hashed_rows if row["seniority"] == profile.seniority),
            "draw",
        )
        samples = (
            sorted(
                row["skill"]
                for row in sorted(by_draw[draw], key=compute_sampling_key)[:size]
            )
            for draw in sorted(by_draw)
        )
        assert (
            list(map(tuple, profile.bundles))
            == list(dict.fromkeys(map(tuple, samples)))[:12]
        )
    assert not [plan for plan in plans if "ln(" in plan or "BatchEvalPython" in plan]
