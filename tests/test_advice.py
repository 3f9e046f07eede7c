"""Test career advice against brute-force references that evaluate every skill set on every offer."""

from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest

from skillharbor.advice import bundles, coverage, paths, reach
from skillharbor.advice.index import MarketIndex
from skillharbor.models.trees import fit_forest
from skillharbor.operators.features import FeatureSet
from skillharbor.operators.market import ServingMarket
from skillharbor.plans import advice, advice_sql, inputs
from skillharbor.runtime import create_local_dataframe
from tests import dense
from tests.support import (
    assert_same_rows,
    group_rows_by,
    select_columns,
    read_table,
    collect_records,
    run_sql,
    write_tables,
)


class Board:
    """A dataset's serving-market offers and valid profiles, loaded as Python objects."""

    def __init__(self, spark, data_dir: str):
        market = inputs.serving_market(spark, data_dir)
        self.spark = spark
        self.folder = data_dir
        self.offers = collect_records(market.offers)
        self.vocabulary = market.features.vocabulary
        self.forest = fit_forest(market.offers, market.features.vocabulary)
        self.profiles = {}
        for row in read_table(data_dir, "user_profiles"):
            if row["seniority"] in range(1, 10):
                normalized_skills = {
                    skill.strip(" ").upper() for skill in row["skills"] or [] if skill
                }
                known_skills = normalized_skills & set(self.vocabulary.skills)
                segments = set(row["segments"] or []) - {None}
                population = [
                    offer
                    for offer in self.offers
                    if not row["segments"] or offer["segment"] in segments
                ]
                required_skill_sets = [
                    set(offer["skills"])
                    for offer in population
                    if offer["seniority"] <= row["seniority"]
                ]
                missing_skills = [
                    skill
                    for skill in self.vocabulary.skills
                    if skill not in known_skills
                ]
                derived_fields = {
                    "known": known_skills,
                    "lacking": missing_skills,
                    "asked": required_skill_sets,
                    "size": len(population),
                }
                self.profiles[row["profile_id"]] = row | derived_fields

    def salaries(self, scenarios: list[tuple[dict, set[str]]]) -> list[float]:
        rows = [(profile["seniority"], sorted(skills)) for profile, skills in scenarios]
        predictions_df = self.forest.predict(
            create_local_dataframe(
                self.spark, rows, "seniority int, skills array<string>"
            )
        )
        return pytest.approx(
            [row["predicted"] for row in collect_records(predictions_df)], abs=0.00501
        )


def fitting(profile: dict, skills: set[str]) -> int:
    return sum(
        2 * len(required_skills & skills) > len(required_skills)
        for required_skills in profile["asked"]
    )


@pytest.fixture(scope="module")
def odd_board(spark, odd_data):
    return Board(spark, odd_data)


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def board(spark, request, odd_board):
    return (
        odd_board
        if request.param == "odd_data"
        else Board(spark, request.getfixturevalue(request.param))
    )


def build_market_index(spark, offers: list[tuple]) -> tuple[ServingMarket, MarketIndex]:
    rows = [
        (str(n), segment, level, sorted(skills), 9000.0 + n)
        for n, (segment, level, skills) in enumerate(offers)
    ]
    schema = "job_id string, segment string, seniority int, skills array<string>, salary_mean double"
    offers_df = create_local_dataframe(spark, rows, schema)
    market = ServingMarket(offers_df, FeatureSet.select(offers_df, forced=[]))
    return market, MarketIndex.of(market)


def create_profiles_df(spark, rows: list[tuple]):
    return create_local_dataframe(
        spark,
        rows,
        "profile_id bigint, seniority int, skills array<string>, segments array<string>",
    )


def test_advice_matches_hand_computed_values(spark):
    skills_by_level = {
        3: ["PYTHON SQL", "AWS JAVA SQL"],
        5: ["PYTHON SPARK SQL", "SPARK SQL", "", "SPARK"],
        6: ["AWS SCALA SPARK"],
        7: ["PYTHON SQL"],
    }
    offers = [
        ("DATA", level, skills.split())
        for level in skills_by_level
        for skills in skills_by_level[level]
    ]
    _, index = build_market_index(spark, [*offers, ("DEV", 5, ["JAVA", "SQL"])])
    candidates = index.candidates(
        create_profiles_df(
            spark, [(1, 6, ["python", " SQL", "SQL", "COBOL"], ["DATA"])]
        )
    )
    assert reach.reach(index, candidates).collect() == [(1, 8, 2, 0.25)]
    next_skills_df = (
        reach.next_skills(index, candidates)
        .orderBy("skill_rank")
        .select("skill", "reach")
    )
    assert next_skills_df.collect() == [("SPARK", 0.5), ("AWS", 0.375), ("JAVA", 0.375)]
    career_path_df = (
        paths.build_career_paths(index, candidates)
        .orderBy("step", "skill")
        .select("skill", "reach")
    )
    expected_steps = [("SPARK", 0.5), ("AWS", 0.75), ("JAVA", 0.75), ("SCALA", 0.75)]
    assert career_path_df.collect() == [
        ("PYTHON", 0.25),
        ("SQL", 0.25),
        *expected_steps,
    ]


def test_best_skill_pairs_match_brute_force(spark, odd_board):
    expected = []
    for profile_id, profile in odd_board.profiles.items():
        baseline_count = fitting(profile, profile["known"])
        counts = {
            pair: fitting(profile, profile["known"] | set(pair))
            for pair in combinations(profile["lacking"], 2)
        }
        top_pairs = sorted(
            (pair for pair in counts if counts[pair] > baseline_count),
            key=lambda pair: -counts[pair],
        )[:10]
        for rank, pair in enumerate(top_pairs, 1):
            expected.append(
                (
                    profile_id,
                    rank,
                    *pair,
                    counts[pair] - baseline_count,
                    counts[pair] / profile["size"],
                )
            )
    assert sorted(advice.best_skill_pair(spark, odd_board.folder).collect()) == sorted(
        expected
    )


def compute_reference_skill_path(board: Board, max_steps: int) -> list[dict]:
    rows = []
    for profile_id, profile in board.profiles.items():
        current_skills, count = set(profile["known"]), fitting(
            profile, profile["known"]
        )
        path_steps = [(skill, 0, count, 0) for skill in current_skills]
        for step in range(1, max_steps + 1):
            counts = {
                skill: fitting(profile, current_skills | {skill})
                for skill in profile["lacking"]
                if skill not in current_skills
            }
            if any(counts.values()):
                skill = max(counts, key=counts.get)
                path_steps.append((skill, step, counts[skill], counts[skill] - count))
                current_skills, count = current_skills | {skill}, counts[skill]
        rows += [
            {
                "profile_id": profile_id,
                "skill": skill,
                "step": step,
                "reach": count / population_size,
                "gain": gain / population_size,
            }
            for skill, step, count, gain in path_steps
            if (population_size := profile["size"])
        ]
    return rows


def test_career_paths_match_reference(spark, board):
    assert_same_rows(
        collect_records(advice.career_path(spark, board.folder)),
        compute_reference_skill_path(board, 20),
    )


def test_career_paths_match_reference_without_broadcast(spark, odd_board, as_if_huge):
    assert_same_rows(
        collect_records(advice.career_path(spark, odd_board.folder, steps=9)),
        compute_reference_skill_path(odd_board, 9),
    )


def compute_reference_nearest_offers(board: Board) -> list[dict]:
    offer_matrix = dense.build_design_matrix(board.offers, board.vocabulary.features)
    rows = []
    for profile_id, profile in board.profiles.items():
        profile_vector = dense.build_design_matrix(
            [{**profile, "skills": profile["known"]}], board.vocabulary.features
        )
        distances = (
            (
                (
                    dense.standardise(offer_matrix)
                    - dense.standardise(profile_vector, offer_matrix)
                )
                ** 2
            )
            .sum(axis=1)
            .round(6)
        )
        nearest = sorted(
            zip(
                distances,
                (offer["job_id"] for offer in board.offers),
                dense.salaries(board.offers),
            )
        )[:5]
        _, job_ids, salaries = zip(*nearest)
        rows.append(
            {
                "profile_id": profile_id,
                "neighbours": list(job_ids),
                "salary": np.mean(salaries),
            }
        )
    return rows


def test_nearest_offers_match_reference(spark, board):
    assert_same_rows(
        collect_records(advice.nearest_offer_salary(spark, board.folder)),
        compute_reference_nearest_offers(board),
    )


def test_nearest_offers_match_reference_without_broadcast(spark, data, request):
    expected = compute_reference_nearest_offers(Board(spark, data))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        collect_records(advice.nearest_offer_salary(spark, data)), expected
    )


def test_expected_salary_and_skill_impact_use_same_forest(spark, board):
    rows = advice.expected_salary(spark, board.folder).collect()
    assert sorted(row.profile_id for row in rows) == sorted(board.profiles)
    profiles = [board.profiles[row.profile_id] for row in rows]
    assert [row.salary for row in rows] == board.salaries(
        [(profile, profile["known"]) for profile in profiles]
    )

    rows = advice.skill_salary_impact(spark, board.folder).collect()
    assert len(rows) == len({profile["seniority"] for profile in profiles}) * len(
        board.vocabulary
    )
    assert [row.salary for row in rows] == board.salaries(
        [(row, {row.skill}) for row in rows]
    )


def assert_ranked_by_value(
    board: Board, rows: list[dict], option_column: str, get_skills
) -> None:
    scenarios = [(board.profiles[row["profile_id"]], get_skills(row)) for row in rows]
    assert [row["salary"] for row in rows] == board.salaries(scenarios)
    assert [row["reach"] for row in rows] == [
        fitting(profile, skills) / profile["size"] for profile, skills in scenarios
    ]
    assert all(row["value_potential"] == row["salary"] * row["reach"] for row in rows)
    for profile_rows in group_rows_by(rows, "profile_id").values():
        sorted_rows = sorted(
            profile_rows, key=lambda row: (-row["value_potential"], row[option_column])
        )
        assert [row[f"{option_column}_rank"] for row in sorted_rows] == list(
            range(1, len(profile_rows) + 1)
        )


def test_bundles_are_sampled_and_ranked(spark, board):
    sampled_rows = collect_records(advice.sample_bundles(spark, board.folder))
    for profile_id, profile in board.profiles.items():
        profile_rows = group_rows_by(sampled_rows, "profile_id")[profile_id]
        assert sorted(row["bundle_no"] for row in profile_rows) == list(
            range(1, min(100, comb(len(profile["lacking"]), 3)) + 1)
        )
        assert len(
            {tuple(row["bundle"]) for row in profile_rows}
            & set(combinations(profile["lacking"], 3))
        ) == len(profile_rows)

    ranked_rows = collect_records(advice.best_bundles(spark, board.folder))
    rows_with_offers = (
        row for row in sampled_rows if board.profiles[row["profile_id"]]["size"]
    )
    assert_same_rows(
        select_columns(ranked_rows, "profile_id", "bundle"),
        select_columns(rows_with_offers, "profile_id", "bundle"),
    )
    skills_by_profile = {
        profile_id: profile["known"] for profile_id, profile in board.profiles.items()
    }
    assert_ranked_by_value(
        board,
        ranked_rows,
        "bundle",
        lambda row: skills_by_profile[row["profile_id"]] | set(row["bundle"]),
    )


def test_must_have_skills_replace_profile_skills(spark, odd_board):
    rows = collect_records(
        advice.must_have_bundles(spark, odd_board.folder, ["sql", "JAVA", "unheard of"])
    )
    num_profiles_with_offers = sum(
        profile["size"] > 0 for profile in odd_board.profiles.values()
    )
    assert len(rows) == num_profiles_with_offers * (len(odd_board.vocabulary) - 2)
    assert_ranked_by_value(
        odd_board, rows, "skill", lambda row: {"SQL", "JAVA", row["skill"]}
    )


def test_skills_are_sampled_in_proportion_to_weight(spark):
    weights = np.tile([1.0, 3.0, 6.0, *[1e-9] * 9], (9, 1))
    known_skill_sets = [
        [skill for skill in range(3, 12) if bitmask >> (skill - 3) & 1]
        for bitmask in range(512)
    ]
    rows = [
        (level, skill_ids) for level in range(1, 10) for skill_ids in known_skill_sets
    ]
    profiles_df = create_local_dataframe(
        spark, rows, "seniority int, skill_ids array<int>"
    )
    sampler = bundles.BundleSampler(weights, size=1, count=1)
    sampled_rows, repartitioned_rows = (
        sorted(sampler.with_bundles(df).collect())
        for df in (profiles_df, profiles_df.repartition(5))
    )
    assert sampled_rows == repartitioned_rows
    counts = Counter(row[-1][0][0] for row in sampled_rows)
    assert [counts[skill] / len(sampled_rows) for skill in range(3)] == pytest.approx(
        [0.1, 0.3, 0.6], abs=0.025
    )


def test_sampling_continues_until_bundle_limit_or_combinations_exhausted(spark):
    rows = [(1, list(range(num_known))) for num_known in (0, 1, 7, 8, 10)]
    profiles_df = create_local_dataframe(
        spark, rows, "seniority int, skill_ids array<int>"
    )
    sampled_rows = (
        bundles.BundleSampler(np.tile(np.arange(1.0, 11), (9, 1)))
        .with_bundles(profiles_df)
        .collect()
    )
    distinct_bundle_counts = {
        len(row.skill_ids): len(set(map(tuple, row.bundles))) for row in sampled_rows
    }
    assert distinct_bundle_counts == {0: 100, 1: 84, 7: 1, 8: 0, 10: 0}


def test_bundle_ranking_is_unchanged_without_broadcast(spark, odd_data, request):
    expected = collect_records(
        advice.best_bundles(spark, odd_data, count=9, weighted=False)
    )
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        collect_records(advice.best_bundles(spark, odd_data, count=9, weighted=False)),
        expected,
    )


def test_recommendations_are_reproducible_from_saved_model(spark, odd_board, tmp_path):
    data_dir = odd_board.folder
    output_dir = str(tmp_path / "target")
    model_dir = str(tmp_path / "model")
    rows = collect_records(advice.recommend_for_profiles(spark, data_dir, output_dir))
    columns = ("profile_id", "skill_rank", "skill", "reach", "gain")
    baseline_rows = [
        {**row, "skill_rank": 0, "skill": None, "gain": 0.0}
        for row in run_sql(data_dir, advice_sql.PROFILE_REACH)
    ]
    assert_same_rows(
        select_columns(rows, *columns),
        select_columns(
            baseline_rows + run_sql(data_dir, advice_sql.NEXT_SKILL), *columns
        ),
    )
    profiles = [odd_board.profiles[row["profile_id"]] for row in rows]
    scenarios = [
        (profile, profile["known"] | {row["skill"]} - {None})
        for profile, row in zip(profiles, rows)
    ]
    assert [row["salary"] for row in rows] == odd_board.salaries(scenarios)

    all_profiles = read_table(data_dir, "user_profiles")
    assert len(read_table(output_dir, "rejected_profiles")) == len(all_profiles) - len(
        odd_board.profiles
    )
    assert "UNHEARD OF" in group_rows_by(
        read_table(output_dir, "unknown_skills"), "skill"
    )
    advice.publish_advice_model(spark, data_dir, model_dir)
    profiles_only_dir = write_tables(tmp_path / "requests", user_profiles=all_profiles)
    assert_same_rows(
        collect_records(
            advice.recommend_for_profiles(
                spark, profiles_only_dir, output_dir, model_dir
            )
        ),
        rows,
    )


def test_small_segments_are_not_sampled(spark, odd_data):
    exact = select_columns(
        run_sql(odd_data, advice_sql.PROFILE_REACH), "profile_id", "population", "reach"
    )
    assert_same_rows(
        collect_records(advice.approx_profile_reach(spark, odd_data)), exact
    )


def test_sampled_reach_approximates_exact_reach(spark):
    rng = np.random.default_rng(5)
    skills = list("ABCDEFGHIJKL")

    def sample_skills(count: int) -> list[str]:
        return rng.choice(skills, count, replace=False).tolist()

    market, full_index = build_market_index(
        spark,
        [
            ("small" if n < 50 else "large", n % 9 + 1, sample_skills(n % 5))
            for n in range(40_000)
        ],
    )
    profiles_df = create_profiles_df(
        spark,
        [
            (n, n % 9 + 1, sample_skills(n % 13), [[], ["small"], ["large"]][n % 3])
            for n in range(200)
        ],
    )
    sampled_index = MarketIndex.sampled(market, seed=1)
    assert sampled_index.entries < full_index.entries
    exact_rows, estimated_rows = (
        sorted(reach.reach(index, index.candidates(profiles_df)).collect())
        for index in (full_index, sampled_index)
    )
    for exact, estimate in zip(exact_rows, estimated_rows, strict=True):
        assert estimate.population == exact.population
        assert estimate.reach == pytest.approx(
            exact.reach, abs=0.02 if exact.reach else 0
        )


def test_high_reach_estimates_are_accurate_across_sampled_segments(spark):
    skills_expr = "array(if(pmod(hash(id), 10) = 0, 'B', 'A')) as skills"
    select_exprs = (
        "string(id) as job_id",
        "string(id % 11) as segment",
        "1 as seniority",
        skills_expr,
        "id / 2 as salary_mean",
    )
    offers_df = spark.range(880_000).selectExpr(*select_exprs)
    market = ServingMarket(offers_df, FeatureSet.select(offers_df, forced=[]))
    profiles_df = create_profiles_df(
        spark, [(segment, 5, ["A"], [str(segment)]) for segment in range(11)]
    )
    indexes = [
        MarketIndex.of(market),
        *(MarketIndex.sampled(market, seed) for seed in (advice.SAMPLE_SEED, 1, 2)),
    ]
    results = (
        sorted(reach.reach(index, index.candidates(profiles_df)).collect())
        for index in indexes
    )
    exact, *estimates = ([row.reach for row in rows] for rows in results)
    assert estimates == [pytest.approx(exact, abs=0.012)] * 3


@pytest.mark.parametrize("size", [1, 4])
def test_bundle_reach_is_exact_across_tiles_without_materializing_pairs(
    spark, odd_board, monkeypatch, size
):
    index = MarketIndex.of(inputs.serving_market(spark, odd_board.folder))
    monkeypatch.setattr(MarketIndex, "near_offers", None)
    monkeypatch.setattr(coverage, "BLOCK_KINDS", 70)
    monkeypatch.setattr(coverage, "TILE_ENTRIES", index.entries // 2)
    candidates = index.candidates(
        spark.read.parquet(f"{odd_board.folder}/user_profiles.parquet")
    )
    sampler = bundles.BundleSampler(
        bundles.get_uniform_weights(index.vocabulary), size, count=5
    )
    ranked_rows = collect_records(
        bundles.rank_bundles(index, candidates, odd_board.forest, sampler)
    )
    profiles_with_offers = [
        profile for profile in odd_board.profiles.values() if profile["size"]
    ]
    assert len(ranked_rows) == sum(
        min(5, comb(len(profile["lacking"]), size)) for profile in profiles_with_offers
    )
    skills_by_profile = {
        profile_id: profile["known"]
        for profile_id, profile in odd_board.profiles.items()
    }
    assert_ranked_by_value(
        odd_board,
        ranked_rows,
        "bundle",
        lambda row: skills_by_profile[row["profile_id"]] | set(row["bundle"]),
    )
