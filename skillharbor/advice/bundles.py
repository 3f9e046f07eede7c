"""Bundles of new skills, ranked by their value potential: expected salary times reach."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.advice.coverage import kind_blocks, with_matching_offer_counts
from skillharbor.advice.index import MarketIndex
from skillharbor.advice.profiles import (
    SEARCH_KEY,
    LEVEL_AND_SKILLS,
    apply_per_distinct_search,
)
from skillharbor.advice.reach import share, compute_skill_gains
from skillharbor.advice.salaries import (
    predict_single_skill_salaries,
    with_predicted_salary,
)
from skillharbor.functions.batches import IdLists
from skillharbor.functions.hashing import xxhash64
from skillharbor.functions.literals import complex_literal
from skillharbor.functions.seniority import LEVELS
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.models.evaluation import SalaryModel
from skillharbor.runtime import collect_bounded, run_concurrently, materialize

BUNDLE_SIZE = 3
BUNDLES = 100
SEED = 10
# Minimum sampling weight relative to the best skill, so skills a model values at zero can still be drawn.
LEAST_CHANCE = 1e-3
# Log arrival times are quantized to this many steps per unit before comparison.
TIME_STEPS = 2**32
# Arrival times computed per batch; the arrays should fit in the CPU cache.
TIMES_AT_ONCE = 16_000
FIRST_DRAWS_PER_BUNDLE = 1.1


def get_salary_weights(
    candidates: DataFrame, model: SalaryModel, vocabulary: Vocabulary
) -> np.ndarray:
    """Return sampling weights by level and skill id, favouring skills with a high single-skill salary."""
    weights = get_uniform_weights(vocabulary)
    salaries = predict_single_skill_salaries(candidates, model, vocabulary).select(
        "seniority", "skill_id", "salary"
    )
    for level, skill, salary in collect_bounded(salaries, "levels and skills"):
        weights[level - LEVELS[0], skill] = max(salary or 0, 1)
    return np.maximum(
        weights, LEAST_CHANCE * weights.max(axis=1, keepdims=True, initial=0)
    )


def get_uniform_weights(vocabulary: Vocabulary) -> np.ndarray:
    return np.ones((len(LEVELS), len(vocabulary)))


@dataclass(frozen=True)
class BundleSampler:
    """Samples ``count`` distinct sets of ``size`` skill ids, with ``weights`` by level and skill id.

    Skills are sampled without replacement using exponential arrival times (Efraimidis and Spirakis, 2006).
    The random numbers are hashes of the seed, the level and the candidate's current skills.
    """

    weights: np.ndarray
    size: int = BUNDLE_SIZE
    count: int = BUNDLES
    seed: int = SEED

    def with_bundles(self, searches: DataFrame) -> DataFrame:
        """Add ``bundles`` of ids missing from ``skill_ids`` to each search, and materialize the result.

        If at most ``count`` bundles exist, all are enumerated. A search with too many duplicate samples
        is retried with four times as many draws.
        """
        all_ids = complex_literal(list(range(self.weights.shape[1])), "array<int>")
        max_enumerable = max(
            (
                n
                for n in range(self.weights.shape[1] + 1)
                if comb(n, self.size) <= self.count
            ),
            default=0,
        )
        is_enumerable = F.size("lacking") <= max_enumerable
        is_complete = F.size("bundles") >= self.count
        pending = searches.withColumn("lacking", F.array_except(all_ids, "skill_ids"))
        num_draws = max(int(self.count * FIRST_DRAWS_PER_BUNDLE), 1)
        completed = []
        eligible_ids = F.when(is_enumerable, F.array()).otherwise(F.col("lacking"))
        while True:
            bundles = F.when(is_enumerable, self._all_sets()).otherwise(
                self._distinct_draws(num_draws, eligible_ids)
            )
            sampled = materialize(pending.withColumn("bundles", bundles))
            completed.append(sampled.filter(is_enumerable | is_complete))
            pending = sampled.filter(~is_enumerable & ~is_complete)
            num_draws = 4 * num_draws
            if pending.isEmpty():
                return reduce(DataFrame.union, completed).drop("lacking")

    def _all_sets(self) -> Column:
        eligible_sql = (
            f"slice(lacking, 1, greatest(size(lacking) - {self.size} + place, 0))"
        )
        extend_sql = f"transform(filter({eligible_sql}, id -> id > coalesce(array_max(ids), -1)), id -> ids || array(id))"
        initial_sql = "cast(array(array()) as array<array<int>>)"
        return F.expr(
            f"aggregate(sequence(1, {self.size}), {initial_sql}, (sets, place) -> flatten(transform(sets, ids -> {extend_sql})))"
        )

    def _distinct_draws(self, num_draws: int, eligible_ids: Column) -> Column:
        size = self.size
        log_weights = np.log(self.weights)

        @F.arrow_udf("array<array<int>>")
        def sample_bundles(
            seeds: pa.Array, levels: pa.Array, skills: pa.Array
        ) -> pa.Array:
            seeds, levels = (
                pc.list_flatten(seeds).to_numpy().view(np.uint64),
                levels.to_numpy() - LEVELS[0],
            )
            skills = IdLists(skills, log_weights.shape[1])
            neg_log_weights = np.where(skills.dense(), -log_weights[levels], np.inf)
            needs_sampling = skills.lengths > size
            draw_indices = np.flatnonzero(np.repeat(needs_sampling, num_draws))
            batches = np.array_split(
                draw_indices, len(draw_indices) * skills.width // TIMES_AT_ONCE + 1
            )
            ids = np.concatenate(
                [
                    _sample_skill_ids(
                        seeds[batch], neg_log_weights[batch // num_draws], size
                    ).ravel()
                    for batch in batches
                ]
            )
            bundles = pa.ListArray.from_arrays(
                np.arange(len(draw_indices) + 1) * size, ids
            )
            return pa.ListArray.from_arrays(
                np.append(0, needs_sampling.cumsum()) * num_draws, bundles
            )

        hash_sql = f"xxhash64({self.seed}, seniority, skill_ids, -draw)"
        seeds = F.expr(
            f"transform(sequence(1, {num_draws}), draw -> xxhash64({hash_sql}))"
        )
        return F.slice(
            F.array_distinct(sample_bundles(seeds, "seniority", eligible_ids)),
            1,
            self.count,
        )


def _sample_skill_ids(
    seeds: np.ndarray, neg_log_weights: np.ndarray, size: int
) -> np.ndarray:
    """Return ``size`` sampled ids per seed, sorted. ``neg_log_weights`` are added to the log arrival times."""
    uniform = (
        (xxhash64(seeds[:, None], np.arange(neg_log_weights.shape[1])) >> np.uint64(12))
        + 0.5
    ) / 2**52
    log_times = np.floor((np.log(-np.log(uniform)) + neg_log_weights) * TIME_STEPS)
    ids = np.zeros((len(seeds), size), np.int32)
    for rank in range(size if len(seeds) else 0):
        ids[:, rank] = log_times.argmin(axis=1)
        log_times[np.arange(len(seeds)), ids[:, rank]] = np.inf
    return np.sort(ids, axis=1)


def with_required_skills(
    candidates: DataFrame, vocabulary: Vocabulary, required_skills: Sequence[str]
) -> DataFrame:
    """Replace every candidate's skills with the required skills, ignoring any that are not in the vocabulary."""
    normalized = {skill.strip(" ").upper() for skill in required_skills}
    ids = [
        skill_id
        for skill_id, skill in enumerate(vocabulary.skills)
        if skill in normalized
    ]
    return candidates.withColumn("skill_ids", complex_literal(ids, "array<int>"))


def sample(
    candidates: DataFrame, vocabulary: Vocabulary, draw: BundleSampler
) -> DataFrame:
    """Return each candidate's sampled bundles as numbered rows of skill names."""
    sampled = apply_per_distinct_search(
        candidates,
        lambda searches: draw.with_bundles(searches).drop(*LEVEL_AND_SKILLS),
        LEVEL_AND_SKILLS,
    )
    return sampled.select(
        "profile_id", F.posexplode("bundles").alias("place", "ids")
    ).select(
        "profile_id",
        F.expr("place + 1 as bundle_no"),
        vocabulary.named(F.col("ids")).alias("bundle"),
    )


def _rank_by_value(options: DataFrame, tie_breaker: str) -> DataFrame:
    """Rank each search's options by value potential, from ``salary`` and the matching offer count ``fitting``."""
    with_reach = options.select(
        "choice", tie_breaker, share("fitting").alias("reach"), "salary"
    )
    window = Window.partitionBy("choice").orderBy(
        F.desc("value_potential"), tie_breaker
    )
    return with_reach.withColumn(
        "value_potential", F.expr("salary * reach")
    ).withColumn("rank", F.row_number().over(window))


def rank_bundles(
    index: MarketIndex, candidates: DataFrame, model: SalaryModel, draw: BundleSampler
) -> DataFrame:
    """Score and rank each bundle combined with the candidate's current skills, using exact reach."""

    def score_bundles(searches: DataFrame) -> DataFrame:
        sampled, blocks = run_concurrently(
            searches.sparkSession,
            partial(draw.with_bundles, searches),
            partial(kind_blocks, index),
        )
        with_counts = with_matching_offer_counts(index, blocks, sampled, draw.size)
        with_salary = with_predicted_salary(
            with_counts, model, index.vocabulary, F.concat("skill_ids", "bundle")
        )
        return _rank_by_value(with_salary, "bundle")

    return apply_per_distinct_search(
        candidates.filter("population > 0"), score_bundles, (*SEARCH_KEY, "population")
    ).select(
        "profile_id",
        F.col("rank").alias("bundle_rank"),
        index.vocabulary.named(F.col("bundle")).alias("bundle"),
        "reach",
        "salary",
        "value_potential",
    )


def rank_single_skills(
    index: MarketIndex, candidates: DataFrame, model: SalaryModel
) -> DataFrame:
    """Score and rank each missing skill combined with the candidate's current skills, even if it adds no matches."""

    def score_skills(searches: DataFrame) -> DataFrame:
        missing_ids = F.array_except(index.vocabulary.all_ids(), "skill_ids")
        gain_sql = (
            "try_element_at(map_from_arrays(gains.skill_id, gains.offers), skill_id)"
        )
        options = (
            searches.join(compute_skill_gains(index, searches), "choice", "left")
            .withColumn("skill_id", F.explode(missing_ids))
            .withColumn(
                "fitting", F.expr(f"coalesce(fitting, 0) + coalesce({gain_sql}, 0)")
            )
            .drop("gains")
        )
        with_salary = with_predicted_salary(
            options,
            model,
            index.vocabulary,
            F.expr("array_append(skill_ids, skill_id)"),
        )
        return _rank_by_value(with_salary, "skill_id")

    return apply_per_distinct_search(
        candidates.filter("population > 0"), score_skills, (*SEARCH_KEY, "population")
    ).select(
        "profile_id",
        index.vocabulary.name(F.col("skill_id")).alias("skill"),
        "reach",
        "salary",
        "value_potential",
        F.col("rank").alias("skill_rank"),
    )
