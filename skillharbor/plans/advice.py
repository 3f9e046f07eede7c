"""Jobs that compute market reach, expected salary and skill recommendations for ``user_profiles``.

If ``model`` is set to the target of an earlier ``publish_advice_model`` run, a job reads only the profiles
from ``source``. Otherwise, it fits the models it needs on the star schema in ``source``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.advice import bundles, nearest, paths, profiles, reach, salaries
from skillharbor.advice.advisor import Advisor
from skillharbor.advice.bundles import BundleSampler
from skillharbor.advice.index import MarketIndex
from skillharbor.models.trees import TreeModel
from skillharbor.operators.outliers import HIGHEST_SALARY, LOWEST_SALARY
from skillharbor.plans import inputs
from skillharbor.sources.store import Store

MUST_HAVE_SKILLS = ("SQL", "JAVA")
SAMPLE_SEED = 10


def _load_advisor_and_profiles(
    spark: SparkSession, source: str, model: str | None
) -> tuple[Advisor, DataFrame]:
    return inputs.load_or_fit_advisor(spark, source, model), Store(spark, source).read(
        "user_profiles"
    )


def _load_index_and_candidates(
    spark: SparkSession, source: str, model: str | None
) -> tuple[MarketIndex, DataFrame]:
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    return advisor.index, advisor.index.candidates(profiles_df)


def _build_bundle_sampler(
    candidates_df: DataFrame,
    forest: TreeModel,
    weighted: bool,
    size: int,
    count: int,
    seed: int,
) -> BundleSampler:
    if weighted:
        weights = bundles.get_salary_weights(candidates_df, forest, forest.vocabulary)
    else:
        weights = bundles.get_uniform_weights(forest.vocabulary)
    return BundleSampler(weights, size, count, seed)


def publish_advice_model(
    spark: SparkSession,
    source: str,
    target: str,
    lowest: float = LOWEST_SALARY,
    highest: float = HIGHEST_SALARY,
) -> DataFrame:
    """Fit and save the serving market, vocabulary and salary forest, and return the market's offers."""
    return (
        Advisor(inputs.serving_market(spark, source, (lowest, highest)))
        .save(Store(spark, target))
        .market.offers
    )


def profile_scope(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return each profile's validity, known and unknown skills, and total and eligible offer counts."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    scoped_df = profiles.Segments.of(advisor.market.offers).scope(
        profiles.normalize_skills(profiles_df, advisor.vocabulary)
    )
    return scoped_df.withColumn("valid", profiles.has_valid_seniority()).selectExpr(
        "profile_id",
        "valid",
        "skills as known_skills",
        "unknown_skills",
        "population",
        "eligible",
    )


def profile_reach(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute reach: the share of offers in a candidate's segments for which they have the level and most skills."""
    return reach.reach(*_load_index_and_candidates(spark, source, model))


def approx_profile_reach(
    spark: SparkSession, source: str, seed: int = SAMPLE_SEED, model: str | None = None
) -> DataFrame:
    """Estimate ``profile_reach`` on a sample of each segment, so cost per profile is independent of market size."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    index = MarketIndex.sampled(advisor.market, seed)
    return reach.reach(index, index.candidates(profiles_df)).drop("fitting")


def reach_by_seniority(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute each candidate's reach and the average salary of matching offers at every seniority level."""
    return reach.compute_reach_by_level(
        *_load_index_and_candidates(spark, source, model)
    )


def next_skill(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Rank each candidate's missing skills by the number of matching offers each skill would add."""
    return reach.next_skills(*_load_index_and_candidates(spark, source, model))


def best_skill_pair(
    spark: SparkSession,
    source: str,
    top: int = reach.DEFAULT_TOP_PAIRS,
    model: str | None = None,
) -> DataFrame:
    """Find each candidate's top pairs of new skills, including skills that only add matches in combination."""
    return reach.find_top_skill_pairs(
        *_load_index_and_candidates(spark, source, model), top
    )


def offers_to_apply(
    spark: SparkSession,
    source: str,
    top: int = reach.DEFAULT_TOP_OFFERS,
    model: str | None = None,
) -> DataFrame:
    """List each candidate's highest-paying matching offers, with the missing skills for each offer."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    return reach.find_top_paying_offers(
        advisor.index, advisor.market.offers, advisor.index.candidates(profiles_df), top
    )


def career_path(
    spark: SparkSession,
    source: str,
    steps: int = paths.PATH_STEPS,
    model: str | None = None,
) -> DataFrame:
    """Build a learning path for each candidate by greedily selecting the skill that adds the most reach."""
    return paths.build_career_paths(
        *_load_index_and_candidates(spark, source, model), steps
    )


def nearest_offer_salary(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return the five offers most similar to each candidate, and their mean salary."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    return nearest.find_nearest_offers(advisor.market, advisor.skilled(profiles_df))


def expected_salary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each candidate's salary with a saved forest; without ``model``, one is fitted and saved first."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    model_store = Store.for_output(spark, model or target)
    if not model:
        advisor.forest.save(model_store)
    return salaries.predict_candidate_salaries(
        advisor.skilled(profiles_df), TreeModel.load(model_store), advisor.vocabulary
    )


def skill_salary_impact(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Predict the salary for each skill in isolation at the candidates' seniority levels."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    impact_df = salaries.predict_single_skill_salaries(
        advisor.skilled(profiles_df), advisor.forest, advisor.vocabulary
    )
    return impact_df.select("seniority", "skill", "salary")


def sample_bundles(
    spark: SparkSession,
    source: str,
    size: int = bundles.BUNDLE_SIZE,
    count: int = bundles.BUNDLES,
    seed: int = bundles.SEED,
    weighted: bool = True,
    model: str | None = None,
) -> DataFrame:
    """Sample distinct bundles of new skills for each candidate, weighted by salary by default."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    candidates_df = advisor.skilled(profiles_df)
    sampler = _build_bundle_sampler(
        candidates_df, advisor.forest, weighted, size, count, seed
    )
    return bundles.sample(candidates_df, advisor.vocabulary, sampler)


def best_bundles(
    spark: SparkSession,
    source: str,
    size: int = bundles.BUNDLE_SIZE,
    count: int = bundles.BUNDLES,
    seed: int = bundles.SEED,
    weighted: bool = True,
    must_have: Sequence[str] | None = None,
    model: str | None = None,
) -> DataFrame:
    """Rank the ``sample_bundles`` by salary times reach when added to the candidate's skills or to ``must_have``."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    index, forest = advisor.index_and_forest()
    candidates_df = index.candidates(profiles_df)
    if must_have is not None:
        candidates_df = bundles.with_required_skills(
            candidates_df, index.vocabulary, must_have
        )
    return bundles.rank_bundles(
        index,
        candidates_df,
        forest,
        _build_bundle_sampler(candidates_df, forest, weighted, size, count, seed),
    )


def must_have_bundles(
    spark: SparkSession,
    source: str,
    must_have: Sequence[str] = MUST_HAVE_SKILLS,
    model: str | None = None,
) -> DataFrame:
    """Rank every skill as an addition to the must-have skills, at each candidate's level and in their market."""
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    index, forest = advisor.index_and_forest()
    candidates_df = bundles.with_required_skills(
        index.candidates(profiles_df), index.vocabulary, must_have
    )
    return bundles.rank_single_skills(index, candidates_df, forest)


def recommend_for_profiles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish each candidate's recommended skills with reach and salary, using a saved market and forest.

    Without ``model``, both are first saved to the target's ``model`` subdirectory. Invalid profiles
    and unknown skills are written to separate tables.
    """
    output_store = Store.for_output(spark, target)
    advisor, profiles_df = _load_advisor_and_profiles(spark, source, model)
    index, forest = (
        advisor if model else advisor.save(output_store.within("model"))
    ).index_and_forest()
    normalized_df = profiles.normalize_skills(profiles_df, index.vocabulary)
    tables = {
        "advice": salaries.build_recommendations(
            index, index.candidates(profiles_df), forest
        ),
        "rejected_profiles": profiles.rejected(profiles_df),
        "unknown_skills": normalized_df.select(
            "profile_id", F.explode("unknown_skills").alias("skill")
        ),
    }
    return output_store.replace_all(tables)["advice"]
