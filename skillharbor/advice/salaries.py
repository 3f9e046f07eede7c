"""Predict candidates' salaries with their current skills and with one additional skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.advice.index import MarketIndex
from skillharbor.advice.profiles import LEVEL_AND_SKILLS, apply_per_distinct_search
from skillharbor.advice.reach import share, compute_skill_gains
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.models.evaluation import SalaryModel

SALARY_DECIMALS = 2


def with_predicted_salary(
    df: DataFrame, model: SalaryModel, vocabulary: Vocabulary, skill_ids: Column
) -> DataFrame:
    """Add the ``salary`` that the model predicts for each row's level and the given skills."""
    predictions = model.predict(
        df.withColumn("skills", vocabulary.named(F.sort_array(skill_ids)))
    )
    return predictions.select(
        *df.columns, F.round("predicted", SALARY_DECIMALS).alias("salary")
    )


def predict_candidate_salaries(
    candidates: DataFrame, model: SalaryModel, vocabulary: Vocabulary
) -> DataFrame:
    """Predict each candidate's salary from their seniority and skills, ignoring segments."""

    def predict_salaries(searches: DataFrame) -> DataFrame:
        return with_predicted_salary(
            searches, model, vocabulary, F.col("skill_ids")
        ).select("choice", "salary")

    return apply_per_distinct_search(
        candidates, predict_salaries, LEVEL_AND_SKILLS
    ).select("profile_id", "seniority", "salary")


def predict_single_skill_salaries(
    candidates: DataFrame, model: SalaryModel, vocabulary: Vocabulary
) -> DataFrame:
    """Predict the total salary (not the uplift) for each skill on its own, at each distinct candidate level."""
    grid = (
        candidates.select("seniority")
        .distinct()
        .withColumn("skill_id", F.explode(vocabulary.all_ids()))
    )
    grid_with_names = grid.withColumn("skill", vocabulary.name(F.col("skill_id")))
    return with_predicted_salary(
        grid_with_names, model, vocabulary, F.array("skill_id")
    )


def build_recommendations(
    index: MarketIndex, candidates: DataFrame, model: SalaryModel
) -> DataFrame:
    """Return each candidate's reach and salary at baseline (rank 0) and with each skill that adds matching offers."""

    def score_options(searches: DataFrame) -> DataFrame:
        # The null prepended to the gains represents the baseline with no new skill.
        options = searches.join(
            compute_skill_gains(index, searches), "choice", "left"
        ).selectExpr(
            "choice",
            *LEVEL_AND_SKILLS,
            "coalesce(fitting, 0) as fitting",
            "posexplode(array(null) || coalesce(gains, array())) as (skill_rank, won)",
        )
        combined_ids = F.expr("array_compact(array_append(skill_ids, won.skill_id))")
        return with_predicted_salary(
            options, model, index.vocabulary, combined_ids
        ).drop(*LEVEL_AND_SKILLS)

    offers_gained = F.expr("coalesce(won.offers, 0)")
    return apply_per_distinct_search(candidates, score_options).select(
        "profile_id",
        "skill_rank",
        index.vocabulary.name(F.col("won.skill_id")).alias("skill"),
        share(F.col("fitting") + offers_gained).alias("reach"),
        F.coalesce(share(offers_gained), F.lit(0.0)).alias("gain"),
        "salary",
    )
