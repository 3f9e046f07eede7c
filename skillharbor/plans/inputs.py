"""Input loaders for the analysis jobs, providing the market data at each cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillharbor.advice.advisor import Advisor
from skillharbor.operators import marts, splits
from skillharbor.operators.market import (
    ModellingSets,
    ServingMarket,
    fit_bounds_excluding_test,
    remove_salary_outliers,
)
from skillharbor.operators.outliers import SALARY_RANGE, SalaryRange
from skillharbor.operators.star import build_star, market_offers
from skillharbor.runtime import materialize
from skillharbor.sources.star import StarSchema
from skillharbor.sources.store import Store


def read_star(spark: SparkSession, source: str) -> StarSchema:
    return StarSchema.read(Store(spark, source))


def build_star_from_raw(spark: SparkSession, source: str) -> StarSchema:
    """Build the star schema from the raw tables via the marts."""
    store = Store(spark, source)
    offer_mart_df = marts.offer_mart(store.read("raw_offers"))
    tags_df = materialize(
        marts.build_mart_tags(
            store.read("raw_skills"), offer_mart_df, store.read("dim_skills")
        )
    )
    return build_star(offer_mart_df, tags_df, store.read("dim_categories"))


def offers(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per offer, materialized to avoid recomputing the star schema joins downstream."""
    return materialize(market_offers(read_star(spark, source)))


def load_trimmed_offers(spark: SparkSession, source: str) -> DataFrame:
    return remove_salary_outliers(offers(spark, source))


def serving_market(
    spark: SparkSession, source: str, salary_range: SalaryRange = SALARY_RANGE
) -> ServingMarket:
    return ServingMarket.fit(offers(spark, source), salary_range)


def split_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return ``offers`` with dataset split and cross-validation fold assignments."""
    return materialize(
        splits.with_fold(splits.with_split(market_offers(read_star(spark, source))))
    )


def load_trimmed_split_offers(spark: SparkSession, source: str) -> DataFrame:
    """Remove outliers from ``split_offers``, using bounds fitted without the test set to avoid leakage."""
    split_df = split_offers(spark, source)
    return fit_bounds_excluding_test(split_df).trim(split_df)


def build_modelling_sets(
    spark: SparkSession, source: str, salary_range: SalaryRange = SALARY_RANGE
) -> ModellingSets:
    return ModellingSets.fit(split_offers(spark, source), salary_range)


def load_or_fit_advisor(
    spark: SparkSession, source: str, model: str | None = None
) -> Advisor:
    """Load the advisor from the ``model`` directory if given; otherwise fit one on the star schema in ``source``."""
    return (
        Advisor.load(Store(spark, model))
        if model
        else Advisor(serving_market(spark, source))
    )
