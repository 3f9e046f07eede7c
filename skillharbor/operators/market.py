"""Cleaned market data for downstream stages: the full dataset for serving advice, and splits for modelling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.operators import splits
from skillharbor.operators.features import FeatureSet
from skillharbor.operators.outliers import KEPT, SALARY_RANGE, SalaryBounds, SalaryRange
from skillharbor.runtime import run_concurrently
from skillharbor.sources.store import Store

_TABLE = "serving_market"
_SCHEMA = "job_id string, category string, segment string, seniority int, salary_mean double, skills array<string>"


def remove_salary_outliers(
    offers: DataFrame, salary_range: SalaryRange = SALARY_RANGE
) -> DataFrame:
    """Fit salary bounds on ``offers`` and drop the offers outside them."""
    return SalaryBounds.fit(offers, salary_range).trim(offers)


def fit_bounds_excluding_test(
    split_offers: DataFrame, salary_range: SalaryRange = SALARY_RANGE
) -> SalaryBounds:
    return SalaryBounds.fit(
        splits.only(split_offers, splits.TRAIN, splits.VALIDATION), salary_range
    )


@dataclass(frozen=True)
class ServingMarket:
    """Offers with outliers removed and skills limited to the selected vocabulary."""

    offers: DataFrame
    features: FeatureSet

    @classmethod
    def fit(
        cls, market_offers: DataFrame, salary_range: SalaryRange = SALARY_RANGE
    ) -> ServingMarket:
        """Fit salary bounds and select features. ``market_offers`` is scanned twice, so materialize it first."""
        offers = remove_salary_outliers(market_offers, salary_range)
        features = FeatureSet.select(offers)
        return cls(features.restrict(offers), features)

    @classmethod
    def load(cls, store: Store) -> ServingMarket:
        return cls(store.read(_TABLE, _SCHEMA), FeatureSet.load(store))

    def save(self, store: Store) -> DataFrame:
        """Write the offers and their feature table, and return the written offers."""
        return store.replace_all(
            {_TABLE: self.offers, **self.features.tables(store.spark)}
        )[_TABLE]


@dataclass(frozen=True)
class ModellingSets:
    """Offers with their ``split`` and ``fold``, and the preprocessing state fitted without the test set."""

    offers: DataFrame
    bounds: SalaryBounds
    features: FeatureSet

    @classmethod
    def fit(
        cls, split_offers: DataFrame, salary_range: SalaryRange = SALARY_RANGE
    ) -> ModellingSets:
        """Fit the bounds on train and validation offers, and select features on the train offers within them."""
        bounds = fit_bounds_excluding_test(split_offers, salary_range)
        return cls(
            split_offers,
            bounds,
            FeatureSet.select(bounds.trim(splits.only(split_offers, splits.TRAIN))),
        )

    def kept(self, *split_names: str) -> DataFrame:
        """Return the offers within the bounds for the given splits (default: all), with skills unfiltered."""
        return self.bounds.trim(
            splits.only(self.offers, *split_names) if split_names else self.offers
        )

    def overview(self) -> DataFrame:
        """Return all offers with a ``kept`` flag and with skills limited to the vocabulary."""
        return self.features.restrict(self.offers).withColumn(
            "kept", self.bounds.verdict == F.lit(KEPT)
        )

    def save_state(self, store: Store) -> ModellingSets:
        """Save the bounds and features, and return a new instance that uses the reloaded state."""
        run_concurrently(
            store.spark,
            lambda: self.bounds.save(store),
            lambda: self.features.save(store),
        )
        state = run_concurrently(
            store.spark,
            lambda: SalaryBounds.load(store),
            lambda: FeatureSet.load(store),
        )
        return ModellingSets(self.offers, *state)
