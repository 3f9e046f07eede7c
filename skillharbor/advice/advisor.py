"""Shared inputs for generating advice: the serving market, its index and its salary forest model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from skillharbor.advice import profiles
from skillharbor.advice.index import MarketIndex
from skillharbor.models.trees import TreeModel, fit_forest
from skillharbor.operators.market import ServingMarket
from skillharbor.runtime import run_concurrently
from skillharbor.sources.store import Store


class Advisor:
    """A market with a lazily initialized index and forest model."""

    def __init__(self, market: ServingMarket, store: Store | None = None):
        self.market = market
        self.vocabulary = market.features.vocabulary
        self._saved_in = store

    @classmethod
    def load(cls, store: Store) -> Advisor:
        return cls(ServingMarket.load(store), store)

    def save(self, store: Store) -> Advisor:
        """Save the market, vocabulary and forest, and return an advisor backed by the saved data."""
        run_concurrently(
            store.spark,
            lambda: self.market.save(store),
            lambda: self.forest.save(store),
        )
        return self.load(store)

    @cached_property
    def index(self) -> MarketIndex:
        return MarketIndex.of(self.market)

    @cached_property
    def forest(self) -> TreeModel:
        return (
            TreeModel.load(self._saved_in)
            if self._saved_in
            else fit_forest(self.market.offers, self.vocabulary)
        )

    def index_and_forest(self) -> tuple[MarketIndex, TreeModel]:
        """Return the index and the forest, initializing them concurrently."""
        return tuple(
            run_concurrently(
                self.market.offers.sparkSession, lambda: self.index, lambda: self.forest
            )
        )

    def skilled(self, user_profiles: DataFrame) -> DataFrame:
        """Return valid profiles with their in-vocabulary skills, for advice that does not depend on segments."""
        return profiles.normalize_skills(
            user_profiles.filter(profiles.has_valid_seniority()), self.vocabulary
        )
