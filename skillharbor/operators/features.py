"""Salary correlation, selection and scaling of the model features (seniority level and one 0/1 flag per skill).

All statistics come from one aggregation over the skills present in each offer, so no wide matrix is ever
built. The result has one row per skill in the curated dictionary, regardless of the number of offers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skillharbor.functions.batches import build_feature_matrix, vector_column
from skillharbor.functions.vocabulary import LEVEL_FEATURE, Vocabulary
from skillharbor.runtime import collect_bounded, create_local_dataframe
from skillharbor.sources.store import Store

NUM_SELECTED_FEATURES = 105
# Popular skills that candidates expect to be asked about, even if they correlate weakly with salary.
FORCED_SKILLS = (
    "JIRA",
    "HTML",
    "CSS",
    "POSTGRESQL",
    "MYSQL",
    "PHP",
    "CONFLUENCE",
    "ANA",
)
# Round correlations to this precision before ranking, so floating-point summation order cannot reorder ties.
RANK_DECIMALS = 10
PERFECT_FIT_THRESHOLD = 1 - 1e-12

_TABLE = "features"
_SCHEMA = "feature string, mean double, deviation double"
_STATISTICS_SCHEMA = (
    f"{_SCHEMA}, n_offers bigint, r double, f_score double, f_rank int, r_rank int"
)


class FeatureStatistics(NamedTuple):
    """A feature's mean, population standard deviation, Pearson ``r`` with salary and univariate F score."""

    feature: str
    mean: float
    deviation: float
    n_offers: int
    r: float | None
    f_score: float | None

    @classmethod
    def of(cls, feature_agg: Row, overall_agg: Row) -> FeatureStatistics:
        """Build from aggregates over the offers with the feature and over all offers. An absent feature counts as 0."""
        share = feature_agg.n / overall_agg.n
        variance = share * (feature_agg.variance + (1 - share) * feature_agg.mean**2)
        covariance = share * (
            feature_agg.covariance
            + feature_agg.mean * (feature_agg.salary - overall_agg.salary)
        )
        stddev_product = math.sqrt(variance * overall_agg.salary_variance)
        r = max(-1.0, min(1.0, covariance / stddev_product)) if stddev_product else None
        f_score = (
            r * r * (overall_agg.n - 2) / (1 - r * r)
            if stddev_product and r * r < PERFECT_FIT_THRESHOLD
            else None
        )
        return cls(
            feature_agg.feature,
            share * feature_agg.mean,
            math.sqrt(variance),
            feature_agg.n,
            r,
            f_score,
        )


def _sort_by_correlation(
    statistics: Sequence[FeatureStatistics], power: int
) -> list[FeatureStatistics]:
    """Sort by ``r ** power`` descending, with undefined correlations last and ties broken by name."""
    return sorted(
        statistics,
        key=lambda row: (
            row.r is None,
            -round((row.r or 0) ** power, RANK_DECIMALS),
            row,
        ),
    )


def rank_features(offers: DataFrame) -> list[FeatureStatistics]:
    """Return statistics for the seniority level and every observed skill, highest F score first."""
    exploded = offers.selectExpr(
        "*", f"explode(array_append(skills, '{LEVEL_FEATURE}')) as feature"
    )
    feature_values = exploded.selectExpr(
        "feature",
        f"if(feature = '{LEVEL_FEATURE}', seniority, 1) as value",
        "salary_mean",
    )
    aggregates = feature_values.groupBy("feature").agg(
        F.expr("count(*) as n"),
        F.expr("avg(value) as mean"),
        F.expr("var_pop(value) as variance"),
        F.expr("avg(salary_mean) as salary"),
        F.expr("var_pop(salary_mean) as salary_variance"),
        F.expr("covar_pop(value, salary_mean) as covariance"),
    )
    rows = {row.feature: row for row in collect_bounded(aggregates, "features")}
    # Every offer has a seniority level, so that row holds the aggregates over all offers.
    return _sort_by_correlation(
        [FeatureStatistics.of(row, rows[LEVEL_FEATURE]) for row in rows.values()],
        power=2,
    )


def compute_feature_statistics(offers: DataFrame) -> DataFrame:
    """Return ``rank_features`` as a DataFrame, adding ``f_rank`` by F score and ``r_rank`` by signed correlation."""
    ranked = rank_features(offers)
    r_ranks = {
        row.feature: rank
        for rank, row in enumerate(_sort_by_correlation(ranked, power=1), 1)
    }
    rows = [
        (*row, f_rank, r_ranks[row.feature]) for f_rank, row in enumerate(ranked, 1)
    ]
    return create_local_dataframe(offers.sparkSession, rows, _STATISTICS_SCHEMA)


def select_features(
    statistics: DataFrame,
    k: int = NUM_SELECTED_FEATURES,
    forced: Sequence[str] = FORCED_SKILLS,
) -> DataFrame:
    """Select the top ``k`` features by F score, plus the ``forced`` skills even if no offer has them."""
    forced_features = create_local_dataframe(
        statistics.sparkSession,
        dict.fromkeys(forced, True).items(),
        "feature string, forced boolean",
    )
    candidates = statistics.join(forced_features, "feature", "full").fillna(
        {"forced": False}
    )
    return candidates.filter((F.col("f_rank") <= k) | F.col("forced")).select(
        "feature", "f_score", "f_rank", "forced"
    )


def compute_skill_popularity(
    statistics: DataFrame, k: int = NUM_SELECTED_FEATURES, left_out: int = 50
) -> DataFrame:
    """Return demand for the skills in the top ``k`` features and for the ``left_out`` most popular remaining skills."""
    skills = statistics.filter(F.col("feature") != LEVEL_FEATURE).select(
        F.col("feature").alias("skill"),
        (F.col("f_rank") <= k).alias("selected"),
        "n_offers",
    )
    demand_rank = F.row_number().over(
        Window.partitionBy("selected").orderBy(F.desc("n_offers"), "skill")
    )
    return skills.withColumn("demand_rank", demand_rank).filter(
        F.col("selected") | (F.col("demand_rank") <= left_out)
    )


@dataclass(frozen=True)
class FeatureSet:
    """A vocabulary with the mean and population standard deviation of each feature."""

    vocabulary: Vocabulary
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def select(
        cls,
        offers: DataFrame,
        k: int = NUM_SELECTED_FEATURES,
        forced: Sequence[str] = FORCED_SKILLS,
    ) -> FeatureSet:
        """Select features from ``offers`` using the same criteria as ``select_features``."""
        ranked = rank_features(offers)
        return cls.of(ranked, [*(row.feature for row in ranked[:k]), *forced])

    @classmethod
    def of(
        cls,
        statistics: Sequence[FeatureStatistics | Row],
        features: Sequence[str] | None = None,
    ) -> FeatureSet:
        """Build from ``features`` (default: all in ``statistics``). Skills without statistics count as never present."""
        stats_by_feature = {
            row.feature: (row.mean, row.deviation) for row in statistics
        }
        vocabulary = Vocabulary(
            set(stats_by_feature if features is None else features) - {LEVEL_FEATURE}
        )
        means, deviations = np.array(
            [
                stats_by_feature.get(feature, (0.0, 0.0))
                for feature in vocabulary.features
            ]
        ).T
        return cls(vocabulary, means, deviations)

    @classmethod
    def load(cls, store: Store) -> FeatureSet:
        return cls.of(collect_bounded(store.read(_TABLE, _SCHEMA), "features"))

    def save(self, store: Store) -> None:
        store.replace_all(self.tables(store.spark))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the tables that ``load`` reads, so models can save them together with their own tables."""
        return {
            _TABLE: create_local_dataframe(
                spark,
                zip(self.names, self.means, self.deviations, strict=True),
                _SCHEMA,
            )
        }

    @property
    def names(self) -> list[str]:
        return self.vocabulary.features

    @property
    def scales(self) -> np.ndarray:
        """The reciprocal of each standard deviation, or 0 for a constant feature."""
        return np.divide(
            1,
            self.deviations,
            out=np.zeros_like(self.deviations),
            where=self.deviations > 0,
        )

    @property
    def rarity(self) -> np.ndarray:
        """Each skill's frequency rank, rarest first, indexed by skill id."""
        return self.means[1:].argsort(kind="stable").argsort()

    def restrict(self, offers: DataFrame) -> DataFrame:
        """Limit each offer's ``skills`` to the vocabulary."""
        return offers.withColumn("skills", self.vocabulary.known(F.col("skills")))

    def with_scaled(self, offers: DataFrame) -> DataFrame:
        """Add a ``scaled`` array column of standardised features built from ``seniority`` and ``skills``."""
        return offers.withColumn("scaled", vector_column(self.scaled_matrix))

    def scaled_matrix(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the standardised feature matrix for an Arrow batch. Runs on executors."""
        return (build_feature_matrix(batch, self.vocabulary) - self.means) * self.scales
