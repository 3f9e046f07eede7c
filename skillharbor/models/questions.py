"""Encode offers for tree models using binary split conditions ("questions")."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal
from skillharbor.functions.seniority import LEVELS
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.runtime import materialize

# Salaries are rounded to multiples of 1/1024 so that sums are exact and independent of order.
SALARY_QUANTIZATION_SCALE = 1024


def quantize_amounts(amounts: np.ndarray) -> np.ndarray:
    return np.rint(amounts * SALARY_QUANTIZATION_SCALE) / SALARY_QUANTIZATION_SCALE


class SplitConditions(NamedTuple):
    """``yes`` lists the ids of the conditions a row satisfies; ``owners`` maps each condition to its feature index."""

    yes: Column
    owners: np.ndarray

    @classmethod
    def about_skills(cls, vocabulary: Vocabulary) -> SplitConditions:
        """Build one condition per skill and per seniority threshold. Feature indices follow ``vocabulary.features``."""
        thresholds = LEVELS[:-1]
        mid_level = LEVELS[len(LEVELS) // 2]
        # A condition holds when its threshold separates the level from the middle one, which keeps "yes" sparse.
        ids_by_level = [
            [
                index
                for index, threshold in enumerate(thresholds, len(vocabulary))
                if (level > threshold) != (mid_level > threshold)
            ]
            for level in LEVELS
        ]
        level_conditions = F.get(
            complex_literal(ids_by_level, "array<array<int>>"),
            F.col("seniority") - LEVELS[0],
        )
        feature_indices = np.array(
            [*range(1, len(vocabulary) + 1), *(0 for _ in thresholds)]
        )
        return cls(
            F.concat(vocabulary.ids(F.col("skills")), level_conditions), feature_indices
        )

    @classmethod
    def about_numbers(cls, values: Column, thresholds: np.ndarray) -> SplitConditions:
        """Build one condition per threshold for the centred ``values``; ``thresholds`` has one row per feature.

        A condition holds when the value and 0 lie on opposite sides of its threshold.
        """
        conditions = [
            [
                {"question": feature * thresholds.shape[1] + index, "at": threshold}
                for index, threshold in enumerate(feature_thresholds)
            ]
            for feature, feature_thresholds in enumerate(thresholds.tolist())
        ]

        def get_matching_ids(value: Column, feature_conditions: Column) -> Column:
            return F.filter(
                feature_conditions,
                lambda cond: (value > cond["at"]) == (cond["at"] >= 0),
            )["question"]

        matching_ids = F.zip_with(
            values,
            complex_literal(conditions, "array<array<struct<question:int,at:double>>>"),
            get_matching_ids,
        )
        return cls(
            F.flatten(matching_ids),
            np.repeat(np.arange(len(thresholds)), thresholds.shape[1]),
        )


def aggregate_training_rows(
    offers: DataFrame, conditions: SplitConditions, part: Column
) -> DataFrame:
    """Aggregate all offers that share an integer ``part`` and satisfy the same conditions into one weighted row.

    Each row holds the offer count (``weight``), the salary sum (``total``) and the sum of squared salaries
    (``squares``). ``row`` is a unique id, and ``draw`` is a hash used for bootstrap sampling.
    """
    salary = (
        F.rint(F.col("salary_mean") * SALARY_QUANTIZATION_SCALE)
        / SALARY_QUANTIZATION_SCALE
    )
    sums = (
        F.sum(F.lit(1.0)).alias("weight"),
        F.sum(salary).alias("total"),
        F.sum(salary * salary).alias("squares"),
    )
    rows = offers.groupBy(part.alias("part"), conditions.yes.alias("yes")).agg(*sums)
    return materialize(
        rows.withColumns(
            {"row": F.monotonically_increasing_id(), "draw": F.xxhash64("part", "yes")}
        )
    )
