"""Salary outlier removal: a fixed range filter followed by bounds fitted per seniority level."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal
from skillharbor.functions.seniority import LEVELS
from skillharbor.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
)
from skillharbor.sources.store import Store

# Monthly PLN. Amounts outside this range are mostly hourly or annual rates.
LOWEST_SALARY, HIGHEST_SALARY = SALARY_RANGE = (2000.0, 50000.0)
NUM_STDDEVS = 3
KEPT = "kept"

_TABLE = "salary_bounds"
_SCHEMA = "seniority int, n_offers bigint, avg_salary double, sd_salary double, lower_bound double, upper_bound double"
_RANGE_TABLE = "salary_range"
_RANGE_SCHEMA = "lowest double, highest double"

# Minimum and maximum plausible salary, inclusive.
SalaryRange = tuple[float, float]


def filter_by_level_and_range(
    offers: DataFrame, salary_range: SalaryRange = SALARY_RANGE
) -> DataFrame:
    """Return offers with a non-null seniority level and a salary within ``salary_range``."""
    return offers.filter(
        F.col("salary_mean").between(*salary_range) & F.isnotnull("seniority")
    )


@dataclass(frozen=True)
class SalaryBounds:
    """Salary bounds per seniority level: the mean plus or minus a multiple of the sample standard deviation."""

    levels: list[Row]
    salary_range: SalaryRange = SALARY_RANGE

    @classmethod
    def fit(
        cls,
        offers: DataFrame,
        salary_range: SalaryRange = SALARY_RANGE,
        num_stddevs: float = NUM_STDDEVS,
    ) -> SalaryBounds:
        # Floating-point error can shift the mean of identical salaries, which would flag them all as outliers.
        all_equal = (F.min("salary_mean") == F.max("salary_mean")) & (F.count("*") > 1)
        mean = F.when(all_equal, F.min("salary_mean")).otherwise(F.avg("salary_mean"))
        stddev = F.when(all_equal, 0.0).otherwise(F.stddev_samp("salary_mean"))
        level_stats = (
            filter_by_level_and_range(offers, salary_range)
            .groupBy("seniority")
            .agg(
                F.count("*").alias("n_offers"),
                mean.alias("avg_salary"),
                stddev.alias("sd_salary"),
                (mean - num_stddevs * stddev).alias("lower_bound"),
                (mean + num_stddevs * stddev).alias("upper_bound"),
            )
        )
        return cls(
            sorted(collect_bounded(level_stats, "levels", len(LEVELS))), salary_range
        )

    @classmethod
    def load(cls, store: Store) -> SalaryBounds:
        levels, salary_range = run_concurrently(
            store.spark,
            lambda: collect_bounded(store.read(_TABLE, _SCHEMA), "levels", len(LEVELS)),
            store.read(_RANGE_TABLE, _RANGE_SCHEMA).first,
        )
        return cls(sorted(levels), tuple(salary_range))

    def save(self, store: Store) -> DataFrame:
        """Write the bounds and salary range tables, and return the written bounds table."""
        tables = {
            _TABLE: create_local_dataframe(store.spark, self.levels, _SCHEMA),
            _RANGE_TABLE: create_local_dataframe(
                store.spark, [self.salary_range], _RANGE_SCHEMA
            ),
        }
        return store.replace_all(tables)[_TABLE]

    @cached_property
    def verdict(self) -> Column:
        """``kept``, or the offer's first rejection reason: ``out_of_range``, ``no_bounds`` or ``outlier``."""
        bounds_by_level = {
            row.seniority: [row.lower_bound, row.upper_bound] for row in self.levels
        }
        bounds_array = complex_literal(
            [bounds_by_level.get(level) for level in LEVELS], "array<array<double>>"
        )
        bounds = F.get(bounds_array, F.col("seniority") - LEVELS[0])
        return (
            F.when(~F.col("salary_mean").between(*self.salary_range), "out_of_range")
            .when(F.isnull(bounds[0]), "no_bounds")
            .when(~F.col("salary_mean").between(bounds[0], bounds[1]), "outlier")
            .otherwise(KEPT)
        )

    def trim(self, offers: DataFrame) -> DataFrame:
        return offers.filter(self.verdict == KEPT)

    def report(self, offers: DataFrame, *group_cols: str) -> DataFrame:
        """Count offers by ``group_cols`` and outcome."""
        return offers.groupBy(*group_cols, self.verdict.alias("outcome")).agg(
            F.count("*").alias("n_offers")
        )


def build_cleaning_funnel(
    jobs: DataFrame, salary_range: SalaryRange = SALARY_RANGE
) -> DataFrame:
    """Return the count and share of jobs rejected by each cleaning rule, and of jobs that pass all rules."""
    bounds = SalaryBounds.fit(jobs.filter(F.isnull("flaw")), salary_range)
    outcome = F.coalesce("flaw", bounds.verdict).alias("outcome")
    counts = jobs.groupBy(outcome).agg(F.count("*").alias("n_offers"))
    return counts.withColumn("share", F.col("n_offers") / jobs.count())
