"""Validate and normalize candidate profiles against the market's skill vocabulary and segments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal
from skillharbor.functions.seniority import LEVELS
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.operators.skew import fan_out_join
from skillharbor.runtime import collect_bounded, estimate_scanned_bytes

LEVEL_AND_SKILLS = ("seniority", "skill_ids")
SEARCH_KEY = (*LEVEL_AND_SKILLS, "segment_ids")
# Profiles are small but expensive to process, so use far smaller partitions than Spark's default.
PROFILE_BYTES_PER_TASK = 2**18


@dataclass(frozen=True)
class Segments:
    """Market segments (nulls last) and their offer counts by level. A segment id is an index into ``names``.

    ``entries`` is the total number of offers plus the total number of skills they list.
    """

    names: list[str | None]
    sizes: np.ndarray
    entries: int

    @classmethod
    def of(cls, offers: DataFrame) -> Segments:
        counts_df = offers.groupBy("segment", "seniority").agg(
            F.count("*"), F.expr("sum(size(skills) + 1) as entries")
        )
        rows = collect_bounded(counts_df, "segments and levels")
        names = sorted(
            {row.segment for row in rows}, key=lambda name: (name is None, name)
        )
        sizes = np.zeros((len(names), len(LEVELS)), np.int64)
        for segment, level, count, _ in rows:
            sizes[names.index(segment), level - LEVELS[0]] = count
        return cls(names, sizes, sum(row.entries for row in rows))

    def id_of(self, segment: Column) -> Column:
        """Return the id of an offer's segment."""
        segment_id = (
            F.array_position(
                complex_literal(self.names, "array<string>"), segment
            ).cast("int")
            - 1
        )
        return F.coalesce(segment_id, F.lit(len(self.names) - 1))

    def scope(self, profiles: DataFrame) -> DataFrame:
        """Add each profile's selected ``segment_ids`` and their offer counts.

        ``population`` counts all offers in those segments; ``eligible`` counts those at or below the profile's level.
        """
        names = complex_literal(self.names, "array<string>")
        cumulative_counts = complex_literal(
            self.sizes.cumsum(axis=1).tolist(), "array<array<bigint>>"
        )
        selects_all = F.expr("segments is null or size(segments) = 0")
        all_ids = complex_literal(list(range(len(self.names))), "array<int>")
        selected_ids = F.filter(
            all_ids,
            lambda segment: selects_all | F.array_contains("segments", names[segment]),
        )

        def count_offers_up_to(level: Column) -> Column:
            counts = F.transform(
                "segment_ids",
                lambda segment: F.element_at(cumulative_counts[segment], level),
            )
            return F.aggregate(counts, F.expr("0L"), lambda total, count: total + count)

        count_cols = {
            "population": count_offers_up_to(F.lit(LEVELS[-1])),
            "eligible": F.when(
                has_valid_seniority(), count_offers_up_to(F.col("seniority"))
            ),
        }
        return profiles.withColumn("segment_ids", selected_ids).withColumns(count_cols)


def has_valid_seniority() -> Column:
    """Return whether a profile's seniority is one of the nine levels."""
    return F.expr(f"coalesce(seniority between {LEVELS[0]} and {LEVELS[-1]}, false)")


def rejected(profiles: DataFrame) -> DataFrame:
    """Return profiles with a missing or invalid seniority, with the rejection ``reason``."""
    reason = F.when(F.isnull("seniority"), "no_seniority").otherwise(
        "unknown_seniority"
    )
    return profiles.filter(~has_valid_seniority()).withColumn("reason", reason)


def normalize_skills(profiles: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Clean, deduplicate and sort ``skills``, add ``skill_ids``, and move unrecognized skills to ``unknown_skills``."""
    cleaned = F.expr(
        "filter(transform(coalesce(skills, array()), skill -> upper(trim(skill))), skill -> skill != '')"
    )
    skills = F.col("skills")
    return profiles.withColumn(
        "skills", F.sort_array(F.array_distinct(cleaned))
    ).withColumns(
        {
            "skills": vocabulary.known(skills),
            "skill_ids": vocabulary.ids(skills),
            "unknown_skills": F.sort_array(F.array_except(skills, vocabulary.names())),
        }
    )


def estimate_num_partitions(searches: DataFrame) -> int:
    return max(
        estimate_scanned_bytes(searches) // PROFILE_BYTES_PER_TASK,
        searches.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_search(searches: DataFrame) -> DataFrame:
    """Repartition by search key to increase parallelism. If the market is broadcast, no further shuffle is needed."""
    return searches.repartition(estimate_num_partitions(searches), "choice")


def apply_per_distinct_search(
    candidates: DataFrame,
    func: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = SEARCH_KEY,
    how: str = "inner",
) -> DataFrame:
    """Apply ``func`` to the distinct combinations of the ``by`` columns and join the results back to the candidates.

    ``func`` receives those columns plus the ``choice`` join key, and may return any number of rows per key.
    """
    keyed_df = candidates.withColumn(
        "choice", F.concat_ws(" ", *(F.col(name).cast("string") for name in by))
    )
    searches = repartition_by_search(keyed_df.select("choice", *by).distinct())
    return fan_out_join(keyed_df, func(searches), "choice", how)
