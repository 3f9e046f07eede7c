"""Greedy learning paths: at each step, add the skill that maximizes the number of matching offers.

Each step depends on the previous one. If the offer groups are small enough to broadcast, each task builds
complete paths for its partition of the searches. Otherwise every step is one join across all searches.
In both cases, a step revisits only the offer groups that require the newly added skill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.advice.index import MarketIndex
from skillharbor.advice.overlap import JoinFunction
from skillharbor.advice.profiles import (
    SEARCH_KEY,
    repartition_by_search,
    apply_per_distinct_search,
)
from skillharbor.advice.reach import share, compute_skill_gains
from skillharbor.functions.batches import IdLists
from skillharbor.runtime import Scratch

PATH_STEPS = 20
BROADCAST_ENTRIES = 4_000_000
# Tasks build paths in batches sized to keep the searches-by-offer-groups matrix to about this many cells.
CELLS_AT_ONCE = 2_000_000


def build_career_paths(
    index: MarketIndex, candidates: DataFrame, steps: int = PATH_STEPS
) -> DataFrame:
    """Return each candidate's skills as step 0, then up to ``steps`` skills to learn, with the reach after each.

    Ties are broken by skill name. A step may have zero gain, but a path ends if no offer would match at all.
    """
    build_paths = (
        _build_paths_with_broadcast
        if index.entries <= BROADCAST_ENTRIES
        else _build_paths_with_joins
    )
    paths = apply_per_distinct_search(
        candidates.filter("population > 0"),
        lambda choices: build_paths(index, choices, steps),
    )
    path_skills = paths.select(
        "*", F.posexplode(F.concat("skill_ids", "learned")).alias("place", "skill_id")
    )
    return path_skills.withColumn(
        "step", F.expr("greatest(place - size(skill_ids) + 1, 0)")
    ).select(
        "profile_id",
        index.vocabulary.name(F.col("skill_id")).alias("skill"),
        "step",
        share(F.expr("counts[step]")).alias("reach"),
        share(F.expr("counts[step] - counts[greatest(step - 1, 0)]")).alias("gain"),
    )


def _build_paths_with_joins(
    index: MarketIndex, choices: DataFrame, steps: int
) -> DataFrame:
    """Return each search's ``learned`` ids in order, and the ``counts`` of matching offers before and after each."""
    initial_paths = choices.join(
        compute_skill_gains(index, choices), "choice", "left"
    ).selectExpr(
        *choices.columns,
        "cast(array() as array<int>) as learned",
        "array(coalesce(fitting, 0)) as counts",
        f"array_repeat(0L, {len(index.vocabulary)}) as gains",
        "map_from_arrays(gains.skill_id, gains.offers) as changes",
    )
    paths = _apply_gain_deltas(initial_paths)
    join_unmatched = index.closer_offers("added")
    with Scratch() as scratch:
        for _ in range(steps):
            paths = _extend_paths(
                join_unmatched, repartition_by_search(scratch.advance(paths))
            )
        return scratch.keep(paths.select("choice", "learned", "counts"))


def _apply_gain_deltas(paths: DataFrame) -> DataFrame:
    """Add the ``changes`` map to ``gains``, the additional matches per skill id (null for skills already held)."""
    gain_sql = "if(array_contains(skill_ids, id), null, gain + coalesce(try_element_at(changes, id), 0))"
    return paths.withColumn(
        "gains", F.expr(f"transform(gains, (gain, id) -> {gain_sql})")
    ).drop("changes")


def _extend_paths(join_unmatched: JoinFunction, paths: DataFrame) -> DataFrame:
    """Extend every active path with its highest-gain skill."""
    count_sql = "element_at(counts, -1) + array_max(gains)"
    best_skill_sql = "int(array_position(gains, array_max(gains))) - 1"
    with_next_skill = paths.withColumn(
        "added", F.expr(f"if({count_sql} > 0, array({best_skill_sql}), array())")
    )
    gain_deltas = (
        join_unmatched(with_next_skill.select("choice", *SEARCH_KEY, "added"))
        .filter("short <= 1")
        .withColumn("skill_id", F.explode("offer_ids"))
        .groupBy("choice", "skill_id")
        .agg(F.expr("sum(if(short = 1, weight, -weight)) as change"))
        .groupBy("choice")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(skill_id, change))) as changes"
            )
        )
    )
    updated_columns = {
        "skill_ids": F.expr("skill_ids || added"),
        "learned": F.expr("learned || added"),
        "counts": F.expr(f"counts || array_repeat({count_sql}, size(added))"),
    }
    return _apply_gain_deltas(
        with_next_skill.withColumns(updated_columns).join(gain_deltas, "choice", "left")
    )


def _build_paths_with_broadcast(
    index: MarketIndex, choices: DataFrame, steps: int
) -> DataFrame:
    """Return the same rows as ``_build_paths_with_joins``, using a broadcast copy of the offer groups."""
    num_skills = len(index.vocabulary)
    num_segments = len(index.segments.names)
    broadcast_groups = choices.sparkSession.sparkContext.broadcast(
        index.kinds.drop("pay").toArrow()
    )

    def build_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _PathBuilder(broadcast_groups.value, num_skills, num_segments)
        batch_size = CELLS_AT_ONCE // (len(broadcast_groups.value) + 1) + 1
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield builder.walk(
                    batch.slice(start, batch_size), min(steps, num_skills)
                )

    return choices.mapInArrow(
        build_paths, "choice string, learned array<int>, counts array<bigint>"
    )


class _PathBuilder:
    """Builds paths for a batch of searches inside a task, using an inverted index from skills to offer groups."""

    def __init__(self, kinds: pa.Table, skills: int, segments: int):
        self._segment, self._level, self._weight = map(
            np.array, kinds.select(["segment_id", "offer_level", "weight"])
        )
        self._asked = IdLists(kinds["offer_ids"], skills)
        self._segments = segments
        self._asking = self._asked.transposed()

    def walk(self, choices: pa.RecordBatch, steps: int) -> pa.RecordBatch:
        all_rows = np.arange(len(choices))
        has_skill = IdLists(choices["skill_ids"], self._asked.width).dense()
        in_scope = IdLists(choices["segment_ids"], self._segments).dense()[
            :, self._segment
        ]
        in_scope &= self._level <= choices["seniority"].to_numpy()[:, None]
        shortfall = np.where(
            in_scope, self._asked.lengths // 2 + 1, self._asked.width + 2
        )
        skill_rows, skills = np.nonzero(has_skill)
        groups, positions = self._asking.entries(skills)
        np.subtract.at(shortfall, (skill_rows[positions], groups), 1)
        gains = np.where(
            has_skill,
            -np.inf,
            self._by_skill(len(choices), *np.nonzero(shortfall == 1)),
        )
        learned = np.full((len(choices), steps), -1, np.int32)
        counts = [(shortfall <= 0) @ self._weight]
        for step in range(steps):
            best_skills = gains.argmax(axis=1)
            active_rows = np.flatnonzero(counts[-1] + gains[all_rows, best_skills] > 0)
            counts.append(
                counts[-1] + gains[all_rows, best_skills].clip(min=0).astype(np.int64)
            )
            learned[active_rows, step], gains[active_rows, best_skills[active_rows]] = (
                best_skills[active_rows],
                -np.inf,
            )
            groups, positions = self._asking.entries(best_skills[active_rows])
            search_rows = active_rows[positions]
            remaining = shortfall[search_rows, groups] = (
                shortfall[search_rows, groups] - 1
            )
            gains += self._by_skill(
                len(choices), search_rows[remaining == 1], groups[remaining == 1]
            )
            gains -= self._by_skill(
                len(choices), search_rows[remaining == 0], groups[remaining == 0]
            )
        step_mask = np.column_stack([np.ones(len(choices), bool), learned >= 0])
        list_columns = {
            "learned": _to_list_array(learned, step_mask[:, 1:]),
            "counts": _to_list_array(np.column_stack(counts), step_mask),
        }
        return pa.record_batch({"choice": choices["choice"], **list_columns})

    def _by_skill(
        self, choices: int, search_rows: np.ndarray, kinds: np.ndarray
    ) -> np.ndarray:
        """Count offers by search and required skill, over the given (search, offer group) pairs."""
        (skills, positions), num_skills = self._asked.entries(kinds), self._asked.width
        offer_counts = np.bincount(
            search_rows[positions] * num_skills + skills,
            self._weight[kinds][positions],
            choices * num_skills,
        )
        return offer_counts.reshape(choices, num_skills)


def _to_list_array(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, mask.sum(axis=1).cumsum()), values[mask]
    )
