"""Exact counts of the offers that match a search combined with each of its bundles.

A few extra skills put most offers within reach, so no filter can avoid comparing a search with most offer groups
in its market. Offer groups and searches are therefore partitioned into tiles of bounded size. Within a tile, one
bitwise operation tests 64 groups at once, and the task emits only one count per bundle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.advice.index import OFFER_GROUP_KEY, MarketIndex
from skillharbor.advice.overlap import WORD_BITS
from skillharbor.advice.profiles import SEARCH_KEY
from skillharbor.functions.batches import IdLists
from skillharbor.models.blocks import rebatch_tables
from skillharbor.operators.skew import BucketedFrame, map_bucket_pairs
from skillharbor.runtime import materialize

# Offer groups per block. Words per block times bundles per search should fit in the CPU cache.
BLOCK_KINDS = 2**14
# Approximate tile size, in index entries (offer groups plus their skills) and in bundles.
TILE_ENTRIES = 8_000_000
TILE_BUNDLES = 400_000

_BLOCKS = "segments array<int>, levels array<int>, weights array<double>, needs binary, bits binary"


class _BitsetBlock(NamedTuple):
    """Offer groups packed into words of a single segment, level and weight, with one row of ``bits`` per skill.

    Row n of ``needs`` marks the groups that match given n of their skills. The last row marks all groups.
    """

    segments: np.ndarray
    levels: np.ndarray
    weights: np.ndarray
    needs: np.ndarray
    bits: np.ndarray

    @classmethod
    def of_kinds(cls, kinds: pa.Table, num_skills: int) -> _BitsetBlock:
        """Pack offer groups, using one bit for each power of two in a group's weight. Padding bits never match."""
        skills, (group_indices, powers) = IdLists(
            kinds["offer_ids"], num_skills
        ), _split_into_powers_of_two(kinds["weight"].to_numpy())
        sort_keys = np.array(
            [
                powers,
                *(
                    kinds[name].to_numpy()[group_indices]
                    for name in ("offer_level", "segment_id")
                ),
            ]
        )
        order = np.lexsort(sort_keys)
        group_indices, sort_keys = group_indices[order], sort_keys[:, order]
        run_starts = np.flatnonzero(np.diff(sort_keys, prepend=0).any(axis=0))
        run_lengths = np.diff(run_starts, append=len(group_indices))
        word_counts = -(-run_lengths // WORD_BITS)
        bit_positions = np.arange(len(group_indices)) + np.repeat(
            (word_counts.cumsum() - word_counts) * WORD_BITS - run_starts, run_lengths
        )
        num_rows = skills.lengths.max() // 2 + 2
        min_overlaps = np.full(word_counts.sum() * WORD_BITS, num_rows)
        min_overlaps[bit_positions] = skills.lengths[group_indices] // 2 + 1
        (ids, entries), skill_mask = skills.entries(group_indices), np.zeros(
            (num_skills, min_overlaps.size), bool
        )
        skill_mask[ids, bit_positions[entries]] = True
        weights, levels, segments = np.repeat(
            sort_keys[:, run_starts], word_counts, axis=1
        )
        needs = _pack_bits(min_overlaps <= np.arange(num_rows)[:, None])
        return cls(
            segments.astype(np.int32),
            levels.astype(np.int32),
            weights,
            needs,
            _pack_bits(skill_mask),
        )

    @classmethod
    def of_row(cls, row: dict) -> _BitsetBlock:
        metadata = [np.array(row[name]) for name in cls._fields[:3]]
        bitsets = [
            np.frombuffer(row[name], np.uint64).reshape(-1, len(row["weights"]))
            for name in cls._fields[3:]
        ]
        return cls(*metadata, *bitsets)

    def as_row(self) -> pa.RecordBatch:
        values = *self[:3], self.needs.tobytes(), self.bits.tobytes()
        return pa.record_batch(
            {name: [value] for name, value in zip(self._fields, values, strict=True)}
        )

    def fitting(
        self,
        level: int,
        skill_ids: list[int],
        segment_mask: np.ndarray,
        bundles: np.ndarray,
    ) -> np.ndarray:
        """For each row of ``bundles``, count the matching offers at or below ``level`` in the selected segments."""
        word_indices = np.flatnonzero(
            segment_mask[self.segments] & (self.levels <= level)
        )
        if not len(word_indices):
            return np.zeros(len(bundles))
        if word_indices[-1] - word_indices[0] < len(word_indices):
            word_indices = slice(word_indices[0], word_indices[-1] + 1)
        needs, bits = (
            np.ascontiguousarray(bitsets[:, word_indices])
            for bitsets in (self.needs, self.bits)
        )
        # Row n marks groups at most n skills short of a match; each current or added skill moves its groups to row n - 1.
        by_shortfall = needs.take(
            np.arange(len(skill_ids) + bundles.shape[1] + 1), axis=0, mode="clip"
        )[:, None]
        for skills in (*skill_ids, *bundles.T):
            promoted = by_shortfall[1:] & bits.take(skills, axis=0)
            by_shortfall = np.bitwise_or(promoted, by_shortfall[:-1], out=promoted)
        return np.bitwise_count(by_shortfall[0]) @ self.weights[word_indices]


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def _split_into_powers_of_two(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Decompose positive values into powers of two, returning parallel arrays of source indices and powers."""
    indices = np.arange(len(values))
    remaining = values.astype(float)
    terms = []
    while len(indices):
        powers = np.ldexp(0.5, np.frexp(remaining)[1])
        terms.append((indices, powers))
        indices = indices[remaining > powers]
        remaining = (remaining - powers)[remaining > powers]
    return tuple(map(np.concatenate, zip(*terms, strict=True)))


def kind_blocks(index: MarketIndex) -> DataFrame:
    """Materialize the offer groups as bitset blocks, sorted so that a search can skip most blocks entirely."""
    num_skills = len(index.vocabulary)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offer_groups in rebatch_tables(batches, BLOCK_KINDS):
            yield _BitsetBlock.of_kinds(offer_groups, num_skills).as_row()

    return materialize(
        index.kinds.select(*OFFER_GROUP_KEY, "weight")
        .orderBy(*OFFER_GROUP_KEY)
        .mapInArrow(pack_blocks, _BLOCKS)
    )


def with_matching_offer_counts(
    index: MarketIndex, blocks: DataFrame, searches: DataFrame, size: int
) -> DataFrame:
    """Explode ``bundles`` into one row per ``bundle``, with its matching offer count in ``fitting``.

    ``searches`` should be materialized, and each bundle must contain ``size`` ids.
    """
    segments = np.arange(len(index.segments.names))

    def count_matches(block_table: pa.Table, search_table: pa.Table) -> pa.Table:
        tile_blocks = [_BitsetBlock.of_row(row) for row in block_table.to_pylist()]
        offsets = np.append(
            0, pc.list_value_length(search_table["bundles"]).to_numpy().cumsum()
        )
        bundles = (
            pc.list_flatten(search_table["bundles"], recursive=True)
            .to_numpy()
            .reshape(offsets[-1], size)
        )
        match_counts = np.zeros(len(bundles))
        for search, start, end in zip(
            search_table.select(SEARCH_KEY).to_pylist(), offsets, offsets[1:]
        ):
            criteria = (
                search["seniority"],
                search["skill_ids"],
                np.isin(segments, search["segment_ids"]),
            )
            match_counts[start:end] = sum(
                block.fitting(*criteria, bundles[start:end]) for block in tile_blocks
            )
        return pa.table(
            {
                "choice": search_table["choice"],
                "fitting": pa.ListArray.from_arrays(offsets, match_counts),
            }
        )

    parallelism = searches.sparkSession.sparkContext.defaultParallelism
    bundle_count_row = searches.agg(F.sum(F.size("bundles"))).first()
    num_waves = ceil((bundle_count_row[0] or 1) / (parallelism * TILE_BUNDLES))
    block_buckets = BucketedFrame(
        blocks, F.xxhash64("bits"), index.entries // TILE_ENTRIES + 1
    )
    search_buckets = BucketedFrame(
        searches.select("choice", *SEARCH_KEY, "bundles"),
        F.xxhash64("choice"),
        num_waves * parallelism,
    )
    partial_counts = map_bucket_pairs(
        block_buckets,
        search_buckets,
        count_matches,
        "choice string, fitting array<double>",
    )
    merge_sql = "(sums, share) -> zip_with(sums, share, (so_far, more) -> coalesce(so_far, 0D) + more)"
    total_counts = F.expr(
        f"aggregate(collect_list(fitting), cast(array() as array<double>), {merge_sql}) as counts"
    )
    with_counts = searches.join(
        partial_counts.groupBy("choice").agg(total_counts).hint("merge"), "choice"
    )
    exploded_bundles = F.inline(F.arrays_zip("bundles", "counts")).alias(
        "bundle", "fitting"
    )
    return with_counts.repartition(search_buckets.slices, "choice").select(
        *searches.drop("bundles").columns, exploded_bundles
    )
