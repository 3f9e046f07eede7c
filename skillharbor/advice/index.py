"""Market index for matching candidates to offers.

An offer *matches* a candidate if it is in a selected segment, is at or below their level, and they have
strictly more than half of its skills. *Reach* is the fraction of offers in the selected segments that match.
Offers with the same segment, level and skills are first aggregated into weighted *offer groups* (``kinds``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.advice.overlap import (
    BROADCAST_POSTINGS,
    OverlapJoin,
    JoinFunction,
    count_entries,
)
from skillharbor.advice.profiles import Segments, has_valid_seniority, normalize_skills
from skillharbor.functions.literals import complex_literal
from skillharbor.functions.sampling import uniform_draw
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.operators.market import ServingMarket
from skillharbor.operators.skew import top_k_per_key
from skillharbor.runtime import collect_bounded, materialize

# Sampling this many offers per segment keeps the standard error of a reach estimate below 0.006.
OFFER_SAMPLE_SIZE = 8_000
OFFER_GROUP_KEY = ("segment_id", "offer_level", "offer_ids")


def _offer_group_columns(segments: Segments, vocabulary: Vocabulary) -> list[Column]:
    columns = (
        segments.id_of(F.col("segment")),
        F.col("seniority"),
        vocabulary.ids(F.col("skills")),
    )
    return [
        column.alias(name)
        for column, name in zip(columns, OFFER_GROUP_KEY, strict=True)
    ]


@dataclass(frozen=True)
class MarketIndex:
    """An index of a market's offer groups.

    ``entries`` is an upper bound on the number of groups plus their skills, and determines what is broadcast.
    """

    vocabulary: Vocabulary
    segments: Segments
    overlap: OverlapJoin
    kinds: DataFrame
    entries: int

    @classmethod
    def of(cls, market: ServingMarket) -> MarketIndex:
        index = cls._collapsing(market, Segments.of(market.offers))
        return index if index.entries <= BROADCAST_POSTINGS else index.stored()

    @classmethod
    def sampled(
        cls, market: ServingMarket, seed: int, per_segment: int = OFFER_SAMPLE_SIZE
    ) -> MarketIndex:
        """Build a bounded-size index from a reweighted stratified sample. Small segments are kept in full."""
        segments = Segments.of(market.offers)
        strides = (segments.sizes.sum(axis=1) // per_segment).clip(min=1)
        stride = complex_literal(strides.tolist(), "array<bigint>")[
            segments.id_of(F.col("segment"))
        ]
        sampled_offers = market.offers.filter(
            uniform_draw(F.col("job_id"), "sample", seed) * stride < 1
        )
        index = cls._collapsing(
            replace(market, offers=sampled_offers), segments
        ).stored()
        # Reweight by the actual sample size, or its random variation would add noise to every estimate.
        counts = dict(
            collect_bounded(index.kinds.groupBy("segment_id").sum("weight"), "segments")
        )
        scales = [
            size / counts.get(segment, 1)
            for segment, size in enumerate(segments.sizes.sum(axis=1).tolist())
        ]
        scale = complex_literal(scales, "array<double>")[F.col("segment_id")]
        return replace(
            index,
            kinds=index.kinds.withColumns(
                {name: scale * F.col(name) for name in ("weight", "pay")}
            ),
        )

    @classmethod
    def _collapsing(cls, market: ServingMarket, segments: Segments) -> MarketIndex:
        vocabulary = market.features.vocabulary
        grouped = market.offers.groupBy(*_offer_group_columns(segments, vocabulary))
        offer_groups = grouped.agg(
            F.count("*").alias("weight"), F.sum("salary_mean").alias("pay")
        )
        return cls(
            vocabulary,
            segments,
            OverlapJoin(market.features.rarity),
            offer_groups,
            segments.entries,
        )

    def stored(self) -> MarketIndex:
        """Return the index with materialized offer groups and an exact entry count, for reuse or a large market."""
        offer_groups = materialize(self.kinds)
        return replace(self, kinds=offer_groups, entries=count_entries(offer_groups))

    def of_single_offers(
        self, offers: DataFrame, max_per_group: int, order: Sequence[Column | str]
    ) -> MarketIndex:
        """Build an index of this market's individual ``offers``, keeping the first ``max_per_group`` of each group."""
        encoded = offers.select(
            "job_id",
            "category",
            "salary_mean",
            *_offer_group_columns(self.segments, self.vocabulary),
        )
        return replace(
            self,
            kinds=top_k_per_key(encoded, max_per_group, OFFER_GROUP_KEY, order).drop(
                "place"
            ),
        ).stored()

    def candidates(self, profiles: DataFrame) -> DataFrame:
        """Return valid profiles with their in-vocabulary skills and selected market segments."""
        scoped = self.segments.scope(
            normalize_skills(profiles.filter(has_valid_seniority()), self.vocabulary)
        )
        return scoped.select(
            "profile_id", "seniority", "skill_ids", "segment_ids", "population"
        )

    def near_offers(self, searches: DataFrame, slack: int) -> DataFrame:
        """Join searches to the offer groups that would match with at most ``slack`` additional skills.

        A search has ``seniority``, ``skill_ids`` and ``segment_ids``. ``short`` is the number of additional
        skills it needs to match the group, and is 0 or less if the group already matches.
        """
        min_overlap = F.col("majority") - slack
        pairs = self._pairing(
            min_overlap <= 0,
            F.size("offer_ids") - self.overlap.rarer_skills() >= min_overlap,
        )(searches)
        return pairs.withColumn(
            "short", F.col("majority") - self.overlap.shared_skills()
        ).filter(f"short <= {slack}")

    def closer_offers(self, added_col: str) -> JoinFunction:
        """Return a function that joins searches to unmatched offer groups requiring a skill id in ``added_col``.

        Only the added skills are looked up. ``short`` is the number of skills still needed after adding them.
        """
        join_offers = self._pairing(F.lit(False), F.lit(True))
        prior_shortfall = F.col("majority") - self.overlap.shared_skills("held")

        def join_unmatched(searches: DataFrame) -> DataFrame:
            with_held_bits = self.overlap.with_bits(
                searches.withColumnRenamed("skill_ids", "held_ids"), "held"
            )
            unmatched = join_offers(
                with_held_bits.withColumn("skill_ids", F.col(added_col))
            ).filter(prior_shortfall > 0)
            return unmatched.withColumn(
                "short", prior_shortfall - self.overlap.shared_skills()
            )

        return join_unmatched

    def _pairing(self, needs_no_overlap: Column, in_prefix: Column) -> JoinFunction:
        offer_groups = self.kinds.withColumn(
            "majority", F.expr("size(offer_ids) div 2 + 1")
        )
        postings = self.overlap.postings(offer_groups, needs_no_overlap, in_prefix)
        join_offers = self.overlap.pairs_with(postings, self.entries, ["segment_id"])
        segment = F.explode("segment_ids")
        return lambda searches: join_offers(
            searches.withColumn("segment_id", segment)
        ).filter("offer_level <= seniority")
