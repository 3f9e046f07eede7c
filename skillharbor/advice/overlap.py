"""Set-similarity join between offers and skill sets, using prefix filtering (Chaudhuri et al., 2006).

If an offer's most common skills are too few to meet the required overlap, any set that meets it
must contain one of the offer's rarer skills. Offers are therefore indexed by those rare skills only, and
looked up with an equi-join on the skill. Each pair is kept only at its rarest shared skill, so no
deduplication is needed. Both sides encode their skills as bitsets, so that check takes a few
instructions in generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal
from skillharbor.operators.skew import prepare_tiled_join

# Wildcard join key for offers that require no overlap. Every search probes it.
ANY_SKILL = -1
WORD_BITS = 64
BROADCAST_POSTINGS = 1_000_000
TILE_ROWS = 10_000

# Takes a DataFrame of searches and returns (search, offer) pairs.
JoinFunction = Callable[[DataFrame], DataFrame]


def count_entries(offers: DataFrame) -> int:
    """Count the offers plus their skills, an upper bound on the number of postings."""
    return offers.selectExpr("sum(size(offer_ids) + 1)").first()[0] or 0


class OverlapJoin:
    """Joins offers (``offer_ids``) to searches (``skill_ids``) by overlap. ``rarity`` ranks each id, rarest first."""

    def __init__(self, rarity: np.ndarray):
        self._words = range(len(rarity) // WORD_BITS + 1)
        is_rarer = np.zeros((len(rarity) + 1, len(self._words) * WORD_BITS), bool)
        is_rarer[1:, : len(rarity)] = rarity < rarity[:, None]
        self._rarer_bits = (
            np.packbits(is_rarer, axis=1, bitorder="little").view("<i8").T.tolist()
        )

    def postings(
        self, offers: DataFrame, needs_no_overlap: Column, in_prefix: Column
    ) -> DataFrame:
        """Index each offer by every ``key`` skill that is ``in_prefix``, or by ANY_SKILL if it ``needs_no_overlap``."""
        keys = F.when(needs_no_overlap, F.array(F.lit(ANY_SKILL))).otherwise(
            F.col("offer_ids")
        )
        rarer_masks = {
            f"rarer_{word}": complex_literal(bits, "array<bigint>")[
                F.col("key") - ANY_SKILL
            ]
            for word, bits in enumerate(self._rarer_bits)
        }
        exploded = (
            self.with_bits(offers, "offer")
            .withColumn("key", F.explode(keys))
            .withColumns(rarer_masks)
        )
        return exploded.filter(
            F.when(F.col("key") == ANY_SKILL, True).otherwise(in_prefix)
        )

    def pairs_with(
        self, postings: DataFrame, max_postings: int, on: Sequence[str] = ()
    ) -> JoinFunction:
        """Return a function that joins searches to postings by skill and the ``on`` columns, emitting each pair once.

        The postings are broadcast if ``max_postings``, an upper bound on their count, is small enough. Otherwise they
        are prepared once for tiled joins, which split both sides to spread a skewed skill key across many tasks.
        """
        join_keys = [*on, "key"]
        tiled_join = (
            None
            if max_postings <= BROADCAST_POSTINGS
            else prepare_tiled_join(postings, join_keys, TILE_ROWS)
        )

        def join_offers(searches: DataFrame) -> DataFrame:
            key = F.explode(F.array_append("skill_ids", ANY_SKILL))
            probes = self.with_bits(searches, "skill").withColumn("key", key)
            joined = (
                tiled_join(probes)
                if tiled_join
                else probes.join(F.broadcast(postings), join_keys)
            )
            return joined.filter(self.in_all("offer", "skill", "rarer") == 0)

        return join_offers

    def rarer_skills(self) -> Column:
        """For a posting, count the offer's skills that are rarer than the key."""
        return self.in_all("offer", "rarer")

    def shared_skills(self, name: str = "skill") -> Column:
        """For a joined pair, count the offer's skills in the bitset ``name``, by default the search's skills."""
        return self.in_all("offer", name)

    def shared_weight(self, weights: np.ndarray) -> Column:
        """For a joined pair, sum the weights of the shared skills, using one lookup table per eight skills."""
        weights_by_byte = np.pad(weights, (0, -len(weights) % 8)).reshape(-1, 8)
        patterns = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        total = F.lit(0.0)
        for byte, sums in enumerate(weights_by_byte @ patterns.T):
            word, shift = divmod(8 * byte, WORD_BITS)
            pattern = F.expr(
                f"int(shiftright(offer_{word} & skill_{word}, {shift}) & 255)"
            )
            total += F.get(complex_literal(sums.tolist(), "array<double>"), pattern)
        return total

    def with_bits(self, df: DataFrame, name: str) -> DataFrame:
        """Encode ``<name>_ids`` as a bitset, adding one column per word: ``<name>_0``, ``<name>_1`` and so on."""

        def build_word_sql(word: int) -> str:
            bit_sql = (
                f"if(id div {WORD_BITS} = {word}, shiftleft(1L, id % {WORD_BITS}), 0L)"
            )
            # Make the word non-nullable, or the optimizer evaluates it again in a null check.
            return f"coalesce(aggregate({name}_ids, 0L, (bits, id) -> bits | {bit_sql}), 0L) as {name}_{word}"

        return df.selectExpr("*", *map(build_word_sql, self._words))

    def in_all(self, *bitset_names: str) -> Column:
        """Count the skills in the intersection of the named bitsets."""
        intersections = (
            " & ".join(f"{name}_{word}" for name in bitset_names)
            for word in self._words
        )
        return F.expr(" + ".join(f"bit_count({bits})" for bits in intersections))
