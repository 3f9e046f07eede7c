"""Exact k-nearest-neighbour search over offers, without a cross join of candidates and offers.

With standardised features, a skill's *weight* is 1 / variance. Within one level, an offer's squared
distance from a candidate is its own weight minus twice their shared weight, plus a constant.
The search uses three pruning rules, none of which can discard a true neighbour:

- To be closer than its level's ``k`` lowest-weight offers, an offer must share half of its excess weight.
- The ``k`` lowest-weight offers for each skill form a small seed set, and the true neighbours lie
  within the *radius* of the ``k`` nearest seeds.
- If an offer shares none of the candidate's rarest skills, their weight is a lower bound on its distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skillharbor.advice.overlap import ANY_SKILL, OverlapJoin, count_entries
from skillharbor.advice.profiles import LEVEL_AND_SKILLS, apply_per_distinct_search
from skillharbor.functions.literals import complex_literal
from skillharbor.functions.seniority import LEVELS
from skillharbor.models.neighbours import DISTANCE_STEP, NEIGHBOURS
from skillharbor.operators.market import ServingMarket
from skillharbor.operators.skew import top_k_per_key
from skillharbor.runtime import collect_bounded, run_concurrently, materialize


def _kth_smallest_weights(offers: DataFrame, num_skills: int, k: int) -> Column:
    """Return an array of the ``k``-th smallest offer weights at a row's ``offer_level``: overall, then per skill."""
    exploded = offers.selectExpr(
        "offer_level", "weight", f"explode(array_append(offer_ids, {ANY_SKILL})) as key"
    )
    kth_weights = (
        top_k_per_key(exploded, k, ["offer_level", "key"], ["weight"])
        .groupBy("offer_level", "key")
        .max("weight")
    )
    thresholds = np.zeros((len(LEVELS), num_skills + 1))
    for level, key, weight in collect_bounded(kth_weights, "levels and skills"):
        thresholds[level - LEVELS[0], key - ANY_SKILL] = weight + 2 * DISTANCE_STEP
    return complex_literal(thresholds.tolist(), "array<array<double>>")[
        F.col("offer_level") - LEVELS[0]
    ]


def find_nearest_offers(
    market: ServingMarket, candidates: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each candidate's ``k`` nearest offers as ``neighbours``, and their mean ``salary``."""
    features = market.features
    overlap = OverlapJoin(market.features.rarity)
    level_weight, *skill_weights = (features.scales**2).tolist()
    weights = complex_literal(skill_weights, "array<double>")
    rarity = complex_literal(features.rarity.tolist(), "array<int>")

    def sum_weights(ids: Column | str) -> Column:
        return F.aggregate(ids, F.lit(0.0), lambda total, skill: total + weights[skill])

    offer_ids = features.vocabulary.ids(F.col("skills")).alias("offer_ids")
    encoded = market.offers.select(
        "job_id", "salary_mean", F.col("seniority").alias("offer_level"), offer_ids
    )
    top_per_group = top_k_per_key(
        encoded, k, ["offer_level", "offer_ids"], ["job_id"]
    ).drop("place")
    offers = materialize(top_per_group.withColumn("weight", sum_weights("offer_ids")))
    num_entries, thresholds = run_concurrently(
        offers.sparkSession,
        lambda: count_entries(offers),
        lambda: _kth_smallest_weights(offers, len(skill_weights), k),
    )

    key, weight = F.col("key"), F.col("weight")
    min_shared_weight = (weight - thresholds[0]) / 2
    suffix_ids = F.filter("offer_ids", lambda skill: rarity[skill] >= rarity[key])
    postings = overlap.postings(
        offers, min_shared_weight <= 0, sum_weights(suffix_ids) >= min_shared_weight
    )
    seed_postings = postings.filter(weight <= thresholds[key - ANY_SKILL])

    unshared_weight = (
        F.col("own_weight")
        + weight
        - 2 * overlap.shared_weight(np.array(skill_weights))
    )
    distance = F.rint(
        (level_weight * F.expr("pow(seniority - offer_level, 2)") + unshared_weight)
        / DISTANCE_STEP
    )
    lower_bound = (
        sum_weights(
            F.filter("skill_ids", lambda skill: rarity[skill] < F.get(rarity, key))
        )
        / DISTANCE_STEP
    )

    def group_nearest(pairs: DataFrame) -> GroupedData:
        with_distance = pairs.withColumn("distance", distance)
        return top_k_per_key(
            with_distance, k, ["choice"], ["distance", "job_id"]
        ).groupBy("choice")

    def find_neighbours(distinct_searches: DataFrame) -> DataFrame:
        searches = distinct_searches.withColumn("own_weight", sum_weights("skill_ids"))
        radii = group_nearest(
            overlap.pairs_with(seed_postings, num_entries)(searches)
        ).agg((F.max("distance") + 1).alias("radius"))
        pairs = overlap.pairs_with(postings, num_entries)(
            searches.join(radii, "choice")
        )
        return group_nearest(
            pairs.filter(
                (lower_bound <= F.col("radius")) & (distance <= F.col("radius"))
            )
        ).agg(
            F.expr(
                "sort_array(collect_list(struct(place, job_id))).job_id as neighbours"
            ),
            F.expr("avg(salary_mean) as salary"),
        )

    return apply_per_distinct_search(
        candidates, find_neighbours, LEVEL_AND_SKILLS
    ).select("profile_id", "neighbours", "salary")
