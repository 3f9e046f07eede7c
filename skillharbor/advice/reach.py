"""Compute candidates' reach (the share of offers they match) and the skills or skill pairs that increase it most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.advice.index import MarketIndex
from skillharbor.advice.profiles import apply_per_distinct_search
from skillharbor.functions.seniority import LEVELS, all_levels
from skillharbor.operators.skew import top_k_per_key

DEFAULT_TOP_PAIRS = 10
DEFAULT_TOP_OFFERS = 10
# Sentinel id for offers that already match, so they are counted in the same aggregation as per-skill gains.
NO_SKILL = -1


def share(offer_count: Column | str) -> Column:
    """Return an offer count as a fraction of the candidate's ``population``, or null if that is zero."""
    return F.try_divide(offer_count, "population")


def count_matching_offers(index: MarketIndex, searches: DataFrame) -> DataFrame:
    """Count matching offers per search as ``fitting``. Searches with no matches are omitted."""
    return (
        index.near_offers(searches, slack=0)
        .groupBy("choice")
        .agg(F.sum("weight").alias("fitting"))
    )


def compute_skill_gains(index: MarketIndex, searches: DataFrame) -> DataFrame:
    """Compute each search's match count (``fitting``) and per-skill ``gains``, largest first.

    An offer that is one skill short of matching counts towards each of its skills that the candidate lacks,
    so a single join scores every skill. Searches with no matches or near matches are omitted.
    """
    near_matches = index.near_offers(searches, slack=1)
    exploded_df = near_matches.withColumn(
        "skill_id", F.expr(f"explode(if(short > 0, offer_ids, array({NO_SKILL})))")
    )
    missing_skills = exploded_df.filter("not array_contains(skill_ids, skill_id)")
    counts_df = missing_skills.groupBy("choice", "skill_id").agg(
        F.sum("weight").alias("offers")
    )
    gain_sql = (
        f"if(skill_id = {NO_SKILL}, null, struct(-offers as order, skill_id, offers))"
    )
    return counts_df.groupBy("choice").agg(
        F.expr(f"sum(if(skill_id = {NO_SKILL}, offers, 0)) as fitting"),
        F.expr(f"sort_array(collect_list({gain_sql})) as gains"),
    )


def reach(index: MarketIndex, candidates: DataFrame) -> DataFrame:
    """Return each candidate's population, matching offer count and reach."""
    counts_df = apply_per_distinct_search(
        candidates, lambda searches: count_matching_offers(index, searches), how="left"
    )
    # Cap the count: in a sampled index, rounding can push the sum of weights above the population.
    match_count = F.expr("least(coalesce(fitting, 0), population)")
    return counts_df.select(
        "profile_id",
        "population",
        match_count.alias("fitting"),
        share(match_count).alias("reach"),
    )


def compute_reach_by_level(index: MarketIndex, candidates: DataFrame) -> DataFrame:
    """Compute the reach and mean matching-offer salary that each candidate would have at each of the nine levels."""

    def aggregate_by_offer_level(searches: DataFrame) -> DataFrame:
        matches = index.near_offers(
            searches.withColumn("seniority", F.lit(LEVELS[-1])), slack=0
        )
        totals = matches.groupBy("choice", "offer_level").agg(
            F.sum("weight").alias("offers"), F.sum("pay").alias("pay")
        )
        sorted_totals = F.expr(
            "sort_array(collect_list(struct(offer_level, offers, pay))) as cells"
        )
        return totals.groupBy("choice").agg(sorted_totals)

    levels_df = apply_per_distinct_search(
        candidates, aggregate_by_offer_level, ("skill_ids", "segment_ids"), "left"
    ).select(
        "profile_id",
        "population",
        F.expr("coalesce(cells, array()) as cells"),
        F.explode(all_levels()).alias("seniority"),
    )

    def sum_over_levels(metric: str, initial_value: str, comparison: str) -> Column:
        filter_sql = f"filter(cells, cell -> cell.offer_level {comparison} seniority)"
        return F.expr(
            f"aggregate({filter_sql}, {initial_value}, (total, cell) -> total + cell.{metric})"
        )

    match_count = sum_over_levels("offers", "0L", "<=")
    return levels_df.select(
        "profile_id",
        "seniority",
        match_count.alias("fitting"),
        share(match_count).alias("reach"),
        share(sum_over_levels("offers", "0L", "=")).alias("gain"),
        F.try_divide(sum_over_levels("pay", "0D", "<="), match_count).alias(
            "avg_salary"
        ),
    )


def next_skills(index: MarketIndex, candidates: DataFrame) -> DataFrame:
    """Return every skill that would add matching offers for each candidate, ranked by offers gained."""
    gains = apply_per_distinct_search(
        candidates, lambda searches: compute_skill_gains(index, searches)
    )
    return gains.select("*", F.posexplode("gains").alias("place", "won")).select(
        "profile_id",
        index.vocabulary.name(F.col("won.skill_id")).alias("skill"),
        F.expr("place + 1 as skill_rank"),
        F.expr("won.offers as offers_gained"),
        share(F.expr("fitting + won.offers")).alias("reach"),
        share("won.offers").alias("gain"),
    )


def find_best_next_skill(index: MarketIndex, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate with their reach and the top-ranked skill from ``next_skills``, if any."""
    gains = apply_per_distinct_search(
        candidates, lambda searches: compute_skill_gains(index, searches), how="left"
    )
    best_gain = F.get("gains", 0)
    match_count = F.expr("coalesce(fitting, 0)")
    return gains.select(
        "profile_id",
        share(match_count).alias("reach"),
        index.vocabulary.name(best_gain["skill_id"]).alias("best_skill"),
        share(match_count + best_gain["offers"]).alias("best_reach"),
    )


def find_top_skill_pairs(
    index: MarketIndex, candidates: DataFrame, top_k: int = DEFAULT_TOP_PAIRS
) -> DataFrame:
    """Return each candidate's ``top_k`` pairs of new skills, ranked by combined offers gained.

    A pair's gain is the sum of its single-skill gains, minus the double-counted offers that are one skill short
    and list both skills, plus the offers that are two skills short and list both. These terms are aggregated into
    a sparse skill-by-skill matrix per search, each single-skill gain is added to its row, and the top entries are kept.
    """

    def rank_pairs(searches: DataFrame) -> DataFrame:
        terms = (
            index.near_offers(searches, slack=2)
            .withColumn(
                "offer_ids", F.expr(f"if(short > 0, offer_ids, array({NO_SKILL}))")
            )
            .withColumn("a", F.explode("offer_ids"))
            .filter("not array_contains(skill_ids, a)")
            .withColumn("b", F.explode("offer_ids"))
            .filter(
                "(a < b or a = b and short < 2) and not array_contains(skill_ids, b)"
            )
        )
        signed_sum = F.expr("sum(if(short = 1 and a < b, -weight, weight)) as offers")
        matrix_df = terms.groupBy("choice", "skill_ids", "a", "b").agg(signed_sum)
        other_ids = F.array_except(
            index.vocabulary.all_ids(), F.array_append("skill_ids", F.col("a"))
        )
        paired_ids = F.when(F.expr(f"a = b and a != {NO_SKILL}"), other_ids).otherwise(
            F.array("b")
        )
        pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        gains = (
            matrix_df.withColumn("b", F.explode(paired_ids))
            .groupBy("choice", *pair)
            .agg(F.sum("offers").alias("offers"))
        )
        # The sentinel row for already matching offers sorts first, so keep one extra row.
        sort_cols = F.col("a") != NO_SKILL, F.desc("offers"), "a", "b"
        return (
            top_k_per_key(gains.filter("offers > 0"), top_k + 1, ["choice"], sort_cols)
            .groupBy("choice")
            .agg(
                F.expr(f"sum(if(a = {NO_SKILL}, offers, 0)) as fitting"),
                F.expr(
                    f"sort_array(collect_list(struct(place, a, b, offers)) filter (where a != {NO_SKILL})) as pairs"
                ),
            )
        )

    top_pairs = F.posexplode(F.slice("pairs", 1, top_k)).alias("place", "pair")
    return (
        apply_per_distinct_search(candidates, rank_pairs)
        .select("*", top_pairs)
        .select(
            "profile_id",
            F.expr("place + 1 as pair_rank"),
            index.vocabulary.name(F.col("pair.a")).alias("skill_a"),
            index.vocabulary.name(F.col("pair.b")).alias("skill_b"),
            F.expr("pair.offers as offers_gained"),
            share(F.expr("fitting + pair.offers")).alias("reach"),
        )
    )


def find_top_paying_offers(
    index: MarketIndex,
    offers: DataFrame,
    candidates: DataFrame,
    top_k: int = DEFAULT_TOP_OFFERS,
) -> DataFrame:
    """Return each candidate's ``top_k`` highest-paying matches among the indexed ``offers``, with missing skills."""
    sort_cols = F.desc("salary_mean"), "job_id"
    offer_index = index.of_single_offers(offers, top_k, sort_cols)

    def rank_offers(searches: DataFrame) -> DataFrame:
        matches = offer_index.near_offers(searches, slack=0)
        offer_details = matches.select(
            "choice", "job_id", "category", "offer_level", "salary_mean", "offer_ids"
        )
        return top_k_per_key(offer_details, top_k, ["choice"], sort_cols)

    return apply_per_distinct_search(candidates, rank_offers).select(
        "profile_id",
        F.col("place").alias("offer_rank"),
        "job_id",
        "category",
        F.col("offer_level").alias("seniority"),
        "salary_mean",
        index.vocabulary.named(F.array_except("offer_ids", "skill_ids")).alias(
            "missing_skills"
        ),
    )
