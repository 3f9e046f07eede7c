"""Jobs that transform the star schema into cleaned market data, features and modelling sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.operators import (
    features,
    flags,
    outliers,
    quality,
    segments,
    splits,
    star,
    tokens,
)
from skillharbor.operators.features import FeatureSet
from skillharbor.operators.market import ModellingSets, remove_salary_outliers
from skillharbor.operators.outliers import HIGHEST_SALARY, LOWEST_SALARY, SalaryBounds
from skillharbor.plans import inputs
from skillharbor.runtime import collect_bounded, materialize
from skillharbor.sources.store import Store


def load_star_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the star schema to CSV and denormalise the exported files into complete, valid skill facts."""
    return star.build_skill_facts(
        inputs.read_star(spark, source).write_csv(Store.for_output(spark, target))
    )


def market_offers(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per valid offer with its category, segment, seniority, salary midpoint and distinct skills."""
    return star.market_offers(inputs.read_star(spark, source))


def offer_tokens(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Unpivot each offer's skills, seniority and category into tokens, and save the distinct categories."""
    tokens_df = materialize(star.build_offer_tokens(inputs.read_star(spark, source)))
    categories = (
        tokens_df.filter(F.col("kind") == "category")
        .select(F.col("token").alias("category"))
        .distinct()
    )
    Store.for_output(spark, target).replace("categories", categories)
    return tokens_df


def token_penetration(
    spark: SparkSession, source: str, cutoff: float = 0.0
) -> DataFrame:
    """Return the share of offers containing each token, excluding languages and shares below ``cutoff``."""
    return tokens.compute_penetration(
        materialize(
            star.build_offer_tokens(inputs.read_star(spark, source)).drop("salary_mean")
        ),
        cutoff,
    )


def sorted_token_page(
    spark: SparkSession, source: str, offset: int = 90, size: int = 20
) -> DataFrame:
    """Return one page of the token table, sorted by offer, kind and token."""
    return tokens.paginate(
        star.build_offer_tokens(inputs.read_star(spark, source)),
        ["job_id", "kind", "token"],
        offset,
        size,
    )


def category_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's offer count, standard segment and segment assigned in the star schema."""
    return segments.summarize_segments(market_offers(spark, source))


def segment_flags(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each offer's segment as one-hot columns, and return the flags with the decoded segment name."""
    tables = inputs.read_star(spark, source)
    distinct_segments = tables.dim_categories.select("segment").dropna().distinct()
    vocabulary = Vocabulary(
        row.segment for row in collect_bounded(distinct_segments, "segments")
    )
    offers = star.market_offers(tables).selectExpr(
        "job_id", "category", "array_compact(array(segment)) as segments"
    )
    encoded_offers = Store.for_output(spark, target).replace(
        "segment_flags", flags.encode_flags(offers, "segments", vocabulary)
    )
    return flags.decode(encoded_offers)


def widen_skill_flags(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new offers in per-segment batches, adding a column per frequent skill, and return flag value counts."""
    table = Store.for_output(spark, target).loads("skill_flags")
    offers = market_offers(spark, source)
    if table.complete_loads():
        offers = offers.join(table.read(), "job_id", "left_anti")
    offers = materialize(offers)
    table.write_all(flags.build_segment_batches(offers) or [offers.select("job_id")])
    return flags.count_flag_values(table.read())


def salary_bounds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    lowest: float = LOWEST_SALARY,
    highest: float = HIGHEST_SALARY,
) -> DataFrame:
    """Fit and save salary outlier bounds at three standard deviations from each seniority level's mean."""
    return SalaryBounds.fit(market_offers(spark, source), (lowest, highest)).save(
        Store.for_output(spark, target)
    )


def trimmed_offers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    lowest: float = LOWEST_SALARY,
    highest: float = HIGHEST_SALARY,
) -> DataFrame:
    """Return the offers within the salary bounds, and write the number removed by each filter."""
    offers = inputs.offers(spark, source)
    bounds = SalaryBounds.fit(offers, (lowest, highest))
    Store.for_output(spark, target).replace("trim_report", bounds.report(offers))
    return bounds.trim(offers)


def cleaning_funnel(
    spark: SparkSession,
    source: str,
    lowest: float = LOWEST_SALARY,
    highest: float = HIGHEST_SALARY,
) -> DataFrame:
    """Count the exported offers rejected by each cleaning rule and those that remain."""
    return outliers.build_cleaning_funnel(
        materialize(
            star.get_job_rejection_reasons(inputs.read_star(spark, source)).drop(
                "job_id"
            )
        ),
        (lowest, highest),
    )


def offer_split(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    split_seed: int = splits.SPLIT_SEED,
    fold_seed: int = splits.FOLD_SEED,
) -> DataFrame:
    """Write offers and tokens partitioned by train/validation/test split, and return each offer's split and fold."""
    tables = inputs.read_star(spark, source)
    outputs = Store.for_output(spark, target)
    offers = materialize(star.market_offers(tables))
    split_tables = {
        "split_offers": splits.with_fold(
            splits.with_split(offers, split_seed), fold_seed
        ),
        "split_tokens": splits.with_split(star.build_offer_tokens(tables), split_seed),
    }
    saved_offers = outputs.replace_all(split_tables, partition_by="split")[
        "split_offers"
    ]
    quality.require_no_violations(
        quality.find_key_violations(saved_offers, "job_id", "split_offers.job_id"),
        quality.find_orphan_keys(
            offers, saved_offers, "job_id", "market_offers.job_id"
        ),
    )
    return saved_offers.select("job_id", "split", "fold")


def feature_selection(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    k: int = features.NUM_SELECTED_FEATURES,
) -> DataFrame:
    """Select and save the ``k`` features most correlated with salary, plus a fixed list of popular skills."""
    selected_features = features.select_features(
        features.compute_feature_statistics(inputs.load_trimmed_offers(spark, source)),
        k,
    )
    return Store.for_output(spark, target).replace(
        "selected_features", selected_features.orderBy("feature")
    )


def feature_popularity(
    spark: SparkSession, source: str, left_out: int = 50
) -> DataFrame:
    """Compare demand for the selected skills with demand for the ``left_out`` most popular unselected skills."""
    return features.compute_skill_popularity(
        features.compute_feature_statistics(inputs.load_trimmed_offers(spark, source)),
        left_out=left_out,
    )


def serving_market(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    lowest: float = LOWEST_SALARY,
    highest: float = HIGHEST_SALARY,
) -> DataFrame:
    """Publish the market dataset used to serve recommendations, along with its vocabulary."""
    return inputs.serving_market(spark, source, (lowest, highest)).save(
        Store.for_output(spark, target)
    )


def incidence_matrix(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all offers with one 0/1 column per vocabulary skill, and return the flags as arrays."""
    offers = inputs.offers(spark, source)
    vocabulary = FeatureSet.select(remove_salary_outliers(offers)).vocabulary
    encoded_offers = flags.encode_flags(
        offers.select("job_id", "seniority", "salary_mean", "skills"),
        "skills",
        vocabulary,
    )
    return flags.decode_flags(
        Store.for_output(spark, target).replace("incidence_matrix", encoded_offers)
    )


def scaled_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return standardised features for the serving dataset, and save the scaling parameters for use on other offers."""
    market = inputs.serving_market(spark, source)
    market.features.save(Store.for_output(spark, target))
    return market.features.with_scaled(market.offers).select("job_id", "scaled")


def prepare_training_data(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write cleaned train, validation and test sets, fitting bounds and features without test data to avoid leakage."""
    outputs = Store.for_output(spark, target)
    split_offers = splits.with_fold(splits.with_split(market_offers(spark, source)))
    offers = outputs.replace("split_offers", split_offers, partition_by="split")
    datasets = ModellingSets.fit(offers).save_state(outputs.within("training_state"))
    cleaned_tables = {
        f"{split_name}_set": datasets.features.with_scaled(
            datasets.features.restrict(datasets.kept(split_name))
        )
        for split_name in (splits.TRAIN, splits.VALIDATION, splits.TEST)
    }
    combined_offers = quality.union_all(cleaned_tables.values()).drop("scaled")
    outputs.replace_all(
        {
            **cleaned_tables,
            "all_sets": combined_offers,
            "trim_report": datasets.bounds.report(offers, "split"),
        }
    )
    return datasets.overview().select(
        "job_id", "split", "kept", "seniority", "salary_mean", "skills"
    )
