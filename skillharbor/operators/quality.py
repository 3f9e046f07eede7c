"""Table profiling, duplicate audits and key constraint checks. Parquet does not enforce keys, so the jobs do."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.operators.skew import lookup_join, number_rows

APPENDED = "appended"
MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when a table violates a constraint required for publishing."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame."""
    n_rows = F.count("*").alias("n_rows")
    return union_all(
        df.agg(F.lit(name).alias("name"), n_rows) for name, df in tables.items()
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's position, data type, row count and null count, computed in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_nulls"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def count_links_per_category(job_links: DataFrame) -> DataFrame:
    """Count link rows per category. Rows with a null category form a group with a count of 0."""
    return job_links.groupBy("category").agg(F.count("category").alias("n_links"))


def rank_categories(job_links: DataFrame) -> DataFrame:
    """Return ``count_links_per_category`` with a ``category_rank`` by descending link count."""
    ranked = number_rows(
        count_links_per_category(job_links),
        [F.desc("n_links"), "category"],
        "category_rank",
    )
    return ranked.withColumn("category_rank", F.col("category_rank").cast("int"))


def duplicate_links(job_links: DataFrame) -> DataFrame:
    """Return duplicate ``(job_id, job_link)`` pairs with their counts, ignoring null IDs."""
    counts = (
        job_links.filter(F.isnotnull("job_id"))
        .groupBy("job_id", "job_link")
        .agg(F.count("*").alias("n_copies"))
    )
    return counts.filter(F.col("n_copies") > 1)


def get_duplicate_details(job_links: DataFrame) -> DataFrame:
    """Return all link rows for job IDs with duplicates, repeated once per duplicated link of that ID."""
    duplicates = duplicate_links(job_links).drop("job_link")
    return lookup_join(
        job_links.select("job_id", "job_link", "category"), duplicates, "job_id"
    )


def find_key_violations(df: DataFrame, key: Column | str, key_name: str) -> DataFrame:
    """Return the null and duplicate values that violate a primary key constraint on ``key``."""
    counts = (
        df.select(key)
        .toDF("key_value")
        .groupBy("key_value")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.isnull("key_value") | (F.col("n_rows") > 1)).select(
        F.lit(key_name).alias("key_name"),
        F.col("key_value").cast("string"),
        F.when(F.isnull("key_value"), "null").otherwise("repeated").alias("problem"),
        "n_rows",
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: str, key_name: str
) -> DataFrame:
    """Return non-null foreign keys with no parent row. Both sides are reduced to one row per key before the join."""
    counts = (
        child.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("n_rows"))
    )
    orphans = counts.join(parent.select(key).distinct(), key, "left_anti")
    return orphans.select(
        F.lit(key_name).alias("key_name"),
        F.col(key).cast("string").alias("key_value"),
        "n_rows",
    )


def require_no_violations(*violations: DataFrame) -> None:
    """Raise ``ConstraintError`` with a few examples if any violation report is non-empty."""
    examples = (
        union_all(violations)
        .orderBy("key_name", "key_value")
        .limit(MAX_ERROR_EXAMPLES)
        .collect()
    )
    if examples:
        details = ", ".join(
            f"{row.key_name} = {row.key_value!r} in {row.n_rows} rows"
            for row in examples
        )
        raise ConstraintError(f"Key constraints are broken: {details}")


def with_append_outcome(
    df: DataFrame, raw_offers: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Add a validation ``outcome`` to rows before they are appended to a child table of the offer store.

    The outcome is ``unknown_offer`` if the link is not in ``raw_offers``, ``no_value`` if a required
    column is null, and ``appended`` otherwise.
    """
    existing_links = raw_offers.select("job_link", F.lit(True).alias("_stored"))
    has_missing_value = F.array_contains(
        F.array(*(F.isnull(column) for column in required)), True
    )
    outcome = (
        F.when(F.isnull("_stored"), "unknown_offer")
        .when(has_missing_value, "no_value")
        .otherwise(APPENDED)
    )
    return lookup_join(df, existing_links, "job_link", "left").select(
        *df.columns, outcome.alias("outcome")
    )
