"""Wide tables with one 0/1 column per skill or segment, for tools that cannot read arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.functions.text import FLAG_PREFIX, flag_column, parse_flag_column
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.runtime import collect_bounded

FREQUENT_SKILL_MIN_SHARE = 0.05


def encode_flags(df: DataFrame, array_column: str, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``array_column`` with one tinyint flag per vocabulary entry, ignoring out-of-vocabulary values."""
    other_columns = [column for column in df.columns if column != array_column]
    flag_exprs = (
        f"tinyint(array_contains(_ids, {index})) as {flag_column(name)}"
        for index, name in enumerate(vocabulary.skills)
    )
    return df.withColumn("_ids", vocabulary.ids(F.col(array_column))).selectExpr(
        *other_columns, *flag_exprs
    )


def get_flag_vocabulary(wide_df: DataFrame) -> Vocabulary:
    """Build a vocabulary from a wide table's flag column names."""
    return Vocabulary(
        parse_flag_column(column)
        for column in wide_df.columns
        if column.startswith(FLAG_PREFIX)
    )


def decode_flags(wide_df: DataFrame) -> DataFrame:
    """Combine the flag columns into a ``flags`` array, in code point order of their names."""
    flag_columns = [flag_column(name) for name in get_flag_vocabulary(wide_df).skills]
    other_columns = [column for column in wide_df.columns if column not in flag_columns]
    return wide_df.selectExpr(
        *other_columns, f"cast(array({', '.join(flag_columns)}) as array<int>) as flags"
    )


def decode(wide_df: DataFrame) -> DataFrame:
    """Apply ``decode_flags`` and add ``decoded``: the first name whose flag is 1, or null."""
    return decode_flags(wide_df).withColumn(
        "decoded",
        get_flag_vocabulary(wide_df).name(F.expr("int(array_position(flags, 1)) - 1")),
    )


def count_flag_values(wide_df: DataFrame) -> DataFrame:
    """Count the ones, zeros and nulls in each skill's flag column."""
    vocabulary = get_flag_vocabulary(wide_df)
    aggregates_sql = ", ".join(
        f"array(sum({column}), count({column}))"
        for column in map(flag_column, vocabulary.skills)
    )
    totals = wide_df.selectExpr(
        "count(*) as n_rows",
        f"cast(array({aggregates_sql}) as array<array<bigint>>) as columns",
    )
    return totals.selectExpr("n_rows", "posexplode(columns) as (place, sums)").select(
        vocabulary.name(F.col("place")).alias("skill"),
        F.expr("sums[0] as n_ones"),
        F.expr("sums[1] - sums[0] as n_zeros"),
        F.expr("n_rows - sums[1] as n_nulls"),
    )


def build_segment_batches(
    offers: DataFrame, min_share: float = FREQUENT_SKILL_MIN_SHARE
) -> list[DataFrame]:
    """Build one wide DataFrame per segment, with a column for each skill in at least ``min_share`` of its offers."""
    # Append a null sentinel to each offer's skills so that one pass counts both skills and offers.
    exploded = offers.selectExpr(
        "segment", "explode(array_append(skills, string(null))) as skill"
    )
    share = F.col("count") / F.max("count").over(Window.partitionBy("segment"))
    skill_shares = (
        exploded.groupBy("segment", "skill").count().withColumn("share", share)
    )
    frequent_skills = skill_shares.groupBy("segment").agg(
        F.collect_list(F.when(F.col("share") >= min_share, F.col("skill")))
    )
    return [
        encode_flags(
            offers.filter(F.col("segment").eqNullSafe(segment)).select(
                "job_id", "skills"
            ),
            "skills",
            Vocabulary(skills),
        )
        for segment, skills in collect_bounded(frequent_skills, "segments")
    ]
