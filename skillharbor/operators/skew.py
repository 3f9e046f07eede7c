"""Skew-aware joins and row numbering that keep partitions balanced in the presence of hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal
from skillharbor.runtime import (
    collect_bounded,
    estimate_size_bytes,
    materialize,
    materialize_if_needed,
)

BROADCAST_BYTES = 10 * 2**20
SPREAD_BYTES_PER_CORE = 8 * 2**20
HOT_KEY_ROWS = 100_000
# Assumed expansion factor per input row in a fan-out join.
FAN_OUT = 10
MAX_HOT_KEYS = 10_000
MAX_PARTITIONS = 1_000_000
FILTER_WORDS = 2**21
FILTER_BITS_PER_KEY = 3
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_BITS = 33


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Skip large and streaming inputs."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) > num_cores * SPREAD_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int, size: str | None = None
) -> DataFrame:
    """Return keys with more than ``rows_per_bucket`` rows and the number of buckets each needs (``_slices``).

    Only the MAX_HOT_KEYS largest are returned, so the result is safe to broadcast. Any other key accounts
    for less than 1 / MAX_HOT_KEYS of the rows and is processed without splitting. If given, ``size`` names
    a weight column holding the number of rows that each row represents.
    """
    bucket_counts = df.groupBy(*keys).agg(
        F.ceil((F.sum(size) if size else F.count("*")) / rows_per_bucket).alias(
            "_slices"
        )
    )
    return (
        bucket_counts.filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _materialize_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame | None:
    """Materialize ``find_hot_keys`` so that downstream joins do not recompute it. Return None if it is empty."""
    hot_keys = find_hot_keys(df, keys, rows_per_bucket)
    arrow_table = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if len(arrow_table)
        else None
    )


def salt_join_sides(
    df: DataFrame, other: DataFrame, hot_keys: DataFrame, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate each row of ``other`` for every salt value of its key.

    The salt is a hash of the row and its partition ID, so it is deterministic across task retries while
    still distributing exact duplicates from different partitions. Rows with a null key never match and
    use the full hash. Other rows without a hot key get salt 0 and are not hashed.
    """
    keys = hot_keys.drop("_slices").columns
    hashable_cols = [
        f"`{name}`" for name, data_type in df.dtypes if "map<" not in data_type
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    row_salt = F.when(F.isnull("_slices"), 0).otherwise(
        F.pmod(row_hash, F.col("_slices"))
    )
    has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    salted = df.join(F.broadcast(hot_keys), keys, "left")
    salted = salted.withColumn(
        salt_col, F.when(has_null_key, row_hash).otherwise(row_salt)
    )
    replicated = other.join(F.broadcast(hot_keys), keys, "left").withColumn(
        salt_col, all_salts
    )
    return salted.drop("_slices"), replicated.drop("_slices")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str,
    rows_per_bucket: int,
) -> DataFrame:
    """Run an inner, left, semi or anti sort-merge join, salting the hot keys of ``df`` across multiple tasks.

    Keys are counted eagerly. If ``df`` is expensive, it is materialized first to avoid recomputation.
    """
    df = materialize_if_needed(df)
    keys = [key] if isinstance(key, str) else key
    hot_keys = _materialize_hot_keys(df, keys, rows_per_bucket)
    if hot_keys is None:
        return df.join(lookup.hint("merge"), keys, how)
    salted, replicated = salt_join_sides(df, lookup, hot_keys, "_salt")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def prepare_tiled_join(
    left: DataFrame, keys: Sequence[str], rows_per_tile: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins ``left`` to another DataFrame, salting hot keys on both sides.

    Each tile (a pair of left and right salt buckets) holds about ``rows_per_tile`` rows from each side.
    """
    left = materialize_if_needed(left)
    left_hot_keys = _materialize_hot_keys(left, keys, rows_per_tile)

    def join(right: DataFrame) -> DataFrame:
        salted_left = left
        right = materialize_if_needed(right)
        salt_cols = []
        right_hot_keys = _materialize_hot_keys(right, keys, rows_per_tile)
        if left_hot_keys is not None:
            salted_left, right = salt_join_sides(
                salted_left, right, left_hot_keys, "_left_salt"
            )
            salt_cols.append("_left_salt")
        if right_hot_keys is not None:
            right, salted_left = salt_join_sides(
                right, salted_left, right_hot_keys, "_right_salt"
            )
            salt_cols.append("_right_salt")
        return salted_left.join(right.hint("merge"), [*keys, *salt_cols]).drop(
            *salt_cols
        )

    return join


class BucketedFrame(NamedTuple):
    """A DataFrame whose rows are bucketed by an integer ``key`` modulo ``slices``."""

    frame: DataFrame
    key: Column
    slices: int


def map_bucket_pairs(
    left: BucketedFrame,
    right: BucketedFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pair of left and right buckets, one task per pair. Either bucket may be empty."""

    def group_by_tile(
        side: BucketedFrame, stride: int, other: BucketedFrame, other_stride: int
    ) -> GroupedData:
        first_tile_id = F.pmod(side.key, F.lit(side.slices)).cast("int") * stride
        tile_ids = F.sequence(
            first_tile_id,
            first_tile_id + (other.slices - 1) * other_stride,
            F.lit(other_stride),
        )
        replicated = side.frame.withColumn("_tile", F.explode(tile_ids))
        return replicated.repartitionById(left.slices * right.slices, "_tile").groupBy(
            "_tile"
        )

    return (
        group_by_tile(left, right.slices, right, 1)
        .cogroup(group_by_tile(right, 1, left, right.slices))
        .applyInArrow(func, schema)
    )


def apply_bloom_filter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``other`` without shuffling ``df``. A few false positives may remain.

    Uses a blocked Bloom filter (Putze et al., 2007) with at most FILTER_WORDS rows.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).alias("_word")
    hash_bits = (
        F.expr(f"shiftleft(1L, hash({seed}, {key}))")
        for seed in range(FILTER_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_filter = other.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(F.col("_bits").bitwiseAND(mask) == mask).select(*df.columns)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted, unless ``df`` is small
    or streamed in bounded micro-batches, in which case no key can overload a task.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), key, how)
    if df.isStreaming or estimate_size_bytes(df) <= BROADCAST_BYTES:
        return df.join(lookup, key, how)
    return salted_join(df, lookup, key, how, HOT_KEY_ROWS)


def fan_out_join(
    df: DataFrame, results: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-key ``results`` back to a potentially skewed DataFrame.

    The optimizer cannot reliably estimate the size of arrays and generated rows, so ``results`` is never
    broadcast based on its estimated size.
    """
    if estimate_size_bytes(df) > BROADCAST_BYTES / FAN_OUT:
        return salted_join(df, results, key, how, HOT_KEY_ROWS // FAN_OUT)
    return (
        F.broadcast(df).join(results, key)
        if how == "inner"
        else df.join(results.hint("merge"), key, how)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order without moving all rows to a single partition.

    After a range-partitioned sort, each row's index within its partition is added to an offset computed
    from the sizes of the preceding partitions.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")
    partition_sizes = dict(
        collect_bounded(
            indexed.groupBy(partition_id).count(), "partitions", MAX_PARTITIONS
        )
    )
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    row_number = (
        F.get(complex_literal(offsets, "array<bigint>"), partition_id)
        + F.col("_place") % 2**ROW_BITS
    )
    return indexed.withColumn(output_col, row_number).drop("_place")


def join_and_number(
    df: DataFrame,
    parents: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    key_source: DataFrame,
) -> DataFrame:
    """Join each row to its unique parent and add a 1-based row number per parent in the given order.

    For non-skewed keys, the window and the join share one shuffle. Rows with hot keys are range-sorted
    across multiple tasks, and their few parents are broadcast. Hot keys are detected in ``key_source``,
    which should be cheap to scan and must have at least as many rows per key as ``df``.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    hot_keys = [
        row[key]
        for row in collect_bounded(
            find_hot_keys(key_source, [key], HOT_KEY_ROWS), "hot keys"
        )
    ]
    if not hot_keys:
        return df.withColumn(output_col, row_number).join(parents, key)
    df = materialize(df)
    is_hot = F.col(key).isin(hot_keys)
    non_hot_joined = (
        df.filter(~is_hot).withColumn(output_col, row_number).join(parents, key)
    )
    hot_numbered = number_rows(df.filter(is_hot), [key, *order_by], output_col)
    hot_parents = (
        hot_numbered.groupBy(key)
        .agg(F.min(output_col).alias("_start"))
        .join(parents.filter(is_hot), key)
    )
    hot_joined = hot_numbered.join(F.broadcast(hot_parents), key).withColumn(
        output_col, F.col(output_col) - F.col("_start") + 1
    )
    return non_hot_joined.unionByName(hot_joined.drop("_start"))


def top_k_per_key(
    df: DataFrame, k: int, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked in ``place``. Spark applies the limit map-side before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in the given order, using partial aggregation before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct("*"), F.struct(*order_by)).alias("_row"))
        .select("_row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in the given order, using partial aggregation before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct("*"), F.struct(*order_by)).alias("_row"))
        .select("_row.*")
    )
