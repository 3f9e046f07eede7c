"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same, usually fractional, expected number of copies. The fractional parts
are randomly adjusted in pairs until one becomes 0 or 1, preserving both the total word count and each document's
expectation. Bounded groups are rounded in parallel, and each passes its one remaining fraction up a
reduction tree. A source therefore misses its target by at most half of one document.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    map_groups,
    unique_column_names,
    sanitize_utf8,
    workspace,
)
from skillharbor.operators.skew import lookup_join
from skillharbor.runtime import collect_bounded, create_local_dataframe, materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 1_000_000
FAN_IN = 1024

Source = str | None
# Maps sources to weights. Sources are passed in code point order, with null last.
WeightingStrategy = Callable[[Sequence[Source]], Mapping[Source, float]]


def cyclic_weights(*weights: float) -> WeightingStrategy:
    """Return a strategy that assigns the given weights to sources round-robin."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, cap each source at ``max_copies`` times its size, and redistribute the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget_left * positive_weights[source] / weight_left,
            Fraction(max_copies * sizes[source]),
        )
        budget_left = budget_left - targets[source]
        weight_left = weight_left - positive_weights[source]
    return targets


def pivotal_sample(
    sizes: Sequence[int], probabilities: Sequence[float], rng: random.Random
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving each expectation and the size-weighted sum."""
    words, pivot = [
        size * probability for size, probability in zip(sizes, probabilities)
    ], None
    for current in range(len(sizes)):
        if pivot is not None:
            total = words[pivot] + words[current]
            upper = min(total, sizes[pivot])
            lower = max(total - sizes[current], 0)
            winner, loser = (
                (pivot, current)
                if rng.uniform(lower, upper) < words[pivot]
                else (current, pivot)
            )
            words[winner] = min(total, sizes[winner])
            words[loser] = min(total - words[winner], sizes[loser])
        pivot = next(
            (i for i in (pivot, current) if i is not None and 0 < words[i] < sizes[i]),
            None,
        )
    return [allocated / size for allocated, size in zip(words, sizes)]


def _source_name() -> Column:
    return sanitize_utf8(F.col("source").cast("string")).alias("source")


def plan_mix(
    docs: DataFrame,
    strategy: WeightingStrategy,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the corpus's word count.

    Returns one materialized row per row of ``docs``: doc_id, its ``document_key``, source, size (words),
    source_size, target and copies. Null is treated as a regular source, and sources omitted by ``strategy``
    get no copies. Null and blank texts have size 0 and no copies. Duplicate rows are all counted and get the
    same number of copies. The result is deterministic for the given rows and seed. Other columns are ignored,
    empty input returns no rows, malformed bytes in a source name are replaced with U+FFFD, and more than
    MAX_SOURCES sources raise an error.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
        "bigint"
    )
    with workspace(spark) as scratch:
        doc_sizes = docs.select(
            "doc_id", *document_key(), _source_name(), word_count.alias("size")
        )
        units = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
        )
        totals = units.groupBy("source").agg(
            F.sum(F.col("size") * F.col("rows")), F.count("*")
        )
        totals = sorted(
            collect_bounded(totals, "sources", MAX_SOURCES),
            key=lambda row: (row[0] is None, row[0]),
        )
        sizes = {source: words for source, words, _ in totals}
        targets = allocate_capped_budget(
            sizes,
            strategy(list(sizes)),
            Fraction(share) * sum(sizes.values()),
            max_copies,
        )
        quotas = []
        for source, words, count in totals:
            base_copies, probability = divmod(targets[source] / max(words, 1), 1)
            quotas.append(
                (
                    source,
                    words,
                    float(targets[source]),
                    base_copies,
                    float(probability),
                    -(-count // fan_in),
                )
            )
        schema = "name string, source_size long, target double, whole int, chance double, leaves long"
        quotas_df = F.broadcast(create_local_dataframe(spark, quotas, schema))
        same_source = F.col("source").eqNullSafe(F.col("name"))
        leaf = F.pmod(F.xxhash64(*DOCUMENT_KEY, F.lit(seed)), F.col("leaves")).alias(
            "group"
        )
        unrounded = units.join(quotas_df, same_source).select(
            "source", leaf, "size", "rows", *DOCUMENT_KEY, "doc_id", "chance"
        )
        rounded = _sample_hierarchically(
            unrounded, max((quota[-1] for quota in quotas), default=1), fan_in, seed
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole") + F.round("chance").cast("int")
        ).otherwise(0)
        plan = rounded.join(quotas_df.drop("chance"), same_source).withColumn(
            "row", F.explode(F.sequence(F.lit(1), "rows"))
        )
        columns = "doc_id", *DOCUMENT_KEY, "source", "size", "source_size", "target"
        return scratch.keep(plan.select(*columns, copies.alias("copies")))


def _sample_hierarchically(
    units: DataFrame, num_groups: int, fan_in: int, seed: int
) -> DataFrame:
    """Round all but at most one ``chance`` per source, in groups of about ``fan_in`` fractions at each tree level."""

    def sample_group(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        # Process large documents first, so the remaining fraction tends to belong to a small one.
        rows.sort(key=lambda row: (-row[0] * row[1], row[2:4]))
        words = [row[0] * row[1] for row in rows]
        probabilities = [row[-1] for row in rows]
        rng = random.Random(repr((seed, key, rows[0], len(rows))))
        for row, probability in zip(rows, pivotal_sample(words, probabilities, rng)):
            yield key[0], key[1] // fan_in, *row[:-1], probability

    schema = "source string, group long, size long, rows long, doc long, version int, doc_id long, chance double"
    is_fractional = F.expr("size > 0 and chance > 0 and chance < 1")
    resolved = []
    while num_groups:
        resolved.append(units.filter(~is_fractional))
        units = materialize(
            map_groups(
                units.filter(is_fractional), ["source", "group"], sample_group, schema
            )
        )
        num_groups = -(-num_groups // fan_in) if num_groups > 1 else 0
    return reduce(DataFrame.unionByName, resolved, units)


def mix_sources(
    docs: DataFrame, strategy: WeightingStrategy, **plan_options: float
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan_mix``, numbered from 1 in a new or replaced ``copy`` column."""
    *join_keys, copies_col = unique_column_names(
        docs, *DOCUMENT_KEY, "origin", "copies"
    )
    source_hash = F.xxhash64(_source_name())
    plan = (
        plan_mix(docs, strategy, **plan_options)
        .filter("copies > 0")
        .select(*DOCUMENT_KEY, source_hash, "copies")
    )
    keyed_docs = docs.select(
        "*", *document_key(join_keys), source_hash.alias(join_keys[-1])
    )
    sampled = lookup_join(
        keyed_docs, materialize(plan.toDF(*join_keys, copies_col).distinct()), join_keys
    )
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), copies_col))).drop(
        *join_keys, copies_col
    )
