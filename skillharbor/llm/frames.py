"""DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillharbor.llm.arrays import iter_tuples
from skillharbor.operators.skew import lookup_join
from skillharbor.runtime import Scratch
from skillharbor.sources.store import Store

DOCUMENT_KEY = ["doc", "version"]
# Shuffle files are freed as soon as a result is stored, and Python gets small batches even of long texts.
RUNTIME_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
OUTPUT_BATCH_ROWS = 1024


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """A corpus table with whatever columns it has."""
    return spark.read.parquet(Store(spark, source).path(table))


def document_key(names: Sequence[str] = DOCUMENT_KEY) -> list[Column]:
    """Two columns, never null, that tell documents apart even where ``doc_id`` is missing or used twice."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    return [doc.alias(names[0]), F.hash("text").alias(names[1])]


def unique_column_names(frame: DataFrame, *names: str) -> list[str]:
    """The names, with as many leading underscores as it takes to clash with no column of the frame."""
    taken, prefix = {column.lower() for column in frame.columns}, ""
    while any(prefix + name in taken for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``document_key`` is not in a stored table."""
    key = unique_column_names(docs, *DOCUMENT_KEY)
    keyed = docs.select("*", *document_key(key))
    return lookup_join(
        keyed, unwanted.select(*DOCUMENT_KEY).toDF(*key), key, "left_anti"
    ).drop(*key)


def sanitize_utf8(text: Column | str) -> Column:
    """The text with U+FFFD in place of bytes that are not UTF-8. Spark lets these pass, but Python does not."""
    return F.make_valid_utf8(text)


def sample_excerpt(text: Column, chars: int) -> Column:
    """Up to ``chars`` consecutive characters from a place that the text itself decides, for training samples."""
    start = F.pmod(F.hash(text), F.greatest(F.length(text) - chars + 1, F.lit(1))) + 1
    return sanitize_utf8(F.substring(text, start, chars))


def sample_texts(
    rows: DataFrame, by: Sequence[str], size: int, value: Column
) -> DataFrame:
    """A ``sample`` column with the ``value`` of at most ``size`` distinct texts per group.

    Texts are hashed to slots, and each slot keeps its smallest hash. Tasks thus reduce their own rows,
    and the draw depends neither on ids or row order nor on how often a text is repeated.
    """
    drawn = rows.select(*by, value.alias("sample"), F.xxhash64("text").alias("draw"))
    slots = drawn.groupBy(*by, F.pmod("draw", F.lit(size)).alias("slot"))
    return slots.agg(F.min_by("sample", "draw").alias("sample"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """A ``Scratch`` block under WORKING_SETTINGS. The session's own settings return when it ends."""
    before = {name: spark.conf.get(name) for name in RUNTIME_SPARK_CONF}
    try:
        for name, value in RUNTIME_SPARK_CONF.items():
            spark.conf.set(name, value)
        with Scratch() as scratch:
            yield scratch
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def map_rows(
    frame: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows, as tuples, through a generator. Rows travel in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(function(iter_tuples(batches)))
        while rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    run.__name__ = function.__name__
    return frame.mapInArrow(run, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    function: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call a generator with each group's key and the other columns of its rows. The caller bounds the groups.

    Unlike ``applyInArrow``, many small groups share one Arrow batch.
    """
    width = len(keys)

    def each_group(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, members in groupby(rows, lambda row: row[:width]):
            yield from function(key, [row[width:] for row in members])

    each_group.__name__ = function.__name__
    keys_first = frame.select(*keys, *frame.drop(*keys).columns)
    return map_rows(
        keys_first.repartition(*keys).sortWithinPartitions(*keys), each_group, schema
    )
