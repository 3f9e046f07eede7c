"""Build a training mix from raw documents: identify languages, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the output of the previous stage, and the directory of the input tables.
All but the last preserve their input columns, whatever their names. The first stage drops texts that are null or
have no letters, the second drops duplicate rows, and all five accept an empty table.

Stages that send full texts to Python materialize their result inside a ``workspace``. If evaluated lazily by the
caller, they would use Spark's much larger default batches, whose buffers executors and workers retain for all
later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.llm import (
    credentials,
    decontamination,
    jaccard,
    jobs,
    language,
    mixing,
)
from skillharbor.llm.frames import read_table, workspace
from skillharbor.runtime import Scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no clear best language by compression score.

    If no document has a usable ``lang`` label to train on, the input is returned unchanged.
    """
    model = jobs.fit_language_model(docs)
    with workspace(spark) as scratch:
        return (
            scratch.keep(language.drop_unidentified(docs, model))
            if model.dictionaries
            else docs
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates. All blank texts are kept."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and recompute ``n_chars``. No documents are dropped, and null texts stay null."""
    with workspace(spark) as scratch:
        redacted = scratch.keep(
            credentials.redact_secrets(docs, credentials.SecretTagger.fit(docs))
        )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words; ``copy`` numbers the repeats."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(*jobs.MIX_WEIGHTS))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch() as run_scope:
        for _, stage in STAGES[:-1]:
            with Scratch() as stage_scope:
                docs = stage_scope.keep(stage(spark, docs, sf_dir))
        return run_scope.keep(STAGES[-1][1](spark, docs, sf_dir))
