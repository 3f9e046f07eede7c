"""Corpus jobs. Each reads full tables from a directory, applies one operator and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.llm import (
    chat,
    credentials,
    decontamination,
    embeddings,
    jaccard,
    language,
    mixing,
    repeats,
    toxicity,
    urls,
)
from skillharbor.llm.frames import read_table
from skillharbor.runtime import create_local_dataframe

# Weights are assigned cyclically to sources sorted in code point order.
MIX_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)
TOXIC_SCORE = 0.7


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _is_language_holdout() -> Column:
    return _in_fold(4, 2)


def _is_toxicity_holdout() -> Column:
    return _in_fold(3, 1)


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("bigint")


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit the language model on all documents outside the 25% holdout set."""
    return language.LanguageModel.fit(docs.filter(~_is_language_holdout()))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels to evaluate accuracy."""
    docs = read_table(spark, source, "documents")
    predictions = language.identify_language(docs, fit_language_model(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), *predictions.columns[1:]
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and report what is removed and kept per document."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the fixed-pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, source, "documents")
    return credentials.find_secrets(docs, credentials.SecretTagger.fit(docs)).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in credentials.PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*credentials.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Render all conversations as training text with a loss mask over the assistant's turns."""
    return chat.format_chats(
        chat.turns_to_events(read_table(spark, source, "conversations"))
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan a data mix with the same word count as the corpus, using each document at most three times."""
    plan = mixing.plan_mix(
        read_table(spark, source, "documents"), mixing.cyclic_weights(*MIX_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    components = jaccard.jaccard_components(read_table(spark, source, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def near_duplicate_links(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's direct near-duplicates, to distinguish dense clusters from chains of gradual edits."""
    components = jaccard.jaccard_components(
        read_table(spark, source, "documents"), count_links=True
    )
    return components.select("doc_id", "n_links", "component_id")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's contaminated words and matching benchmark items, based on word 10-gram overlap."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return decontamination.contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.98, and keep the first in each cluster."""
    return embeddings.embedding_components(read_table(spark, source, "embeddings"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using URL_RULES, falling back to the spam score of its path template."""
    rules = create_local_dataframe(spark, URL_RULES, urls.RULE_SCHEMA)
    is_spam = urls.looks_like_spam(F.col("url"), F.col("html"))
    return urls.filter_urls(read_table(spark, source, "pages"), rules, is_spam)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels to evaluate accuracy."""
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels")
    scored = toxicity.score_toxicity(
        docs, toxicity.ToxicityModel.fit(docs, labels.filter(~_is_toxicity_holdout()))
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted,
        "n_clauses",
    )
