"""Toxicity scoring with a weighted finite-state grammar and an insult lexicon learned from labelled documents.

Spark computes the toxic and clean document frequency of each word and stem. Discriminative entries are then
weighted by a noisy-OR model, in which strong entries explain away words that merely co-occur with them.
Logistic calibration maps a text's total matched clause weight and its length to a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.llm.abuse_grammar import (
    ClauseScorer,
    build_clause_grammar,
    get_lexicon_entries,
    tokens_of,
)
from skillharbor.llm.arrays import chunked, strings
from skillharbor.llm.frames import map_rows, sanitize_utf8, workspace
from skillharbor.operators.skew import lookup_join, spread
from skillharbor.runtime import collect_bounded, materialize

COUNTED_CHARS = 2**22
MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.7
# Pseudocount added to each entry's clean document frequency.
PRIOR_CLEAN_DOCUMENTS = 1.0
MIN_STRENGTH = 0.25
NOISY_OR_ITERATIONS = 20
# Freeze frequent entries early: at convergence, common insults would explain away rarer ones.
WELL_ATTESTED_DOCUMENTS = 5
SETTLING_ITERATIONS = 3
MIN_EVIDENCE = 0.25
TYPICAL_TOKENS = 100
CALIBRATION_GRID = 0.1
CALIBRATION_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Learned lexicon weights and calibration coefficients (intercept, evidence slope, length slope)."""

    insults: Mapping[bytes, float]
    curve: tuple[float, float, float] = (-0.5, 2.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        lexicon_size: int = 20_000,
        sample_size: int = 20_000,
    ) -> ToxicityModel:
        """Fit the model on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

        Counts and calibration use all labelled documents. Weights for the ``lexicon_size`` most frequent
        discriminative entries are fitted on at most ``sample_size`` toxic documents. Null labels and null ids are
        ignored, and a document with conflicting labels counts as toxic. Without labels, the model uses only the
        grammar's English seed words.
        """
        valid_labels = labels.select("doc_id", "toxic").dropna()
        texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
        with workspace(docs.sparkSession):
            doc_labels = materialize(
                valid_labels.groupBy("doc_id").agg(
                    (F.max("toxic").cast("int") > 0).alias("toxic")
                )
            )
            labelled = spread(
                materialize(lookup_join(texts, doc_labels, "doc_id").drop("doc_id"))
            )
            model = cls(
                _fit_entry_weights(
                    labelled,
                    _select_discriminative_entries(labelled, lexicon_size),
                    sample_size,
                )
            )
            return replace(model, curve=_fit_calibration(model, labelled))

    def matches(self, text: Column) -> Column:
        """Return a struct of ``tokens`` (count), ``clauses`` (match count) and ``evidence`` (total clause weight)."""
        grammar = build_clause_grammar()
        insults = self.insults

        @F.arrow_udf("tokens long, clauses long, evidence double")
        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = ClauseScorer(grammar, insults)
            result_type = pa.struct(
                [
                    ("tokens", pa.int64()),
                    ("clauses", pa.int64()),
                    ("evidence", pa.float64()),
                ]
            )
            for texts in batches:
                results = (
                    (len(tokens), scorer.clause_weights(tokens))
                    for tokens in map(tokens_of, strings(texts))
                )
                yield pa.array(
                    [
                        (size, len(weights), math.fsum(weights))
                        for size, weights in results
                    ],
                    result_type,
                )

        return match_clauses(sanitize_utf8(text))


def _calibration_features(matches: Column) -> tuple[Column, Column]:
    return F.log(matches["evidence"] + MIN_EVIDENCE), F.log1p(
        matches["tokens"] / TYPICAL_TOKENS
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of ``docs``, returning doc_id, score (0 to 1), n_clauses (matched) and evidence (their weight).

    The score depends only on ``text``, which is never truncated. Null or empty text matches no clauses and gets a
    correspondingly low score. Malformed bytes are decoded as U+FFFD. Duplicate rows get identical results, other
    columns are ignored, and empty input returns no rows.
    """
    matched = spread(docs.select("doc_id", "text")).select(
        "doc_id", model.matches(F.col("text")).alias("matches")
    )
    (intercept, evidence_coef, length_coef), (evidence, length) = (
        model.curve,
        _calibration_features(F.col("matches")),
    )
    score = 1 / (
        1 + F.exp(-(intercept + evidence_coef * evidence + length_coef * length))
    )
    n_clauses = F.col("matches.clauses").alias("n_clauses")
    return matched.select("doc_id", score.alias("score"), n_clauses, "matches.evidence")


def _extract_lexicon_entries(text: str | None) -> set[bytes]:
    return {
        entry
        for word in set(tokens_of(text or ""))
        for entry in get_lexicon_entries(word)
    }


def _select_discriminative_entries(
    labelled: DataFrame, lexicon_size: int
) -> dict[bytes, tuple[int, int]]:
    """Return the entries that occur mostly in toxic documents, mapped to their (toxic, clean) document counts."""

    def count_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunked(rows, lambda row: len(row[0] or ""), COUNTED_CHARS):
            counts = {False: Counter(), True: Counter()}
            for text, toxic in chunk:
                counts[toxic].update(_extract_lexicon_entries(text))
            yield from (
                (entry, count, counts[False].pop(entry, 0))
                for entry, count in counts[True].items()
            )
            yield from ((entry, 0, count) for entry, count in counts[False].items())

    toxic, clean = F.col("toxic"), F.col("clean")
    base_rate = labelled.agg(F.avg(toxic.cast("int"))).first()[0] or 0.0
    counts = map_rows(
        labelled.select("text", "toxic"),
        count_entries,
        "entry binary, toxic long, clean long",
    )
    totals = counts.groupBy("entry").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    is_precise = toxic >= (base_rate + (1 - base_rate) * MIN_PRECISION) * (
        toxic + clean
    )
    candidates = totals.filter(
        (toxic >= MIN_TOXIC_DOCUMENTS) & is_precise & F.lit(base_rate < 1)
    )
    return {
        row.entry: (row.toxic, row.clean)
        for row in candidates.orderBy(toxic.desc(), "entry").take(lexicon_size)
    }


def _fit_entry_weights(
    labelled: DataFrame, counts: dict[bytes, tuple[int, int]], sample_size: int
) -> dict[bytes, float]:
    entry_ids = {entry: entry_id for entry_id, entry in enumerate(counts)}

    def encode_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for sample_key, text in rows:
            yield sample_key, sorted(
                entry_ids[entry]
                for entry in _extract_lexicon_entries(text)
                if entry in entry_ids
            )

    if not counts:
        return {}
    toxic_docs = labelled.filter("toxic").select(F.xxhash64("text"), "text")
    sample = (
        map_rows(toxic_docs, encode_entries, "draw long, entries array<int>")
        .orderBy("draw")
        .take(sample_size)
    )
    strengths = _fit_noisy_or(
        [row.entries for row in sample], *np.array(list(counts.values())).T
    )
    return {
        entry: -math.log1p(-strength)
        for entry, strength in zip(counts, strengths)
        if strength >= MIN_STRENGTH
    }


def _fit_noisy_or(
    toxic_documents: Sequence[list[int]], n_toxic: np.ndarray, n_clean: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each entry alone makes a document toxic, using expectation maximization."""
    entry_ids = np.array(
        [entry for document in toxic_documents for entry in document], np.intp
    )
    doc_indices = np.repeat(
        np.arange(len(toxic_documents)), [len(document) for document in toxic_documents]
    )
    max_strengths = n_toxic / (n_toxic + n_clean + PRIOR_CLEAN_DOCUMENTS)
    sample_counts = np.maximum(np.bincount(entry_ids, minlength=len(n_toxic)), 1)
    strengths = max_strengths
    for iteration in range(NOISY_OR_ITERATIONS):
        doc_probs = -np.expm1(np.bincount(doc_indices, np.log1p(-strengths[entry_ids])))
        expected_counts = np.bincount(
            entry_ids, strengths[entry_ids] / doc_probs[doc_indices], len(n_toxic)
        )
        is_frozen = (n_toxic >= WELL_ATTESTED_DOCUMENTS) & (
            iteration >= SETTLING_ITERATIONS
        )
        strengths = np.where(
            is_frozen, strengths, max_strengths * expected_counts / sample_counts
        )
    return strengths


def _fit_calibration(
    model: ToxicityModel, labelled: DataFrame
) -> tuple[float, float, float]:
    """Fit a logistic regression on finely binned features of all labelled documents.

    The coefficients are regularized towards the model's current ``curve``.
    """
    matched = labelled.select("toxic", model.matches(F.col("text")).alias("matches"))
    bin_keys = (
        F.round(value / CALIBRATION_GRID) * CALIBRATION_GRID
        for value in _calibration_features(F.col("matches"))
    )
    bins = collect_bounded(
        matched.groupBy(*bin_keys).agg(F.count("*"), F.count_if("toxic")), "grid cells"
    )
    *features, n_docs, n_toxic = np.array(sorted(bins)).reshape(-1, 4).T
    design = np.column_stack([np.ones(len(bins)), *features])
    prior = np.array(model.curve)
    coefs = prior
    for _ in range(CALIBRATION_ITERATIONS):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (
            design * (n_docs * probs * (1 - probs))[:, None]
        ) + np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design.T @ (n_toxic - n_docs * probs) + prior - coefs
        )
        coefs = coefs + step / max(np.abs(step).max(), 1)
    return tuple(coefs.tolist())
