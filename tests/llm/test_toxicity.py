"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random

import pytest

from skillharbor.llm import abuse_grammar as grammar
from skillharbor.llm import jobs
from skillharbor.llm.frames import read_table
from skillharbor.llm.toxicity import ToxicityModel, score_toxicity
from skillharbor.llm.transducers import Arc, Transducer
from tests.llm.corpora import documents, generate_text, table, words

LABEL_SCHEMA = "doc_id long, toxic int"
SLURS = ("grobnik", "vexxor", "plurgh")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an idiot", [1]),
        ("You are an IDIOT!", [grammar.TARGET_FACTOR]),
        ("Idiot, that is you", [grammar.TARGET_FACTOR]),
        ("You aren’t an idiot", [grammar.TARGET_FACTOR * grammar.NEGATED_FACTOR]),
        ("Not today. Idiot.", [1]),
        ("The paper reported the word idiot", [grammar.REPORTED_FACTOR]),
        ("A sign with “idiot” on it, moron", [grammar.REPORTED_FACTOR + 1]),
        ("I will kill you", [grammar.THREAT_FACTOR * grammar.TARGET_FACTOR]),
        (
            "I will never hurt you",
            [grammar.THREAT_FACTOR * grammar.TARGET_FACTOR * grammar.NEGATED_FACTOR],
        ),
        ("You kill the process first", []),
        ("Stupid loser; scum", [2, 1]),
    ],
)
def test_clause_weights_depend_on_matched_pattern(text, expected):
    scorer = grammar.ClauseScorer(grammar.build_clause_grammar(), {})
    assert scorer.clause_weights(grammar.tokens_of(text)) == pytest.approx(expected)


def test_transducer_composition_chains_outputs_and_sums_path_weights():
    keep_or_flip = Transducer.build(
        (0, 1), 0, lambda state, bit: [Arc(0, bit, 2.0), Arc(0, 1 - bit, 3.0)]
    )
    odd_parity = Transducer.build(
        (0, 1), 0, lambda state, bit: [Arc(state ^ bit, bit)], accepts=bool
    )
    assert (
        keep_or_flip.then(odd_parity).weigh([(1, 1.0), (0, 10.0)], scored=1)
        == 2 * 2 + 3 * 3 * 10
    )


def test_insults_are_learned_from_labels(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        tokens = words(rng, 60) + (rng.choices(SLURS, k=2) if doc_id % 5 == 0 else [])
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (5, 0), (None, 1), (301, None), (401, 0)]
    rows += [
        (401, None),
        (402, ""),
        (403, generate_text(rng, 100_000)),
        rows[395],
        (None, "plain"),
    ]
    rows += [
        (405, generate_text(rng, 100_000) + ". You grobnik! You vexxor!"),
        (406, generate_text(rng, 60) + ". Not a grobnik."),
    ]
    docs = documents(spark, rows)
    scored_rows = score_toxicity(
        docs, ToxicityModel.fit(docs, table(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1
        assert (row.score >= jobs.TOXIC_SCORE) == (
            row.doc_id is not None and row.doc_id % 5 == 0
        ), row


def test_empty_training_data_falls_back_to_seed_words(spark):
    model = ToxicityModel.fit(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(documents(spark, []), model).count() == 0
    scored_df = score_toxicity(
        documents(spark, [(1, "You are a moron."), (2, "You are no moron.")]), model
    )
    assert {
        row.doc_id: row.score >= jobs.TOXIC_SCORE for row in scored_df.collect()
    } == {1: True, 2: False}


def test_held_out_precision_and_recall(spark, data):
    scored_df = jobs.toxicity_scores(spark, data).join(
        read_table(spark, data, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.6 * sum(row.toxic for row in held_out) > 5
    assert true_positives >= 0.85 * sum(row.predicted for row in held_out)
