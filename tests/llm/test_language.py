import random

import pytest

from skillharbor.llm import jobs
from skillharbor.llm.frames import read_table
from skillharbor.llm.language import LanguageModel, drop_unidentified, identify_language
from tests.llm.corpora import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(40)
    ]
    rows += [(None, "aa"), ("123 !!", "digits"), (generate_text(rng, 50), None)]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return LanguageModel.fit(documents(spark, training_rows))


def test_classifies_unseen_texts_and_rejects_texts_without_letters(spark, model):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 30, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows += [
        (
            50,
            generate_text(rng, 1000, "aa") + " " + generate_text(rng, 200_000, "cc"),
            "cc",
        ),
        rows[0],
        (None, *rows[1][1:]),
    ]
    rows += [(51, "%%% ".join(generate_text(rng, 40, "bb").upper().split()), "bb")]
    rows += [(60, None, "und"), (61, "", "und"), (62, "12 + 34 = €46 ²", "und")]
    docs = documents(spark, rows)
    expected = {row[0]: row[2] for row in rows}
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred == expected[row.doc_id]
        assert row.rejected == (row.lang_pred == "und") == (row.score == 0)
        assert 0 <= row.score <= 1
    identified = drop_unidentified(docs, model)
    assert identified.columns == docs.columns and identified.count() == len(rows) - 3


def test_tied_prediction_resolves_alphabetically_and_is_rejected(spark, model):
    tied_model = LanguageModel(dict.fromkeys(("y", "x"), model.dictionaries["aa"]))
    (row,) = identify_language(
        documents(spark, [(1, generate_text(random.Random(3), 50))]), tied_model
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("x", 0, True)


def test_model_is_invariant_to_ids_and_duplicates(spark, model, training_rows):
    assert set(model.dictionaries) == set(SYLLABLES)
    renumbered = [
        (7, *row[1:]) for row in reversed(training_rows + training_rows[:1] * 500)
    ]
    assert LanguageModel.fit(documents(spark, renumbered)) == model


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    untrained_model = LanguageModel.fit(empty_docs)
    assert identify_language(empty_docs, untrained_model).count() == 0
    assert (
        identify_language(documents(spark, [(1, "word")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, data):
    predictions = jobs.document_languages(spark, data).join(
        read_table(spark, data, "documents"), "doc_id"
    )
    held_out = predictions.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out) > 150
    )
    assert sum(row.rejected for row in held_out) < 0.02 * len(held_out)
