"""Tests for crawled text containing invalid UTF-8. The corruption, password and insult are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from skillharbor.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    repeats,
    toxicity,
)
from skillharbor.runtime import materialize
from tests.llm.corpora import generate_text, table

BODY = generate_text(random.Random(1), 60)
# A truncated multibyte sequence, an invalid byte, an unpaired surrogate, and an incomplete trailing character.
MALFORMED_UTF8 = (
    b"caf\xc3 \xff \xed\xa0\x80 password=madeup1234 you idiot. "
    + BODY.encode()
    + b" \xf0\x9f"
)
OTHER = generate_text(random.Random(2), 60, "bb").encode()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, MALFORMED_UTF8, "aa", b"w\xffb"),
        (2, MALFORMED_UTF8, "aa", b"w\xffb"),
        (3, OTHER, "bb", b"w\xffb"),
    ]
    binary_docs = table(
        spark, rows, "doc_id long, text binary, lang string, source binary"
    )
    return materialize(
        binary_docs.withColumns(
            {name: F.col(name).cast("string") for name in ("text", "source")}
        )
    )


def collect_by_doc_id(df, value_expr):
    return dict(df.selectExpr("doc_id", value_expr).collect())


def test_language_identification(docs):
    predictions = language.identify_language(docs, language.LanguageModel.fit(docs))
    assert collect_by_doc_id(predictions, "lang_pred") == {1: "aa", 2: "aa", 3: "bb"}


def test_toxicity(spark, docs):
    model = toxicity.ToxicityModel.fit(
        docs, table(spark, [(1, 1), (3, 0)], "doc_id long, toxic int")
    )
    assert collect_by_doc_id(toxicity.score_toxicity(docs, model), "n_clauses") == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_mixing(docs):
    assert collect_by_doc_id(
        mixing.mix_sources(docs, mixing.cyclic_weights(1)), "copy"
    ) == {1: 1, 2: 1, 3: 1}


def test_near_duplicates_repeats_and_contamination(spark, docs):
    assert collect_by_doc_id(jaccard.jaccard_components(docs), "component_id") == {
        1: 1,
        2: 1,
        3: 3,
    }
    assert collect_by_doc_id(repeats.remove_repeats(docs), "octet_length(kept)") == {
        1: 0,
        2: 0,
        3: len(OTHER),
    }
    report = decontamination.contamination_report(
        docs, table(spark, [(7, BODY)], "item_id long, text string")
    )
    assert collect_by_doc_id(report, "size(hit_words)") == {1: 60, 2: 60, 3: 0}
