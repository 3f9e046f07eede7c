import random
import re

import pytest

from skillharbor.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.corpora import documents, sort_rows, generate_text, table, words

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items):
    item_ids_by_ngram = {}
    for item_id, tokens in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        for start in range(max(len(tokens) - 9, 1)):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, tokens in ((doc_id, split(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        yield doc_id, len(tokens), sorted(matched_positions), sorted(matched_item_ids)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    first = words(rng, 30)
    second = words(rng, 12, "bb")
    texts = [
        *map(" ".join, (first, second, first[5:20])),
        "Lone",
        "two Émus",
        "a b c d",
        None,
        "?!",
        "z " * 12,
    ]
    items = [
        *zip((2, 10, 9, 4, 5, 6, 7, 8, 11), texts),
        (2, texts[0]),
        (None, "nameless item"),
    ]
    rows = [
        generate_text(rng, 40_000, "cc") + " " + ", ".join(first[3:25]).upper(),
        " ".join(first[:9]),
        " ".join(first[:9] + ["gap"] + first[9:18]),
        "\n".join(second + second),
        "the lone_wolf, two émus and TWO Émus; b c d a b c",
        "z " * 15,
        "a nameless item 🙂",
        None,
        "",
    ]
    return [*enumerate(rows), (3, rows[3]), (3, rows[1]), (None, rows[5])], items


@pytest.mark.parametrize("settings", [{}, {"shingle_words": 1, "block_bytes": 6000}])
def test_report_matches_brute_force(spark, corpus, settings):
    rows, items = corpus
    report = contamination_report(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA), **settings
    )
    assert sort_rows(report.collect()) == sort_rows(brute_force(rows, items))


def test_drops_contaminated_rows(spark, corpus, as_if_huge):
    rows, items = corpus
    docs = documents(spark, rows)
    actual = drop_contaminated(docs, table(spark, items, BENCHMARK_SCHEMA))
    expected = [
        row
        for row, (_, _, matched_positions, _) in zip(rows, brute_force(rows, items))
        if not matched_positions
    ]
    assert actual.columns == docs.columns
    assert sort_rows(actual.select("doc_id", "text").collect()) == sort_rows(expected)


def test_lower_containment_threshold_matches_text_with_one_changed_word(spark):
    benchmark = table(spark, [(1, "a b c d e f g h i j")], BENCHMARK_SCHEMA)
    docs = documents(
        spark,
        [
            (1, "a b c d X f g h i j"),
            (2, "a b X d e f g X i j"),
            (3, "b c d e f g h i j"),
        ],
    )
    assert sorted(
        row.doc_id
        for row in drop_contaminated(docs, benchmark, containment=0.6).collect()
    ) == [2, 3]


def test_empty_tables(spark, corpus):
    assert (
        contamination_report(
            documents(spark, []), table(spark, corpus[1], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    report = contamination_report(
        documents(spark, [(1, "some words")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert sort_rows(report.collect()) == [(1, 2, [], [])]
