import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skillharbor.llm import jobs
from skillharbor.llm.frames import read_table
from skillharbor.llm.repeats import remove_repeats
from skillharbor.llm.suffixes import compute_bucket_pointers
from tests.llm.corpora import documents, apply_random_edits, sort_rows, generate_text


def brute_force(rows, min_length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[start : start + min_length]
        for data in encoded_texts
        for start in range(len(data) - min_length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    results = remove_repeats(documents(spark, rows), min_length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_length))


@given(st.text("ab\0", min_size=1, max_size=40), st.integers(1, 8), st.integers(1, 100))
def test_bucket_pointers_sort_suffixes_to_given_depth(pattern, repetitions, depth):
    data = (pattern * repetitions + pattern[::-1]).encode()
    pointers = compute_bucket_pointers(data, depth)
    pairs = sorted(
        {
            (data[start : start + depth], pointers[start])
            for start in range(len(data) - depth + 1)
        }
    )
    assert all(
        first[0] < second[0] and first[1] < second[1]
        for first, second in zip(pairs, pairs[1:])
    )


def test_duplicate_documents_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 300, "cc")
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    texts = [
        base_text,
        base_text,
        apply_random_edits(rng, base_text, 4),
        None,
        "",
        "short",
        "a" * 200,
        "b" * 201,
        "xyz" * 400,
    ]
    texts += [
        f"1{passage[:199]}2",
        f"3{passage[:199]}4",
        f"5{passage[-200:]}6",
        f"7{passage[-200:]}8",
    ]
    texts += [
        long_text + long_text[130_900:131_400],
        long_text[:150],
        long_text[150:300],
    ]
    duplicate_row = (90, generate_text(rng, 60))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (0, generate_text(rng, 90)),
        (None, generate_text(rng, 70)),
        (None, base_text),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_oversized_buckets_are_repartitioned(spark, as_if_huge):
    rng = random.Random(2)
    shared_text = generate_text(rng, 3)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=60)) + shared_text + generate_text(rng, 3))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows + rows[:1] * 30, 15, max_bucket_stretches=2)


def test_handles_empty_table_and_rejects_invalid_length(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), 1)


def test_repeated_passages_report_matches_brute_force(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(rows, 200)
    ]
    assert sort_rows(jobs.repeated_passages(spark, small_data).collect()) == sort_rows(
        expected
    )
