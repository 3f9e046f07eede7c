import random
from collections import Counter

import numpy as np
import pytest

from skillharbor.llm.mixing import (
    allocate_capped_budget,
    mix_sources,
    pivotal_sample,
    plan_mix,
    cyclic_weights,
)
from tests.llm.corpora import documents, sort_rows, generate_text

MIXTURE_WEIGHTS = cyclic_weights(1, 2, 3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["Z"] * 400 + ["a"] * 100 + ["b"] * 4 + ["é"] * 60 + [None] * 80
    generated_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "void"),
        (901, " \n", "a"),
        (None, "no id", "a"),
        (0, "reused id", "a"),
        (902, "w " * 5000, "Z"),
    ]
    return (
        generated_rows
        + [generated_rows[450]] * 2
        + [(doc_id, text, None, source) for doc_id, text, source in edge_cases]
    )


def test_excess_budget_from_capped_sources_is_redistributed():
    sizes = {"a": 100, "b": 1, "c": 13, "d": 0, "e": 6}
    weights = {"a": 1, "b": 3, "c": 2, "d": 1}
    assert allocate_capped_budget(sizes, weights, 120, 3) == {
        "a": 78,
        "b": 3,
        "c": 39,
        "d": 0,
        "e": 0,
    }


def test_pivotal_sampling_preserves_word_count_and_inclusion_probabilities():
    sizes = [50, 20, 20, 7, 1]
    probabilities = [0.3, 0.5, 0.5, 0.9, 0.2]
    rng = random.Random(2)
    samples = np.array(
        [pivotal_sample(sizes, probabilities, rng) for _ in range(20_000)]
    )
    assert np.allclose(samples @ sizes, np.dot(probabilities, sizes))
    assert (((samples > 0) & (samples < 1)).sum(axis=1) <= 1).all()
    assert np.allclose(samples.mean(axis=0), probabilities, atol=0.015)


def test_sources_meet_targets_with_deep_sampling_tree(spark, rows):
    plan = plan_mix(documents(spark, rows), MIXTURE_WEIGHTS, fan_in=8).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len((text or "").split())
    weights = {"Z": 1, "a": 2, "b": 3, "void": 1, "é": 2, None: 3}
    targets = allocate_capped_budget(
        source_sizes, weights, sum(source_sizes.values()), 3
    )
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            float(targets[row.source]),
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= (
            2500 if source == "Z" else 90 if source == "a" else 30
        )
    assert sort_rows(
        plan_mix(
            documents(spark, rows[::-1]).repartition(5), MIXTURE_WEIGHTS, fan_in=8
        ).collect()
    ) == sort_rows(plan)


def test_mixed_output_matches_planned_copy_counts(spark, rows):
    docs = documents(spark, rows)
    planned_copies = Counter()
    for row in plan_mix(docs, MIXTURE_WEIGHTS).collect():
        planned_copies[row.doc_id] += row.copies
    mixed = mix_sources(docs, MIXTURE_WEIGHTS)
    assert mixed.columns == [*docs.columns, "copy"]
    assert Counter(row.doc_id for row in mixed.collect()) == +planned_copies


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), MIXTURE_WEIGHTS).count() == 0
