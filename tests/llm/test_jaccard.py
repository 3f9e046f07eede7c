import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

from skillharbor.llm import jobs
from skillharbor.llm.components import connected_components
from skillharbor.llm.frames import read_table
from skillharbor.llm.jaccard import drop_near_duplicates, jaccard_components
from skillharbor.llm.rtree import CountVectorTree, are_similar
from skillharbor.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    find_component_ids,
    generate_text,
    words,
)


def build_shingle_sets_and_edges(rows, shingle_size=5, threshold_pct=75):
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
        for tokens in token_lists
    ]
    pairs = combinations(
        [(index, shingles) for index, shingles in enumerate(shingle_sets) if shingles],
        2,
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    return shingle_sets, edges


def brute_force(rows, shingle_size=5, threshold_pct=75):
    (shingle_sets, edges), ids = build_shingle_sets_and_edges(
        rows, shingle_size, threshold_pct
    ), [doc_id for doc_id, _ in rows]
    return sort_rows(zip(ids, map(len, shingle_sets), find_component_ids(ids, edges)))


def collect_components(df):
    return sort_rows(df.select("doc_id", "n_shingles", "component_id").collect())


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rng = random.Random(1)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    chain = words(rng, 400)
    long_text = generate_text(rng, 50_000)
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "two one",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    duplicate_row = (90, generate_text(rng, 20))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (90, generate_text(rng, 20)),
        (None, long_text),
        (None, generate_text(rng, 9)),
    ]
    assert collect_components(
        jaccard_components(documents(spark, rows))
    ) == brute_force(rows)


def test_near_duplicates_match_when_longer_text_contains_all_shared_shingles(spark):
    rng, texts = random.Random(7), []
    for _ in range(20):
        base = generate_text(rng, 300)
        texts += [
            f"{base} {generate_text(rng, 250)}",
            apply_random_edits(rng, base, 1),
            apply_random_edits(rng, base, 1),
        ]
    rows = list(enumerate(texts))
    assert collect_components(
        jaccard_components(documents(spark, rows))
    ) == brute_force(rows)


def test_texts_with_shared_passages_match_brute_force(spark):
    rng = random.Random(8)
    passages = [generate_text(rng, rng.choice((3, 10, 30, 90))) for _ in range(40)]
    texts = [
        [
            *rng.sample(passages, rng.randint(1, 3)),
            generate_text(rng, rng.choice((0, 5, 30))),
        ]
        for _ in range(800)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force(rows)
    assert 100 < len({component for _, _, component in expected}) < 700
    assert (
        collect_components(
            jaccard_components(documents(spark, rows), tile_shingles=5000)
        )
        == expected
    )


def test_large_cluster_near_threshold_with_small_tiles(spark):
    rng = random.Random(2)
    base = generate_text(rng, 120)
    texts = [
        apply_random_edits(rng, base, rng.choice((2, 3, 3, 4, 4, 5)))
        for _ in range(400)
    ]
    rows = list(enumerate(texts + texts[:1] * 150))
    expected = brute_force(rows)
    assert 20 < len({component for _, _, component in expected}) < 380
    assert (
        collect_components(jaccard_components(documents(spark, rows), tile_shingles=1))
        == expected
    )


def test_custom_settings_on_large_table_code_paths(spark, as_if_huge):
    rng = random.Random(3)
    bases = [generate_text(rng, 40) for _ in range(10)]
    rows = list(
        enumerate(
            [apply_random_edits(rng, base, rng.randint(0, 9)) for base in bases * 3]
            + bases[:1] * 30
        )
    )
    assert collect_components(
        jaccard_components(documents(spark, rows), 2, 0.5)
    ) == brute_force(rows, 2, 50)


def test_links_are_counted_once_across_blocks_tiles_and_duplicates(spark):
    rng = random.Random(9)
    passages = [generate_text(rng, 10 * size) for size in range(1, 13)]
    base = generate_text(rng, 120)
    at_threshold = words(rng, 104)
    texts = [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(300)]
    texts += [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)]
    texts += (
        texts[-3:] * 20
        + [" ".join(at_threshold[:size]) for size in (104, 79, 78)]
        + [None, None, "", "", "a b", "A B"]
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, base)]
    degrees = Counter(
        index for edge in build_shingle_sets_and_edges(rows)[1] for index in edge
    )
    actual = jaccard_components(
        documents(spark, rows), tile_shingles=1, count_links=True
    )
    expected = [(doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows)]
    assert sort_rows(actual.select("doc_id", "n_links").collect()) == sort_rows(
        expected
    )
    assert collect_components(actual) == brute_force(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(4)
    first = generate_text(rng, 200)
    second = generate_text(rng, 200)
    rows = [
        (5, first),
        (3, apply_random_edits(rng, first, 1)),
        (None, first),
        (7, second),
        (7, second),
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id, row.doc) for row in deduplicated.collect()) == [
        (doc_id, "extra") for doc_id in (3, 7, 8, 9)
    ]


def test_tree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(5)
    threshold = Fraction(3, 4)
    pools = rng.integers(2**63, size=(60, 110), dtype=np.uint64)
    token_sets = [
        np.sort(rng.choice(pool, rng.integers(80, 110), replace=False))
        for pool in pools
        for _ in range(5)
    ]
    tree = CountVectorTree(token_sets)
    for query in range(0, len(token_sets), 7):
        candidates = set(tree.candidates(query, threshold, lambda members: True))
        assert {
            index
            for index, tokens in enumerate(token_sets)
            if are_similar(token_sets[query], tokens, threshold)
        } <= candidates
        assert len(candidates) <= 5


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
        (100, 200),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
    assert jaccard_components(documents(spark, []), count_links=True).count() == 0


def test_job_matches_brute_force_on_full_table(spark, data):
    rows = read_table(spark, data, "documents").select("doc_id", "text").collect()
    assert collect_components(
        jobs.near_duplicate_documents(spark, data)
    ) == brute_force(rows)
