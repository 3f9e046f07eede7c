"""Tests for credential detection. All credentials are fake and grant no access."""

import hashlib
import random
from itertools import product

import numpy as np
import pytest

from skillharbor.llm import jobs
from skillharbor.llm.crf import LinearChainCRF
from skillharbor.llm.frames import read_table
from skillharbor.llm.token_features import (
    CREDENTIAL_WORDS,
    FEATURE_SIZES,
    IDENTIFIER_WORDS,
    tokenize,
)
from tests.llm.corpora import documents

HEX = "0123456789abcdef" * 2


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(30):
        model = LinearChainCRF(
            [rng.normal(size=(6, 3)) * 3 + [3, 0, 0]], rng.normal(size=(3, 3))
        )
        features = [rng.integers(6, size=6)]
        emissions = model.emissions(features)
        paths = np.array(list(product(range(3), repeat=6)))
        padded = np.pad(paths, ((0, 0), (1, 1)))
        scores = emissions[np.arange(6), paths].sum(axis=1)
        scores += model.transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
        decoded = model.decode([np.tile(features[0], 2)], np.repeat([0, 1], 6))
        assert decoded.tolist() == paths[scores.argmax()].tolist() * 2
        probabilities = np.exp(scores) / np.exp(scores).sum()
        tag_marginals, transition_counts = model.marginals(emissions[None])
        assert np.allclose(
            tag_marginals[0], np.tensordot(probabilities, np.eye(3)[paths], 1)
        )
        assert np.isclose(
            transition_counts[1, 2],
            probabilities @ ((padded[:, :-1] == 1) & (padded[:, 1:] == 2)).sum(axis=1),
        )


def test_keywords_have_unique_ids_and_features_do_not_leak_across_files():
    keywords = " ".join(CREDENTIAL_WORDS + IDENTIFIER_WORDS).upper().encode()
    single = tokenize([keywords])
    batched = tokenize([b"token = ", b"", keywords, b'"9f8e"'])
    assert single.features[list(FEATURE_SIZES).index("word")].tolist() == list(
        range(1, len(keywords.split()) + 1)
    )
    assert all(
        (expected == actual[batched.file == 2]).all()
        for expected, actual in zip(single.features, batched.features)
    )


def test_digest_uses_assignment_spans_starting_at_keyword(spark, tmp_path):
    text = f"🙂 {HEX}api_key: '{HEX}' SECRET=AKIA0123456789AB token=short"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    row = jobs.document_secrets(spark, str(tmp_path)).first()
    spans = b"hex:2:35,assign:34:76,hex:44:76"
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 2)
    assert (
        row.base_sha256
        == hashlib.sha256(spans + b",assign:78:101,access:85:101").hexdigest()
    )
