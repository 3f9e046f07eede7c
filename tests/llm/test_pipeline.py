import random

import pytest

import corpus_pipeline
from skillharbor.llm import arrays, language
from skillharbor.llm.frames import read_table
from skillharbor.runtime import materialize
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    apply_random_edits,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, generate_text(rng, 120, lang), lang, lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 30)
    ]
    benchmark_text = generate_text(rng, 20)
    dirty_texts = {
        100: None,
        101: "12345",
        102: rows[0][1],
        103: apply_random_edits(rng, rows[3][1], 1),
        104: f"{generate_text(rng, 30_000)} {benchmark_text}",
        # Dummy password, not a real credential.
        105: f"{generate_text(rng, 50)} password: correct-horse-9",
    }
    rows += [rows[6], (None, generate_text(rng, 60), None, None)]
    rows += [(doc_id, text, "aa", "aa") for doc_id, text in dirty_texts.items()]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_content(spark, folder):
    docs = read_table(spark, folder, "documents")
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            sorted(
                row.doc_id if row.doc_id is not None else -1 for row in docs.collect()
            )
        )
    clean_ids = list(range(-1, 90))
    assert doc_ids_by_stage == [
        sorted([*clean_ids, 6, 102, 103, 104, 105]),
        [*clean_ids, 104, 105],
        [*clean_ids, 105],
        [*clean_ids, 105],
    ]
    redacted = docs.filter("doc_id = 105").first()
    assert redacted.text.endswith(" password: [SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    assert docs.filter("contains(text, '[SECRET]')").count() == 1
    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {row.copy for row in mixed_rows} == {1, 2, 3}
    assert sorted(corpus_pipeline.run(spark, folder).collect(), key=repr) == sorted(
        mixed_rows, key=repr
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")]])
def test_all_stages_handle_empty_or_blank_input(spark, folder, rows):
    docs = documents(spark, rows)
    assert [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [len(rows)] * 4 + [0]


@pytest.mark.parametrize("name, operator", [("language_id", language)])
def test_arrow_batch_size_is_bounded_when_stage_runs_standalone(
    spark, folder, monkeypatch, name, operator
):
    original_strings = arrays.strings
    text = generate_text(random.Random(2), 20_000)[:50_000]

    def strings_with_size_check(column):
        if column.nbytes > 5 * 2**20:
            raise MemoryError(f"A batch of {column.nbytes} bytes")
        return original_strings(column)

    monkeypatch.setattr(operator, "strings", strings_with_size_check)
    docs = materialize(
        documents(
            spark, [(doc_id, text, "aa", "aa") for doc_id in range(200)]
        ).coalesce(1)
    )
    assert (
        materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, folder)).count()
        == 200
    )
