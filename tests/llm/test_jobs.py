"""Tests for the corpus jobs: parity with reference SQL, CLI execution and cleanup."""

from pathlib import Path

import duckdb
import pytest

from skillharbor import cli
from skillharbor.llm import jobs, jobs_sql
from skillharbor.llm.frames import RUNTIME_SPARK_CONF
from skillharbor.runtime import get_shared_folder
from tests.support import assert_same_rows, read_table, collect_records


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicate_documents, jobs.near_duplicate_links, jobs.benchmark_leaks],
)
def test_job_matches_sql_and_cleans_up_temporary_state(spark, data, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data}/{table}.parquet").create_view(table)
        result = connection.sql(getattr(jobs_sql, job.__name__.upper()))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    shared_dir = Path(get_shared_folder(spark))
    conf_before = list(map(spark.conf.get, RUNTIME_SPARK_CONF))
    paths_before = set(shared_dir.iterdir())
    assert_same_rows(collect_records(job(spark, data)), expected)
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert list(map(spark.conf.get, RUNTIME_SPARK_CONF)) == conf_before


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("formatted_conversations", "conversations", "conv_id"),
        ("source_mix", "documents", "doc_id"),
        ("near_duplicate_embeddings", "embeddings", "vec_id"),
        ("url_verdicts", "pages", "page_id"),
    ],
)
def test_cli_writes_one_row_per_input_key(spark, small_data, tmp_path, job, table, key):
    cli.main(
        [job, "--source", small_data, "--output", str(tmp_path / "report.parquet")],
        [jobs],
    )
    expected = {row[key] for row in read_table(small_data, table)}
    assert sorted(row[key] for row in read_table(tmp_path, "report")) == sorted(
        expected
    )
