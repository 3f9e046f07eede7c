"""Round-trip tests for CSV, a database, page files and the Parquet store."""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillharbor import runtime
from skillharbor.functions.text import flag_column, parse_flag_column
from skillharbor.plans import audits, collection, extraction
from skillharbor.sources import page_files
from skillharbor.sources.csv_files import read_csv, write_csv
from skillharbor.sources.monthly import MonthlyTable
from skillharbor.sources.store import Store
from tests.odd_tables import INFINITY, NAN, build_offer_html
from tests.support import (
    assert_same_rows,
    read_table,
    collect_records,
    stopping_at,
    write_tables,
)

# Strings designed to expose quoting, escaping and encoding bugs in writers and readers.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "007",
        "null",
        "\\N",
        "#comment",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "it's [x]",
    ),
    *(
        "back\\",
        '\\"',
        "line\nbreak",
        "\n",
        "windows\r\nbreak",
        "return\ronly",
        "\ttab",
        "Żółć 🚀",
        "x" * 50_000,
    ),
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = "first string, amount double, last string"
    amounts = [None, NAN, INFINITY, -INFINITY, 0.1 + 0.2, 1e300]
    source_df = runtime.create_local_dataframe(
        spark,
        [(text, amount, text) for text in EDGE_CASE_STRINGS for amount in amounts],
        schema,
    )
    write_csv(source_df, str(tmp_path / "table"))
    loaded_df = read_csv(spark, str(tmp_path / "table"), schema)
    assert_same_rows(
        collect_records(loaded_df), collect_records(source_df), tolerance=0
    )
    assert_same_rows(
        collect_records(loaded_df.select("last")),
        collect_records(source_df.select("last")),
    )


def test_page_file_import_is_idempotent(spark, tmp_path):
    pages_dir = tmp_path / "saved" / "monday"
    target = str(tmp_path / "tables")
    pages_dir.mkdir(parents=True)
    (pages_dir / "dev-ab12.html").write_text(
        build_offer_html("Inżynier"), encoding="utf-8"
    )
    (pages_dir / "notes.txt").write_text("not a page")
    assert [
        collection.import_offer_pages(spark, str(pages_dir.parent), target).count()
        for _ in range(2)
    ] == [1, 0]
    headers_df = extraction.page_headers(spark, target).select(
        "job_link", "job_id", "title"
    )
    assert headers_df.collect() == [("/pl/job/dev-ab12", "ab12", "Inżynier")]


def test_distributed_file_listing_matches_spark_listing(spark, tmp_path, monkeypatch):
    pages_dir = tmp_path / "saved pages"
    for name in (
        "a-1.html",
        "x/b 2.html",
        "x/y/c-3.html",
        "_x/d-4.html",
        "x/.e-5.html",
        "_day=1/f-6.html",
        "g.txt",
    ):
        (pages_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (pages_dir / name).write_text(build_offer_html(name), encoding="utf-8")
    (pages_dir / "empty-7.html").touch()
    pages_df = page_files.read_offer_pages(spark, str(pages_dir))
    assert pages_df.count() == 4 and not [
        name for name in pages_df.inputFiles() if name.endswith(".html")
    ]
    monkeypatch.setattr(page_files, "_opens_in_tasks", lambda uri: False)
    assert_same_rows(
        collect_records(pages_df),
        collect_records(page_files.read_offer_pages(spark, str(pages_dir))),
    )


@pytest.fixture
def monthly(spark, tmp_path):
    table = MonthlyTable(
        Store(spark, str(tmp_path)), "letters", "key string, value int"
    )
    table.replace(
        letters(
            spark,
            ("old", 1, 1),
            ("moves", 1, 2),
            ("moves", 2, 2),
            ("goes", 1, 3),
            ("stays", 1, 3),
        )
    )
    return table


def letters(spark, *rows: tuple):
    return runtime.create_local_dataframe(
        spark, rows, "key string, value int, month int"
    )


def test_upsert_writes_only_affected_partitions(spark, monthly, tmp_path):
    unaffected_files = [
        path for path in monthly.read().inputFiles() if "month=1" in path
    ]
    monthly.upsert(
        letters(spark, ("moves", 3, 4)), "key", dropped=letters(spark, ("goes", 0, 0))
    )
    assert sorted(monthly.read().collect()) == [
        ("moves", 3, 4),
        ("old", 1, 1),
        ("stays", 1, 3),
    ]
    assert set(unaffected_files) <= set(monthly.read().inputFiles())
    assert len(read_table(tmp_path, "letters")) == 3


def test_read_completes_upsert_interrupted_during_copy(spark, monthly):
    with stopping_at(MonthlyTable, "_copy_in", lambda table, month: month == 4):
        monthly.upsert(letters(spark, ("moves", 3, 4)), "key")
    assert monthly.read().filter("key = 'moves'").collect() == [("moves", 3, 4)]


def test_insert_only_upsert_preserves_existing_files(spark, monthly, tmp_path):
    original_files = set(monthly.read().inputFiles())
    expected = sorted([*monthly.read().collect(), ("new", 5, 1), ("newer", 6, 9)])
    inserts_df = letters(spark, ("new", 5, 1), ("newer", 6, 9))
    with stopping_at(MonthlyTable, "_copy_in", lambda table, month: month == 9):
        monthly.upsert(inserts_df, "key")
    assert sorted(monthly.read().collect()) == expected
    assert original_files < set(monthly.read().inputFiles())
    assert not list(tmp_path.glob("_staged/**/part-*"))
    monthly.upsert(inserts_df, "key")
    assert sorted(monthly.read().collect()) == expected


def test_replace_discards_pending_upsert(spark, monthly):
    with stopping_at(MonthlyTable, "_copy_in", lambda *_: True):
        monthly.upsert(letters(spark, ("moves", 3, 4)), "key")
    monthly.replace(letters(spark, ("new", 1, 2)))
    assert monthly.read().collect() == [("new", 1, 2)]


def test_table_without_declared_schema_fills_missing_columns_with_nulls(
    spark, tmp_path
):
    table = Store(spark, str(tmp_path)).loads("wide")
    table.write_all(
        [spark.sql("select 1 as id, 1Y as a"), spark.sql("select 0Y as b, 2 as id")]
    )
    assert sorted(table.read().select("id", "a", "b").collect()) == [
        (1, 1, None),
        (2, None, 0),
    ]


def test_load_partitioned_write_rejects_existing_unpartitioned_table(spark, tmp_path):
    folder = write_tables(
        tmp_path, job_links=[("1", "/a-1", "hr", 1, "url", 1001)], listing_pages=[]
    )
    with pytest.raises(ValueError, match="choose another target"):
        collection.collect_links(spark, folder, target=folder)
    assert len(read_table(folder, "job_links")) == 1


def test_previews_contain_ten_rows(spark, odd_data, tmp_path):
    audits.table_profile(spark, odd_data, str(tmp_path))
    assert [
        len(read_table(tmp_path, f"{table}_preview")) for table in audits.RAW_STORES
    ] == [10] * 4


@given(st.text(), st.text())
@settings(database=None)
def test_flag_column_names_round_trip_without_collisions(name, other_name):
    assert parse_flag_column(flag_column(name)) == name
    assert (flag_column(name).lower() == flag_column(other_name).lower()) == (
        name == other_name
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [path] = runtime.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(runtime.CHECKPOINT_SETTING) in path


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), "rows", limit=3)
