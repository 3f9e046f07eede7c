"""Tests for the end-to-end pipeline and the CLI."""

from itertools import product
from pathlib import Path

from skillharbor import cli
from skillharbor.plans import advice_sql, end_to_end, marts_sql
from skillharbor.sources.star import StarSchema
from skillharbor.sources.store import Store
from tests.support import (
    assert_same_rows,
    read_table,
    collect_records,
    run_sql,
    stopping_at,
    write_tables,
)

RAW_TABLES = ("job_links", "raw_offers", "raw_skills", "raw_equipment")


def test_pages_to_advice_matches_reference_after_failure_and_rerun(
    spark, odd_data, tmp_path
):
    target = str(tmp_path / "target")
    with stopping_at(Store, "mark", lambda store, marker: marker == "collect_offers"):
        end_to_end.pages_to_advice(spark, odd_data, target)
    advice = collect_records(end_to_end.pages_to_advice(spark, odd_data, target))

    raw_tables = {table: read_table(target, table) for table in RAW_TABLES}
    assert all(
        len(raw_tables[table]) > len(read_table(odd_data, table))
        for table in RAW_TABLES
    )
    raw_folder = write_tables(
        tmp_path / "grown", **raw_tables, dim_skills=read_table(odd_data, "dim_skills")
    )
    assert_same_rows(
        read_table(target, "skill_mart"),
        run_sql(raw_folder, marts_sql.BUILD_SKILL_MART),
    )
    star = {
        table: collect_records(df)
        for table, df in StarSchema.read_csv(Store(spark, target))._asdict().items()
    }
    offers = run_sql(raw_folder, marts_sql.BUILD_OFFER_MART)
    assert {job["job_id"] for job in star["dim_jobs"]} == {
        offer["job_id"] for offer in offers
    }
    export_folder = write_tables(
        tmp_path / "exported",
        **star,
        user_profiles=read_table(odd_data, "user_profiles")
    )
    assert advice
    assert_same_rows(advice, run_sql(export_folder, advice_sql.NEXT_SKILL))

    assert_same_rows(
        collect_records(end_to_end.pages_to_advice(spark, odd_data, target)), advice
    )
    assert all(
        len(read_table(target, table)) == len(raw_tables[table]) for table in RAW_TABLES
    )


def read_output_tables(spark, target: Path) -> dict[str, list[dict]]:
    star = {
        name: collect_records(df)
        for name, df in StarSchema.read_csv(Store(spark, str(target)))._asdict().items()
    }
    return star | {
        path.stem: read_table(target, path.stem) for path in target.glob("*.parquet")
    }


def test_outputs_are_identical_after_rerun_and_failures_around_each_marker(
    spark, odd_data, tmp_path
):
    clean_target = tmp_path / "clean"
    interrupted_target = tmp_path / "stopped"
    end_to_end.pages_to_advice(spark, odd_data, str(clean_target))
    expected = read_output_tables(spark, clean_target)
    assert expected["failed_links"]
    end_to_end.pages_to_advice(spark, odd_data, str(clean_target))
    for _, fail_after in product(
        list(clean_target.glob("_runs/0/[a-z]*")), (False, True)
    ):
        with stopping_at(
            Store, "mark", lambda store, marker: "_runs" in store.folder, fail_after
        ):
            end_to_end.pages_to_advice(spark, odd_data, str(interrupted_target))
    assert (interrupted_target / "_runs" / "0" / end_to_end.FINISHED).exists()
    for tables in (
        read_output_tables(spark, clean_target),
        read_output_tables(spark, interrupted_target),
    ):
        assert tables.keys() == expected.keys()
        for name, rows in tables.items():
            assert_same_rows(rows, expected[name])


def test_cli_exposes_job_parameters_as_options():
    arguments = "best_bundles --source tables --count 7 --no-weighted --must-have SQL JAVA".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.count, options.size, options.weighted, options.must_have) == (
        7,
        3,
        False,
        ["SQL", "JAVA"],
    )


def test_cli_runs_job(spark, odd_data, tmp_path):
    cli.main(
        [
            "salary_histogram",
            "--source",
            odd_data,
            "--bins",
            "7",
            "--output",
            str(tmp_path / "bins.parquet"),
        ]
    )
    assert len(read_table(tmp_path, "bins")) == 7
