"""Cleaning rules, key constraints and incremental loads for the data marts."""

from datetime import date

import pytest

from skillharbor.operators.quality import ConstraintError
from skillharbor.plans import marts, marts_sql
from skillharbor.sources.monthly import MonthlyTable
from skillharbor.sources.schemas import get_column_names
from skillharbor.sources.star import StarSchema
from skillharbor.sources.store import Store
from tests import slow_pages
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    collect_records,
    run_sql,
    stopping_at,
    write_tables,
)


def offer(link: str, **overrides) -> dict:
    return {
        "job_link": link,
        "job_id": link,
        "collect_date": date(2024, 1, 1),
        "salary_low": 10000.0,
        **overrides,
    }


def test_offer_mart_applies_cleaning_rules(spark, tmp_path):
    offers = [
        offer(
            "a",
            salary_high=15001.0,
            title="Młodszy 🚀",
            company="Młodszy 🚀 Acme",
            salary_details="B2B lub UoP",
        ),
        offer(
            "b",
            salary_high=2.0,
            category="Kategoria: Backend",
            seniority="mid//senior",
            salary_details="na rękę",
        ),
        offer("c", seniority="Senior"),
        offer("d", salary_low=-1.0),
    ]
    mart_df = marts.build_offer_mart(
        spark, write_tables(tmp_path, raw_offers=offers)
    ).orderBy("job_link")
    assert mart_df.select(
        "salary_mean", "company", "category", "seniority_label", "employment_type"
    ).collect() == [
        (12501, "Acme", None, None, "Employment Contract"),
        (10000, None, "Backend", "6. Mid-Senior", "B2B"),
        (None, None, None, "7. Senior", "OTHER"),
    ]


def test_deduplication_compares_job_id_and_tag_as_separate_columns(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_skills=[(3, "a1", "l", "2X"), (2, "a12", "l", "x"), (1, "a1", "m", "2x")],
    )
    assert sorted(
        row.skill_id for row in marts.dedupe_skill_tags(spark, folder).collect()
    ) == [1, 2]


def test_key_violation_leaves_published_mart_unchanged(spark, tmp_path):
    target = str(tmp_path / "target")
    marts.build_offer_mart(
        spark, write_tables(tmp_path / "good", raw_offers=[offer("a")]), target
    )
    with pytest.raises(ConstraintError, match="offer_mart.job_link = 'b' in 2 rows"):
        marts.build_offer_mart(
            spark,
            write_tables(tmp_path / "bad", raw_offers=[offer("b"), offer("b")]),
            target,
        )
    assert select_columns(read_table(target, "offer_mart"), "job_link") == [
        {"job_link": "a"}
    ]


def test_skill_mart_rebuild_is_idempotent_and_leaves_no_extra_files(
    spark, odd_data, tmp_path
):
    first_build = collect_records(
        marts.build_skill_mart(spark, odd_data, str(tmp_path))
    )
    marts.build_skill_mart(spark, odd_data, str(tmp_path))
    assert_same_rows(read_table(tmp_path, "skill_mart"), first_build)
    assert [path.name for path in tmp_path.iterdir()] == ["skill_mart.parquet"]


def compute_reference_mart(folder: str, temp_folder) -> list[dict]:
    mart = {
        row["job_link"]: {**row, "outcome": "kept"}
        for row in run_sql(folder, marts_sql.BUILD_OFFER_MART)
    }
    pages = slow_pages.parse_all(read_table(folder, "offer_pages"))
    latest_pages = {page["job_link"]: page for page in pages if page["title"]}
    cleaned_rows = run_sql(
        write_tables(temp_folder, raw_offers=latest_pages.values()),
        marts_sql.BUILD_OFFER_MART,
    )
    offers_with_salary = {row["job_link"]: row for row in cleaned_rows}
    for link, page in latest_pages.items():
        if link not in mart or mart[link]["collect_date"] <= page["collect_date"]:
            outcome = "updated" if mart.pop(link, None) else "inserted"
            if link in offers_with_salary:
                mart[link] = {**offers_with_salary[link], "outcome": outcome}
    return list(mart.values())


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_upsert_offer_mart_matches_reference(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        collect_records(marts.upsert_offer_mart(spark, folder)),
        compute_reference_mart(folder, tmp_path),
    )


def test_upsert_is_idempotent_after_failure_and_rerun(spark, odd_data, tmp_path):
    target = str(tmp_path / "target")
    expected = select_columns(
        compute_reference_mart(odd_data, tmp_path), *get_column_names("offer_mart")
    )
    with stopping_at(MonthlyTable, "_copy_in", lambda table, month: month == 202401):
        marts.upsert_offer_mart(spark, odd_data, target)
    for _ in range(2):
        marts.upsert_offer_mart(spark, odd_data, target)
        assert_same_rows(read_table(target, "offer_mart"), expected)


def test_skill_mart_matches_full_rebuild_after_each_incremental_load(
    spark, odd_data, tmp_path
):
    target = str(tmp_path)

    def assert_load_matches_rebuild(max_skill_id: int) -> None:
        from_clause = f"FROM (FROM raw_skills WHERE skill_id <= {max_skill_id})"
        sql = marts_sql.BUILD_SKILL_MART.replace("FROM raw_skills", from_clause)
        assert_same_rows(
            collect_records(marts.load_new_tags(spark, odd_data, target, max_skill_id)),
            run_sql(odd_data, sql),
        )

    for max_skill_id in (-100, 90, 90):
        assert_load_matches_rebuild(max_skill_id)
    with stopping_at(Store, "mark", lambda *_: True):
        marts.load_new_tags(spark, odd_data, target, 1500)
    assert_load_matches_rebuild(5000)


def test_delta_loads_match_full_rebuild_with_skewed_links(spark, odd_data, as_if_huge):
    merged_df = marts.skill_mart_delta(spark, odd_data, loads=2)
    assert_same_rows(
        collect_records(merged_df), run_sql(odd_data, marts_sql.BUILD_SKILL_MART)
    )


def test_star_export_has_unique_keys_and_keeps_jobs_without_tags(spark, tmp_path):
    folder = write_tables(
        tmp_path / "source",
        raw_offers=[
            offer("tagged", category="Kategoria: ai", seniority="Mid"),
            offer("bare", category="Kategoria: AI"),
        ],
        raw_skills=[(1, "tagged", "tagged", "x"), (2, "tagged", "tagged", "y")],
        dim_skills=[],
        dim_categories=[(2, "AI", "later"), (1, "Ai", "DATA")],
    )
    marts.export_star_csv(spark, folder, str(tmp_path))
    star = StarSchema.read_csv(Store(spark, str(tmp_path)))
    keys_df = star.dim_jobs.select("job_id", "seniority_key", "category_key")
    assert sorted(keys_df.collect()) == [("bare", None, 1), ("tagged", 1, 2)]
    assert sorted(star.dim_categories.collect()) == [
        (1, "AI", "DATA"),
        (2, "ai", "DATA"),
    ]
    assert sorted(star.dim_skills.collect()) == [(1, "x", "OTHER"), (2, "y", "OTHER")]


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_approx_skill_demand_is_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    estimated = collect_records(marts.approx_skill_demand(spark, folder))
    exact = run_sql(folder, marts_sql.EXACT_SKILL_DEMAND)
    assert_same_rows(
        select_columns(estimated, "skill", "n_rows", "n_offers"),
        select_columns(exact, "skill", "n_rows", "n_offers"),
    )
    company_counts = {row["skill"]: row["n_companies"] for row in exact}
    assert {row["skill"]: row["n_companies"] for row in estimated} == pytest.approx(
        company_counts, rel=0.03, abs=1
    )
