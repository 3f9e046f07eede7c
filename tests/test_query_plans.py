"""Regression tests for the physical plan properties that jobs need to scale."""

from pathlib import Path

import pytest

from skillharbor.cli import discover_jobs
from skillharbor.operators import collection, marts, star
from skillharbor.plans import inputs
from skillharbor.runtime import get_shared_folder
from skillharbor.sources.store import Store

NATIVE_JOBS = """
    listing_frontier listing_links skill_demand_and_pay salary_by_category_and_level market_offers category_profile
    profile_reach next_skill nearest_offer_salary best_skill_pair offers_to_apply
""".split()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, small_data, name):
    plan = get_executed_plan(discover_jobs()[name](spark, small_data))
    assert not [
        node
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ]


def test_offer_mart_uses_column_pruning_and_predicate_pushdown_without_shuffle(
    spark, small_data
):
    plan = get_executed_plan(
        marts.offer_mart(Store(spark, small_data).read("raw_offers"))
    )
    assert "GreaterThan(salary_low,0.0)" in plan
    assert "Exchange" not in plan and "description" not in plan


@pytest.mark.parametrize("name", ["sample_bundles", "career_path"])
def test_results_are_not_broadcast_based_on_size_estimates(spark, small_data, name):
    assert "BuildRight" not in get_executed_plan(
        discover_jobs()[name](spark, small_data)
    )


def test_pages_are_parsed_once(spark, small_data):
    assert (
        get_executed_plan(discover_jobs()["page_headers"](spark, small_data)).count(
            "MapInArrow"
        )
        == 1
    )


def get_shuffled_columns(node) -> set[str]:
    exchange_columns = (
        set(node.schema().fieldNames()) if "Exchange" in node.nodeName() else set()
    )
    return exchange_columns.union(
        *(
            get_shuffled_columns(node.children().apply(i))
            for i in range(node.children().size())
        )
    )


def test_collection_does_not_shuffle_html(spark, small_data, as_if_huge):
    store = Store(spark, small_data)
    worklist_df = store.read("job_links").select("job_link")
    attempts_df = collection.collect(
        worklist_df, store.read("offer_pages"), store.read("raw_offers")
    )
    shuffled_columns = get_shuffled_columns(
        attempts_df._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert "title" in shuffled_columns and "html" not in shuffled_columns


def test_chained_salted_joins_do_not_duplicate_scans(spark, small_data, as_if_huge):
    plan = get_executed_plan(
        star.denormalize_facts(inputs.read_star(spark, small_data))
    )
    assert "_salt" in plan and plan.count("FileScan") <= 5
    assert (
        get_executed_plan(
            discover_jobs()["nearest_offer_salary"](spark, small_data)
        ).count("FileScan")
        <= 5
    )


def test_skill_mart_skew_handling_leaves_no_temp_tables(
    spark, odd_data, tmp_path, as_if_huge
):
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    discover_jobs()["build_skill_mart"](spark, odd_data, str(tmp_path))
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


def test_star_build_does_not_shuffle_links_after_lookup(spark, odd_data):
    store = Store(spark, odd_data)
    offers_df = marts.offer_mart(store.read("raw_offers"))
    categories_df = store.read("dim_categories")
    source_dfs = store.read("raw_skills"), offers_df, store.read("dim_skills")
    tags_df = marts.build_mart_tags(*source_dfs)
    assert "job_link" not in tags_df.columns
    assert not [
        line
        for line in get_executed_plan(tags_df).splitlines()
        if "min_by" in line and "job_link" in line
    ]
    star_from_tags, star_from_mart = (
        star.build_star(offers_df, df, categories_df)
        for df in (tags_df, marts.skill_mart(*source_dfs))
    )
    assert (
        sorted(star_from_tags.fact_skills.collect())
        == sorted(star_from_mart.fact_skills.collect())
        != []
    )
