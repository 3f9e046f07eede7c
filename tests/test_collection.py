"""Incremental ingestion into the raw tables: appended rows and idempotency across reruns and restarts."""

import pytest

from skillharbor.functions.links import BOARD_BASE_URL
from skillharbor.plans import collection, collection_sql
from skillharbor.sources.schemas import get_column_names
from skillharbor.sources.store import LoadedTable
from tests import slow_pages
from tests.support import (
    assert_same_rows,
    group_rows_by,
    select_columns,
    read_table,
    collect_records,
    run_sql,
    stopping_at,
    write_tables,
)

RAW_TABLES = ("raw_offers", "raw_skills", "raw_equipment")


def compute_reference_collection(
    folder: str,
) -> tuple[list[dict], dict[str, list[dict]]]:
    """Return the expected report and three raw tables after ingestion, computed one link at a time."""
    pages = slow_pages.parse_all(read_table(folder, "offer_pages"))
    titled_pages = slow_pages.get_earliest_titled_pages(pages)
    pages_by_link = group_rows_by(pages, "job_link")
    tables = {table: read_table(folder, table) for table in RAW_TABLES}
    existing_offers = group_rows_by(tables["raw_offers"], "job_link")
    skill_id = max(row["skill_id"] for row in tables["raw_skills"])
    report = []
    for link in sorted(
        row["job_link"] for row in run_sql(folder, collection_sql.BUILD_LINK_WORKLIST)
    ):
        failures = {
            "no_page": link not in pages_by_link,
            "no_title": link not in titled_pages,
            "duplicate": link in existing_offers,
        }
        status = next(
            (reason for reason, applies in failures.items() if applies), "stored"
        )
        report_fields = dict.fromkeys(
            ("fetch_id", "title", "salary_low", "salary_high", "n_tags", "n_equipment")
        )
        if status == "stored":
            page = titled_pages[link]
            [report_fields] = select_columns(
                [
                    {
                        **page,
                        "n_tags": len(page["tags"]),
                        "n_equipment": len(page["equipment"]),
                    }
                ],
                *report_fields,
            )
            [offer_keys] = select_columns([page], "job_id", "job_link")
            tables["raw_offers"] += select_columns(
                [page], *get_column_names("raw_offers")
            )
            tables["raw_equipment"] += [
                {**offer_keys, "equipment": item} for item in page["equipment"]
            ]
            for skill_id, tag in enumerate(page["tags"], skill_id + 1):
                tables["raw_skills"].append(
                    {**offer_keys, "skill_id": skill_id, "tag": tag}
                )
        report.append({"job_link": link, "status": status, **report_fields})
    return report, tables


def test_collect_links_is_idempotent_after_failure_and_rerun(spark, odd_data, tmp_path):
    with stopping_at(LoadedTable, "write", lambda table, load, df: load == 1):
        collection.collect_links(spark, odd_data, str(tmp_path))
    appended = collect_records(collection.collect_links(spark, odd_data, str(tmp_path)))
    assert appended
    assert collection.collect_links(spark, odd_data, str(tmp_path)).isEmpty()
    assert_same_rows(
        read_table(tmp_path, "job_links"), read_table(odd_data, "job_links") + appended
    )


def test_build_link_worklist_writes_audit_tables(spark, odd_data, tmp_path):
    pending_count = collection.build_link_worklist(
        spark, odd_data, str(tmp_path)
    ).count()
    links = [row["job_link"] for row in read_table(odd_data, "job_links")]
    audit = {row["name"]: row["n_rows"] for row in read_table(tmp_path, "link_audit")}
    assert audit == {
        "stored_links": len(links),
        "distinct_links": len(set(links) - {None}),
        "pending_links": pending_count,
    }
    assert read_table(tmp_path, "duplicate_links") and read_table(
        tmp_path, "link_counts"
    )


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_collect_offers_matches_reference(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    report, expected_tables = compute_reference_collection(folder)
    assert_same_rows(
        collect_records(collection.collect_offers(spark, folder, str(tmp_path))), report
    )
    for table in RAW_TABLES:
        assert_same_rows(read_table(tmp_path, table), expected_tables[table])
    failed_links = [
        {"job_link": row["job_link"], "reason": row["status"]}
        for row in report
        if row["status"] != "stored"
    ]
    assert_same_rows(
        select_columns(read_table(tmp_path, "failed_links"), "job_link", "reason"),
        failed_links,
    )


@pytest.mark.parametrize("stopped_at", ["raw_equipment", "raw_offers"])
def test_restart_between_writes_does_not_lose_or_duplicate_rows(
    spark, odd_data, tmp_path, stopped_at
):
    with stopping_at(
        LoadedTable,
        "write",
        lambda table, load, _: load and f"{stopped_at}.parquet" in table.path,
    ):
        collection.collect_offers(spark, odd_data, str(tmp_path))
    collection.collect_offers(spark, odd_data, str(tmp_path))
    assert (
        collection.collect_offers(spark, odd_data, str(tmp_path))
        .filter("status = 'stored'")
        .isEmpty()
    )
    report, expected_tables = compute_reference_collection(odd_data)
    failed_links = [
        {"job_link": row["job_link"], "reason": row["status"]}
        for row in report
        if row["status"] != "stored"
    ]
    for table, rows in {**expected_tables, "failed_links": failed_links}.items():
        assert_same_rows(read_table(tmp_path, table), rows)


def test_pages_with_custom_base_url_round_trip_through_files_and_are_collected(
    spark, odd_data, tmp_path
):
    base_url, (pages_folder, tables_folder) = "https://mirror.example/jobs", (
        str(tmp_path / name) for name in ("saved pages", "tables")
    )
    mirror_pages = [
        row | {"url": row["url"].replace(BOARD_BASE_URL, base_url)}
        for row in read_table(odd_data, "offer_pages")
    ]
    mirror_pages += [
        mirror_pages[0] | {"fetch_id": -1 - len(html), "url": "elsewhere", "html": html}
        for html in ("", " ż\r\n")
    ]
    collection.export_offer_pages(
        spark, write_tables(tmp_path / "moved", offer_pages=mirror_pages), pages_folder
    )
    report = collect_records(
        collection.import_offer_pages(
            spark, pages_folder, tables_folder, base_url, odd_data
        )
    )
    assert collection.import_offer_pages(
        spark, pages_folder, tables_folder, base_url
    ).isEmpty()

    exported_pages = {
        row["fetch_id"]: row for row in mirror_pages if row["html"] is not None
    }
    pending_links = {
        row["job_link"] for row in run_sql(odd_data, collection_sql.BUILD_LINK_WORKLIST)
    }
    assert_same_rows(
        read_table(tables_folder, "offer_pages"), list(exported_pages.values())
    )
    assert {row["fetch_id"]: (row["n_bytes"], row["pending"]) for row in report} == {
        fetch_id: (
            len(row["html"].encode()),
            row["url"].removeprefix(base_url) in pending_links,
        )
        for fetch_id, row in exported_pages.items()
    }
    write_tables(
        tmp_path / "tables",
        **{table: read_table(odd_data, table) for table in ("job_links", *RAW_TABLES)},
    )
    assert_same_rows(
        collect_records(collection.collect_offers(spark, tables_folder, root=base_url)),
        compute_reference_collection(odd_data)[0],
    )


def test_rows_are_appended_by_column_name(spark, odd_data, tmp_path):
    rows_by_outcome = group_rows_by(
        collect_records(collection.append_with_rejects(spark, odd_data, str(tmp_path))),
        "outcome",
    )
    table = read_table(tmp_path, "checked_equipment")
    columns = ["equipment", "job_link", "job_id"]
    assert list(table[0])[:3] == columns
    assert_same_rows(
        select_columns(table, *columns),
        select_columns(rows_by_outcome["appended"], *columns),
    )
    counts = {
        row["outcome"]: row["count"] for row in read_table(tmp_path, "equipment_counts")
    }
    assert counts == {outcome: len(rows) for outcome, rows in rows_by_outcome.items()}
