"""Streaming jobs produce the same tables regardless of batch boundaries, arrival order, replays and restarts."""

import pytest

from skillharbor.plans import streams, streams_sql
from skillharbor.sources.monthly import MonthlyTable
from skillharbor.sources.schemas import get_column_names
from skillharbor.sources.store import LoadedTable, Store
from tests import slow_pages
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    collect_records,
    run_sql,
    stopping_at,
    write_rows,
    write_tables,
)


def feed(
    spark, job, folder: str, table: str, batches: list, work_dir, sink: tuple[type, str]
) -> list[dict]:
    """Land three files, running the job after each. The second run fails after writing its batch but before committing it."""
    target = str(work_dir / "target")
    landing_dir = work_dir / "landing"

    def run_batch(batch_index: int):
        write_rows(landing_dir / f"{batch_index}.parquet", table, batches[batch_index])
        return job(spark, folder, target, str(landing_dir))

    run_batch(0)
    with stopping_at(*sink, lambda *_: True, after=True):
        run_batch(1)
    return collect_records(run_batch(2))


@pytest.mark.parametrize(
    "job, table, resent, sink",
    [
        (streams.stream_link_discovery, "listing_pages", True, (LoadedTable, "write")),
        (streams.stream_skill_demand, "raw_skills", False, (Store, "replace")),
        (streams.stream_weekly_salaries, "raw_offers", False, (Store, "replace")),
        (streams.stream_profile_advice, "user_profiles", True, (LoadedTable, "write")),
    ],
)
def test_restart_does_not_double_count(
    spark, odd_data, tmp_path, job, table, resent, sink
):
    rows = read_table(odd_data, table)
    batches = [rows[2::3], rows[1::3], rows if resent else rows[::3]]
    expected = run_sql(odd_data, getattr(streams_sql, job.__name__.upper()))
    assert_same_rows(
        feed(spark, job, odd_data, table, batches, tmp_path, sink), expected
    )


def summarise_offers(offers: list[dict], columns) -> list[dict]:
    offers_with_counts = (
        {**page, "n_tags": len(page["tags"]), "n_equipment": len(page["equipment"])}
        for page in offers
    )
    return select_columns(offers_with_counts, *columns)


def test_ingest_keeps_earliest_page_when_it_arrives_late(spark, odd_data, tmp_path):
    fetches = sorted(
        read_table(odd_data, "offer_pages"),
        key=lambda fetch: fetch["fetched_at"],
        reverse=True,
    )
    batches = [fetches[:60], fetches[50:120], fetches[120:] + fetches[:10]]
    sink = MonthlyTable, "upsert"
    result = feed(
        spark,
        streams.stream_offer_ingest,
        odd_data,
        "offer_pages",
        batches,
        tmp_path,
        sink,
    )

    pages = slow_pages.parse_all(fetches)
    target = tmp_path / "target"
    offers = list(slow_pages.get_earliest_titled_pages(pages).values())
    assert_same_rows(result, summarise_offers(offers, result[0]))
    equipment = [
        {**page, "equipment": item} for page in offers for item in page["equipment"]
    ]
    expected_tables = {
        "offers": (offers, get_column_names("raw_offers")),
        "tags": (
            [{**page, "tag": tag} for page in offers for tag in page["tags"]],
            ["job_link", "tag"],
        ),
        "equipment": (equipment, ["job_link", "equipment"]),
        "rejected_pages": ([page for page in pages if not page["title"]], ["fetch_id"]),
    }
    for table, (rows, columns) in expected_tables.items():
        assert_same_rows(
            select_columns(read_table(target, table), *columns),
            select_columns(rows, *columns),
        )


def test_stored_table_is_replayed_in_multiple_batches(spark, data, tmp_path):
    result_df = streams.stream_offer_ingest(spark, data, str(tmp_path))
    offers = slow_pages.get_earliest_titled_pages(
        slow_pages.parse_all(read_table(data, "offer_pages"))
    )
    assert_same_rows(
        collect_records(result_df),
        summarise_offers(list(offers.values()), result_df.columns),
    )
    assert sorted(
        path.name for path in tmp_path.glob("_checkpoints/offers/commits/[0-9]")
    ) == ["0", "1", "2"]


@pytest.mark.parametrize(
    "job, table, published",
    [
        (streams.stream_offer_ingest, "offer_pages", "offers"),
        (streams.stream_link_discovery, "listing_pages", "discovered_offers"),
    ],
)
def test_files_are_streamed_in_place_and_published_per_batch(
    spark, odd_data, tmp_path, job, table, published
):
    rows = read_table(odd_data, table)
    source = write_tables(tmp_path, job_links=[])
    target = tmp_path / "target"
    for load_id in range(3):
        write_rows(
            tmp_path / f"{table}.parquet" / f"load={load_id}" / "part.parquet",
            table,
            rows[load_id::3],
        )
    with stopping_at(
        MonthlyTable, "upsert", lambda *_: any(target.glob("_checkpoints/*/commits/0"))
    ):
        job(spark, source, str(target))
    assert (
        0 < len(read_table(target, published)) < job(spark, source, str(target)).count()
    )
    assert not (target / "landing").exists()


def test_backfilled_stream_resumes_from_landing_dir_and_drops_newly_stored_offers(
    spark, odd_data, tmp_path
):
    fetches = read_table(odd_data, "listing_pages")
    links = read_table(odd_data, "job_links")
    target = tmp_path / "target"
    landing_dir = tmp_path / "target" / "landing" / "listing_pages.parquet"
    backfill_dir = write_tables(
        tmp_path / "history", listing_pages=fetches[:60], job_links=[]
    )
    streams.stream_link_discovery(spark, backfill_dir, str(target))

    write_rows(landing_dir / "later.parquet", "listing_pages", fetches[60:])
    result_df = streams.stream_link_discovery(
        spark, write_tables(tmp_path, job_links=links), str(target), str(landing_dir)
    )
    assert_same_rows(
        collect_records(result_df), run_sql(odd_data, streams_sql.STREAM_LINK_DISCOVERY)
    )
