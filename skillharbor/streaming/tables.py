"""Streaming jobs that incrementally maintain output tables.

Each function processes all available input and returns the written table; call it again to process
new files. No watermark is set, because late rows must be included however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.advice import profiles
from skillharbor.advice.index import MarketIndex
from skillharbor.advice.reach import find_best_next_skill
from skillharbor.functions import links
from skillharbor.operators import collection, marts, pages, tags
from skillharbor.operators.listings import FETCH_ORDER
from skillharbor.operators.skew import first_per_key
from skillharbor.runtime import (
    Scratch,
    run_concurrently,
    create_local_dataframe,
    scratch_table,
)
from skillharbor.sources.monthly import MONTH_COLUMN, MonthlyTable, with_month
from skillharbor.sources.schemas import SCHEMAS
from skillharbor.sources.store import Store
from skillharbor.streaming.files import (
    process_available_batches,
    compute_running_totals,
)

INGESTED_SCHEMAS = {
    "offers": f"fetched_at timestamp_ntz, fetch_id bigint, {SCHEMAS['raw_offers']}",
    "tags": "job_id string, job_link string, tag_no int, tag string",
    "equipment": SCHEMAS["raw_equipment"],
    "rejected_pages": "fetched_at timestamp_ntz, fetch_id bigint, job_link string, reason string",
}
DISCOVERED_SCHEMA = (
    "job_id string, job_link string, first_seen date, last_seen date, n_pages bigint"
)
ANSWERS_SCHEMA = "profile_id bigint, reach double, best_skill string, best_reach double"
DEMAND_SCHEMA = "skill string, n_offers bigint, n_rows bigint"


def _checkpoint_path(outputs: Store, name: str) -> str:
    return outputs.location(f"_checkpoints/{name}")


def _write_summary_stream(summary: DataFrame, outputs: Store, table: str) -> DataFrame:
    """Overwrite a small table with the complete result of a streaming aggregation after each micro-batch."""
    process_available_batches(
        summary,
        "complete",
        _checkpoint_path(outputs, table),
        lambda batch_df, _: outputs.replace(table, batch_df),
    )
    return outputs.create(
        table, create_local_dataframe(outputs.spark, [], summary.schema.toDDL())
    )


def _deduplicate_pages(parsed_pages: DataFrame) -> DataFrame:
    """Keep the earliest titled page per link, and one untitled page per link and fetch."""
    return first_per_key(
        parsed_pages,
        ["job_link", F.when(F.isnull("title"), F.col("fetch_id"))],
        FETCH_ORDER,
    )


def _read_or_create(table: MonthlyTable) -> DataFrame:
    """Read the table, creating an empty one if no micro-batch has been written yet."""
    if table.exists():
        return table.read().drop(MONTH_COLUMN)
    return table.replace(
        create_local_dataframe(
            table.store.spark, [], f"{table.schema}, {MONTH_COLUMN} int"
        )
    )


def ingest_offers(
    offer_pages: DataFrame, outputs: Store, root: str = links.BOARD_BASE_URL
) -> dict[str, DataFrame]:
    """Update ``offers``, ``tags``, ``equipment`` and ``rejected_pages``, keeping the earliest titled page per link.

    Each micro-batch is parsed once and upserted into the four tables, so an earlier page that arrives late
    replaces the previously stored offer, tags and equipment. Reprocessing a batch is idempotent.
    """
    parse = pages.build_parser()
    tables = {
        name: MonthlyTable(outputs, name, schema)
        for name, schema in INGESTED_SCHEMAS.items()
    }

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated = _deduplicate_pages(
            parse(pages.with_offer_identity(batch_df, root))
        )
        with scratch_table(
            with_month(deduplicated, "collect_date", shuffled=True)
        ) as incoming_pages:
            _upsert_pages(incoming_pages, tables)

    process_available_batches(
        offer_pages, "append", _checkpoint_path(outputs, "offers"), write_batch
    )
    return {name: _read_or_create(table) for name, table in tables.items()}


def _upsert_pages(incoming_pages: DataFrame, tables: dict[str, MonthlyTable]) -> None:
    """Upsert pages into the tables. ``offers`` is written last because it determines which rows are replaced."""
    accepted, untitled = incoming_pages.filter(
        "title is not null"
    ), incoming_pages.filter("title is null")
    if tables["offers"].exists():
        existing_offers = (
            tables["offers"]
            .read()
            .select("job_link", F.struct(*FETCH_ORDER).alias("taken"))
        )
        is_earliest = F.isnull("taken") | (F.struct(*FETCH_ORDER) <= F.col("taken"))
        accepted = accepted.join(existing_offers, "job_link", "left").filter(
            is_earliest
        )
    rejected = untitled.select(
        *FETCH_ORDER, "job_link", F.lit("no_title").alias("reason"), MONTH_COLUMN
    )
    run_concurrently(
        incoming_pages.sparkSession,
        lambda: tables["tags"].upsert(
            collection.to_tag_rows(accepted, MONTH_COLUMN), "job_link", dropped=accepted
        ),
        lambda: tables["equipment"].upsert(
            collection.to_equipment_rows(accepted, MONTH_COLUMN),
            "job_link",
            dropped=accepted,
        ),
        lambda: tables["rejected_pages"].upsert(rejected, "fetch_id"),
    )
    tables["offers"].upsert(
        collection.to_offer_rows(accepted, *FETCH_ORDER, MONTH_COLUMN), "job_link"
    )


def _aggregate_link_occurrences(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("job_id").agg(
        F.min("job_link").alias("job_link"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_pages").alias("n_pages"),
    )


def _extract_link_occurrences(fetches: DataFrame) -> DataFrame:
    """Return one row per fetch and job ID, sorting by ID and link and keeping the first entry for each ID."""
    link_entries = F.transform(
        "hrefs",
        lambda href: F.struct(
            links.job_id(href).alias("job_id"), href.alias("job_link")
        ),
    )
    return fetches.withColumn("listed", F.sort_array(link_entries)).selectExpr(
        "inline(filter(listed, (entry, place) -> not entry.job_id <=> get(listed, place - 1).job_id))",
        "day as first_seen",
        "day as last_seen",
        "1L as n_pages",
    )


def discover_links(
    listing_pages: DataFrame, job_links: DataFrame, outputs: Store
) -> DataFrame:
    """Update ``discovered_offers`` with the listing dates and page counts of IDs missing from ``job_links``.

    Streaming state tracks the fetches already processed. Each micro-batch logs the link occurrences in its
    new fetches, then re-aggregates the affected IDs from the log and upserts them into the table.
    """
    occurrence_log = outputs.loads("link_sightings", DISCOVERED_SCHEMA)
    table = MonthlyTable(outputs, "discovered_offers", DISCOVERED_SCHEMA)
    stored_ids = job_links.select("job_id").distinct()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = occurrence_log.write(
            batch_id,
            _aggregate_link_occurrences(
                _extract_link_occurrences(batch_df.filter("is_new"))
            ),
        )
        unmatched = occurrences.join(stored_ids, "job_id", "left_anti")
        updates = _aggregate_link_occurrences(
            occurrence_log.read(before=batch_id + 1).join(
                unmatched, "job_id", "left_semi"
            )
        )
        table.upsert(with_month(updates, "first_seen", shuffled=True), "job_id")

    hrefs = F.filter(
        links.extract_anchor_hrefs(F.col("html")), links.is_offer_link
    ).alias("hrefs")
    fetches = listing_pages.select(
        "fetch_id", F.to_date("fetched_at").alias("day"), hrefs
    )
    process_available_batches(
        compute_running_totals(fetches, fetches.columns),
        "update",
        _checkpoint_path(outputs, "links"),
        write_batch,
    )
    discovered = _read_or_create(table)
    stale_rows = discovered.join(stored_ids, "job_id", "left_semi")
    return (
        discovered
        if stale_rows.isEmpty()
        else table.upsert(table.read().limit(0), "job_id", dropped=stale_rows)
    )


def count_skill_demand(
    raw_skills: DataFrame, dim_skills: DataFrame, outputs: Store
) -> DataFrame:
    """Update ``skill_demand`` with the tag row count and exact distinct offer count per skill.

    Streaming state holds each skill's offers, plus its total row count under a null job ID. Each micro-batch
    adds its new offers to the counts logged by the previous batch.
    """
    progress_log = outputs.within("_progress").loads("skill_demand", DEMAND_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = (
            "bigint(is_new and not is_total) as n_offers",
            "if(is_total, n_rows, 0) as n_rows",
        )
        batch_counts = batch_df.selectExpr("skill", *count_exprs)
        combined_counts = batch_counts.union(
            progress_log.read_loads([batch_id - 1] if batch_id else [])
        )
        demand = combined_counts.groupBy("skill").agg(
            F.sum("n_offers").alias("n_offers"), F.max("n_rows").alias("n_rows")
        )
        outputs.replace("skill_demand", progress_log.write(batch_id, demand))

    skill_rows = tags.with_skill(
        tags.with_tag_key(tags.drop_empty_tags(raw_skills)), dim_skills
    )
    keyed = skill_rows.selectExpr(
        "skill", "stack(2, false, job_id, true, null) as (is_total, job_id)"
    )
    totals = compute_running_totals(keyed, keyed.columns, F.count("*").alias("n_rows"))
    process_available_batches(
        totals, "update", _checkpoint_path(outputs, "skill_demand"), write_batch
    )
    return outputs.create(
        "skill_demand", create_local_dataframe(outputs.spark, [], DEMAND_SCHEMA)
    )


def summarize_weeks(raw_offers: DataFrame, outputs: Store) -> DataFrame:
    """Update ``weekly_salaries`` with cleaned offer counts and mean salary by category and week (starting Monday)."""
    weekly_groups = marts.offer_mart(raw_offers).groupBy(
        F.trunc("collect_date", "week").alias("week_start"), "category"
    )
    summary = weekly_groups.agg(
        F.count("*").alias("n_offers"), F.avg("salary_mean").alias("avg_salary")
    )
    return _write_summary_stream(summary, outputs, "weekly_salaries")


def answer_profiles(
    user_profiles: DataFrame, index: MarketIndex, outputs: Store
) -> DataFrame:
    """Update ``answers`` and ``unanswerable_profiles``, deduplicating each by profile ID across batches."""
    answers = outputs.loads("answers", ANSWERS_SCHEMA)
    rejected = outputs.loads(
        "unanswerable_profiles", f"{SCHEMAS['user_profiles']}, reason string"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = batch_df.dropDuplicates(["profile_id"])
        not_yet_answered = deduplicated.join(
            answers.read(before=batch_id), "profile_id", "left_anti"
        )
        not_yet_rejected = deduplicated.join(
            rejected.read(before=batch_id), "profile_id", "left_anti"
        )
        with Scratch():
            run_concurrently(
                outputs.spark,
                lambda: answers.write(
                    batch_id,
                    find_best_next_skill(index, index.candidates(not_yet_answered)),
                ),
                lambda: rejected.write(batch_id, profiles.rejected(not_yet_rejected)),
            )

    process_available_batches(
        user_profiles, "append", _checkpoint_path(outputs, "answers"), write_batch
    )
    return answers.read()
