"""Incremental ingestion jobs for the raw tables.

The source directory is never modified. Each table is copied to the target on first use and appended to in
numbered loads, so a job can be rerun or restarted at any point without duplicating rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.functions.links import BOARD_BASE_URL
from skillharbor.operators import collection, listings, quality
from skillharbor.operators.skew import last_per_key, lookup_join
from skillharbor.runtime import (
    SMALL_ARROW_BATCH_SETTINGS,
    run_concurrently,
    create_local_dataframe,
    materialize,
    session_settings,
)
from skillharbor.sources.page_files import read_offer_pages, write_offer_pages
from skillharbor.sources.schemas import SCHEMAS
from skillharbor.sources.store import Store

EQUIPMENT_TABLE_SCHEMA = "equipment string, job_link string, job_id string"
FAILURE_LOG_SCHEMA = "job_link string, reason string, attempt int"


def export_offer_pages(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write each fetch in ``offer_pages`` to a separate HTML file in ``folder``, and return the list of files."""
    return write_offer_pages(Store(spark, source).read("offer_pages"), folder)


def import_offer_pages(
    spark: SparkSession,
    folder: str,
    target: str,
    root: str = BOARD_BASE_URL,
    source: str | None = None,
) -> DataFrame:
    """Append new HTML files under ``folder`` to the ``offer_pages`` table, and return an import report.

    If ``source`` is set, the report also shows which pages match a pending link.
    """
    output_store = Store(spark, target)
    pages_table = output_store.loads("offer_pages")
    imported_ids_df = pages_table.read().select("fetch_id")
    new_pages_df = lookup_join(
        read_offer_pages(spark, folder, root), imported_ids_df, "fetch_id", "left_anti"
    )
    worklist_df = (
        _materialize_pending_links(Store(spark, source), output_store)
        if source
        else create_local_dataframe(spark, [], SCHEMAS["link_worklist"])
    )
    return collection.build_import_report(
        pages_table.write(pages_table.next_load(), new_pages_df), worklist_df, root
    )


def _materialize_pending_links(input_store: Store, output_store: Store) -> DataFrame:
    links_df, offers_df = (
        output_store.grown(table, input_store) for table in ("job_links", "raw_offers")
    )
    return materialize(collection.pending_links(links_df, offers_df))


def collect_links(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append links with new offer IDs from the listing pages to ``job_links``, and return the appended rows."""
    input_store = Store(spark, source)
    output_store = Store.for_output(spark, target)
    links_table = output_store.loads("job_links")
    links_table.seed(input_store.read("job_links"))
    extracted_links_df = listings.offer_links(
        listings.walked_pages(input_store.read("listing_pages"))
    )
    return links_table.write(
        links_table.next_load(),
        listings.find_new_links(extracted_links_df, links_table.read()),
    )


def build_link_worklist(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the links whose offers have not been collected yet, along with an audit of ``job_links``."""
    input_store = Store(spark, source)
    output_store = Store.for_output(spark, target)
    links_df = output_store.grown("job_links", input_store)
    pending_df, *_ = run_concurrently(
        spark,
        lambda: _materialize_pending_links(input_store, output_store),
        lambda: output_store.replace(
            "link_counts", quality.count_links_per_category(links_df)
        ),
        lambda: output_store.replace(
            "duplicate_links", quality.duplicate_links(links_df)
        ),
    )
    quality.require_no_violations(
        quality.find_key_violations(pending_df, "job_link", "link_worklist.job_link"),
        quality.find_orphan_keys(
            pending_df, links_df, "job_link", "link_worklist.job_link"
        ),
    )
    distinct_links_df = links_df.select("job_link").dropna().distinct()
    row_counts_df = quality.count_rows(
        {
            "stored_links": links_df,
            "distinct_links": distinct_links_df,
            "pending_links": pending_df,
        }
    )
    return output_store.replace_all(
        {"link_worklist": pending_df, "link_audit": row_counts_df}
    )["link_worklist"]


def collect_offers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    root: str = BOARD_BASE_URL,
) -> DataFrame:
    """Parse the pages of pending links into the offer, skill and equipment tables, and report on each link.

    Uses the worklist in the target directory if there is one; otherwise derives it from the raw tables.
    All tables in a run share a load number, and the offers are written last. If a run fails before that
    write, a restart finds the same links pending and overwrites the incomplete load. ``failed_links``
    holds the latest failure for each link that has never been collected.
    """
    input_store = Store(spark, source)
    output_store = Store.for_output(spark, target)
    raw_tables = {
        name: output_store.loads(name)
        for name in ("raw_offers", "raw_skills", "raw_equipment")
    }
    run_concurrently(
        spark,
        *(
            partial(table.seed, input_store.read(name))
            for name, table in raw_tables.items()
        ),
    )
    offers_table, skills_table, equipment_table = raw_tables.values()
    load_id = offers_table.next_load()

    worklist_df = (
        output_store.read("link_worklist")
        if output_store.has("link_worklist")
        else _materialize_pending_links(input_store, output_store)
    )
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        attempts_df = materialize(
            collection.collect(
                worklist_df, input_store.read("offer_pages"), offers_table.read(), root
            )
        )
    is_success = F.col("status") == collection.STORED
    new_offers_df = attempts_df.filter(is_success)
    failed_df = attempts_df.filter(~is_success)
    run_concurrently(
        spark,
        lambda: skills_table.write(
            load_id,
            collection.assign_skill_ids(
                collection.to_tag_rows(new_offers_df), skills_table.read(before=load_id)
            ),
        ),
        lambda: equipment_table.write(
            load_id, collection.to_equipment_rows(new_offers_df)
        ),
        lambda: _publish_failures(output_store, load_id, failed_df, new_offers_df),
    )
    offers_table.write(load_id, collection.to_offer_rows(new_offers_df))
    return collection.build_collection_report(attempts_df)


def _publish_failures(
    output_store: Store, load_id: int, failed_df: DataFrame, new_offers_df: DataFrame
) -> None:
    """Log a load's failures and rebuild ``failed_links`` from the log. Load 0 of ``raw_offers`` is the seed data."""
    failure_log = output_store.within("_attempts").loads("failures", FAILURE_LOG_SCHEMA)
    failure_log.write(
        load_id,
        failed_df.select(
            "job_link", F.col("status").alias("reason"), F.lit(load_id).alias("attempt")
        ),
    )
    collected_links_df = (
        output_store.loads("raw_offers")
        .read_loads(range(1, load_id))
        .select("job_link")
        .union(new_offers_df.select("job_link"))
    )
    latest_failures_df = last_per_key(
        failure_log.read(), ["job_link"], ["attempt"]
    ).drop("attempt")
    output_store.replace(
        "failed_links",
        latest_failures_df.join(collected_links_df, "job_link", "left_anti"),
    )


def append_with_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append valid equipment rows, routing those with an unknown offer or a null value to a rejects table.

    Returns this run's appended and rejected rows, each with its outcome.
    """
    input_store = Store(spark, source)
    output_store = Store.for_output(spark, target)
    equipment_table = output_store.loads("checked_equipment", EQUIPMENT_TABLE_SCHEMA)
    load_id = equipment_table.next_load()
    equipment_df = input_store.read("raw_equipment")
    offers_df = input_store.read("raw_offers")
    checked_df = materialize(
        quality.with_append_outcome(equipment_df, offers_df, required=["equipment"])
    )
    is_valid = F.col("outcome") == quality.APPENDED
    rejected_df, _ = run_concurrently(
        spark,
        lambda: output_store.loads("equipment_rejects").write(
            load_id, checked_df.filter(~is_valid)
        ),
        lambda: output_store.loads("equipment_counts").write(
            load_id, checked_df.groupBy("outcome").count()
        ),
    )
    appended_df = equipment_table.write(load_id, checked_df.filter(is_valid))
    return rejected_df.unionByName(
        appended_df.withColumn("outcome", F.lit(quality.APPENDED))
    )
