"""End-to-end pipeline from fetched pages to raw tables, marts, star schema export and recommendations."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from skillharbor.advice.index import MarketIndex
from skillharbor.advice.reach import next_skills
from skillharbor.functions.links import BOARD_BASE_URL
from skillharbor.operators.market import ServingMarket
from skillharbor.operators.star import market_offers
from skillharbor.plans import collection, marts
from skillharbor.runtime import Scratch, materialize
from skillharbor.sources.star import StarSchema
from skillharbor.sources.store import Store

FINISHED = "finished"


def _build_stages(
    root: str,
) -> dict[str, Callable[[SparkSession, str, str], DataFrame]]:
    """Return the stages in execution order. Each reads upstream outputs from the target directory."""
    return {
        "collect_links": collection.collect_links,
        "build_link_worklist": collection.build_link_worklist,
        "collect_offers": partial(collection.collect_offers, root=root),
        "refresh_link_worklist": collection.build_link_worklist,
        "build_offer_mart": marts.build_offer_mart,
        "build_skill_mart": marts.build_skill_mart,
        "export_star_csv": marts.export_star_csv,
    }


def pages_to_advice(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    root: str = BOARD_BASE_URL,
) -> DataFrame:
    """Ingest new offers, rebuild the marts and star schema, and publish updated next-skill recommendations.

    Completed stages are recorded in the target directory, so an interrupted run resumes at the first
    incomplete stage. After a completed run, the next one starts from the beginning and ingests only new data.
    """
    output_store = Store.for_output(spark, target)
    run_stores = (output_store.within(f"_runs/{run_id}") for run_id in count())
    progress_store = next(
        run_store for run_store in run_stores if not run_store.is_marked(FINISHED)
    )
    for name, stage in _build_stages(root).items():
        if not progress_store.is_marked(name):
            logging.getLogger(__name__).info("Running %s", name)
            with Scratch():
                stage(spark, source, output_store.folder)
            progress_store.mark(name)

    index = MarketIndex.of(
        ServingMarket.fit(materialize(market_offers(StarSchema.read_csv(output_store))))
    )
    candidates_df = index.candidates(Store(spark, source).read("user_profiles"))
    recommendations_df = output_store.replace(
        "next_skills", next_skills(index, candidates_df)
    )
    progress_store.mark(FINISHED)
    return recommendations_df
