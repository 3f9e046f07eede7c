"""Jobs that build, incrementally update, summarise and export the data marts.

Keys are validated before a table is replaced, so an invalid build never overwrites valid data. Raw tables
are read from the target folder if collection jobs have appended to them there, and otherwise from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skillharbor.functions.links import BOARD_BASE_URL
from skillharbor.operators import dashboards, marts, quality, star, tags
from skillharbor.operators.skew import lookup_join
from skillharbor.plans.inputs import build_star_from_raw
from skillharbor.runtime import Scratch, create_local_dataframe, materialize
from skillharbor.sources.monthly import MONTH_COLUMN, MonthlyTable, with_month
from skillharbor.sources.schemas import SCHEMAS
from skillharbor.sources.store import Store


def _derive_offer_mart(inputs: Store) -> DataFrame:
    return marts.offer_mart(inputs.read("raw_offers"))


def _open_mart_table(outputs: Store, mart_name: str) -> MonthlyTable:
    """Return the named mart table, partitioned by offer collection month."""
    return MonthlyTable(outputs, mart_name, SCHEMAS[mart_name])


def _partition_skill_mart(skill_mart: DataFrame) -> DataFrame:
    return with_month(skill_mart, "collect_date", shuffled=True).drop("collect_date")


def _require_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Validate that ``key`` is non-null and unique, and return ``df`` unchanged."""
    quality.require_no_violations(
        quality.find_key_violations(df, key, f"{table_name}.{key}")
    )
    return df


def build_seniority_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the dimension table that maps each scraped seniority value to one of nine ordered labels."""
    outputs = Store.for_output(spark, target)
    dimension = marts.seniority_dimension(
        outputs.grown("raw_offers", Store(spark, source))
    )
    return outputs.replace(
        "seniority_dimension",
        _require_primary_key(dimension, "seniority_dimension", "seniority"),
    )


def build_offer_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the offers that have a salary, with normalised company, category, seniority and employment type."""
    outputs = Store.for_output(spark, target)
    mart = marts.offer_mart(outputs.grown("raw_offers", Store(spark, source)))
    validated_mart = _require_primary_key(mart, "offer_mart", "job_link")
    return _open_mart_table(outputs, "offer_mart").replace(
        with_month(validated_mart, "collect_date")
    )


def build_skill_dictionary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the lookup table that maps every collected tag to its canonical skill."""
    inputs = Store(spark, source)
    outputs = Store.for_output(spark, target)
    lookup = tags.skill_lookup(
        outputs.grown("raw_skills", inputs), inputs.read("dim_skills")
    )
    return outputs.replace(
        "skill_lookup",
        _require_primary_key(materialize(lookup), "skill_lookup", "tag_key"),
    )


def build_skill_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish one row per offer and distinct tag, with the canonical skill and the offer's details."""
    inputs = Store(spark, source)
    outputs = Store.for_output(spark, target)
    raw_skills = outputs.grown("raw_skills", inputs)
    dim_skills = inputs.read("dim_skills")
    offers = marts.offer_mart(outputs.grown("raw_offers", inputs))
    with Scratch():
        lookup = tags.skill_lookup(raw_skills, dim_skills)
        mart = materialize(marts.skill_mart(raw_skills, offers, dim_skills))
        quality.require_no_violations(
            quality.find_key_violations(mart, "skill_id", "skill_mart.skill_id"),
            quality.find_orphan_keys(mart, offers, "job_link", "skill_mart.job_link"),
            quality.find_orphan_keys(
                tags.with_tag_key(mart), lookup, "tag_key", "skill_mart.tag"
            ),
        )
        return _open_mart_table(outputs, "skill_mart").replace(
            _partition_skill_mart(mart)
        )


def upsert_offer_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    root: str = BOARD_BASE_URL,
) -> DataFrame:
    """Upsert offers from the fetched pages into the offer mart, and return the mart with each row's outcome."""
    inputs = Store(spark, source)
    outputs = Store.for_output(spark, target)
    table = _open_mart_table(outputs, "offer_mart")
    if not table.exists():
        build_offer_mart(spark, source, outputs.folder)
    changes = outputs.replace(
        "offer_mart_changes",
        marts.build_offer_changes(table.read(), inputs.read("offer_pages"), root),
    )
    # Changes replace all existing rows with the same job_link, so only the changes need a uniqueness check.
    upserts = (
        _require_primary_key(changes, "offer_mart", "job_link")
        .filter(F.col("outcome") != marts.REMOVED)
        .drop("outcome")
    )
    merged = table.upsert(
        with_month(upserts, "collect_date"), "job_link", dropped=changes
    )
    return lookup_join(
        merged, changes.select("job_link", "outcome"), "job_link", "left"
    ).fillna({"outcome": "kept"})


def load_new_tags(
    spark: SparkSession, source: str, target: str, up_to: int | None = None
) -> DataFrame:
    """Merge the tag rows added since the last run, up to skill ID ``up_to`` inclusive, into the skill mart.

    Each load records its ID range before it starts and writes a completion marker when it finishes.
    On restart, an incomplete load is retried first with the same range.
    """
    inputs = Store(spark, source)
    outputs = Store(spark, target)
    load_log = outputs.loads(
        "skill_mart_loads", "load_no int, first_id bigint, last_id bigint"
    )
    last_load = load_log.read().orderBy(F.desc("load_no")).first()
    if last_load and not outputs.is_marked(_done_marker_path(last_load)):
        _merge_tag_load(inputs, outputs, last_load)

    incoming_tags = outputs.grown("raw_skills", inputs)
    if last_load:
        incoming_tags = incoming_tags.filter(F.col("skill_id") > last_load.last_id)
    if up_to is not None:
        incoming_tags = incoming_tags.filter(F.col("skill_id") <= up_to)
    first_id, last_id = incoming_tags.agg(F.min("skill_id"), F.max("skill_id")).first()
    if first_id is not None:
        load = Row(load_no=load_log.next_load(), first_id=first_id, last_id=last_id)
        load_log.write(
            load.load_no, create_local_dataframe(spark, [load], load_log.schema)
        )
        _merge_tag_load(inputs, outputs, load)
    table = _open_mart_table(outputs, "skill_mart")
    return (
        table.read().drop(MONTH_COLUMN)
        if table.exists()
        else create_local_dataframe(spark, [], table.schema)
    )


def _done_marker_path(load: Row) -> str:
    return f"_skill_mart_loads_done/{load.load_no}"


def _merge_tag_load(inputs: Store, outputs: Store, load: Row) -> None:
    """Merge one range of tag IDs into the mart, replacing any rows written by a previous attempt at this load."""
    seen_tags = outputs.loads("seen_tags", SCHEMAS["raw_skills"])
    incoming_tags = outputs.grown("raw_skills", inputs).filter(
        F.col("skill_id").between(load.first_id, load.last_id)
    )
    new_tags = seen_tags.write(
        load.load_no,
        marts.find_new_tags(incoming_tags, seen_tags.read(before=load.load_no)),
    )
    offers = marts.offer_mart(outputs.grown("raw_offers", inputs))
    dim_skills = inputs.read("dim_skills")
    table = _open_mart_table(outputs, "skill_mart")
    if load.load_no == 0:
        table.replace(
            _partition_skill_mart(marts.skill_mart(new_tags, offers, dim_skills))
        )
    else:
        existing_rows = table.read().filter(F.col("skill_id") < load.first_id)
        table.upsert(
            _partition_skill_mart(
                marts.renumber_affected_links(
                    existing_rows, new_tags, offers, dim_skills
                )
            ),
            "job_link",
        )
    outputs.mark(_done_marker_path(load))


def skill_mart_delta(
    spark: SparkSession, source: str, target: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally load raw tags into the skill mart in ascending ID ranges, committing each load separately."""
    output_dir = Store.for_output(spark, target).folder
    min_id, max_id = (
        Store(spark, source)
        .read("raw_skills")
        .agg(F.min("skill_id"), F.max("skill_id"))
        .first()
    )
    if min_id is not None:
        for load_index in range(1, loads):
            load_new_tags(
                spark,
                source,
                output_dir,
                up_to=min_id + (max_id - min_id) * load_index // loads,
            )
    return load_new_tags(spark, source, output_dir)


def dedupe_skill_tags(spark: SparkSession, source: str) -> DataFrame:
    """Drop empty tags and the duplicates caused by collecting an offer more than once."""
    return tags.deduplicate(Store(spark, source).read("raw_skills"))


def dominant_tag_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequent offer category for each raw tag, to help interpret the tag."""
    inputs = Store(spark, source)
    return tags.find_dominant_category(
        inputs.read("raw_skills"), _derive_offer_mart(inputs)
    )


def skill_demand_and_pay(spark: SparkSession, source: str) -> DataFrame:
    """Summarise demand and mean salary for each skill within each category."""
    inputs = Store(spark, source)
    return dashboards.aggregate_demand_and_pay(
        inputs.read("raw_skills"), _derive_offer_mart(inputs), inputs.read("dim_skills")
    )


def salary_by_category_and_level(spark: SparkSession, source: str) -> DataFrame:
    """Summarise offers, employers and salaries, with exact medians, by category, seniority and employment type."""
    return dashboards.summarize_salaries(
        _derive_offer_mart(Store(spark, source)),
        ["category", "seniority_label", "employment_type"],
    )


def approx_skill_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return offer counts and approximate distinct employer counts per skill without building the skill mart."""
    inputs = Store(spark, source)
    return dashboards.estimate_skill_demand(
        inputs.read("raw_skills"), _derive_offer_mart(inputs), inputs.read("dim_skills")
    )


def export_star_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the marts as five CSV tables, and return the exported facts joined to their dimensions.

    Uses the marts in the target folder if both exist, and otherwise derives them from the source.
    """
    inputs = Store(spark, source)
    outputs = Store.for_output(spark, target)
    mart_tables = [
        _open_mart_table(outputs, mart_name)
        for mart_name in ("offer_mart", "skill_mart")
    ]
    if all(table.exists() for table in mart_tables):
        star_tables = star.build_star(
            *(table.read() for table in mart_tables), inputs.read("dim_categories")
        )
    else:
        star_tables = build_star_from_raw(spark, source)
    exported_tables = star_tables.write_csv(outputs)
    quality.require_no_violations(*star.find_orphan_foreign_keys(exported_tables))
    return star.denormalize_facts(exported_tables)
