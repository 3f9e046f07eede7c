"""Full builds and incremental updates of the offer mart and the skill mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.salary import employment_type, is_finite, midpoint
from skillharbor.functions.seniority import seniority_label
from skillharbor.functions.text import null_if_empty
from skillharbor.operators import pages, tags
from skillharbor.operators.listings import FETCH_ORDER
from skillharbor.operators.skew import join_and_number, last_per_key, lookup_join
from skillharbor.sources.schemas import get_column_names

CATEGORY_PREFIX = "Kategoria:"
REMOVED = "removed"
OFFER_DETAIL_COLUMNS = (
    "collect_date",
    "category",
    "seniority_label",
    "salary_low",
    "salary_high",
    "salary_mean",
)


def _has_salary() -> Column:
    return (F.col("salary_low") > 0) & is_finite(F.col("salary_low"))


def _strip_prefix(column: str, prefix_length: Column) -> Column:
    return null_if_empty(F.ltrim(F.substr(F.col(column), prefix_length + 1)))


def _clean_offers(raw_offers: DataFrame) -> DataFrame:
    low = F.col("salary_low")
    high = F.when(is_finite(F.col("salary_high")), F.greatest("salary_high", low))
    cleaned_columns = {
        "company": _strip_prefix("company", F.length("title") + 1),
        "category": _strip_prefix("category", F.lit(len(CATEGORY_PREFIX))),
        "seniority_label": seniority_label(F.col("seniority")),
        "employment_type": employment_type(F.col("salary_details")),
        "salary_high": high,
        "salary_mean": F.round(midpoint(low, high)),
    }
    return raw_offers.withColumns(cleaned_columns).select(
        *get_column_names("offer_mart")
    )


def seniority_dimension(raw_offers: DataFrame) -> DataFrame:
    """Map each distinct scraped seniority value to its ordered label, or to null if unrecognized."""
    seniority_values = raw_offers.select("seniority").dropna().distinct()
    return seniority_values.withColumn(
        "seniority_label", seniority_label(F.col("seniority"))
    )


def offer_mart(raw_offers: DataFrame) -> DataFrame:
    """Return the cleaned offers that have a salary. Requires no shuffle and also supports streaming input."""
    return _clean_offers(raw_offers.filter(_has_salary()))


def build_offer_changes(
    mart: DataFrame, offer_pages: DataFrame, root: str
) -> DataFrame:
    """Build a change row from each link's latest page that has a title, unless the existing mart row is newer.

    ``outcome`` is ``inserted``, ``updated``, or ``removed`` if the page has no salary.
    """
    parsed = pages.parse(
        pages.with_offer_identity(offer_pages, root),
        [*pages.HEADER_FIELDS, *pages.SALARY_FIELDS],
    )
    latest_offers = _clean_offers(
        last_per_key(parsed.filter(F.isnotnull("title")), ["job_link"], FETCH_ORDER)
    )
    with_stored_date = latest_offers.join(
        mart.selectExpr("job_link", "collect_date as stored_date"), "job_link", "left"
    )
    outcome = F.when(
        _has_salary(), F.expr("if(stored_date is null, 'inserted', 'updated')")
    ).otherwise(REMOVED)
    changes = with_stored_date.filter(
        "stored_date is null or stored_date <= collect_date"
    )
    return changes.withColumn("outcome", outcome).drop("stored_date")


def _build_skill_mart_rows(
    distinct_tags: DataFrame,
    offers: DataFrame,
    dim_skills: DataFrame,
    key_source: DataFrame,
) -> DataFrame:
    with_skill = tags.with_skill(tags.with_tag_key(distinct_tags), dim_skills).drop(
        "tag_key", "listed"
    )
    offer_details = offers.select("job_link", *OFFER_DETAIL_COLUMNS)
    numbered = join_and_number(
        with_skill,
        offer_details,
        "job_link",
        ["skill", "skill_id"],
        "number",
        key_source,
    )
    mart_rows = numbered.withColumn(
        "job_skill_num", F.concat_ws("_", "job_id", "number")
    )
    return mart_rows.select(*get_column_names("skill_mart"), "collect_date")


def skill_mart(
    raw_skills: DataFrame, offers: DataFrame, dim_skills: DataFrame
) -> DataFrame:
    """Join deduplicated tags to their skill and offer mart details, and number them per link."""
    return _build_skill_mart_rows(
        tags.deduplicate(raw_skills), offers, dim_skills, raw_skills
    )


def build_mart_tags(
    raw_skills: DataFrame, offers: DataFrame, dim_skills: DataFrame
) -> DataFrame:
    """Return only the tag and skill of each ``skill_mart`` row, with its link's ``offer_id`` from the offer mart.

    ``job_link`` is by far the widest column, so it is used for the lookup first and dropped before later shuffles.
    """
    offer_ids_by_link = offers.groupBy("job_link").agg(
        F.collect_set(F.struct(F.col("job_id").alias("offer_id"))).alias("owners")
    )
    with_offer_ids = lookup_join(
        tags.drop_empty_tags(raw_skills), offer_ids_by_link, "job_link", "left"
    ).drop("job_link")
    mart_tags = tags.deduplicate(with_offer_ids).select("tag", F.inline("owners"))
    return tags.with_skill(tags.with_tag_key(mart_tags), dim_skills).select(
        "offer_id", "tag", "skill"
    )


def find_new_tags(incoming_tags: DataFrame, existing_tags: DataFrame) -> DataFrame:
    """Return the deduplicated incoming tags not in ``existing_tags`` for the same job id, ignoring case."""
    existing_keys = existing_tags.select("job_id", F.lower("tag").alias("lower_tag"))
    distinct_tags = tags.deduplicate(incoming_tags).withColumn(
        "lower_tag", F.lower("tag")
    )
    return distinct_tags.join(
        existing_keys, ["job_id", "lower_tag"], "left_anti"
    ).select(*incoming_tags.columns)


def renumber_affected_links(
    mart: DataFrame, new_tags: DataFrame, offers: DataFrame, dim_skills: DataFrame
) -> DataFrame:
    """Rebuild the ``skill_mart`` rows, existing and new, for only the links with tags from ``find_new_tags``."""
    affected_links = new_tags.select("job_link").distinct()
    affected_tags = new_tags.unionByName(
        lookup_join(
            mart.select(*new_tags.columns), affected_links, "job_link", "left_semi"
        )
    )
    return _build_skill_mart_rows(affected_tags, offers, dim_skills, affected_tags)
