"""DuckDB reference queries for the audit jobs."""

from skillharbor.plans.marts_sql import TAG_TABLES
from skillharbor.sources.schemas import SCHEMAS

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) AS n_rows, count(*) - count({column}) AS n_nulls
    FROM {table}"""
    for table in ("job_links", "raw_offers", "raw_skills", "raw_equipment")
    for position, (column, data_type) in enumerate(
        map(str.split, SCHEMAS[table].split(", ")), 1
    )
)

CATEGORY_LINK_COUNTS = """
SELECT category, count(category) AS n_links,
    (row_number() OVER (ORDER BY count(category) DESC, category))::INT AS category_rank
FROM job_links GROUP BY category"""

DUPLICATE_LINKS = "SELECT job_id, job_link, count(job_id) AS n_copies FROM job_links GROUP BY ALL HAVING n_copies > 1"

DUPLICATE_LINK_DETAILS = f"""
SELECT job_id, job_links.job_link, category, n_copies FROM job_links JOIN ({DUPLICATE_LINKS}) USING (job_id)"""

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS key_name, {key_expr}::VARCHAR AS key_value,
        if({key_expr} IS NULL, 'null', 'repeated') AS problem, count(*) AS n_rows
    FROM {table} GROUP BY {key_expr} HAVING n_rows > 1 OR key_value IS NULL"""
    for table, column, key_expr in (
        ("job_links", "job_link", "job_link"),
        ("raw_offers", "job_link", "job_link"),
        ("raw_offers", "job_id", "job_id"),
        ("raw_skills", "skill_id", "skill_id"),
        ("dim_skills", "tag", "lower(tag)"),
    )
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}.{key}' AS key_name, {key}::VARCHAR AS key_value, count(*) AS n_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL"""
    for child, key, parent in (
        ("raw_skills", "job_link", "raw_offers"),
        ("raw_equipment", "job_link", "raw_offers"),
        ("raw_offers", "job_link", "job_links"),
        ("fact_skills", "job_id", "dim_jobs"),
        ("fact_skills", "skill_key", "dim_skills"),
        ("dim_jobs", "seniority_key", "dim_seniority"),
        ("dim_jobs", "category_key", "dim_categories"),
    )
)

UNMAPPED_TAGS = f"""
WITH {TAG_TABLES}
SELECT tag_key, arg_min(tag, skill_id) AS first_tag, count(DISTINCT job_id) AS n_offers, count(*) AS n_rows,
    row_number() OVER (ORDER BY count(DISTINCT job_id) DESC, tag_key) AS tag_rank
FROM keyed_tags JOIN skill_lookup USING (tag_key) WHERE NOT listed GROUP BY tag_key"""
