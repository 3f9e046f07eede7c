"""DuckDB reference queries for the collection jobs."""

from skillharbor.plans.extraction_sql import WALK_TABLES

COLLECT_LINKS = f"""
WITH {WALK_TABLES}
SELECT job_id, job_link, category, page, listing_url, link_position
FROM found_links ANTI JOIN job_links USING (job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, fetch_id, link_position) = 1"""

BUILD_LINK_WORKLIST = """
SELECT DISTINCT links.job_link FROM job_links links LEFT JOIN raw_offers offers USING (job_id)
WHERE offers.title IS NULL AND links.job_link IS NOT NULL"""

APPEND_WITH_REJECTS = """
SELECT job_id, job_link, equipment,
    CASE WHEN job_link NOT IN (SELECT job_link FROM raw_offers) THEN 'unknown_offer'
        WHEN equipment IS NULL THEN 'no_value' ELSE 'appended' END AS outcome
FROM raw_equipment"""
