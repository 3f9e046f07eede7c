"""DuckDB SQL for the expected output of each streaming job after it has processed all available input."""

from skillharbor.plans.advice_sql import NEXT_SKILL_TABLES
from skillharbor.plans.extraction_sql import ANCHOR_TABLES
from skillharbor.plans.marts_sql import OFFER_TABLES, TAG_TABLES

STREAM_LINK_DISCOVERY = f"""
WITH {ANCHOR_TABLES},
sightings AS (
    SELECT *, string_split(job_link, '-')[-1] AS job_id
    FROM (SELECT fetch_id, fetched_at, unnest(hrefs) AS job_link FROM anchored_pages)
    WHERE contains(job_link, 'pl/job/')
)
SELECT job_id, min(job_link) AS job_link, min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen,
    count(DISTINCT fetch_id) AS n_pages
FROM sightings ANTI JOIN job_links USING (job_id) GROUP BY job_id"""

STREAM_SKILL_DEMAND = f"""
WITH {TAG_TABLES}
SELECT skill, count(DISTINCT job_id) AS n_offers, count(*) AS n_rows
FROM keyed_tags JOIN skill_lookup USING (tag_key) GROUP BY skill"""

STREAM_WEEKLY_SALARIES = f"""
WITH {OFFER_TABLES}
SELECT date_trunc('week', collect_date)::DATE AS week_start, category, count(*) AS n_offers,
    avg(salary_mean) AS avg_salary
FROM offer_mart GROUP BY ALL"""

STREAM_PROFILE_ADVICE = f"""
WITH {NEXT_SKILL_TABLES}
SELECT profile_id, fitting / nullif(population, 0) AS reach, best.skill AS best_skill, best.reach AS best_reach
FROM scopes LEFT JOIN (FROM next_skills WHERE skill_rank = 1) best USING (profile_id) WHERE valid"""
