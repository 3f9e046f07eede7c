"""DuckDB reference queries for the mart jobs."""

from skillharbor.functions.seniority import SENIORITY_TEXTS

OFFER_TABLES = f"""
levels AS (
    SELECT lower(text) AS text, level || '. ' || replace(text, '//', '-') AS seniority_label
    FROM (SELECT unnest({list(SENIORITY_TEXTS)}) AS text, unnest(range(1, 10)) AS level)
),
paid_offers AS (
    SELECT * REPLACE (
        CASE WHEN NOT isfinite(salary_high) THEN NULL WHEN salary_high < salary_low THEN salary_low
            ELSE salary_high END AS salary_high)
    FROM raw_offers WHERE salary_low > 0 AND isfinite(salary_low)
),
offer_mart AS (
    SELECT job_link, job_id, collect_date, title,
        nullif(ltrim(substr(company, length(title) + 2), ' '), '') AS company,
        nullif(ltrim(substr(category, 11), ' '), '') AS category,
        seniority_label,
        CASE WHEN contains(lower(salary_details), 'uop') THEN 'Employment Contract'
            WHEN regexp_matches(lower(salary_details), 'na rękę|b2b') THEN 'B2B' ELSE 'OTHER' END AS employment_type,
        salary_low, salary_high, round((salary_low + salary_high) / 2) AS salary_mean
    FROM paid_offers LEFT JOIN levels ON lower(seniority) = text
)"""

TAG_TABLES = """
keyed_tags AS (SELECT *, replace(lower(tag), ';', '//') AS tag_key FROM raw_skills WHERE tag <> ''),
entries AS (
    SELECT replace(lower(tag), ';', '//') AS tag_key, skill_key, skill FROM dim_skills
    QUALIFY row_number() OVER (PARTITION BY tag_key ORDER BY skill_key) = 1
),
skill_lookup AS (
    SELECT DISTINCT tag_key, coalesce(upper(skill), 'OTHER') AS skill, skill_key IS NOT NULL AS listed
    FROM keyed_tags LEFT JOIN entries USING (tag_key)
),
distinct_tags AS (
    SELECT * FROM keyed_tags QUALIFY row_number() OVER (PARTITION BY job_id, lower(tag) ORDER BY skill_id) = 1
)"""

MART_TABLES = f"""{OFFER_TABLES}, {TAG_TABLES},
skill_mart AS (
    SELECT skill_id, tags.job_id, job_link, tag, skill, category, seniority_label,
        salary_low, salary_high, salary_mean,
        tags.job_id || '_' || row_number() OVER (PARTITION BY job_link ORDER BY skill, skill_id) AS job_skill_num
    FROM distinct_tags tags JOIN offer_mart USING (job_link) JOIN skill_lookup USING (tag_key)
)"""

BUILD_SENIORITY_DIMENSION = f"""
WITH {OFFER_TABLES}
SELECT DISTINCT seniority, seniority_label FROM raw_offers LEFT JOIN levels ON lower(seniority) = text
WHERE seniority IS NOT NULL"""

BUILD_OFFER_MART = f"WITH {OFFER_TABLES} SELECT * FROM offer_mart"

BUILD_SKILL_DICTIONARY = f"WITH {TAG_TABLES} SELECT * FROM skill_lookup"

BUILD_SKILL_MART = f"WITH {MART_TABLES} SELECT * FROM skill_mart"

SKILL_MART_DELTA = BUILD_SKILL_MART

DEDUPE_SKILL_TAGS = f"WITH {TAG_TABLES} SELECT * EXCLUDE (tag_key) FROM distinct_tags"

DOMINANT_TAG_CATEGORY = f"""
WITH {MART_TABLES},
counts AS (SELECT lower(tag) AS tag, category, count(*) AS n_offers FROM skill_mart GROUP BY ALL)
SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY tag ORDER BY n_offers DESC, category NULLS LAST) = 1"""

SKILL_DEMAND_AND_PAY = f"""
WITH {MART_TABLES},
demand AS (
    SELECT category, skill, count(*) AS n_offers, avg(salary_mean) AS avg_salary
    FROM (SELECT DISTINCT category, skill, job_link, salary_mean FROM skill_mart) GROUP BY ALL
)
SELECT category, skill, n_offers,
    n_offers / (SELECT count(*) FROM offer_mart WHERE category IS NOT DISTINCT FROM demand.category) AS share,
    avg_salary
FROM demand"""

SALARY_BY_CATEGORY_AND_LEVEL = f"""
WITH {OFFER_TABLES}
SELECT category, seniority_label, employment_type, count(*) AS n_offers, count(DISTINCT company) AS n_companies,
    avg(salary_mean) AS avg_salary, median(salary_mean) AS median_salary,
    min(salary_low) AS min_salary, max(salary_high) AS max_salary
FROM offer_mart GROUP BY ALL"""

EXACT_SKILL_DEMAND = f"""
WITH {MART_TABLES}
SELECT skill, count(*) AS n_rows, count(DISTINCT job_link) AS n_offers, count(DISTINCT company) AS n_companies
FROM keyed_tags JOIN offer_mart USING (job_link) JOIN skill_lookup USING (tag_key) GROUP BY ALL"""

EXPORT_STAR_CSV = f"""
WITH {MART_TABLES},
jobs AS (SELECT * FROM offer_mart QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY job_link) = 1),
facts AS (
    SELECT DISTINCT offer_mart.job_id, replace(lower(tag), ';', '//') AS tag_key, skill
    FROM skill_mart JOIN offer_mart USING (job_link)
),
segments AS (
    SELECT upper(category) AS name, segment FROM dim_categories
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY category_key) = 1
)
SELECT job_id, tag_key, skill, salary_low, salary_high, seniority_label, category, segment
FROM facts JOIN jobs USING (job_id) LEFT JOIN segments ON upper(category) = name"""
