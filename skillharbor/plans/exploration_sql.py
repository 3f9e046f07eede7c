"""DuckDB reference queries for the exploration jobs that can be expressed in SQL."""

from skillharbor.plans.market_sql import OFFER_TABLES, SERVING_TABLES

# Bins the rows of `salaries(seniority, salary_mean, bins)` per seniority.
_HISTOGRAM_TABLES = """
ranges AS (
    SELECT seniority, bins, count(*) AS total, if(min(salary_mean) = max(salary_mean), 0.5, 0) AS margin,
        min(salary_mean) - margin AS low, max(salary_mean) + margin AS high, (high - low) / bins AS width
    FROM salaries GROUP BY seniority, bins
),
counts AS (
    SELECT seniority, least(floor(bins * (salary_mean - low) / (high - low)) + 1, bins) AS bin, count(*) AS n
    FROM salaries JOIN ranges USING (seniority, bins) GROUP BY ALL
),
histogram AS (
    SELECT seniority, bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
        coalesce(n, 0) AS n_offers, n_offers / width / total AS density
    FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM ranges) LEFT JOIN counts USING (seniority, bin)
)"""

SALARY_HISTOGRAM = f"""
WITH {OFFER_TABLES}, salaries AS (SELECT 0 AS seniority, salary_mean, 40 AS bins FROM market), {_HISTOGRAM_TABLES}
SELECT * EXCLUDE (seniority) FROM histogram"""

SALARY_HISTOGRAM_BY_LEVEL = f"""
WITH {OFFER_TABLES},
salaries AS (
    SELECT seniority, salary_mean, 20 AS bins FROM market
    WHERE seniority IS NOT NULL AND salary_mean BETWEEN 2000 AND 50000
), {_HISTOGRAM_TABLES}
SELECT * EXCLUDE (density) FROM histogram"""

CATEGORY_PROFILE = f"""
WITH {SERVING_TABLES},
measures AS (
    SELECT category, feature AS measure, avg(value) AS measure_value FROM feature_values GROUP BY ALL
    UNION ALL SELECT category, 'salary_mean', avg(salary_mean) FROM trimmed GROUP BY category
)
SELECT *, (measure_value - avg(measure_value) OVER own) / nullif(stddev_samp(measure_value) OVER own, 0) AS z_sample,
    (measure_value - avg(measure_value) OVER own) / nullif(stddev_pop(measure_value) OVER own, 0) AS z_population
FROM measures WINDOW own AS (PARTITION BY measure) QUALIFY max(measure_value) OVER own >= 0.1"""

SALARY_CORRELATION = f"""
WITH {SERVING_TABLES}
SELECT feature, r, (row_number() OVER (ORDER BY round(r, 10) DESC NULLS LAST, feature))::INT AS r_rank FROM features"""

FREQUENT_SKILLS = f"""
WITH {SERVING_TABLES}
SELECT feature AS skill, n_offers, n_offers / n AS share FROM features
WHERE feature <> 'seniority' AND 20 * n_offers >= n"""

SKILL_CORRELATION = f"""
WITH {SERVING_TABLES},
flags AS (
    FROM feature_values SEMI JOIN (FROM features WHERE feature <> 'seniority' AND 20 * n_offers >= n) USING (feature)
)
SELECT a.feature AS skill_a, b.feature AS skill_b, sum(a.value * b.value)::BIGINT AS n_both,
    nullif(corr(a.value, b.value), 'NaN') AS r
FROM flags a JOIN flags b USING (job_id) GROUP BY ALL"""
