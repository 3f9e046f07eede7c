"""DuckDB reference queries for the market jobs. Skill features use a dense 0/1 encoding here."""

from skillharbor.operators.features import FORCED_SKILLS
from skillharbor.operators.segments import STANDARD_SEGMENTS

OFFER_TABLES = """
facts AS (
    SELECT job_id, upper(skill) AS skill, salary_low, salary_high, seniority_label, upper(category) AS category, segment
    FROM fact_skills JOIN dim_skills USING (skill_key) JOIN dim_jobs USING (job_id)
    JOIN dim_seniority USING (seniority_key) JOIN dim_categories USING (category_key)
    WHERE upper(skill) NOT IN ('SPEC', 'OTHER', 'NONE', 'FRENCH') AND seniority_label IS NOT NULL
        AND category IS NOT NULL AND isfinite(salary_low) AND isfinite(salary_high) AND salary_low <= salary_high
),
market AS MATERIALIZED (
    SELECT job_id, category, segment, try_cast(regexp_extract(seniority_label, '^([1-9])[.]', 1) AS INT) AS seniority,
        (salary_low + salary_high) / 2 AS salary_mean,
        list_sort(coalesce(list(DISTINCT skill) FILTER (NOT starts_with(skill, 'LANG')), [])) AS skills
    FROM facts GROUP BY ALL
)"""

TOKEN_TABLES = f"""{OFFER_TABLES},
tokens AS (
    SELECT DISTINCT * FROM (
        SELECT job_id, unnest(['skill', 'seniority', 'category']) AS kind,
            unnest([skill, upper(seniority_label), category]) AS token, (salary_low + salary_high) / 2 AS salary_mean
        FROM facts)
    WHERE token NOT IN ('SPEC', 'OTHER', 'NONE')
)"""

SPLIT_TABLES = f"""{OFFER_TABLES},
draws AS (
    SELECT *, ('0x' || md5('split:88:' || job_id)[:8])::BIGINT / 2 ** 32 AS for_split,
        ('0x' || md5('fold:99:' || job_id)[:8])::BIGINT / 2 ** 32 AS for_fold
    FROM market
),
split_market AS (
    SELECT *, CASE WHEN for_split < 0.2 THEN 'test' WHEN for_split < 0.36 THEN 'validation' ELSE 'train' END AS split,
        if(split = 'train', floor(for_fold * 5)::INT + 1, NULL) AS fold
    FROM draws
)"""

# Fits bounds on the offers in `bounded_on` and applies them to `market`.
_OUTLIER_FILTER_TABLES = """
bounds AS (
    SELECT seniority, count(*) AS n_offers, avg(salary_mean) AS avg_salary, stddev_samp(salary_mean) AS sd_salary,
        avg_salary - 3 * sd_salary AS lower_bound, avg_salary + 3 * sd_salary AS upper_bound
    FROM bounded_on WHERE seniority IS NOT NULL AND salary_mean BETWEEN 2000 AND 50000 GROUP BY seniority
),
trimmed AS MATERIALIZED (
    SELECT market.* FROM market JOIN bounds USING (seniority)
    WHERE salary_mean BETWEEN 2000 AND 50000 AND salary_mean BETWEEN lower_bound AND upper_bound
)"""

# Selects features on the offers in `selected_on`.
_FEATURE_SELECTION_TABLES = f"""
feature_values AS (
    SELECT *, if(feature = 'seniority', seniority, list_contains(skills, feature)::INT) AS value
    FROM (
        SELECT *, unnest((SELECT list_distinct(flatten(list(skills))) || ['seniority'] FROM selected_on)) AS feature
        FROM selected_on)
),
features AS MATERIALIZED (
    SELECT *, (row_number() OVER (ORDER BY round(r * r, 10) DESC NULLS LAST, feature))::INT AS f_rank,
        if(r * r < 1, r * r * (n - 2) / (1 - r * r), NULL) AS f_score
    FROM (
        SELECT feature, count(*) AS n, sum(value)::BIGINT AS n_offers, nullif(corr(value, salary_mean), 'NaN') AS r
        FROM feature_values GROUP BY feature)
),
selection AS (
    SELECT feature, f_score, f_rank, coalesce(forced, false) AS forced
    FROM features FULL JOIN (SELECT unnest({list(FORCED_SKILLS)}) AS feature, true AS forced) USING (feature)
    WHERE f_rank <= 105 OR forced
),
vocabulary AS MATERIALIZED (SELECT list(feature ORDER BY feature) FROM selection WHERE feature <> 'seniority')"""

TRIMMED_TABLES = (
    f"{OFFER_TABLES}, bounded_on AS (FROM market), {_OUTLIER_FILTER_TABLES}"
)

SERVING_TABLES = f"""{TRIMMED_TABLES}, selected_on AS (FROM trimmed), {_FEATURE_SELECTION_TABLES},
serving AS MATERIALIZED (
    SELECT * REPLACE (list_sort(list_intersect(skills, (FROM vocabulary))) AS skills) FROM trimmed
)"""

LOAD_STAR_CSV = f"WITH {OFFER_TABLES} SELECT * FROM facts"

MARKET_OFFERS = f"WITH {OFFER_TABLES} SELECT * FROM market"

OFFER_TOKENS = f"WITH {TOKEN_TABLES} SELECT * FROM tokens"

TOKEN_PENETRATION = f"""
WITH {TOKEN_TABLES}
SELECT kind, token, count(*) AS n_offers, count(*) / (SELECT count(DISTINCT job_id) FROM tokens) AS share
FROM tokens WHERE NOT starts_with(token, 'LANG') GROUP BY kind, token"""

SORTED_TOKEN_PAGE = f"""
WITH {TOKEN_TABLES}
SELECT row_number() OVER (ORDER BY job_id, kind, token) AS row_no, * FROM tokens QUALIFY row_no BETWEEN 91 AND 110"""

CATEGORY_SEGMENTS = f"""
WITH {OFFER_TABLES},
standard(standard_segment, category) AS (
    VALUES {", ".join(str((segment, name)) for segment, names in STANDARD_SEGMENTS.items() for name in names)}
)
SELECT category, segment, standard_segment, count(*) AS n_offers FROM market LEFT JOIN standard USING (category)
GROUP BY ALL"""

SEGMENT_FLAGS = f"""
WITH {OFFER_TABLES}
SELECT job_id, category, list_transform(names, lambda name: (name IS NOT DISTINCT FROM segment)::INT) AS flags,
    segment AS decoded
FROM (SELECT *, (SELECT list_sort(list_distinct(list(segment))) FROM dim_categories) AS names FROM market)"""

WIDEN_SKILL_FLAGS = f"""
WITH {OFFER_TABLES},
sized AS (SELECT *, count(*) OVER (PARTITION BY segment) AS size FROM market),
batch_columns AS (
    SELECT segment, size, skill, count(*) AS ones FROM (SELECT *, unnest(skills) AS skill FROM sized)
    GROUP BY ALL HAVING 20 * ones >= size
)
SELECT skill, sum(ones)::BIGINT AS n_ones, sum(size - ones)::BIGINT AS n_zeros,
    ((SELECT count(*) FROM market) - sum(size))::BIGINT AS n_nulls
FROM batch_columns GROUP BY skill"""

SALARY_BOUNDS = f"WITH {TRIMMED_TABLES} SELECT * FROM bounds"

TRIMMED_OFFERS = f"WITH {TRIMMED_TABLES} SELECT * FROM trimmed"

CLEANING_FUNNEL = f"""
WITH {TRIMMED_TABLES}
SELECT CASE WHEN NOT coalesce(isfinite(salary_low) AND isfinite(salary_high), false) THEN 'no_salary'
        WHEN salary_low > salary_high THEN 'inverted'
        WHEN seniority_label IS NULL OR dim_categories.category IS NULL THEN 'no_dimension'
        WHEN market.job_id IS NULL THEN 'no_skill'
        WHEN salary_mean NOT BETWEEN 2000 AND 50000 THEN 'out_of_range'
        WHEN lower_bound IS NULL THEN 'no_bounds'
        WHEN salary_mean NOT BETWEEN lower_bound AND upper_bound THEN 'outlier' ELSE 'kept' END AS outcome,
    count(*) AS n_offers, count(*) / (SELECT count(*) FROM dim_jobs) AS share
FROM dim_jobs LEFT JOIN dim_seniority USING (seniority_key) LEFT JOIN dim_categories USING (category_key)
LEFT JOIN market USING (job_id) LEFT JOIN bounds USING (seniority)
GROUP BY outcome"""

OFFER_SPLIT = f"WITH {SPLIT_TABLES} SELECT job_id, split, fold FROM split_market"

FEATURE_SELECTION = f"WITH {SERVING_TABLES} SELECT * FROM selection"

FEATURE_POPULARITY = f"""
WITH {SERVING_TABLES}
SELECT feature AS skill, f_rank <= 105 AS selected, n_offers,
    (row_number() OVER (PARTITION BY selected ORDER BY n_offers DESC, feature))::INT AS demand_rank
FROM features WHERE feature <> 'seniority' QUALIFY selected OR demand_rank <= 50"""

SERVING_MARKET = f"WITH {SERVING_TABLES} SELECT * FROM serving"

INCIDENCE_MATRIX = f"""
WITH {SERVING_TABLES}
SELECT job_id, seniority, salary_mean, list_transform(names, lambda name: list_contains(skills, name)::INT) AS flags
FROM (SELECT *, (FROM vocabulary) AS names FROM market)"""

SCALED_FEATURES = f"""
WITH {SERVING_TABLES},
served_values AS (
    SELECT job_id, feature, if(feature = 'seniority', seniority, list_contains(skills, feature)::INT) AS value
    FROM (SELECT *, unnest((FROM vocabulary) || ['seniority']) AS feature FROM serving)
),
scaled_values AS (
    SELECT job_id, feature, coalesce((value - avg(value) OVER own) / nullif(stddev_pop(value) OVER own, 0), 0) AS scaled
    FROM served_values WINDOW own AS (PARTITION BY feature)
)
SELECT job_id, list(scaled ORDER BY feature <> 'seniority', feature) AS scaled FROM scaled_values GROUP BY job_id"""

PREPARE_TRAINING_DATA = f"""
WITH {SPLIT_TABLES}, bounded_on AS (FROM split_market WHERE split <> 'test'), {_OUTLIER_FILTER_TABLES},
selected_on AS (FROM trimmed WHERE job_id IN (SELECT job_id FROM split_market WHERE split = 'train')), {_FEATURE_SELECTION_TABLES}
SELECT job_id, split, job_id IN (SELECT job_id FROM trimmed) AS kept, seniority, salary_mean,
    list_sort(list_intersect(skills, (FROM vocabulary))) AS skills
FROM split_market"""
