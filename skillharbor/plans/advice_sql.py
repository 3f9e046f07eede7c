"""DuckDB reference queries for the advice jobs. Every skill set is evaluated against every eligible offer."""

from skillharbor.plans.market_sql import SERVING_TABLES

PROFILE_TABLES = f"""{SERVING_TABLES},
typed AS (
    SELECT *, (FROM vocabulary) AS names, list_sort(list_distinct(list_transform(
        coalesce(skills, []), lambda skill: nullif(upper(trim(skill, ' ')), '')))) AS cleaned
    FROM user_profiles
),
profiles AS MATERIALIZED (
    SELECT profile_id, seniority, segments, coalesce(seniority BETWEEN 1 AND 9, false) AS valid,
        list_filter(cleaned, lambda skill: list_contains(names, skill)) AS known_skills,
        list_filter(cleaned, lambda skill: NOT list_contains(names, skill)) AS unknown_skills,
        list_filter(names, lambda skill: NOT list_contains(cleaned, skill)) AS lacking
    FROM typed
),
populations AS MATERIALIZED (
    SELECT profile_id, serving.*, serving.seniority <= profiles.seniority AS eligible,
        len(list_intersect(skills, known_skills)) AS held
    FROM profiles JOIN serving ON coalesce(len(segments), 0) = 0 OR list_contains(segments, segment)
),
scopes AS MATERIALIZED (
    SELECT profile_id, valid, known_skills, unknown_skills, lacking, count(job_id) AS population,
        count(*) FILTER (eligible) AS eligible_offers, count(*) FILTER (eligible AND 2 * held > len(skills)) AS fitting
    FROM profiles LEFT JOIN populations USING (profile_id) GROUP BY ALL
)"""

NEXT_SKILL_TABLES = f"""{PROFILE_TABLES},
trials AS (
    SELECT profile_id, skill, population, fitting,
        count(*) FILTER (2 * (held + list_contains(skills, skill)::INT) > len(skills)) - fitting AS offers_gained
    FROM (SELECT *, unnest(lacking) AS skill FROM scopes WHERE valid) JOIN populations USING (profile_id)
    WHERE eligible GROUP BY profile_id, skill, population, fitting
),
next_skills AS (
    SELECT profile_id, skill,
        (row_number() OVER (PARTITION BY profile_id ORDER BY offers_gained DESC, skill))::INT AS skill_rank,
        offers_gained, (fitting + offers_gained) / population AS reach, offers_gained / population AS gain
    FROM trials WHERE offers_gained > 0
)"""

PROFILE_SCOPE = f"""
WITH {PROFILE_TABLES}
SELECT profile_id, valid, known_skills, unknown_skills, population, if(valid, eligible_offers, NULL) AS eligible
FROM scopes"""

PROFILE_REACH = f"""
WITH {PROFILE_TABLES}
SELECT profile_id, population, fitting, fitting / nullif(population, 0) AS reach FROM scopes WHERE valid"""

REACH_BY_SENIORITY = f"""
WITH {PROFILE_TABLES},
levelled AS (
    SELECT tried.profile_id, level AS seniority, count(job_id) AS fitting,
        count(job_id) / nullif(population, 0) AS reach, avg(salary_mean) AS avg_salary
    FROM (SELECT profile_id, population, unnest(range(1, 10))::INT AS level FROM scopes WHERE valid) tried
    LEFT JOIN populations ON tried.profile_id = populations.profile_id AND seniority <= level AND 2 * held > len(skills)
    GROUP BY tried.profile_id, level, population
)
SELECT profile_id, seniority, fitting, reach,
    reach - lag(reach, 1, 0) OVER (PARTITION BY profile_id ORDER BY seniority) AS gain, avg_salary
FROM levelled"""

NEXT_SKILL = f"WITH {NEXT_SKILL_TABLES} SELECT * FROM next_skills"

BEST_SKILL_PAIR = f"""
WITH {PROFILE_TABLES},
asked AS MATERIALIZED (
    SELECT profile_id, job_id, skill, 2 * held - len(skills) AS margin, 2 * list_contains(skills, skill)::INT AS lift
    FROM (SELECT profile_id, unnest(lacking) AS skill FROM scopes WHERE valid) JOIN populations USING (profile_id)
    WHERE eligible AND 2 * held - len(skills) BETWEEN -3 AND 0
),
pairs AS (
    SELECT profile_id, least(a.skill, b.skill) AS skill_a, greatest(a.skill, b.skill) AS skill_b,
        count(DISTINCT job_id) AS offers_gained
    FROM asked a JOIN asked b USING (profile_id, job_id)
    WHERE a.lift > 0 AND a.skill <> b.skill AND a.margin + a.lift + b.lift > 0 GROUP BY ALL
)
SELECT profile_id,
    (row_number() OVER (PARTITION BY profile_id ORDER BY offers_gained DESC, skill_a, skill_b))::INT AS pair_rank,
    skill_a, skill_b, offers_gained, (fitting + offers_gained) / population AS reach
FROM pairs JOIN scopes USING (profile_id) QUALIFY pair_rank <= 10"""

OFFERS_TO_APPLY = f"""
WITH {PROFILE_TABLES}
SELECT profile_id, (row_number() OVER (PARTITION BY profile_id ORDER BY salary_mean DESC, job_id))::INT AS offer_rank,
    job_id, category, populations.seniority, salary_mean,
    list_filter(skills, lambda skill: NOT list_contains(known_skills, skill)) AS missing_skills
FROM populations JOIN profiles USING (profile_id)
WHERE valid AND eligible AND 2 * held > len(skills)
QUALIFY offer_rank <= 10"""
