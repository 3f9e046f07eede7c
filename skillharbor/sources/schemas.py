"""Declared schemas of the input tables and the published marts. None of them is ever inferred."""

SCHEMAS = {
    # Fetched pages. Rows with the same fetch_id are duplicates.
    "listing_pages": (
        "fetch_id bigint, crawl_id bigint, category string, page int, url string, html string, "
        "fetched_at timestamp_ntz"
    ),
    "offer_pages": "fetch_id bigint, url string, html string, fetched_at timestamp_ntz",
    # Raw tables, appended to during ingestion.
    "job_links": (
        "job_id string, job_link string, category string, page int, listing_url string, link_position bigint"
    ),
    "raw_offers": (
        "job_link string, job_id string, collect_date date, title string, company string, category string, "
        "seniority string, salary_low double, salary_high double, salary_details string, "
        "additional_info string, methodology string, requirements string, description string, tasks string, "
        "details string, extras string, benefits string, job_location string"
    ),
    "raw_skills": "skill_id bigint, job_id string, job_link string, tag string",
    "raw_equipment": "job_id string, job_link string, equipment string",
    "link_worklist": "job_link string",
    # Data marts used by the dashboards.
    "offer_mart": (
        "job_link string, job_id string, collect_date date, title string, company string, category string, "
        "seniority_label string, employment_type string, salary_low double, salary_high double, "
        "salary_mean double"
    ),
    "skill_mart": (
        "skill_id bigint, job_id string, job_link string, tag string, skill string, category string, "
        "seniority_label string, salary_low double, salary_high double, salary_mean double, "
        "job_skill_num string"
    ),
    # Star schema used for analysis.
    "fact_skills": "job_id string, skill_key bigint",
    "dim_jobs": "job_id string, salary_low double, salary_high double, seniority_key bigint, category_key bigint",
    "dim_skills": "skill_key bigint, tag string, skill string",
    "dim_seniority": "seniority_key bigint, seniority_label string",
    "dim_categories": "category_key bigint, category string, segment string",
    # Profiles of candidates requesting advice.
    "user_profiles": "profile_id bigint, seniority int, skills array<string>, segments array<string>",
}


def get_column_names(table: str) -> list[str]:
    """Return the column names of a declared table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]
