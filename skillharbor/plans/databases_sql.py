"""DuckDB reference queries for the database jobs."""

DATABASE_LINK_SCAN = "SELECT job_id, job_link FROM job_links"
