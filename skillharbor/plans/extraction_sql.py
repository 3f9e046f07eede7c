"""What the listing jobs return, in DuckDB SQL. Nested elements on offer pages are beyond SQL."""

from skillharbor.operators.listings import BOARD_CATEGORIES

# Covers hrefs without spaces and the entity for an ampersand; the jobs accept more.
ANCHOR_TABLES = r"""
anchored_pages AS (
    SELECT DISTINCT fetch_id, crawl_id, category, page, url, fetched_at, list_transform(
        regexp_extract_all(
            regexp_replace(coalesce(html, ''), '<!--.*?-->|<script.*?</script>', '', 'gis'),
            '(?i)<a(?:\s(?:[^>"]|"[^"]*")*)?\shref\s*=\s*["'']?([^"''\s>]*)', 1),
        lambda href: replace(href, '&amp;', '&')) AS hrefs
    FROM listing_pages
)"""

WALK_TABLES = f"""{ANCHOR_TABLES},
latest_pages AS (
    SELECT *, len(list_filter(hrefs, lambda href: contains(href, 'pl/job/'))) AS offer_links
    FROM anchored_pages WHERE page BETWEEN 1 AND 99
    QUALIFY row_number() OVER (PARTITION BY crawl_id, category, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
walk_ends AS (
    SELECT crawl_id, category, min(page) FILTER (offer_links = 0) AS end_page FROM latest_pages GROUP BY ALL
),
walked_pages AS (
    SELECT *, coalesce(page < end_page, true) AS kept FROM latest_pages JOIN walk_ends USING (crawl_id, category)
),
anchors AS (
    SELECT *, unnest(hrefs) AS job_link, generate_subscripts(hrefs, 1) AS place FROM walked_pages WHERE kept
),
found_links AS (
    SELECT crawl_id, category,
        1000 * page + row_number() OVER (PARTITION BY crawl_id, category ORDER BY page, place) AS link_position,
        page, url AS listing_url, job_link, string_split(job_link, '-')[-1] AS job_id, fetched_at, fetch_id
    FROM anchors QUALIFY contains(job_link, 'pl/job/')
)"""

LISTING_CUTOFFS = f"""
WITH {WALK_TABLES}
SELECT crawl_id, category, end_page, count(*) FILTER (kept) AS pages_kept,
    count(*) FILTER (NOT kept) AS pages_ignored, coalesce(sum(offer_links) FILTER (kept), 0)::BIGINT AS offer_links
FROM walked_pages GROUP BY ALL"""

LISTING_LINKS = (
    f"WITH {WALK_TABLES} SELECT * EXCLUDE (fetched_at, fetch_id) FROM found_links"
)

LISTING_FRONTIER = f"""
WITH {WALK_TABLES},
planned_walks AS (
    SELECT DISTINCT crawl_id, unnest({list(BOARD_CATEGORIES)}) AS category FROM listing_pages
),
planned_pages AS (SELECT *, unnest(range(1, 100))::INT AS page FROM planned_walks)
SELECT crawl_id, category, page, 'https://board.example/pl/' || category || '?page=' || page AS url
FROM planned_pages
ANTI JOIN listing_pages USING (crawl_id, category, page)
LEFT JOIN walk_ends USING (crawl_id, category)
WHERE coalesce(page < end_page, true)"""
