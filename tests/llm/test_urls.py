"""Tests for URL filtering. All hostnames are fictional."""

from pyspark.sql import functions as F

from skillharbor.llm import jobs, urls
from skillharbor.runtime import create_local_dataframe
from tests.llm.corpora import sort_rows, table

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def run_url_filter(spark, rows, rules=()):
    return urls.filter_urls(
        table(spark, rows, PAGE_SCHEMA),
        create_local_dataframe(spark, rules, urls.RULE_SCHEMA),
        F.col("bad"),
    )


def test_rule_matching_and_url_edge_cases(spark):
    deep_path = "/a" * 20_000
    cases = [
        (
            "HTTP://Blog.Example.NET/en/1?x=/de/",
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1#a", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/u=http://a.org/fr/",
            "example.com",
            "/de/u=http://a.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/\n", "org", "/fr/\n", "org/fr/", "allow"),
        ("http://alone.net?q=/x", "alone.net", "", None, "allow"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        (f"http://deep.test{deep_path}", "deep.test", deep_path, None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        *((url, "", "", None, "allow") for url in ("example.net/en/", "", None, None)),
    ]
    rules = [
        *jobs.URL_RULES,
        ("tie.test", "/", "allow"),
        ("TIE.test", "/", "block"),
        (None, "/", "block"),
    ]
    result_df = run_url_filter(
        spark, [(None, case[0], None) for case in cases], rules
    ).select("host", "path", "rule", "verdict")
    assert sort_rows(result_df.collect()) == sort_rows(case[1:] for case in cases)


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    labelled_urls = [
        (f"shop.test/tag/{name}/{page}", True)
        for name in "abcdefghijklmnop"
        for page in (1, 2)
    ]
    labelled_urls += [
        (f"shop.test/{lang}/item-{page}.html", page == 0)
        for lang in ("en", "fr")
        for page in range(30)
    ]
    labelled_urls += [(f"shop.test/tag/help/{page}", False) for page in range(6)]
    labelled_urls += [
        (f"farm.test/{name}/{page}", True) for name in "xy" for page in range(9)
    ] + [("once.test/a", True)]
    expected_by_url = {
        "shop.test/tag/unseen/77": ("/tag/*/*", "block"),
        "shop.test/tag/help/77": ("/tag/help/*", "allow"),
        "shop.test/en/item-99.html": ("/en/*", "allow"),
        "farm.test/z/550e8400-e29b-41d4-a716-446655440000": ("/*/*", "block"),
        "once.test/a": ("/*", "allow"),
        "other.test/tag/a/1": ("/*/*/*", "allow"),
    }
    rows = [(0, f"http://{url}", is_bad) for url, is_bad in labelled_urls] + [
        (1, f"http://{url}", None) for url in expected_by_url
    ]
    results = run_url_filter(spark, rows).filter("page_id = 1").collect()
    assert {
        row.host + row.path: (row.template, row.verdict) for row in results
    } == expected_by_url


def test_weak_labels(spark):
    pages = [
        ("http://big-casino.test/", "<title>Welcome</title>", True),
        ("http://a.test/", "<TITLE>$$$ a ### b %%%</TITLE>", True),
        ("http://roads.test/casino", "<title>Żółte drogi.</title>", False),
        (None, None, None),
    ]
    df = create_local_dataframe(
        spark, pages, "url string, html string, expected boolean"
    )
    assert all(
        expected == actual
        for expected, actual in df.select(
            "expected", urls.looks_like_spam(df.url, df.html)
        ).collect()
    )


def test_empty_table(spark):
    assert run_url_filter(spark, [], jobs.URL_RULES).count() == 0
