"""Field and link extraction from HTML, checked against a full element tree and manually verified cases."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skillharbor.functions.links import extract_anchor_hrefs
from skillharbor.functions.markup import Selectors
from skillharbor.operators import pages
from skillharbor.plans import extraction
from skillharbor.sources.store import Store
from tests import slow_pages
from tests.odd_tables import ROOT, START, build_listing_html, build_offer_html
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    collect_records,
    write_tables,
)

# Synthetic, deliberately malformed markup.
EDGE_CASE_MARKUP = [
    None,
    "",
    "<h1> [ ] </h1><h1>second</h1>",
    "<H1 CLASS=big>A, &lt;b&gt; &amp;amp; &quot;c&quot; &#380;&oacute; R&D 1 < 2</H1>",
    "<!-- <h1>no</h1> --><script>'<h1>no</h1>'</script><h1>yes<!-- , no --><br> <img alt='a > b'>too</h1>",
    "<h1>code <script>if (a < b &amp;&amp; c) {}</script> and <style>p{}</style> inside</h1>",
    '<p class="salary-note">1</p><div class="x salary">\xa07\xa0500 – \n9000\xa0zł <p class="salary">3, 4</div>after',
    '<div class="salary">85,50 PLN</div><div id=posting-header>first</div><div id="posting-header">last, Co</div>',
    '<section id="posting-tasks"><ol><li>one,\n<li>two</ol></b><section>inner</section> cut off',
    '<div id="posting-specs">Head  a   b    \tc  a  more, lost</div><ul class="p-4">x  y</ul><i class=success> </i>',
    '<i class="tw-mt-[-10px]">no</i><b class="purple"><u><i class="tw-mt-[-10px]">p  q</i></u></b>',
    '<ul class="mb-0"><li class="ng-star-inserted"><span>.Zorn C++<span>C#, x</span></span><span></span></ul>',
    '<span class="mb-0 ng-star-inserted">no</span><p id="posting-equipment">a\xa0b\N{EM SPACE}b\n c</p>',
    f'<p id="posting-equipment">a b</p><div id="posting-description">{"long, " * 40_000}end</div>',
]
FRAGMENTS = """
    <div> </div> <p> </p> <span> </span> </b> <br> <div/> <h1> </H1> <!--<h1>--> <script><p></script> a , &amp; &nbsp;
""".split() + [
    '<div class="a b">',
    "<SPAN CLASS='b'>",
    '<p id=x title="1 > 0">',
    '<div class="ab">',
    " ",
]


@pytest.fixture(scope="module")
def page_folder(data, tmp_path_factory):
    edge_cases = [
        (-i, f"elsewhere/{i}", markup, START)
        for i, markup in enumerate(EDGE_CASE_MARKUP, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("pages"),
        offer_pages=read_table(data, "offer_pages") + edge_cases + edge_cases,
    )


@pytest.fixture(scope="module")
def expected(page_folder):
    return slow_pages.parse_all(read_table(page_folder, "offer_pages"))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_selectors_match_reference_parser(markup):
    selectors = ["h1", "div", ".a .b", "#x span", ".b p span", "div div"]
    assert Selectors(selectors).texts(markup) == [
        slow_pages.Page(markup).texts(selector) for selector in selectors
    ]


@pytest.mark.parametrize("selector", ["", "div.a", "ul > li", "h1, h2", "H1"])
def test_unsupported_selector_raises(selector):
    with pytest.raises(ValueError, match="not a chain"):
        Selectors([selector])


@pytest.mark.parametrize(
    "job",
    [
        extraction.page_headers,
        extraction.page_salaries,
        extraction.page_sections,
        extraction.page_lists,
    ],
)
def test_extracted_fields_match_reference_parser(spark, page_folder, expected, job):
    result_df = job(spark, page_folder)
    assert_same_rows(
        collect_records(result_df), select_columns(expected, *result_df.columns)
    )


@pytest.mark.parametrize(
    "job, field",
    [(extraction.page_skill_tags, "tags"), (extraction.page_equipment, "equipment")],
)
def test_list_items_and_positions_match_reference_parser(
    spark, page_folder, expected, job, field
):
    expected_rows = [
        (page["fetch_id"], *item)
        for page in expected
        for item in enumerate(page[field], 1)
    ]
    assert sorted(map(tuple, job(spark, page_folder).collect())) == sorted(
        expected_rows
    )


def test_page_pieces_match_reference_parser(spark, page_folder):
    trees = {
        row["fetch_id"]: slow_pages.Page(row["html"])
        for row in read_table(page_folder, "offer_pages")
    }
    expected_rows = [
        (fetch_id, selector, *fragment)
        for fetch_id, tree in trees.items()
        for selector in extraction.INSPECTED_SELECTORS
        for fragment in enumerate(tree.pieces(selector), 1)
    ]
    assert sorted(
        map(tuple, extraction.page_pieces(spark, page_folder).collect())
    ) == sorted(expected_rows)


def test_sample_page_parses_to_expected_values(spark, tmp_path):
    markup = build_offer_html(
        "Dev, senior",
        "18000 PLN (B2B)",
        ["C#", "C++", ".NET", "Power BI"],
        ["PC"],
        "Mid, Senior, x",
    )
    folder = write_tables(
        tmp_path,
        offer_pages=[(1, f"{ROOT}/pl/job/data-engineer-ab12cd34", markup, START)],
    )
    pages_df = Store(spark, folder).read("offer_pages")
    page = pages.parse(pages.with_offer_identity(pages_df)).first()
    assert (page.job_id, page.title, page.seniority) == (
        "ab12cd34",
        "Dev, senior",
        "Mid//Senior",
    )
    assert (page.salary_low, page.salary_high, page.salary_details) == (
        18000,
        18000,
        "PLN (B2B)",
    )
    assert (page.tags, page.equipment) == (
        ["Csharp", "Cplusplus", "dotNET", "PowerBI"],
        ["PC"],
    )
    assert (
        pages.with_offer_identity(pages_df, drop_last=True).first().job_id == "ab12cd3"
    )


def test_anchor_hrefs_match_reference_parser(spark, data):
    edge_cases = [
        None,
        "<a href>1</a><A HREF=''>2</A><a\nhref = /pl/job/a-1>3</a><a name=x>4</a><abbr href='no'><link href='no'>",
        """<a title="href='no' >" data-href="no" hreflang=no href='it"s'><a href=" padded "><a href="a\nb">""",
        """<img alt='<a href="no">'><!-- <a href="no"> --><SCRIPT>"<a href='no'>"</SCRIPT><a href="yes"/>""",
        '<a href="?a=1&amp;b=2&amp;amp;c&#45;&#x1F680;&oacute;&apos;&unknown;">',
        '<a href="pl&sol;job&#47;x&#45y&amp z">',
        f'<a title="{"x" * 200_000}" href="long"><a {"b=c " * 20_000}href="many">',
    ]
    documents = edge_cases + [row["html"] for row in read_table(data, "listing_pages")]
    pages_df = spark.createDataFrame(enumerate(documents), "number int, html string")
    hrefs = dict(
        pages_df.select("number", extract_anchor_hrefs(F.col("html"))).collect()
    )
    assert hrefs == {
        i: slow_pages.Page(markup).hrefs() for i, markup in enumerate(documents)
    }


def test_link_positions_count_all_anchors_and_pagination_stops_at_first_empty_page(
    spark, tmp_path
):
    hrefs_by_page = {
        1: ("/x", "/pl/job/a-1", "/y"),
        2: ("/pl/job/b-2",),
        5: ("/x",),
        6: ("/pl/job/c-3",),
    }
    rows = [
        (page, 1, "hr", page, "url", build_listing_html(*hrefs), START)
        for page, hrefs in hrefs_by_page.items()
    ]
    folder = write_tables(tmp_path, listing_pages=rows)
    positions_df = extraction.listing_links(spark, folder).select(
        "job_id", "link_position"
    )
    assert dict(positions_df.collect()) == {"1": 1002, "2": 2004}
    unfetched_df = extraction.listing_frontier(spark, folder).filter("category = 'hr'")
    assert sorted(row.page for row in unfetched_df.collect()) == [3, 4]
