"""Task memory usage during parsing does not grow with the number of pages. All pages here are synthetic."""

import tracemalloc

from skillharbor.functions.markup import Selectors
from skillharbor.operators import pages


def test_large_pages_are_parsed_in_small_batches(spark, as_if_huge):
    html_expr = (
        "if(id = 7, null, concat('<h1>', id, '</h1>', repeat('x', 300000))) as html"
    )
    pages_df = spark.range(0, 20, 1, 1).selectExpr("id", html_expr)
    output_batches = []
    assert dict(pages.extract_texts(pages_df, ["h1"]).collect()) == {
        n: [[] if n == 7 else [str(n)]] for n in range(20)
    }
    pages_df.mapInArrow = lambda extract, schema: output_batches.extend(
        extract(pages_df.toArrow().to_batches())
    )
    pages.extract_texts(pages_df, ["h1"])
    assert sum(map(len, output_batches)) == 20 and max(map(len, output_batches)) <= 5


def test_long_tags_do_not_accumulate_in_memory():
    selectors = Selectors(["h1"])
    tracemalloc.start()
    try:
        for i in range(200):
            assert selectors.texts(f'<img src="{i}{"x" * 100_000}"><h1>Title</h1>') == [
                ["Title"]
            ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 2**20
