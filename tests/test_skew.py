"""Skew handling preserves results and prevents hot keys from overloading a task."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skillharbor.operators import skew, tokens
from skillharbor.operators.dashboards import compute_integer_median
from skillharbor.runtime import create_local_dataframe
from tests.support import assert_same_rows, collect_records


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows share a hot key and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "case id % 3 when 0 then 'hot' when 1 then string(id % 400) end as key"
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so that small tables behave like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, as_if_huge, how):
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    assert_same_rows(
        collect_records(skew.lookup_join(rows, lookup_df, "key", how)),
        collect_records(rows.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_and_null_keys_evenly(
    spark, rows, as_if_huge, fixed_partitions
):
    joined_df = skew.lookup_join(
        rows,
        create_local_dataframe(spark, [("hot", 1)], "key string, value int"),
        "key",
        "left",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


def test_rows_are_numbered_across_partitions(rows, fixed_partitions):
    numbered_df = skew.number_rows(rows, [F.desc("id")], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.select("id", "number").collect()) == {
        row_id: 3000 - row_id for row_id in range(3000)
    }


def test_join_and_number_matches_window_row_number_on_skewed_keys(
    rows, as_if_huge, fixed_partitions
):
    keyed_df = rows.fillna("also hot")
    parents_df = (
        keyed_df.selectExpr("key", "upper(key) as detail")
        .distinct()
        .filter("key != '7'")
    )
    expected_df = keyed_df.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    numbered_df = skew.join_and_number(
        keyed_df, parents_df, "key", ["id"], "number", keyed_df
    )
    assert_same_rows(
        collect_records(numbered_df),
        collect_records(expected_df.join(parents_df, "key")),
    )


def test_shallow_and_deep_pagination_return_contiguous_pages(spark):
    df = spark.range(1, 100_006)
    pages = [
        tokens.paginate(df, ["id"], offset, 10).collect()
        for offset in (99_990, 100_000)
    ]
    assert sorted(pages[0] + pages[1]) == [
        (number, number) for number in range(99_991, 100_006)
    ]


def test_bucketed_median_is_exact(spark):
    rng = random.Random(1)
    choices = [-5000, 0, 1, 4095, 4096, 4097, 9000, 9000, 10**12]
    groups = {
        group: [float(rng.choice(choices)) for _ in range(rng.randint(1, 12))]
        for group in [None, *range(200)]
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [None, *values]
    ]
    df = create_local_dataframe(spark, rows, "g int, v double")
    medians = dict(compute_integer_median(df, ["g"], "v", "median").collect())
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }
