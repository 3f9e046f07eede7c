"""Helpers for inspecting the long-format offer tokens table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.operators.skew import HOT_KEY_ROWS, number_rows
from skillharbor.operators.star import is_language


def compute_penetration(tokens: DataFrame, min_share: float = 0.0) -> DataFrame:
    """Return the share of offers containing each non-language token, omitting tokens below ``min_share``."""
    total_offers = tokens.select("job_id").distinct().count()
    counts = (
        tokens.filter(~is_language(F.col("token")))
        .groupBy("kind", "token")
        .agg(F.count("*").alias("n_offers"))
    )
    return counts.withColumn("share", F.col("n_offers") / total_offers).filter(
        F.col("share") >= min_share
    )


def paginate(
    df: DataFrame, order_by: Sequence[str], offset: int, page_size: int
) -> DataFrame:
    """Skip ``offset`` rows in the given order and return the next ``page_size``, with a global 1-based ``row_no``.

    Early pages need only the top rows of each partition; large offsets require a full distributed sort.
    """
    last_row_no = offset + page_size
    candidates = (
        df.orderBy(*order_by).limit(last_row_no) if last_row_no <= HOT_KEY_ROWS else df
    )
    numbered = number_rows(candidates, order_by, "row_no")
    return numbered.filter(F.col("row_no").between(offset + 1, last_row_no)).select(
        "row_no", *df.columns
    )
