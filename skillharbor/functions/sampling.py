"""Deterministic hash-based sampling that is stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 8


def uniform_draw(key: Column, salt: str, seed: int) -> Column:
    """Hash a key to a uniform value in [0, 1). Draws with different salts or seeds are independent."""
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("bigint")
        / 16**HEX_DIGITS
    )
