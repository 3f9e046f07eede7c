"""Embed fitted parameters as literals in a query plan."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: Any, data_type: str) -> Column:
    """Build an array, map or struct literal from a single JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
