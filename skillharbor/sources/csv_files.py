"""Read and write CSV folders so that values round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180 quoting. A null is written as an empty field and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so keep them small.
ROWS_PER_FILE = 2_000_000


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``."""
    frame.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from CSV files by header name, ignoring column order and extra columns.

    Missing columns, inconsistent headers across files and malformed rows raise an error.
    """
    expected_schema = StructType.fromDDL(schema)
    # By default, quoted empty strings are read as null. A null sentinel that appears in no file prevents this.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = spark.read.options(**options).csv(path).columns or expected_schema.names
    if missing_columns := set(expected_schema.names) - {
        name.lower() for name in header
    }:
        raise ValueError(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )
    fields_by_name = {field.name: field for field in expected_schema}
    fields = [
        fields_by_name.get(name.lower(), StructField(name, StringType()))
        for name in header
    ]
    return (
        spark.read.schema(StructType(fields))
        .options(**options)
        .csv(path)
        .select(*expected_schema.names)
    )
