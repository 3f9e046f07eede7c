"""The five tables of the analytics star schema, stored as Parquet or as CSV exports."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from skillharbor.runtime import run_concurrently
from skillharbor.sources.csv_files import read_csv, write_csv
from skillharbor.sources.schemas import SCHEMAS, get_column_names
from skillharbor.sources.store import Store


class StarSchema(NamedTuple):
    """A fact table with one row per offer tag, the offer dimension, and three small manually maintained dimensions."""

    fact_skills: DataFrame
    dim_jobs: DataFrame
    dim_skills: DataFrame
    dim_seniority: DataFrame
    dim_categories: DataFrame

    @classmethod
    def read(cls, store: Store) -> StarSchema:
        """Read the Parquet tables, or the CSV exports if the folder has only those."""
        if store.is_marked("fact_skills.csv") and not store.is_marked(
            "fact_skills.parquet"
        ):
            return cls.read_csv(store)
        return cls(*(store.read(table) for table in cls._fields))

    @classmethod
    def read_csv(cls, store: Store) -> StarSchema:
        """Read the files or folders named ``<table>.csv``."""
        read_actions = (
            partial(read_csv, store.spark, store.location(f"{name}.csv"), SCHEMAS[name])
            for name in cls._fields
        )
        return cls(*run_concurrently(store.spark, *read_actions))

    def write_csv(self, store: Store) -> StarSchema:
        """Overwrite the five CSV folders and return the star schema read back from them."""
        write_actions = [
            partial(
                write_csv,
                df.select(*get_column_names(table)),
                store.location(f"{table}.csv"),
            )
            for table, df in self._asdict().items()
        ]
        run_concurrently(store.spark, *write_actions)
        return self.read_csv(store)
