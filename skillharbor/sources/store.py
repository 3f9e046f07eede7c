"""Folders of Parquet tables. One job's target folder can be the next job's source."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from skillharbor.runtime import (
    run_concurrently,
    make_unique_path,
    resolve_hadoop_path,
    create_local_dataframe,
)
from skillharbor.sources.schemas import SCHEMAS, get_column_names

LOAD_COLUMN = "load"


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites a whole folder and adds a ``_SUCCESS`` marker, regardless of cluster defaults."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def list_marked_partitions(
    spark: SparkSession, folder: str, column: str, marker: str
) -> list[int]:
    """Return the sorted values of a folder's ``column=value`` partitions that contain the marker file."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/{column}=*/{marker}")
    partitions = (
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )
    return sorted(int(partition.removeprefix(f"{column}=")) for partition in partitions)


@dataclass(frozen=True)
class Store:
    """A folder that stores each table as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_output(cls, spark: SparkSession, target: str | None) -> Store:
        """Return the store at ``target``, or a new one in the shared folder if no target is given."""
        if not target:
            target = make_unique_path(spark, "output")
            logging.getLogger(__name__).info(
                "No target was given; writing to %s", target
            )
        return cls(spark, target)

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def path(self, table: str) -> str:
        return self.location(f"{table}.parquet")

    def within(self, name: str) -> Store:
        return Store(self.spark, self.location(name))

    def is_marked(self, marker: str) -> bool:
        fs, path = resolve_hadoop_path(self.spark, self.location(marker))
        return fs.exists(path)

    def mark(self, marker: str) -> None:
        """Create an empty marker file to record that a step has completed."""
        fs, path = resolve_hadoop_path(self.spark, self.location(marker))
        fs.createNewFile(path)

    def has(self, table: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return self.is_marked(f"{table}.parquet/_SUCCESS")

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table with the given schema, defaulting to its declared schema."""
        df = self.spark.read.schema(schema or SCHEMAS[table]).parquet(self.path(table))
        return df if schema else df.selectExpr(*get_column_names(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the written rows."""
        create_overwrite_writer(df).parquet(self.path(table), partitionBy=partition_by)
        return self.read(table, df.schema)

    def replace_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the written rows by table name."""
        write_actions = (
            partial(self.replace, table, df, partition_by)
            for table, df in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(self.spark, *write_actions), strict=True)
        )

    def create(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table unless a complete one exists, and return the stored rows."""
        return (
            self.read(table, df.schema) if self.has(table) else self.replace(table, df)
        )

    def loads(self, table: str, schema: str | None = None) -> LoadedTable:
        """Return a handle to an append-only table in this store, partitioned by load ID."""
        return LoadedTable(self.spark, self.path(table), schema or SCHEMAS.get(table))

    def grown(self, table: str, fallback_store: Store) -> DataFrame:
        """Read a raw table's completed loads from this store, or read it from ``fallback_store`` if there are none."""
        load_table = self.loads(table)
        return (
            load_table.read()
            if load_table.complete_loads()
            else fallback_store.read(table)
        )


@dataclass(frozen=True)
class LoadedTable:
    """An append-only Parquet table with one partition per load.

    Rewriting a load overwrites only its partition, which makes retries and replays idempotent.
    If no schema is given, the schemas of the loads are merged on read.
    """

    spark: SparkSession
    path: str
    schema: str | None = None

    def mark(self, load_id: int, marker: str) -> None:
        Store(self.spark, self._folder(load_id)).mark(marker)

    def marked_loads(self, marker: str) -> list[int]:
        return list_marked_partitions(self.spark, self.path, LOAD_COLUMN, marker)

    def complete_loads(self) -> list[int]:
        return self.marked_loads("_SUCCESS")

    def next_load(self) -> int:
        return max(self.complete_loads(), default=-1) + 1

    def write(self, load_id: int, df: DataFrame) -> DataFrame:
        """Write a load, aligning its columns to the schema by name, and return the written rows."""
        aligned_df = (
            df.to(StructType.fromDDL(self.schema).toNullable()) if self.schema else df
        )
        create_overwrite_writer(aligned_df).parquet(self._folder(load_id))
        return self.spark.read.schema(aligned_df.schema).parquet(self._folder(load_id))

    def write_all(self, dfs: Sequence[DataFrame]) -> None:
        """Append each DataFrame as a separate load."""
        loads = enumerate(dfs, self.next_load())
        run_concurrently(
            self.spark, *(partial(self.write, load_id, df) for load_id, df in loads)
        )

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load unless the table already has a completed load."""
        if self.complete_loads():
            return
        fs, path = resolve_hadoop_path(self.spark, self.path)
        entry_names = (
            status.getPath().getName()
            for status in (fs.listStatus(path) if fs.exists(path) else [])
        )
        if any(not name.startswith(f"{LOAD_COLUMN}=") for name in entry_names):
            raise ValueError(
                f"{self.path} holds a table that was not written in loads; choose another target"
            )
        self.write(0, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all completed loads, or only those with an ID less than ``before``."""
        return self.read_loads(
            [
                load_id
                for load_id in self.complete_loads()
                if before is None or load_id < before
            ]
        )

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        folders = [self._folder(load_id) for load_id in load_ids]
        if not self.schema:
            return self.spark.read.parquet(*folders, mergeSchema=True)
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/{LOAD_COLUMN}={load_id}"
