"""Published tables partitioned by month, so that an update rewrites only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.operators.skew import lookup_join
from skillharbor.runtime import (
    collect_bounded,
    run_concurrently,
    resolve_hadoop_path,
    scratch_table,
)
from skillharbor.sources.store import (
    Store,
    list_marked_partitions,
    create_overwrite_writer,
)

MONTH_COLUMN = "month"


def with_month(df: DataFrame, date_column: str, shuffled: bool = False) -> DataFrame:
    """Add the month partition column (e.g. 202403), derived from a date column.

    Set ``shuffled`` if the rows were shuffled by another key, to rebalance them by month into evenly sized
    tasks. Otherwise every task would write a small file for every month.
    """
    monthly_df = df.withColumn(
        MONTH_COLUMN,
        F.expr(f"coalesce(100 * year({date_column}) + month({date_column}), 0)"),
    )
    return monthly_df.hint("rebalance", MONTH_COLUMN) if shuffled else monthly_df


@dataclass(frozen=True)
class MonthlyTable:
    """A table in a store with the columns in ``schema`` plus a ``month`` partition column.

    Updates are written to a staging folder and then published. If publishing is interrupted, the next
    read or write of the table completes it.
    """

    store: Store
    name: str
    schema: str

    def exists(self) -> bool:
        return self.store.has(self.name)

    def read(self) -> DataFrame:
        self._apply_staged()
        return self.store.read(self.name, f"{self.schema}, {MONTH_COLUMN} int")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return it without the month column."""
        self._apply_staged()
        return self.store.replace(self.name, df, partition_by=MONTH_COLUMN).drop(
            MONTH_COLUMN
        )

    def upsert(
        self, df: DataFrame, key: str, dropped: DataFrame | None = None
    ) -> DataFrame:
        """Delete existing rows with a key in ``df`` or ``dropped``, insert ``df``; return the table without ``month``.

        Only partitions with replaced or deleted rows are rewritten. The others keep their files and are appended to.
        """
        if not self.exists():
            return self.replace(df)
        existing_df = self.read()
        with scratch_table(df) as updates_df:
            keys_df = (
                updates_df.select(key)
                if dropped is None
                else updates_df.select(key).union(dropped.select(key))
            ).distinct()
            matched_df = lookup_join(
                existing_df.select(key, MONTH_COLUMN), keys_df, key, "left_semi"
            )
            affected_df = matched_df.select(
                MONTH_COLUMN, F.lit(True).alias("loses")
            ).union(updates_df.select(MONTH_COLUMN, F.lit(False)))
            affected_months = dict(
                collect_bounded(
                    affected_df.groupBy(MONTH_COLUMN).agg(F.bool_or("loses")), "months"
                )
            )
            months_to_rewrite = [
                month
                for month, needs_rewrite in affected_months.items()
                if needs_rewrite
            ]
            unchanged_df = lookup_join(
                existing_df.filter(F.col(MONTH_COLUMN).isin(months_to_rewrite)),
                keys_df,
                key,
                "left_anti",
            )
            create_overwrite_writer(updates_df.unionByName(unchanged_df)).parquet(
                self._staged.folder, partitionBy=MONTH_COLUMN
            )
        # The marker files also record partitions that the update leaves empty.
        for month in affected_months:
            self._staged.mark(f"{MONTH_COLUMN}={month}/_TOUCHED")
        for month in affected_months.keys() - months_to_rewrite:
            self._staged.mark(f"{MONTH_COLUMN}={month}/_ONLY_NEW")
        self._staged.mark("_READY")
        return self.read().drop(MONTH_COLUMN)

    @property
    def _staged(self) -> Store:
        return self.store.within(f"_staged/{self.name}")

    def _apply_staged(self) -> None:
        if self._staged.is_marked("_READY") and not self._staged.is_marked("_APPLIED"):
            months = list_marked_partitions(
                self.store.spark, self._staged.folder, MONTH_COLUMN, "_TOUCHED"
            )
            run_concurrently(
                self.store.spark, *(partial(self._copy_in, month) for month in months)
            )
            self._staged.mark("_APPLIED")

    def _copy_in(self, month: int) -> None:
        partition = f"{MONTH_COLUMN}={month}"
        staging_path = self._staged.location(partition)
        target_path = f"{self.store.path(self.name)}/{partition}"
        if self._staged.is_marked(f"{partition}/_ONLY_NEW"):
            self._publish_files(staging_path, target_path)
        else:
            create_overwrite_writer(
                self.store.spark.read.schema(self.schema).parquet(staging_path)
            ).parquet(target_path)

    def _publish_files(self, staging_path: str, target_path: str) -> None:
        """Move staged files into the target partition. File names are unique, so a retry safely moves the rest."""
        fs, target_folder = resolve_hadoop_path(self.store.spark, target_path)
        fs.mkdirs(target_folder)
        for status in fs.globStatus(
            resolve_hadoop_path(self.store.spark, f"{staging_path}/part-*")[1]
        ):
            if not fs.rename(
                status.getPath(), target_folder.suffix(f"/{status.getPath().getName()}")
            ):
                raise OSError(
                    f"Could not move {status.getPath().toString()} to {target_path}"
                )
