"""Shared scratch storage, lineage truncation, and size-checked data transfer between executors and the driver."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, Broadcast, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
MAX_COLLECTED_ROWS = 100_000
MAX_CONCURRENT_ACTIONS = 8
UNKNOWN_SIZE_BYTES = 2**56
NARROW_NODES = {
    "Relation",
    "LocalRelation",
    "Range",
    "Filter",
    "Project",
    "Generate",
    "Union",
}
# Delete shuffle files as soon as their action finishes.
EAGER_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep the Arrow batches sent to Python workers small, even when rows contain long strings.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Loop state is already pickled. A serialized storage level would compress it per iteration and decompress it per job.
LOOP_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can read and write.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="skillharbor-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the shared folder that is unique across runs."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, HADOOP_PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the actions inside the block, and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class Scratch:
    """Context manager that tracks all scratch tables ``materialize`` creates within it and deletes them on exit."""

    def __init__(self) -> None:
        self._outer = _CURRENT_SCRATCH.get()
        self._tables: list[tuple[JavaObject, JavaObject]] = []

    def __enter__(self) -> Scratch:
        self._token = _CURRENT_SCRATCH.set(self)
        return self

    def __exit__(self, *error: object) -> None:
        _CURRENT_SCRATCH.reset(self._token)
        self._remove_all_but(0)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize a result in the enclosing scope so that it outlives this one."""
        return _write_scratch(frame, self._outer)

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete this scope's earlier tables."""
        materialized_df = _write_scratch(frame, self)
        self._remove_all_but(1)
        return materialized_df

    def _remove_all_but(self, keep_last: int) -> None:
        while len(self._tables) > keep_last:
            fs, path = self._tables.pop(0)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


_CURRENT_SCRATCH: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


def _write_scratch(frame: DataFrame, scope: Scratch | None) -> DataFrame:
    spark = frame.sparkSession
    location = make_unique_path(spark, "scratch")
    fs, path = resolve_hadoop_path(spark, location)
    if scope:
        scope._tables.append((fs, path))
    frame.write.parquet(location)
    fs.deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(location)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once into a new scratch table in the shared folder, where it survives executor loss.

    Unlike a row-based checkpoint, Parquet allows column pruning and provides accurate sizes for join planning.
    The table is deleted when the enclosing ``Scratch`` exits, or at application exit if there is none.
    """
    return _write_scratch(frame, _CURRENT_SCRATCH.get())


@contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of the block."""
    with Scratch():
        yield materialize(frame)


class CachedLoop:
    """Context manager that caches ``state`` across iterations too numerous and short to justify writing each one."""

    def __init__(self, spark: SparkSession, state: RDD):
        self._spark = spark
        self.state = state.persist(LOOP_STORAGE_LEVEL)
        self._cached = [self.state]
        self._shared = []
        self._checkpoints = []

    def __enter__(self) -> CachedLoop:
        return self

    def __exit__(self, *error: object) -> None:
        self._release_all_but(0)

    def advance(self, update_fn: Callable[[Broadcast, Any], Any], value: Any) -> None:
        """Apply ``update_fn`` to the broadcast value and each item. An action must have computed the current state."""
        self._shared.append(self._spark.sparkContext.broadcast(value))
        self.state = self.state.map(partial(update_fn, self._shared[-1])).persist(
            LOOP_STORAGE_LEVEL
        )
        self._cached.append(self.state)
        while len(self._cached) > 2:
            self._cached.pop(0).unpersist()

    def checkpoint(self) -> None:
        """Checkpoint the state to the shared folder and truncate its lineage. Call before any action on that state."""
        folder = get_shared_folder(self._spark)
        if not self._spark.sparkContext.getCheckpointDir():
            self._spark.sparkContext.setCheckpointDir(folder)
        self.state.checkpoint()
        self.state.count()
        self._checkpoints.append(
            resolve_hadoop_path(self._spark, self.state.getCheckpointFile())
        )
        self._release_all_but(1)

    def _release_all_but(self, keep_last: int) -> None:
        while len(self._cached) > keep_last:
            self._cached.pop(0).unpersist()
        while self._shared:
            self._shared.pop().unpersist()
        while len(self._checkpoints) > keep_last:
            fs, path = self._checkpoints.pop(0)
            fs.delete(path, True)


def materialize_if_needed(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless its plan has only scans and narrow operations such as filters and projections."""
    plan = frame._jdf.queryExecution().optimizedPlan().treeString()
    return (
        frame
        if set(re.findall(r"^\W*(\w+)", plan, re.MULTILINE)) <= NARROW_NODES
        else materialize(frame)
    )


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes and does not trigger a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scanned_bytes(frame: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's input tables. Unlike the output estimate, this is not inflated by joins."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_SIZE_BYTES)


def collect_bounded(
    frame: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a dimension-sized result to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted parameters, using Arrow to avoid a Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
