"""Read and write offer pages as one UTF-8 file per page.

A folder may contain a ``manifest`` table that maps each file to its fetch. A file missing from the manifest
is assumed to be named ``<slug>-<id>.html``, and its modification time is used as the fetch timestamp.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.functions.batches import slices
from skillharbor.functions.links import BOARD_BASE_URL, OFFER_PATH
from skillharbor.operators.skew import lookup_join
from skillharbor.runtime import resolve_hadoop_path, create_local_dataframe, materialize
from skillharbor.sources.store import Store

# Files are hash-partitioned into this many subfolders so that tasks can write and list them in parallel.
SUBFOLDERS = 256
READ_BYTES_PER_TASK = 128 * 2**20
READ_BYTES_AT_ONCE = 4 * 2**20

_ENTRY_SCHEMA = "place string, is_folder boolean, length bigint, modified bigint"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file string, n_bytes int, fetch_id bigint, url string, fetched_at timestamp_ntz"
)


def write_offer_pages(pages_df: DataFrame, folder: str) -> DataFrame:
    """Write a file per fetch with non-null HTML and return the manifest. Duplicates and retries are idempotent."""
    hadoop_fs, path = resolve_hadoop_path(pages_df.sparkSession, folder)
    hadoop_fs.mkdirs(path)
    address = hadoop_fs.makeQualified(path).toUri().toASCIIString()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(address)
        for batch in batches:
            subfolders = batch["subfolder"].to_pylist()
            for subfolder in set(subfolders):
                fs.create_dir(f"{base_path}/{subfolder}")
            for subfolder, name, html in zip(
                subfolders, batch["file"].to_pylist(), batch["html"], strict=True
            ):
                with fs.open_output_stream(f"{base_path}/{subfolder}/{name}") as stream:
                    stream.write(html.as_buffer())
            yield batch.drop_columns(["html", "subfolder"])

    files_df = pages_df.filter(F.isnotnull("html")).selectExpr(
        "concat(fetch_id, '.html') as file",
        "octet_length(html) as n_bytes",
        "fetch_id",
        "url",
        "fetched_at",
        "html",
    )
    sharded_df = files_df.withColumn(
        "subfolder", F.pmod(F.xxhash64("fetch_id"), F.lit(SUBFOLDERS))
    )
    manifest_df = sharded_df.dropDuplicates(["subfolder", "fetch_id"]).mapInArrow(
        write_files, _MANIFEST_SCHEMA
    )
    return Store(pages_df.sparkSession, folder).replace(_MANIFEST, manifest_df)


def _opens_in_tasks(address: str) -> bool:
    try:
        fs, base_path = FileSystem.from_uri(address)
        return fs.get_file_info(base_path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _is_folder_or_page(entry: FileInfo) -> bool:
    """Return whether an entry is a folder or an HTML file. Like Spark, exclude hidden entries and empty files."""
    name = entry.base_name
    is_hidden = (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )
    return not is_hidden and (
        entry.type == FileType.Directory
        or (name.endswith(".html") and bool(entry.size))
    )


def _list_files_distributed(spark: SparkSession, address: str) -> DataFrame:
    """List page files breadth-first with their relative path (``place``), ``length`` and ``modificationTime``."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(address)
        for folder in (
            relative_path
            for batch in batches
            for relative_path in batch["place"].to_pylist()
        ):
            if entries := list(
                filter(
                    _is_folder_or_page,
                    fs.get_file_info(FileSelector(base_path + folder)),
                )
            ):
                yield pa.record_batch(
                    {
                        "place": [f"{folder}/{entry.base_name}" for entry in entries],
                        "is_folder": [not entry.is_file for entry in entries],
                        "length": [entry.size or 0 for entry in entries],
                        "modified": [
                            (entry.mtime_ns or 0) // 10**6 for entry in entries
                        ],
                    }
                )

    folders_df = create_local_dataframe(spark, [("",)], "place string")
    folder_count = 1
    level_dfs = []
    while folder_count:
        repartitioned_df = folders_df.select("place").repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        level_dfs.append(
            materialize(repartitioned_df.mapInArrow(list_folders, _ENTRY_SCHEMA))
        )
        folders_df = level_dfs[-1].filter("is_folder")
        folder_count = folders_df.count()
    files_df = reduce(DataFrame.union, level_dfs).filter("not is_folder")
    return files_df.select(
        "place", "length", F.timestamp_millis("modified").alias("modificationTime")
    )


def _with_content(files_df: DataFrame, address: str, total_bytes: int) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(address)
        for chunk in (
            part
            for batch in batches
            for part in slices(batch, batch["length"], READ_BYTES_AT_ONCE)
        ):
            contents = []
            for relative_path in chunk["place"].to_pylist():
                with fs.open_input_file(base_path + relative_path) as stream:
                    contents.append(stream.read())
            yield chunk.append_column("content", pa.array(contents, pa.binary()))

    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // READ_BYTES_PER_TASK,
    )
    schema = files_df.withColumn("content", F.lit(None).cast("binary")).schema
    return files_df.repartition(num_partitions, "place").mapInArrow(read_files, schema)


def read_offer_pages(
    spark: SparkSession, folder: str, root: str = BOARD_BASE_URL
) -> DataFrame:
    """Recursively read the HTML files in a folder as ``offer_pages`` rows.

    Executors list and read the files. If PyArrow cannot open the folder, Spark's reader keeps the list on the driver.
    """
    hadoop_fs, path = resolve_hadoop_path(spark, folder)
    path = hadoop_fs.makeQualified(path)
    store = Store(spark, folder)
    address = path.toUri().toASCIIString()
    if use_pyarrow := _opens_in_tasks(address):
        files_df = _list_files_distributed(spark, address).withColumn(
            "path", F.concat(F.lit(path.toString()), "place")
        )
    else:
        files_df = spark.read.format("binaryFile").load(
            folder, pathGlobFilter="*.html", recursiveFileLookup=True
        )
    pages_df = files_df.withColumn("file", F.substring_index("path", "/", -1))
    empty_page_dfs = []
    columns = {
        "fetch_id": F.xxhash64("path", "modificationTime"),
        "url": F.concat(
            F.lit(f"{root}/{OFFER_PATH}"), F.regexp_replace("file", r"\.html$", "")
        ),
        "html": F.make_valid_utf8(F.col("content").cast("string")),
        "fetched_at": F.convert_timezone(None, F.lit("UTC"), "modificationTime"),
    }
    if store.has(_MANIFEST):
        manifest_df = store.read(_MANIFEST, _MANIFEST_SCHEMA)
        for name in columns.keys() & manifest_df.columns:
            columns[name] = F.coalesce(name, columns[name])
        # The file listing skips empty files, so recover their rows from the manifest.
        empty_page_dfs.append(
            manifest_df.filter("n_bytes = 0")
            .withColumn("html", F.lit(""))
            .select(*columns)
        )
        pages_df = lookup_join(pages_df, manifest_df, "file", "left")
    if use_pyarrow:
        pages_df = _with_content(
            pages_df, address, files_df.agg(F.sum("length")).first()[0] or 0
        )
    return reduce(
        DataFrame.union, empty_page_dfs, pages_df.withColumns(columns).select(*columns)
    )
