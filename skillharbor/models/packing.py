"""Pack rows into compressed runs of fixed-width records, so they are cheap enough to shuffle once per tree."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from skillharbor.models.blocks import group_indices_by_value

CODEC = "zstd"
RUN_SCHEMA = "size int, packed binary"
# Results are matched back to their rows in spans of this many consecutive row ids.
SPAN_ROWS = 2**16
SPAN_SCHEMA = f"span bigint, {RUN_SCHEMA}"
OFFSET_FIELD = ("place", "u2")


def to_records(columns: Mapping[str, np.ndarray]) -> np.ndarray:
    fields = [
        (name, column.dtype, column.shape[1:]) for name, column in columns.items()
    ]
    records = np.empty(len(next(iter(columns.values()))), fields)
    for name, column in columns.items():
        records[name] = column
    return records


def pack_runs(
    records: np.ndarray, run_indices: list[np.ndarray]
) -> dict[str, pa.Array]:
    """Compress records into RUN_SCHEMA columns, with one row per index array in ``run_indices``.

    Bytes are transposed so that similar ones are adjacent, which improves compression.
    """
    raw_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    codec = pa.Codec(CODEC)
    packed = [
        codec.compress(raw_bytes.take(indices, axis=0).T.tobytes(), asbytes=True)
        for indices in run_indices
    ]
    return {
        "size": pa.array(map(len, run_indices), pa.int32()),
        "packed": pa.array(packed, pa.binary()),
    }


def iter_runs(runs: pa.Table | pa.RecordBatch, dtype: np.dtype) -> Iterator[np.ndarray]:
    codec = pa.Codec(CODEC)
    for size, packed in zip(
        runs["size"].to_pylist(), runs["packed"].to_pylist(), strict=True
    ):
        raw_bytes = np.frombuffer(
            codec.decompress(packed, size * dtype.itemsize), np.uint8
        )
        yield np.frombuffer(raw_bytes.reshape(dtype.itemsize, size).T.copy(), dtype)


def unpack_runs(runs: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(run.view(np.uint8) for run in iter_runs(runs, dtype)), dtype
    )


def pack_by_span(
    row_ids: np.ndarray, results: Mapping[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Pack per-row results into SPAN_SCHEMA columns. Each record starts with its offset in the span (OFFSET_FIELD)."""
    spans = dict(group_indices_by_value(row_ids // SPAN_ROWS))
    records = to_records(
        {OFFSET_FIELD[0]: (row_ids % SPAN_ROWS).astype(OFFSET_FIELD[1]), **results}
    )
    return {"span": pa.array(list(spans), pa.int64())} | pack_runs(
        records, list(spans.values())
    )
