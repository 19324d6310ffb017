"""Serialize numeric rows into binary blobs (*parcels*), which Spark moves far more cheaply than individual rows."""

import io
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabflow.models.passes import as_arrays, coalesce_batches

ROWS_PER_PARCEL = 100_000
BYTES_PER_PARCEL = 16 * 2**20


def pack_table(df: DataFrame) -> DataFrame:
    """Serialize a DataFrame of numbers and fixed-length numeric arrays into a single binary ``parcel`` column."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"parcel": [pack(as_records(columns))]})
            for columns in iter_column_chunks(batches)
        )

    return df.mapInArrow(pack_partition, "parcel binary")


def iter_column_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield parcel-sized chunks of rows as NumPy arrays keyed by column name."""
    return (
        as_arrays(pa.Table.from_batches(chunk))
        for chunk in coalesce_batches(batches, ROWS_PER_PARCEL, BYTES_PER_PARCEL)
    )


def as_records(columns: Mapping[str, np.ndarray]) -> np.ndarray:
    """Convert columns to a structured array. Each matrix column becomes a nested field, cast to uint8 if lossless."""
    fields = {
        name: _downcast_matrix(values) if values.ndim > 1 else values
        for name, values in columns.items()
    }
    records = np.empty(
        len(next(iter(fields.values()))),
        [(name, values.dtype) for name, values in fields.items()],
    )
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.save(stream, records)
    return stream.getvalue()


def unpack(parcels: Iterable[bytes]) -> dict[str, np.ndarray | list[np.ndarray]]:
    """Deserialize parcels and concatenate their columns, returning each matrix as a list of column arrays."""
    return _concat_columns(
        [np.load(io.BytesIO(parcel), max_header_size=len(parcel)) for parcel in parcels]
    )


def _downcast_matrix(matrix: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        downcast = matrix.astype(np.uint8)
    lossless_mask = (downcast == matrix).all(axis=0)
    return as_records(
        {
            str(i): (downcast if is_lossless else matrix)[:, i]
            for i, is_lossless in enumerate(lossless_mask)
        }
    )


def _concat_columns(chunks: list[np.ndarray]) -> dict:
    fields = {name: [chunk[name] for chunk in chunks] for name in chunks[0].dtype.names}
    return {
        name: (
            list(_concat_columns(arrays).values())
            if arrays[0].dtype.names
            else np.concatenate(arrays)
        )
        for name, arrays in fields.items()
    }
