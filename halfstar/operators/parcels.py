"""Serialize Arrow tables to binary blobs, which are much smaller to shuffle and store than many narrow rows."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def serialize_table(table: pa.Table, dictionary_cols: Sequence[str] = ()) -> bytes:
    """Serialize the table as compressed Parquet, dictionary-encoding `dictionary_cols`."""
    other_fields = table.drop_columns(list(dictionary_cols)).schema
    numeric_cols = [
        field.name
        for field in other_fields
        if field.type in (pa.int32(), pa.int64(), pa.float64())
    ]
    options = {
        "use_dictionary": list(dictionary_cols),
        "write_statistics": False,
        "store_schema": False,
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", use_byte_stream_split=numeric_cols, **options
    )
    return sink.getvalue().to_pybytes()


def deserialize_table(
    blob: pa.BinaryScalar, columns: Sequence[str] | None = None
) -> pa.Table:
    """Deserialize a table, optionally reading only `columns`."""
    return pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(
        columns, use_threads=False
    )


def deserialize_tables(
    blobs: pa.ChunkedArray, columns: Sequence[str] | None = None
) -> pa.Table:
    """Deserialize one or more tables and concatenate them in order."""
    return pa.concat_tables([deserialize_table(blob, columns) for blob in blobs])
