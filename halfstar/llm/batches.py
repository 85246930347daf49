"""Running Python kernels over Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, MutableSequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.tables import temp_column_name

SLICE_BYTES = 2 << 20

# Kernels need memory per row as well as per byte, so a row counts as this many bytes more than its text.
_ROW_OVERHEAD_BYTES = 128

# Lists are quicker to index than arrays but ten times as large, so longer sequences stay arrays.
_MAX_LIST_LENGTH = 1 << 18

Kernel = Callable[[pa.RecordBatch], Iterable[tuple] | pa.RecordBatch]


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """All rows in non-empty slices whose `text` column holds at most `limit` bytes plus one text."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        firsts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[1]
        for start, stop in pairwise([*firsts, len(batch)]):
            yield batch.slice(start, stop - start)


def to_utf8_list(texts: pa.Array) -> list[bytes]:
    """Each text as its UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets at which each starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, and how many each text has."""
    wide = to_utf8_buffer(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), pc.utf8_length(texts).to_numpy()


def indexable(values: np.ndarray) -> MutableSequence[int]:
    """32-bit integers in the form that suits a plain loop, which reads them one at a time."""
    return (
        values.tolist()
        if len(values) <= _MAX_LIST_LENGTH
        else memoryview(values.astype(np.int32, copy=False))
    )


def with_kernel_columns(
    rows: DataFrame,
    start_kernel: Callable[[], Kernel],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """The rows with the columns of `schema` added, replacing any of the same names.

    Only the `inputs`, one of which is `text`, go to Python. Each task starts one kernel, which turns a
    slice of inputs into one result per row, as tuples or as a batch.
    """
    fields = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(fields)

    def as_structs(results: Iterable[tuple] | pa.RecordBatch) -> pa.Array:
        if isinstance(results, pa.RecordBatch):
            return results.to_struct_array().cast(arrow_type)
        return pa.array(list(results), arrow_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = start_kernel()
        for batch in batches:
            parts = slice_batches(
                [pa.RecordBatch.from_struct_array(batch)], slice_bytes
            )
            yield pa.concat_arrays([as_structs(kernel(part)) for part in parts])

    # Unless marked like this, the kernel would run a second time inside any filter on its results.
    results = F.arrow_udf(run, fields).asNondeterministic()
    held = temp_column_name()
    computed = rows.withColumn(
        held,
        results(F.struct(*(column.alias(name) for name, column in inputs.items()))),
    )
    return computed.withColumns(
        {name: F.col(held)[name] for name in fields.names}
    ).drop(held)
