"""Run Python functions over Arrow batches on the executors, limiting how much text is processed at a time."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast plain-data ``args`` and return a getter that caches ``factory(*args)`` per worker, across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            # Objects cached by earlier jobs may be large, and stay in a reused worker until a full garbage collection.
            gc.collect()
            release_freed_memory()
            cache["built"] = factory(*cache["arguments"])
            release_freed_memory()
        return cache["built"]

    return get_or_create


def release_freed_memory() -> None:
    """Return unused memory to the OS. Otherwise a worker retains every allocator's peak usage across all jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item of each, is less than ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_text_columns(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices with about :data:`SLICE_BYTES` of text each. Individual values are never split."""
    text_columns = (
        column for column in columns if column.type in (pa.string(), pa.large_string())
    )
    return slice_by_size(
        sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
        ),
        SLICE_BYTES,
    )


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Sequence], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl``. Only ``inputs`` are sent to Python; at least one must be text.

    ``compute`` receives a slice of each input and returns one sequence of values per new column.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for row_slice in slice_text_columns(*arrays):
            values = compute(*(array[row_slice] for array in arrays))
            output_arrays = [
                pa.array(column, field.type)
                for column, field in zip(values, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(output_arrays, fields=fields))
        release_freed_memory()
        return pa.concat_arrays(results)

    # Wrap the UDF in a generator (inline) so that a later filter on the new columns cannot evaluate it twice.
    return df.drop(*schema.names).select(
        "*", F.inline(F.array(F.arrow_udf(compute_batch, schema)(*inputs)))
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's tuples, buffering only one slice of input and output at a time."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            transform(_iter_tuples(batches)), row_bytes, SLICE_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(transform_partition, schema)


def chunk_by_size(
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield lists of consecutive items, ending each list once its total size reaches ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def row_bytes(row: tuple) -> int:
    return _BYTES_PER_ROW + sum(
        len(value) for value in row if isinstance(value, str | bytes)
    )


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, rows_per_slice).columns
                ),
                strict=True,
            )
        release_freed_memory()
