"""Flat-map a DataFrame of files into rows using a Python parser."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_ROWS = 4096
_MAX_BATCH_BYTES = 16 * 1024 * 1024


def flat_map_files(
    files: DataFrame, parse_file: Callable[..., Iterator[tuple]], columns: str
) -> DataFrame:
    """Parse files into ``(file_name, *columns)`` rows in size-limited Arrow batches, without a shuffle.

    ``parse_file`` receives the column values that follow ``file_name``. It must put the large field last in
    each row, because batch size is estimated from that field.
    """
    schema = StructType.fromDDL(f"file_name string, {columns}")
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file in (
            file for batch in batches for file in zip(*batch.columns, strict=True)
        ):
            file_name, *values = (value.as_py() for value in file)
            for row in parse_file(*values):
                rows.append((file_name, *row))
                batch_bytes += sys.getsizeof(row[-1])
                if len(rows) >= _MAX_BATCH_ROWS or batch_bytes >= _MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files.mapInArrow(parse_batches, schema)
