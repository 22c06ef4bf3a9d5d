"""Helpers for running Python functions over partitions in size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rollbook.llm.expressions import with_struct_fields

SLICE_BYTES = 2**20
ROW_OVERHEAD = 64
BATCH_BYTES = 4 * SLICE_BYTES

SliceReader = Callable[[pa.Array], Iterable[Sequence]]


def map_slices_to_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    reader_factory: Callable[[], SliceReader],
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``source`` without a shuffle.

    Each task calls ``reader_factory`` once. The returned reader maps a slice of values to output
    columns. ``source`` must be non-null and is the only column sent from the JVM to Python.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = reader_factory()
        for batch in batches:
            for values in _iter_slices(batch):
                columns = zip(reader(values), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(
        df, F.arrow_udf(process_batches, output_schema)(source), output_schema.names
    )


def map_values_to_columns(
    df: DataFrame, source: Column, schema: str, func: Callable[[str], tuple]
) -> DataFrame:
    """Like ``map_slices_to_columns``, but ``func`` maps a single value to a tuple of outputs."""
    return map_slices_to_columns(
        df, source, schema, lambda: lambda values: zip(*map(func, values.to_pylist()))
    )


def map_partition_rows(
    df: DataFrame, schema: str, func: Callable[[Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, preserving row order."""
    _limit_arrow_batch_size(df.sparkSession)
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(_iter_tuples(batches)):
            buffer.append(row)
            buffer_bytes += ROW_OVERHEAD + sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already sets a limit.

    A task holds several off-heap copies of each batch, 64 MiB each by default. The limit is read
    at execution time, so it must remain set on the session.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).to_numpy().astype(np.int64) + ROW_OVERHEAD
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values.slice(start, end - start)


def _iter_tuples(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 512
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *map(_column_to_values, batch.slice(start, chunk_size).columns)
            )


def _column_to_values(column: pa.Array) -> Sequence:
    """Convert lists of primitives to NumPy arrays and all other types to Python values."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
