"""Helpers for running memory-bounded Python UDFs and broadcasting their dependencies."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillroll.functions.columns import ColumnOrName, as_column

SLICE_BYTES = 2**19
LARGE_ROW_BATCH_SIZE = 32
SMALL_ROW_BATCH_SIZE = 4096


def make_text_udf(
    func: Callable[..., Iterable], return_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns, returning ``return_ddl``.

    ``func`` receives a list of UTF-8 texts plus one list per extra column, and returns one value
    per text. To bound memory, each call gets about ``SLICE_BYTES`` of text, or one larger text.
    """
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in iter_text_slices(columns[0]):
            values = func(*(column[row_slice].to_pylist() for column in columns))
            results.append(pa.array(list(values), arrow_type))
        return pa.concat_arrays(results)

    def apply_udf(text: ColumnOrName, *extra_cols: ColumnOrName) -> Column:
        text_bytes = coalesce(as_column(text), lit("")).cast("binary")
        return arrow_udf(process_batch, return_type)(text_bytes, *extra_cols)

    return apply_udf


def make_row_udf(func: Callable[..., object], return_ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF for large rows, holding only a few as Python objects at a time."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = (func(*(scalar.as_py() for scalar in row)) for row in zip(*columns))
        results = [pa.array([], arrow_type)]
        while chunk := list(islice(values, LARGE_ROW_BATCH_SIZE)):
            results.append(pa.array(chunk, arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which may yield any number of small rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(row.as_py() for batch in batches for row in batch.to_struct_array())
        )
        while chunk := list(islice(results, SMALL_ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(process_partition, schema)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``SLICE_BYTES``; a larger text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = SLICE_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def decode(data: bytes) -> str:
    return data.decode(errors="replace")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` along with its class definitions. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Standard pickle would serialize its classes by reference only.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
