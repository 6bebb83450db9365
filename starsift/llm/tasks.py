"""Helpers for running Python functions over size-bounded Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.functions.columns import ColumnOrName, as_column
from starsift.session import distribute_package
from starsift.storage.scratch import materialize

SLICE_SIZE = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_valid_utf8(col: ColumnOrName = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(as_column(col).cast("string")), lit(""))


def make_batch_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of a string or list column."""
    distribute_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield kernel(batch[row_slice])

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Transform each partition's batches. ``func`` yields the columns of each output batch."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Transform each partition as an iterator of tuples, for inherently sequential logic."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        results = iter(func(rows))
        while chunk := list(islice(results, 4096)):
            yield zip(*chunk)

    return map_batches(df, apply, schema)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices that each cover about ``slice_size`` bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // slice_size, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(values)]))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def python_values(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list. Nested numeric lists become NumPy arrays."""
    if values.null_count and pa.types.is_primitive(values.type):
        return values.to_pylist()
    return values.to_numpy(zero_copy_only=False).tolist()


def store_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
