"""Helpers for adding computed columns to a corpus while preserving its existing columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelmart.llm.arrays import find_equal_runs

ArrowBatchFunction = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Target number of bytes or list elements a task processes at once. A larger single value is never split.
SLICE_SIZE = 1 << 20


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def sanitize_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns with the same names."""
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def with_arrow_columns(
    df: DataFrame, input_col: Column, batch_fn: ArrowBatchFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``batch_fn`` to Arrow slices of ``input_col``.

    ``batch_fn`` is broadcast, so it must be of bounded size; each Python worker unpickles it once.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(
        _SelfContainedPickle(batch_fn)
    )

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                yield pa.StructArray.from_arrays(
                    broadcast_fn.value(batch[chunk]), schema.names
                ).cast(arrow_type)

    # Mark the UDF nondeterministic, or Catalyst would inline it into filters on its result and evaluate it twice.
    temp_col = get_unused_column_name(df, "computed")
    return flatten_struct(
        df.withColumn(temp_col, compute_columns.asNondeterministic()(input_col)),
        temp_col,
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a string, binary or list array, each about ``SLICE_SIZE`` bytes or elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(np.asarray(sizes.fill_null(0), np.int64))
    for start, length in zip(*find_equal_runs(end_offsets // SLICE_SIZE)):
        yield slice(start, start + length)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
