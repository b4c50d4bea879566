"""Reshape DataFrames: flatten nested columns and align columns to a target schema by name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ExtraColumnPolicy = Literal["fail", "drop", "rescue"]

RESCUED_COLUMN = "rescued"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_to_schema(
    df: DataFrame, columns: Mapping[str, str], extras: ExtraColumnPolicy = "fail"
) -> DataFrame:
    """Align ``df`` to ``columns`` (name to SQL type), matching names case-insensitively.

    Values are cast and missing columns are filled with nulls. Depending on ``extras``, unexpected
    columns raise an error, are dropped, or are preserved as JSON in an added ``rescued`` column.
    """
    if extras not in ("fail", "drop", "rescue"):
        raise ValueError(f"extras must be fail, drop or rescue, not {extras!r}")
    source_names = {name.lower() for name in df.columns}
    target_names = {name.lower() for name in columns}
    extra_columns = [
        _quote_identifier(name)
        for name in df.columns
        if name.lower() not in target_names
    ]
    if extra_columns and extras == "fail":
        raise ValueError(f"the target has no column for {', '.join(extra_columns)}")
    select_exprs = [
        f"CAST({_quote_identifier(name) if name.lower() in source_names else 'NULL'} AS {data_type}) AS {_quote_identifier(name)}"
        for name, data_type in columns.items()
    ]
    if extras == "rescue":
        select_exprs.append(
            f"nullif(to_json(struct({', '.join(extra_columns)})), '{{}}') AS {RESCUED_COLUMN}"
        )
    return df.selectExpr(*select_exprs)


def flatten(df: DataFrame, list_width: int | None = None) -> DataFrame:
    """Flatten structs and arrays: field ``a.b`` becomes column ``a_b`` and element ``a[0]`` becomes ``a_0``.

    Each array is expanded to ``list_width`` elements, and any remaining elements are kept in ``a_rest``.
    If ``list_width`` is None, the data is scanned and each array is expanded to its maximum length.
    Raises ``ValueError`` if flattened column names collide.
    """

    def iter_leaves(
        name: str, column: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type.fields:
                yield from iter_leaves(
                    f"{name}_{field.name}", column[field.name], field.dataType
                )
        elif isinstance(data_type, ArrayType):
            width = (
                df.agg(F.max(F.array_size(column))).first()[0]
                if list_width is None
                else list_width
            )
            for position in range(width or 0):
                yield from iter_leaves(
                    f"{name}_{position}", F.get(column, position), data_type.elementType
                )
            if list_width is not None:
                size = F.array_size(column)
                yield f"{name}_rest", F.when(
                    size > width, F.slice(column, width + 1, size)
                )
        else:
            yield name, column

    leaves = [
        leaf
        for field in df.schema
        for leaf in iter_leaves(
            field.name, F.col(_quote_identifier(field.name)), field.dataType
        )
    ]
    duplicate_names = [
        name
        for name, count in Counter(name.lower() for name, _ in leaves).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(f"several leaves flatten to {', '.join(duplicate_names)}")
    return df.select(*(column for _, column in leaves)).toDF(
        *(name for name, _ in leaves)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
