"""Nested-field helpers: flatten structs into prefixed columns, pick nested values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(dtype: StructType, path: list[str]):
    for field in dtype.fields:
        here = path + [field.name]
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, here)
        else:
            yield here


def flatten_struct(df: DataFrame, column: str, prefix: str | None = None, sep: str = "_") -> DataFrame:
    """Replace a struct column (or JSON text, given a schema via ``from_json`` first) by
    one column per leaf named ``<prefix><a>_<b>``. Fails when the column is absent."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} not found")
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"column {column!r} is not a struct")
    pre = f"{column}{sep}" if prefix is None else prefix
    leaves = [
        F.col(column).getField(path[0]) if len(path) == 1 else _nested(column, path)
        for path in _leaves(dtype, [])
    ]
    names = [pre + sep.join(path) for path in _leaves(dtype, [])]
    keep = [F.col(c) for c in df.columns if c != column]
    return df.select(*keep, *[c.alias(n) for c, n in zip(leaves, names)])


def _nested(column: str, path: list[str]) -> Column:
    c = F.col(column)
    for part in path:
        c = c.getField(part)
    return c


def extract_nested(c, path: list, default=None) -> Column:
    """Follow struct fields and array positions (ints, 0-based); null-safe with a default."""
    out = F.col(c) if isinstance(c, str) else c
    for step in path:
        if isinstance(step, int):
            out = F.try_element_at(out, F.lit(step + 1))
        else:
            out = out.getField(step)
    return F.coalesce(out, F.lit(default)) if default is not None else out
