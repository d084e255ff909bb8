"""Join helpers: size-checked broadcasts and equi-joins on flat, struct and nested keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Metadata sides (one row per release file or per header variable) are broadcast only
# when a count proves them this small; beyond it the join shuffles like any other.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows, else leave it be."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def leaves(df_schema: T.StructType, name: str) -> list[str]:
    """Dotted paths of the leaf fields below a column, in field order."""
    field = df_schema[name.split(".")[0]]
    dtype = field.dataType
    for part in name.split(".")[1:]:
        dtype = dtype[part].dataType
    if not isinstance(dtype, T.StructType):
        return [name]
    out = []
    for f in dtype.fields:
        sub = f"{name}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaves_of(f.dataType, sub))
        else:
            out.append(sub)
    return out


def _leaves_of(dtype: T.StructType, prefix: str) -> list[str]:
    out = []
    for f in dtype.fields:
        sub = f"{prefix}.{f.name}"
        out.extend(_leaves_of(f.dataType, sub) if isinstance(f.dataType, T.StructType) else [sub])
    return out


def leaf_condition(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                   null_safe: bool = False) -> Column:
    """Equality on every leaf of two struct keys of the same shape; NULL leaves never match.

    Struct equality in Spark goes by position and treats NULL fields as equal, so keys are
    compared leaf by leaf. ``null_safe`` opts into NULL-equals-NULL matching.
    """
    lp = leaves(left.schema, left_col)
    rp = leaves(right.schema, right_col)
    if [p[len(left_col):] for p in lp] != [p[len(right_col):] for p in rp]:
        raise ValueError(f"keys {left_col} and {right_col} differ in shape")
    parts = []
    for a, b in zip(lp, rp):
        ca, cb = left[a], right[b]
        parts.append(ca.eqNullSafe(cb) if null_safe else (ca == cb))
    return reduce(lambda x, y: x & y, parts)
