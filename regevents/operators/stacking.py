"""Stacking per-release tables whose nested fields and types differ.

Each release is classified alone, so the same event type can differ between releases:
a field may be missing, a float in one release may be a double or text in another, and
an absent ``RELATIONS`` or ``NOTE`` is a NULL int. The stacked schema takes the union of
fields (new fields placed after their predecessor in the release that has them) and
widens types: float with double gives double, a number with text gives text, and a
NULL placeholder yields to a struct. Every input is then cast to that schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]


def _rank(t: T.DataType) -> int:
    for i, cls in enumerate(_NUMERIC_ORDER):
        if isinstance(t, cls):
            return i
    return -1


def merge_order(orders: list[list[str]]) -> list[str]:
    """Union of field lists keeping first-seen order; a new field follows its predecessor."""
    out: list[str] = []
    for order in orders:
        prev = None
        for name in order:
            if name not in out:
                pos = out.index(prev) + 1 if prev in out else (0 if prev is None else len(out))
                out.insert(pos, name)
            prev = name
    return out


def widen(a: T.DataType | None, b: T.DataType | None, placeholder: bool = False) -> T.DataType:
    """The common type of two release types, for stacking."""
    if a is None:
        return b
    if b is None:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merge_structs([a, b])
    if isinstance(a, T.StructType) and placeholder and _rank(b) >= 0:
        return a
    if isinstance(b, T.StructType) and placeholder and _rank(a) >= 0:
        return b
    if a == b:
        return a
    if isinstance(a, T.StringType) or isinstance(b, T.StringType):
        return T.StringType()
    ra, rb = _rank(a), _rank(b)
    if ra >= 0 and rb >= 0:
        return _NUMERIC_ORDER[max(ra, rb)]()
    if isinstance(a, (T.DateType, T.TimestampType)) and isinstance(b, (T.DateType, T.TimestampType)):
        return T.TimestampType() if T.TimestampType() in (a, b) else a
    return T.StringType()


def merge_structs(structs: list[T.StructType]) -> T.StructType:
    order = merge_order([s.fieldNames() for s in structs])
    fields = []
    for name in order:
        t = None
        for s in structs:
            if name in s.fieldNames():
                t = widen(t, s[name].dataType)
        fields.append(T.StructField(name, t, True))
    return T.StructType(fields)


def _conform(col: Column, src: T.DataType | None, dst: T.DataType) -> Column:
    """Cast a column (possibly absent) to the stacked type, filling missing struct fields."""
    if src is None or isinstance(src, T.NullType):
        return F.lit(None).cast(dst)
    if isinstance(dst, T.StructType):
        if not isinstance(src, T.StructType):
            return F.lit(None).cast(dst)
        parts = []
        for f in dst.fields:
            sub = src[f.name].dataType if f.name in src.fieldNames() else None
            parts.append(_conform(col.getField(f.name) if sub is not None else F.lit(None), sub, f.dataType)
                         .alias(f.name))
        return F.when(col.isNotNull(), F.struct(*parts))
    if src == dst:
        return col
    return col.cast(dst)


def stacked_schema(dfs: list[DataFrame], placeholders: tuple[str, ...] = ("RELATIONS", "NOTE")) -> T.StructType:
    order = merge_order([df.columns for df in dfs])
    fields = []
    for name in order:
        t = None
        for df in dfs:
            if name in df.columns:
                t = widen(t, df.schema[name].dataType, placeholder=name in placeholders)
        fields.append(T.StructField(name, t, True))
    return T.StructType(fields)


def stack(dfs: list[DataFrame], placeholders: tuple[str, ...] = ("RELATIONS", "NOTE")) -> DataFrame:
    """Union all inputs under their widened common schema."""
    if not dfs:
        raise ValueError("nothing to stack")
    schema = stacked_schema(dfs, placeholders)
    conformed = []
    for df in dfs:
        cols = []
        for f in schema.fields:
            src = df.schema[f.name].dataType if f.name in df.columns else None
            if f.name in placeholders and src is not None and not isinstance(src, T.StructType) \
                    and isinstance(f.dataType, T.StructType):
                src = None
            cols.append(_conform(F.col(f.name) if src is not None else F.lit(None), src, f.dataType).alias(f.name))
        conformed.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), conformed)
