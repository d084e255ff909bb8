"""Typed cleaning of key and attribute columns, all as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Casts skip white space around a number by themselves, so ids and attributes need no trimming of their own.
_SPACE = r"[ \t\n\x0b\f\r]*"
_PADDED_NUMBER = f"^{_SPACE}{NUMBER_PATTERN[1:-1]}{_SPACE}$"
_PADDED_WHOLE = rf"^{_SPACE}[+-]?\d+{_SPACE}$"
FLOAT_MAX = 3.4028234663852886e38


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(text: Column) -> Column:
    """Text as a 64-bit integer, NULL if it is none."""
    return F.when(text.rlike(_PADDED_WHOLE), text).try_cast("bigint")


def _number(text: Column) -> Column:
    """Text as a double, NULL if it is no decimal number.

    Only text of the right form is cast: a cast that fails costs many times one that succeeds. Words are
    told by their first character, as white space, signs and digits all come before letters.
    """
    return F.when((F.ascii(text) <= ord("9")) & text.rlike(_PADDED_NUMBER), text).try_cast("double")


def is_whole(c: Column, numeric: bool = False) -> Column:
    """Whether a non-NULL id can become a 64-bit integer."""
    if numeric:
        d = c.cast("double")
        return ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 9.2e18)
    return _whole(c).isNotNull()


def is_number(c: Column) -> Column:
    """Whether non-NULL text reads as a decimal number."""
    return _number(c).isNotNull()


def strict_bigint(c: Column | str, name: str, numeric: bool = False) -> Column:
    """An id as a 64-bit integer; a non-NULL value that is not a whole number fails the job.

    Text may be signed and padded with white space; leading zeros vanish. A double id
    must be integral and finite. NULL stays NULL.
    """
    col = _c(c)
    if numeric:
        return F.when(col.isNull(), F.lit(None).cast("bigint")).when(is_whole(col, True), col.cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit(f"id column {name} holds a value that is no whole number: "),
                                   col.cast("string"))).cast("bigint"))
    return F.coalesce(_whole(col), F.when(col.isNotNull(), F.raise_error(F.concat(
        F.lit(f"id column {name} holds a value that is no whole number: '"), col, F.lit("'"))).cast("bigint")))


def lenient_float(c: Column | str) -> Column:
    """Text to a 32-bit float when it reads as a decimal number within float range, else NULL."""
    d = _number(_c(c).cast("string"))
    return F.when(F.abs(d) <= FLOAT_MAX, d.cast("float"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value keeps its type."""
    col = _c(c)
    return F.when(~F.isnan(col), col)


def strict_double(c: Column | str, name: str) -> Column:
    """Text to double; a non-NULL value that does not read as a number fails the job."""
    col = _c(c)
    return F.coalesce(_number(col), F.when(col.isNotNull(), F.raise_error(F.concat(
        F.lit(f"labelled continuous column {name} holds text: '"), col, F.lit("'"))).cast("double")))


def codes_to_null(value_as_double: Column, codes: Column) -> Column:
    """Missing-value codes and NaN become NULL, the rest narrows to a 32-bit float.

    Codes are compared on the double value, before narrowing.
    """
    d = value_as_double
    hit = F.isnan(d) | F.coalesce(F.array_contains(codes, d), F.lit(False))
    return F.when(~hit, d.cast("float"))
