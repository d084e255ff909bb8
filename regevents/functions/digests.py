"""Digests that stand for whole rows where rows are counted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits of the given columns' values, as two integers ``digest0`` and ``digest1``.

    Rows have equal digests when grouping on all columns puts them together: NULL equals NULL, NaN equals NaN
    and -0.0 equals 0.0. A group's key then takes 16 bytes, however wide the rows are. Among 10 ** 12
    different rows two share a digest with a probability below 10 ** -14.
    """
    values = [F.col(f"`{c}`") for c in columns]
    # A hash passes over NULL, so the places of NULLs are hashed too.
    missing = [v.isNull() for v in values]
    return [F.xxhash64(F.lit(i), *missing, *values).alias(f"digest{i}") for i in range(2)]
