"""Keyed-table operations on DataFrames: key checks, lookups, updates and appends.

Parquet tables have no constraints, so keys are enforced by jobs: a check is an
aggregate or anti-join whose (small) list of offending keys fails the job when non-empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyConstraintError(ValueError):
    """A key constraint was broken; the message names offending keys."""


def _any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _show(rows, cols) -> str:
    return "; ".join("(" + ", ".join(repr(r[c]) for c in cols) + ")" for r in rows)


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that repeat or hold a NULL part, with their number of rows.

    Rows with NULL parts are grouped by their values, NULL equal to NULL.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | _any_null(key))


def assert_key(df: DataFrame, key: list[str], what: str, sample: int = 5) -> None:
    """Fail when ``df`` has a repeated or partly NULL key."""
    bad = key_violations(df, key).limit(sample).collect()
    if bad:
        raise KeyConstraintError(f"{what}: key {tuple(key)} repeats or is NULL for {_show(bad, key)}")


def orphans(child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    renamed = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    filled = child.where(~_any_null(child_cols))
    return filled.join(renamed, child_cols, "left_anti")


def assert_parents(child: DataFrame, parent: DataFrame, child_cols: list[str],
                   parent_cols: list[str], what: str, sample: int = 5) -> None:
    bad = orphans(child, parent, child_cols, parent_cols).select(*child_cols).distinct().limit(sample).collect()
    if bad:
        raise KeyConstraintError(f"{what}: no parent row for {_show(bad, child_cols)}")


def lookup(table: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``table`` for each full key asked for, once per key.

    A key with a NULL part, or one absent from the table, fails the job and is named.
    """
    wanted = keys.select(*key)
    partial = wanted.where(_any_null(key)).distinct().collect()
    if partial:
        raise KeyConstraintError(f"lookup needs full keys; got {_show(partial, key)}")
    missing = wanted.join(table.select(*key), key, "left_anti").distinct().collect()
    if missing:
        raise KeyConstraintError(f"lookup found no row for {_show(missing, key)}")
    return table.join(wanted.distinct(), key, "left_semi")


def update(base: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace every non-key column of matched rows by the update's value, NULL included.

    Unmatched base rows stay as they are and update rows without a base row are not added.
    """
    assert_key(updates, key, "updates")
    value_cols = [c for c in base.columns if c not in key]
    upd = updates.select(*key, *[F.col(c).alias(f"__new_{c}") for c in value_cols]) \
        .withColumn("__matched", F.lit(True))
    joined = base.join(upd, key, "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    return joined.select(*key, *[F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c))
                                 .cast(base.schema[c].dataType).alias(c) for c in value_cols]) \
        .select(*base.columns)


def append(existing: DataFrame | None, batch: DataFrame, key: list[str],
           parent: DataFrame | None = None, parent_key: list[str] | None = None) -> DataFrame:
    """Existing rows plus the batch, after checking that batch keys are new, unique and have parents."""
    assert_key(batch, key, "batch")
    if existing is not None:
        clash = batch.select(*key).join(existing.select(*key), key, "left_semi").limit(5).collect()
        if clash:
            raise KeyConstraintError(f"batch keys already stored: {_show(clash, key)}")
    if parent is not None:
        pk = parent_key or key
        assert_parents(batch, parent, pk, pk, "batch")
    if existing is None:
        return batch
    return existing.unionByName(batch.select(*existing.columns))
