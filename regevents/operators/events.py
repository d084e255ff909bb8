"""The event envelope: entity keys, relations, attributes and event order.

An event table has five columns: ``<ENTITY>_ID``, ``EVENT``, ``DATE``, ``RELATIONS`` and
``NOTE``. One key column stays scalar and several become a struct ``KEY0, KEY1, ...``;
``RELATIONS`` is a struct of secondary entity keys and ``NOTE`` a struct of attributes,
each a NULL int when there is nothing to hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import entity_column
from .joins import leaves


def entity_key(parts: list[Column]) -> Column:
    """One part stays scalar; several become ``struct<KEY0, KEY1, ...>`` in declared order."""
    if not parts:
        raise ValueError("an entity key needs at least one column")
    if len(parts) == 1:
        return parts[0]
    return F.struct(*[p.alias(f"KEY{i}") for i, p in enumerate(parts)])


def relations_struct(relations: list[tuple[str, list[Column]]]) -> Column:
    """Secondary entity keys in declared order, each named ``<ENTITY>_ID``; a NULL int if none."""
    if not relations:
        return F.lit(None).cast("int")
    return F.struct(*[entity_key(parts).alias(entity_column(e)) for e, parts in relations])


def note_struct(fields: list[tuple[str, Column]]) -> Column:
    """Attributes under their own names; a NULL int when there are none."""
    if not fields:
        return F.lit(None).cast("int")
    return F.struct(*[c.alias(n) for n, c in fields])


def event_columns(key: Column, entity: str, event_name: str, date: Column,
                  relations: Column, note: Column) -> list[Column]:
    return [key.alias(entity_column(entity)), F.lit(event_name).alias("EVENT"), date.alias("DATE"),
            relations.alias("RELATIONS"), note.alias("NOTE")]


def sort_leaves(df: DataFrame, key: str) -> list[str]:
    """Leaf paths of the entity key, ``DATE`` and ``RELATIONS``, the event sort order."""
    out = leaves(df.schema, key) + ["DATE"]
    if "RELATIONS" in df.columns and isinstance(df.schema["RELATIONS"].dataType, T.StructType):
        out += leaves(df.schema, "RELATIONS")
    return out
