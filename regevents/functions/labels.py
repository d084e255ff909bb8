"""Value labels: list of (value, label) pairs, map, JSON text and numeric codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .casts import NUMBER_PATTERN


def labels_map(pairs: Column | str) -> Column:
    """A list of ``struct<value, label>`` as a map from value to label; NULL stays NULL."""
    col = F.col(pairs) if isinstance(pairs, str) else pairs
    return F.when(col.isNotNull(), F.map_from_entries(
        F.transform(col, lambda p: F.struct(p["value"].alias("key"), p["label"].alias("value")))))


def labels_json(labels: Column) -> Column:
    """A label map as a JSON object from value to label."""
    return F.when(labels.isNotNull(), F.to_json(labels))


def json_labels(text: Column) -> Column:
    return F.from_json(text, "map<string,string>")


def label_count(labels: Column) -> Column:
    """Number of labels; 0 when there are none."""
    return F.coalesce(F.size(labels), F.lit(0)).cast("int")


def label_codes(labels: Column, name: Column | None = None) -> Column:
    """The label values read as doubles, ascending; a value that is no number fails the job."""
    keys = F.map_keys(labels)

    def to_double(k):
        t = F.regexp_replace(k, r"^\s+|\s+$", "")
        msg = F.lit("label value is no number: ") if name is None else \
            F.concat(F.lit("label value of "), name, F.lit(" is no number: "))
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")).otherwise(
            F.raise_error(F.concat(msg, k)).cast("double"))

    return F.when(labels.isNotNull(), F.array_sort(F.transform(keys, to_double)))
