"""Entity vocabulary, fixed table schemas and event specifications."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The closed set of entity types an event key or relation may refer to.
ENTITY_TYPES = ("person", "mother", "father", "company", "school", "dwelling",
                "household", "municipality", "job")

CATEGORICAL = "categorical"
CONTINUOUS = "continuous"

# A labelled variable is screened out as continuous when its estimated distinct count
# exceeds k + 6 * 0.13 * k, i.e. 1.78 times its number of labels.
APPROX_SCREEN_FACTOR = 1.78

# Event-date parsing must keep more than this share of the filtered rows.
MIN_DATED_SHARE_NUM, MIN_DATED_SHARE_DEN = 4, 5

MANIFEST_KEY = ("source_path", "source_filename")
DICTIONARY_KEY = ("source_path", "source_filename", "variable")

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("source_filename", T.StringType()),
    T.StructField("read_access", T.BooleanType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("file_size", T.FloatType()),
    T.StructField("ref_period", T.TimestampType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("bronze_path", T.StringType()),
    T.StructField("schema_hash", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("source_filename", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("original_variable", T.StringType()),
    T.StructField("readstat_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("value_labels", T.MapType(T.StringType(), T.StringType())),
])

LINEAGE_SCHEMA = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("source_filename", T.StringType()),
    T.StructField("silver_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("bronze_path", T.StringType()),
    T.StructField("bronze_primary_key_cols", T.ArrayType(T.StringType())),
    T.StructField("bronze_secondary_key_cols", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("bronze_event_time_col", T.StringType()),
    T.StructField("bronze_cols_dropped", T.ArrayType(T.StringType())),
    T.StructField("event_note_types", T.MapType(T.StringType(), T.StringType())),
    T.StructField("last_modified", T.TimestampType()),
])

_MMDD = re.compile(r"^(\d{2})-(\d{2})$")
_DAYS_IN_MONTH = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def upper_ascii(name: str) -> str:
    """Upper-case ASCII letters only, leaving every other character as it is."""
    return "".join(chr(ord(ch) - 32) if "a" <= ch <= "z" else ch for ch in name)


def entity_column(entity: str) -> str:
    """Column name of an entity key: the upper-cased type plus ``_ID``."""
    return upper_ascii(entity) + "_ID"


def valid_mmdd(text: str | None) -> bool:
    """Whether text is a fixed ``MM-DD`` date that exists in some year."""
    if text is None:
        return False
    m = _MMDD.match(text)
    if not m:
        return False
    month, day = int(m.group(1)), int(m.group(2))
    return 1 <= month <= 12 and 1 <= day <= _DAYS_IN_MONTH[month - 1]


def _tuple_or_none(values):
    return None if values is None else tuple(values)


@dataclass(frozen=True)
class SecondaryKey:
    entity: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class EventSpec:
    """How one event type is derived from the releases of one dataset."""

    event_name: str
    dataset: str
    primary_entity: str
    primary_key: tuple[str, ...]
    secondary_keys: tuple[SecondaryKey, ...] = ()
    filter_col: str | None = None
    filter_value: str | None = None
    time_cols: tuple[str, ...] | None = None
    event_time_col: str | None = None
    event_time_fmt: str | None = None
    apply_event_time: str | None = None
    drop_cols: tuple[str, ...] | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @staticmethod
    def from_row(row) -> "EventSpec":
        d = row.asDict(recursive=True)
        sec = tuple(SecondaryKey(s["entity"], tuple(s["columns"] or ()))
                    for s in (d.get("secondary_keys") or ()))
        return EventSpec(
            event_name=d["event_name"], dataset=d["dataset"],
            primary_entity=d["primary_entity"], primary_key=tuple(d["primary_key"] or ()),
            secondary_keys=sec, filter_col=d.get("filter_col"),
            filter_value=d.get("filter_value"), time_cols=_tuple_or_none(d.get("time_cols")),
            event_time_col=d.get("event_time_col"),
            event_time_fmt=d.get("event_time_fmt") or ("%Y-%m-%d" if d.get("event_time_col") else None),
            apply_event_time=d.get("apply_event_time"), drop_cols=_tuple_or_none(d.get("drop_cols")))

    # Upper-cased views, as the bronze layer names its columns.
    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(upper_ascii(c) for c in self.primary_key)

    @property
    def relation_columns(self) -> tuple[str, ...]:
        return tuple(upper_ascii(c) for s in self.secondary_keys for c in s.columns)

    @property
    def time_column(self) -> str | None:
        return upper_ascii(self.event_time_col) if self.event_time_col else None

    @property
    def filter_column(self) -> str | None:
        return upper_ascii(self.filter_col) if self.filter_col else None

    def dropped_columns(self) -> list[str]:
        """Listed drop columns, time columns other than the event time, and the filter column."""
        out = set(upper_ascii(c) for c in (self.drop_cols or ()))
        out |= {upper_ascii(c) for c in (self.time_cols or ()) if upper_ascii(c) != self.time_column}
        if self.filter_column:
            out.add(self.filter_column)
        return sorted(out)

    def problems(self, catalogue: set[str] | None = None) -> list[str]:
        """Reasons the specification cannot be converted; empty when it is usable."""
        out = []
        entities = [self.primary_entity] + [s.entity for s in self.secondary_keys]
        for e in entities:
            if e not in ENTITY_TYPES:
                out.append(f"unknown entity {e!r}")
        if not self.primary_key:
            out.append("empty primary key")
        if (self.filter_col is None) != (self.filter_value is None):
            out.append("filter column and value must come together")
        if self.filter_column and self.filter_column in set(self.key_columns) | set(self.relation_columns):
            out.append("filter column is a key column")
        if (self.event_time_col is None) == (self.apply_event_time is None):
            out.append("exactly one of event_time_col and apply_event_time is needed")
        if self.apply_event_time is not None and not valid_mmdd(self.apply_event_time):
            out.append(f"fixed date {self.apply_event_time!r} is no valid MM-DD")
        if self.event_time_col is not None and self.time_cols is not None and \
                self.time_column not in {upper_ascii(c) for c in self.time_cols}:
            out.append("event_time_col is not among time_cols")
        if catalogue is not None and self.dataset not in catalogue:
            out.append(f"dataset {self.dataset!r} is not catalogued")
        return out

    def named_columns(self) -> list[str]:
        """Every column the specification names, upper-cased."""
        cols = list(self.primary_key) + [c for s in self.secondary_keys for c in s.columns]
        cols += [self.filter_col] if self.filter_col else []
        cols += list(self.time_cols or ()) + ([self.event_time_col] if self.event_time_col else [])
        cols += list(self.drop_cols or ())
        return list(dict.fromkeys(upper_ascii(c) for c in cols))
