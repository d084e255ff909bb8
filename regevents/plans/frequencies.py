"""Labelled frequency tables of the categorical attributes in stored event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import strip_space
from ..model import CATEGORICAL
from ..operators import bronze as bz
from .silver import events_of
from .stored import SOURCES, event_lake


def number_text(value: Column) -> Column:
    """Numbers in one form, such as ``1.0``, whatever their type or spelling."""
    return (value.try_cast("double") + F.lit(0.0)).cast("string")


def frequencies(events: DataFrame, categorical: dict[str, list[str]], labels: DataFrame) -> DataFrame:
    """``RELEASE, variable, value, label, n_events, share`` for categorical fields of ``NOTE``.

    ``categorical`` names the fields of each release that hold categories. ``labels`` holds ``RELEASE,
    variable, match, value, label``, where ``match`` is the value as text, or as ``number_text`` for numbers.
    Labelled values are listed even where no event has them. NULL is a value where it occurs, and a
    release without events has no shares.
    """
    types = {f.name: f.dataType for f in events.schema["NOTE"].dataType}
    cells = []
    for name in sorted({v for names in categorical.values() for v in names} & set(types)):
        value = F.col(f"NOTE.`{name}`")
        text = number_text(value) if isinstance(types[name], T.NumericType) else value.cast("string")
        # Values of a release in which the field is continuous are never counted.
        counts_here = F.col("RELEASE").isin([r for r, names in categorical.items() if name in names])
        cells.append(F.when(counts_here, F.struct(F.lit(name).alias("variable"), text.alias("match"))))
    known = labels.select("RELEASE", "variable", "match", F.struct("value", "label").alias("shown"), F.lit(0).cast("long").alias("n"))
    if cells:
        seen = events.select("RELEASE", F.explode(F.array_compact(F.array(*cells))).alias("cell")) \
            .groupBy("RELEASE", "cell.variable", "cell.match").agg(F.count("*").alias("n"))
        known = known.unionByName(seen, allowMissingColumns=True)
    values = known.groupBy("RELEASE", "variable", "match").agg(F.min("shown").alias("shown"), F.sum("n").alias("n_events"))
    all_events = F.sum("n_events").over(Window.partitionBy("RELEASE", "variable"))
    return values.select("RELEASE", "variable", F.coalesce("shown.value", "match").alias("value"), F.col("shown.label").alias("label"),
                         "n_events", F.try_divide("n_events", all_events).alias("share"))


def category_frequencies(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """How often each category occurs, for every event type, release and categorical attribute."""
    ws = event_lake(spark, folder, list(SOURCES), lake)
    header = bz.header(ws.tables.file_columns).select("source_file", "variable", "readstat_type", F.inline("value_labels"))
    match = F.when(F.col("readstat_type") == "double", number_text(strip_space(F.col("value")))).otherwise(F.col("value"))
    stored = ws.lineage.read().where(F.col("event_name").isin(*SOURCES)).collect()
    tables = []
    for event in SOURCES:
        records = [r for r in stored if r["event_name"] == event]
        part = {r["file_name"].rpartition("RELEASE=")[2]: r for r in records}
        fields = {name: [v for v, cls in r["event_note_types"].items() if cls == CATEGORICAL] for name, r in part.items()}
        wanted = spark.createDataFrame(
            [(name, r["source_filename"], f"{r['source_path']}/{r['source_filename']}", fields[name]) for name, r in part.items()],
            "RELEASE string, source_filename string, source_file string, variables array<string>")
        labels = header.join(wanted, "source_file").where(F.array_contains("variables", F.col("variable"))) \
            .select("RELEASE", "variable", match.alias("match"), "value", "label")
        found = frequencies(events_of(ws, event), fields, labels)
        tables.append(found.join(wanted.select("RELEASE", "source_filename"), "RELEASE").select(
            F.lit(event).alias("EVENT"), "source_filename", "variable", "value", "label", "n_events", "share"))
    return reduce(DataFrame.unionByName, tables)
