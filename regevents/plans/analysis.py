"""Queries over the event tables: summaries, timelines, spells, joins and key checks.

These jobs read event tables back from the lake (as a user would, through the written
files) and express their questions as joins, grouped aggregates and windows. Positions
within a person use the range-partitioned numbering, so one very active person does not
end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import casts, dates, names
from ..operators import keyed
from ..operators.joins import leaf_condition
from ..operators.numbering import group_sizes, number_within
from . import profiles as pr
from . import silver as sv
from .stored import SOURCES, event_lake
from .workspace import Workspace, open_workspace

#: Event types whose entity is a person with a plain number as key.
PERSON_EVENTS = ["JOB_START", "JOB_END", "INCOME", "MOVE_IN"]


def events(ws: Workspace, event: str, with_position: bool = False) -> DataFrame:
    """An event table read back; optionally with each row's file and position as a unique tiebreak."""
    df = sv.events_of(ws, event)
    if with_position:
        df = df.withColumn("__file", F.col("_metadata.file_path")).withColumn("__pos", F.col("_metadata.row_index"))
    return df


def registered_job_start_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of job-start events of registered persons, and the first and last start date."""
    ws = event_lake(spark, folder, ["JOB_START"])
    return events(ws, "JOB_START").agg(F.count(F.lit(1)).alias("n_events"), F.min("DATE").alias("first_date"),
                                        F.max("DATE").alias("last_date"))


def event_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest date and number of events of each event type."""
    ws = event_lake(spark, folder, list(SOURCES))
    parts = [events(ws, e).select("EVENT", "DATE") for e in
             SOURCES]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("EVENT").agg(F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"),
                                  F.count(F.lit(1)).alias("n_events"))


def note_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULLs in each NOTE field of the job-start events, over all rows."""
    ws = event_lake(spark, folder, ["JOB_START"])
    df = events(ws, "JOB_START")
    fields = df.schema["NOTE"].dataType.fieldNames()
    wide = df.agg(*[F.avg(F.col(f"NOTE.{f}").isNull().cast("double")).alias(f) for f in fields])
    return wide.unpivot([], fields, "field", "null_share")


def event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Job-start events in event order, numbered within each person."""
    ws = event_lake(spark, folder, ["JOB_START"])
    df = events(ws, "JOB_START", with_position=True).select(
        "PERSON_ID", "DATE", F.col("RELATIONS.JOB_ID").alias("JOB_ID"),
        F.col("RELATIONS.COMPANY_ID").alias("COMPANY_ID"), "__file", "__pos")
    order = [F.col(c).asc_nulls_last() for c in ("DATE", "JOB_ID", "COMPANY_ID")]
    out = number_within(df, ["PERSON_ID"], order, ["__file", "__pos"])
    return out.select("PERSON_ID", "DATE", "JOB_ID", "COMPANY_ID", "seq")


def person_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's events of all types in date order, with the person's number of events."""
    ws = event_lake(spark, folder, PERSON_EVENTS)
    parts = [events(ws, e, with_position=True).select("PERSON_ID", "EVENT", "DATE", "source_filename",
                                                      "__file", "__pos")
             for e in PERSON_EVENTS]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.where(F.col("PERSON_ID").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in ("DATE", "EVENT", "source_filename")]
    numbered = number_within(u, ["PERSON_ID"], order, ["__file", "__pos"])
    sized = group_sizes(numbered, ["PERSON_ID"], "n_events")
    return sized.select("PERSON_ID", "EVENT", "DATE", "source_filename", F.col("seq").cast("int"),
                        F.col("n_events").cast("int"))


def job_spells_paired(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's distinct start matched with each later-or-equal distinct end, with the days between."""
    ws = event_lake(spark, folder, ["JOB_START", "JOB_END"])
    key = ["source_filename", "PERSON_ID", "JOB_ID"]

    def distinct_of(e: str, name: str) -> DataFrame:
        return events(ws, e).select("source_filename", "PERSON_ID", F.col("RELATIONS.JOB_ID").alias("JOB_ID"),
                                    F.col("DATE").alias(name)) \
            .where(F.col("PERSON_ID").isNotNull() & F.col("JOB_ID").isNotNull()).distinct()

    starts, ends = distinct_of("JOB_START", "start_date"), distinct_of("JOB_END", "end_date")
    pairs = starts.join(ends, key, "inner").where(F.col("end_date") >= F.col("start_date"))
    return pairs.select(*key, "start_date", "end_date",
                        F.datediff("end_date", "start_date").cast("int").alias("days"))


def _current_2023(ws: Workspace, dataset: str) -> str:
    cur = pr.current_files(ws, dataset).where(F.year("ref_period") == 2023).select("source_file").collect()
    if not cur:
        raise LookupError(f"no current 2023 release of {dataset}")
    return cur[0]["source_file"]


def join_flat_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Income and family-network rows of the 2023 releases joined on the flat person key."""
    ws = open_workspace(spark, folder, label="flat-join")
    inc_file, kin_file = _current_2023(ws, "INKOMENTAB"), _current_2023(ws, "VERWANTNETTAB")
    inc = ws.tables.rows_of("INKOMENTAB").where(F.col("source_file") == inc_file) \
        .select("RINPERSOON", "RINPERSOONS", "InkBruto")
    kin = ws.tables.rows_of("VERWANTNETTAB").where(F.col("source_file") == kin_file) \
        .select("RINPERSOON", "RINPERSOONS", "RINPERSOONRELATIE", "Relatie")
    j = inc.join(kin, ["RINPERSOON", "RINPERSOONS"], "inner")
    return j.select("RINPERSOON", "RINPERSOONS", "RINPERSOONRELATIE", F.col("Relatie").alias("RELATIE"),
                    F.col("InkBruto").alias("INKBRUTO"))


def join_struct_key(spark: SparkSession, folder: str) -> DataFrame:
    """2023 income rows with a struct person key joined to the 2023 family-tie events, leaf by leaf."""
    ws = event_lake(spark, folder, ["KIN_TIE"])
    inc_file = _current_2023(ws, "INKOMENTAB")
    kin_file = _current_2023(ws, "VERWANTNETTAB").rsplit("/", 1)[-1]
    inc = ws.tables.rows_of("INKOMENTAB").where(F.col("source_file") == inc_file).select(
        F.struct(casts.strict_bigint(F.col("RINPERSOON"), "RINPERSOON").alias("KEY0"),
                 F.col("RINPERSOONS").alias("KEY1")).alias("PERSON_ID"), F.col("InkBruto").alias("INKBRUTO"))
    ties = events(ws, "KIN_TIE").where(F.col("source_filename") == kin_file) \
        .select(F.col("PERSON_ID").alias("TIE_ID"), F.col("RELATIONS.PERSON_ID.KEY0").alias("RELATIVE_ID"))
    cond = leaf_condition(inc, "PERSON_ID", ties, "TIE_ID")
    return inc.join(ties, cond, "inner").select("PERSON_ID", "RELATIVE_ID", "INKBRUTO")


def join_relation_to_entity(spark: SparkSession, folder: str) -> DataFrame:
    """2023 family ties joined through the related person's key to that person's 2023 income event."""
    ws = event_lake(spark, folder, ["KIN_TIE", "INCOME"])
    kin_file = _current_2023(ws, "VERWANTNETTAB").rsplit("/", 1)[-1]
    inc_file = _current_2023(ws, "INKOMENTAB").rsplit("/", 1)[-1]
    ties = events(ws, "KIN_TIE").where(F.col("source_filename") == kin_file).select(
        F.col("PERSON_ID.KEY0").alias("PERSON"), F.col("RELATIONS.PERSON_ID.KEY0").alias("RELATIVE"),
        F.col("RELATIONS.PERSON_ID.KEY1").alias("__kind"), F.col("NOTE.RELATIE").alias("RELATIE"))
    inc = events(ws, "INCOME").where(F.col("source_filename") == inc_file).select(
        F.col("PERSON_ID").alias("__pid"), F.col("NOTE.INKBRUTO").alias("INKBRUTO"))
    j = ties.where(F.col("__kind") == "R").join(inc, F.col("RELATIVE") == F.col("__pid"), "inner")
    return j.select("PERSON", "RELATIVE", "RELATIE", "INKBRUTO")


def event_counts(ev: DataFrame) -> DataFrame:
    """Events, first and last date per (PERSON_ID, EVENT); a NULL person is a group of its own.

    count, min and max combine partially before the shuffle, so a very active person
    costs one row per map task, not one task holding all of that person's events.
    """
    return ev.groupBy("PERSON_ID", "EVENT").agg(F.count(F.lit(1)).alias("n_events"),
                                                F.min("DATE").alias("first_date"),
                                                F.max("DATE").alias("last_date"))


def person_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and event type: number of events and first and last date, the base of cohort selection."""
    ws = event_lake(spark, folder, PERSON_EVENTS)
    parts = [events(ws, e).select("PERSON_ID", "EVENT", "DATE") for e in PERSON_EVENTS]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return event_counts(u).select("PERSON_ID", "EVENT", F.col("n_events").cast("bigint"), "first_date", "last_date")


def kin_income(ties: DataFrame, income: DataFrame) -> DataFrame:
    """Per person and year: relatives tied that year, those with income, and the sum of their income.

    ``ties`` holds PERSON, PERSON_KIND, RELATIVE, RELATIVE_KIND, YEAR; ``income`` holds
    RELATIVE, YEAR, INKBRUTO of registered persons (kind ``R``). A tie repeated in the
    data counts once. Income is first summed per relative and year, so the join meets at
    most one income row per key and a popular relative does not multiply rows; the
    final sums combine partially before their shuffle.
    """
    links = ties.select("PERSON", "PERSON_KIND", "RELATIVE", "RELATIVE_KIND", "YEAR").distinct()
    per_relative = income.groupBy("RELATIVE", "YEAR").agg(
        F.sum("INKBRUTO").alias("__income"), F.count("INKBRUTO").alias("__n_income")) \
        .withColumn("RELATIVE_KIND", F.lit("R"))
    j = links.join(per_relative, ["RELATIVE", "RELATIVE_KIND", "YEAR"], "left")
    return j.groupBy("PERSON", "PERSON_KIND", "YEAR").agg(
        F.count("RELATIVE").alias("n_relatives"),
        F.count_if(F.col("__n_income") > 0).alias("n_relatives_with_income"),
        F.sum("__income").alias("kin_income"))


def kin_income_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and year, the summed gross income of relatives reached through that year's family ties.

    Ties come from every current family-network release and are matched to the relative's
    income event of the same year through the nested relation key.
    """
    ws = event_lake(spark, folder, ["KIN_TIE", "INCOME"])
    ties = events(ws, "KIN_TIE").select(
        F.col("PERSON_ID.KEY0").alias("PERSON"), F.col("PERSON_ID.KEY1").alias("PERSON_KIND"),
        F.col("RELATIONS.PERSON_ID.KEY0").alias("RELATIVE"), F.col("RELATIONS.PERSON_ID.KEY1").alias("RELATIVE_KIND"),
        F.year("DATE").alias("YEAR"))
    income = events(ws, "INCOME").select(F.col("PERSON_ID").alias("RELATIVE"), F.year("DATE").alias("YEAR"),
                                         F.col("NOTE.INKBRUTO").try_cast("double").alias("INKBRUTO"))
    out = kin_income(ties, income)
    return out.select("PERSON", "PERSON_KIND", F.col("YEAR").cast("int"), F.col("n_relatives").cast("bigint"),
                      F.col("n_relatives_with_income").cast("bigint"), "kin_income")



def note_type_changes(lineage: DataFrame) -> DataFrame:
    """Per event type and release: how its note attributes differ from the previous release.

    Releases of an event type are ordered by reference period, version and file name.
    ``added`` and ``removed`` are attribute names, ``reclassified`` those whose class
    changed; ``dropped_changed`` says whether the dropped bronze columns differ. The
    first release of an event type has no previous one and no drift. The window holds
    one row per release of an event type, so its partitions stay small.
    """
    w = Window.partitionBy("event_name").orderBy(
        F.col("__period").asc_nulls_first(), F.col("__version").asc_nulls_first(), "source_filename")
    cur, prev = F.col("event_note_types"), F.col("__prev_types")
    df = lineage.select(
        "event_name", "source_filename", "event_note_types",
        F.array_sort(F.coalesce("bronze_cols_dropped", F.array().cast("array<string>"))).alias("__dropped"),
        names.ref_period("source_filename").alias("__period"), names.version("source_filename").alias("__version"))
    df = df.withColumn("previous_filename", F.lag("source_filename").over(w)) \
        .withColumn("__prev_types", F.lag("event_note_types").over(w)) \
        .withColumn("__prev_dropped", F.lag("__dropped").over(w))
    first = F.col("previous_filename").isNull()
    none = F.array().cast("array<string>")
    added = F.when(first, none).otherwise(F.array_sort(F.array_except(F.map_keys(cur), F.map_keys(prev))))
    removed = F.when(first, none).otherwise(F.array_sort(F.array_except(F.map_keys(prev), F.map_keys(cur))))
    reclassified = F.when(first, none).otherwise(F.array_sort(F.filter(
        F.map_keys(cur), lambda k: prev[k].isNotNull() & (prev[k] != cur[k]))))
    dropped_changed = ~first & ~F.col("__dropped").eqNullSafe(F.col("__prev_dropped"))
    out = df.select("event_name", "source_filename", "previous_filename", added.alias("added"),
                    removed.alias("removed"), reclassified.alias("reclassified"),
                    dropped_changed.alias("dropped_changed"))
    return out.withColumn("drift", (F.size("added") > 0) | (F.size("removed") > 0) |
                          (F.size("reclassified") > 0) | F.col("dropped_changed"))


def lineage_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every event type's releases with the note attributes added, removed or reclassified since the previous one.

    All four datasets are converted first; their lineage records say how each release's
    attributes were classified, so a release whose layout or classes moved stands out.
    """
    ws = event_lake(spark, folder, list(SOURCES))
    return note_type_changes(ws.lineage.read())


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per income file: rows naming a breadwinner, and those whose breadwinner has no row in that file."""
    ws = open_workspace(spark, folder, label="fk")
    rows = ws.tables.rows_of("INKOMENTAB")
    child = rows.where(F.col("RINPERSOONHKW").isNotNull()).select("source_file", "RINPERSOONHKW")
    parents = rows.select("source_file", F.col("RINPERSOON").alias("RINPERSOONHKW")) \
        .where(F.col("RINPERSOONHKW").isNotNull()).distinct().withColumn("__parent", F.lit(True))
    j = child.join(parents, ["source_file", "RINPERSOONHKW"], "left")
    return j.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_child"),
                                        F.count_if(F.col("__parent").isNull()).alias("n_orphans"))


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Family-network keys (file, person, relative) that repeat or hold a NULL part."""
    ws = open_workspace(spark, folder, label="pk")
    rows = ws.tables.rows_of("VERWANTNETTAB")
    return keyed.key_violations(rows, ["source_file", "RINPERSOON", "RINPERSOONRELATIE"])


def entity_key(spark: SparkSession, folder: str) -> DataFrame:
    """The composite person key of every row of the current family-network releases."""
    ws = open_workspace(spark, folder, label="entity-key")
    rows = pr.current_rows(ws, "VERWANTNETTAB")
    from ..operators.events import entity_key as make_key
    key = make_key([casts.strict_bigint(F.col("RINPERSOON"), "RINPERSOON"), F.col("RINPERSOONS").cast("string")])
    return rows.select("source_filename", key.alias("PERSON_ID"))


def event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Registered job rows with a parseable start date reshaped into the five event columns."""
    ws = open_workspace(spark, folder, label="event-table")
    from ..operators import events as ev
    rows = ws.tables.rows_of("WERKBAANTAB")
    d = dates.parse_date(F.col("DatumAanvangBaan"), "%Y%m%d")
    kept = rows.where(F.coalesce(F.col("RINPERSOONS") == "R", F.lit(False))).withColumn("__d", d) \
        .where(F.col("__d").isNotNull())
    key = casts.strict_bigint(F.col("RINPERSOON"), "RINPERSOON")
    rel = ev.relations_struct([("job", [casts.strict_bigint(F.col("BaanNr"), "BAANNR")]),
                               ("company", [casts.strict_bigint(F.col("BEID"), "BEID")])])
    note = ev.note_struct([("LOON", F.col("Loon")), ("UREN", F.col("Uren"))])
    return kept.select(*ev.event_columns(key, "person", "JOB_START", F.col("__d"), rel, note))


# Reference SQL (DuckDB) for the key checks -------------------------------------------

FOREIGN_KEY_CHECK_SQL = """
WITH parents AS (SELECT DISTINCT source_file, RINPERSOON FROM income_years WHERE RINPERSOON IS NOT NULL)
SELECT c.source_file, count(*)::BIGINT AS n_child, count_if(p.RINPERSOON IS NULL)::BIGINT AS n_orphans
FROM income_years c LEFT JOIN parents p ON p.source_file = c.source_file AND p.RINPERSOON = c.RINPERSOONHKW
WHERE c.RINPERSOONHKW IS NOT NULL
GROUP BY c.source_file"""

PRIMARY_KEY_CHECK_SQL = """
SELECT source_file, RINPERSOON, RINPERSOONRELATIE, count(*) AS n
FROM kin_links GROUP BY source_file, RINPERSOON, RINPERSOONRELATIE
HAVING count(*) > 1 OR source_file IS NULL OR RINPERSOON IS NULL OR RINPERSOONRELATIE IS NULL"""
