"""Checks and layouts of event specifications, and the catalogue-driven conversion.

Specifications and the catalogue are small configuration tables, so their checks are
plain DataFrame expressions; the column check joins the named columns to the header
variables of files lying under a directory named after the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names
from ..model import ENTITY_TYPES, EventSpec, SecondaryKey, upper_ascii
from ..operators import bronze as bz
from ..operators import releases
from ..operators.profile import CATEGORICAL
from . import manifest as mf
from . import profiles as pr
from . import silver as sv
from .workspace import Workspace, open_workspace

_MMDD = r"^\d{2}-\d{2}$"


def _valid_mmdd(c: Column) -> Column:
    return c.rlike(_MMDD) & F.try_to_date(F.concat(F.lit("2000-"), c), "yyyy-MM-dd").isNotNull()


def validate(event_specs: DataFrame, catalogue: DataFrame, file_columns: DataFrame) -> DataFrame:
    """One row per specification: ``event_name``, ``valid`` and the reasons it fails."""
    vocab = F.array(*[F.lit(e) for e in ENTITY_TYPES])
    sec = F.coalesce(F.col("secondary_keys"), F.array())
    key_cols = F.transform(F.concat(F.col("primary_key"), F.flatten(F.transform(sec, lambda s: s["columns"]))),
                           lambda c: names.upper_ascii(c))
    tcols = F.transform(F.col("time_cols"), lambda c: names.upper_ascii(c))
    checks = {
        "unknown entity": ~F.array_contains(vocab, F.col("primary_entity"))
        | ~F.forall(sec, lambda s: F.array_contains(vocab, s["entity"])),
        "empty primary key": F.coalesce(F.size("primary_key"), F.lit(0)) == 0,
        "filter column without value or value without column":
            F.col("filter_col").isNull() != F.col("filter_value").isNull(),
        "filter column is a key column":
            F.coalesce(F.array_contains(key_cols, names.upper_ascii("filter_col")), F.lit(False)),
        "needs exactly one time rule": F.col("event_time_col").isNull() == F.col("apply_event_time").isNull(),
        "fixed date is no valid MM-DD":
            F.col("apply_event_time").isNotNull() & ~F.coalesce(_valid_mmdd(F.col("apply_event_time")), F.lit(False)),
        "event time column not among time columns":
            F.col("event_time_col").isNotNull() & F.col("time_cols").isNotNull()
            & ~F.coalesce(F.array_contains(tcols, names.upper_ascii("event_time_col")), F.lit(False)),
        "dataset not catalogued": F.col("__cat").isNull(),
        "named column absent from every header": F.col("__absent") > 0,
    }
    named = F.array_distinct(F.transform(F.filter(F.concat(
        F.col("primary_key"), F.flatten(F.transform(sec, lambda s: s["columns"])),
        F.array(F.col("filter_col")), F.coalesce(F.col("time_cols"), F.array()),
        F.array(F.col("event_time_col")), F.coalesce(F.col("drop_cols"), F.array())),
        lambda c: c.isNotNull()), lambda c: names.upper_ascii(c)))
    header_vars = bz.header(file_columns).select(
        F.explode(F.split(names.dir_part("source_file"), "/")).alias("dataset"), "variable").distinct()
    wanted = event_specs.select("event_name", "dataset", F.explode(named).alias("variable"))
    absent = wanted.join(header_vars.withColumn("__seen", F.lit(True)), ["dataset", "variable"], "left") \
        .groupBy("event_name").agg(F.count_if(F.col("__seen").isNull()).alias("__absent"))
    cat = catalogue.select("dataset").distinct().withColumn("__cat", F.lit(True))
    j = event_specs.join(cat, "dataset", "left").join(absent, "event_name", "left") \
        .withColumn("__absent", F.coalesce("__absent", F.lit(0)))
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(True)), F.lit(name)) for name, c in checks.items()]),
                       lambda x: x.isNotNull())
    return j.select("event_name", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every event specification marked valid or invalid before any conversion."""
    ws = open_workspace(spark, folder, label="specs")
    t = ws.tables
    return validate(t.event_specs, t.dataset_catalogue, t.file_columns).select("event_name", "valid")


def relations_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Relations layout of every valid specification: entity fields, key parts, and whether any exist."""
    ws = open_workspace(spark, folder, label="relations")
    t = ws.tables
    ok = validate(t.event_specs, t.dataset_catalogue, t.file_columns).where("valid").select("event_name")
    sec = F.coalesce(F.col("secondary_keys"), F.array())
    return t.event_specs.join(ok, "event_name", "left_semi").select(
        "event_name",
        F.transform(sec, lambda s: F.concat(names.upper_ascii(s["entity"]), F.lit("_ID"))).alias("fields"),
        F.transform(sec, lambda s: F.size(s["columns"]).cast("int")).alias("parts"),
        (F.size(sec) > 0).alias("has_relations"))


def undated_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogued dataset: fixed dates, date columns, and whether it is skipped for having none."""
    ws = open_workspace(spark, folder, label="undated")
    tv = F.coalesce(F.col("time_variables"), F.array())
    n_fixed = F.size(F.filter(tv, lambda x: x.rlike(_MMDD)))
    return ws.tables.dataset_catalogue.select(
        "dataset", "cumulative", n_fixed.cast("int").alias("n_fixed"),
        (F.size(tv) - n_fixed).cast("int").alias("n_columns"), (F.size(tv) == 0).alias("skipped"))


def _valid_specs_with_rows(ws: Workspace) -> list[EventSpec]:
    t = ws.tables
    ok = {r["event_name"] for r in validate(t.event_specs, t.dataset_catalogue, t.file_columns)
          .where("valid").select("event_name").collect()}
    specs = sv.load_specs(ws)
    return [s for n, s in specs.items() if n in ok and s.dataset in t.datasets_with_rows()]


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid specification with rows and current release: dropped columns and remaining attributes."""
    ws = open_workspace(spark, folder, label="drops")
    m = mf.scan(ws)
    out = []
    for s in _valid_specs_with_rows(ws):
        cur = releases.current_releases(m, s.dataset).collect()
        rels = sv.release_infos(ws, cur, [upper_ascii(c) for c in ws.tables.rows_of(s.dataset).columns])
        for r in rels:
            d, a = sv.attributes_of(s, r)
            out.append((s.event_name, r.source_filename, d, a))
    return spark.createDataFrame(out, "event_name string, source_filename string, dropped array<string>, "
                                      "attributes array<string>")


def note_struct(spark: SparkSession, folder: str) -> DataFrame:
    """NOTE fields of JOB_START per current job release, with their types after cleaning."""
    ws = open_workspace(spark, folder, label="note")
    spec = sv.load_specs(ws)["JOB_START"]
    prof = {(r["source_filename"], r["variable"]): r for r in pr.exact_profile(ws, "WERKBAANTAB")
            .select("source_filename", "variable", "readstat_type", "k", "class").collect()}
    cur = releases.current_releases(mf.scan(ws), "WERKBAANTAB").collect()
    rels = sv.release_infos(ws, cur, [upper_ascii(c) for c in ws.tables.rows_of("WERKBAANTAB").columns])
    out = []
    for r in rels:
        _, attrs = sv.attributes_of(spec, r)
        types = []
        for a in attrs:
            p = prof[(r.source_filename, a)]
            if p["class"] == CATEGORICAL:
                types.append("double" if p["readstat_type"] == "double" else "string")
            elif p["readstat_type"] == "double" and p["k"] == 0:
                types.append("double")
            else:
                types.append("float")
        out.append(("JOB_START", r.source_filename, attrs, types))
    return spark.createDataFrame(out, "event_name string, source_filename string, fields array<string>, "
                                      "types array<string>")


# Catalogue-driven conversion ----------------------------------------------------------

# The entity each catalogued id column stands for; consecutive ids of one entity form
# one composite key.
ID_ROLES = {
    "RINPERSOON": "person", "RINPERSOONS": "person",
    "RINPERSOONRELATIE": "person", "RINPERSOONSRELATIE": "person",
    "RINPERSOONHKW": "household",
    "BAANNR": "job", "BEID": "company",
    "RINOBJECTNUMMER": "dwelling", "SOORTOBJECTNUMMER": "dwelling",
    "BRINNUMMER": "school", "HUISHOUDNR": "household",
}


def catalogue_specs(row, date_format: str = "%Y%m%d", roles: dict[str, str] = ID_ROLES,
                    event_names: dict[str, str] | None = None) -> list[EventSpec]:
    """One specification per time variable of a catalogued dataset.

    ``roles`` gives the entity of each upper-cased id column. ``event_names`` may name the event of
    a time variable; otherwise dataset and variable do.
    """
    def grouped(ids):
        groups: list[tuple[str, list[str]]] = []
        for c in ids:
            role = roles.get(upper_ascii(c))
            if role is None:
                raise ValueError(f"no entity role for id column {c!r}")
            if groups and groups[-1][0] == role:
                groups[-1][1].append(c)
            else:
                groups.append((role, [c]))
        return groups

    prim = grouped(row["primary_ids"])
    if len(prim) != 1:
        raise ValueError(f"{row['dataset']}: primary ids must name exactly one entity")
    sec = tuple(SecondaryKey(e, tuple(cols)) for e, cols in grouped(row["secondary_ids"]))
    tvs = list(row["time_variables"] or [])
    date_cols = [t for t in tvs if not pr_mmdd(t)]
    out = []
    for t in tvs:
        fixed = pr_mmdd(t)
        name = (event_names or {}).get(t) or f"{upper_ascii(row['dataset'])}_{upper_ascii(t).replace('-', '')}"
        out.append(EventSpec(
            event_name=name, dataset=row["dataset"], primary_entity=prim[0][0],
            primary_key=tuple(prim[0][1]), secondary_keys=sec,
            time_cols=tuple(date_cols) if date_cols else None,
            event_time_col=None if fixed else t, event_time_fmt=None if fixed else date_format,
            apply_event_time=t if fixed else None))
    return out


def pr_mmdd(text: str) -> bool:
    import re
    return re.match(_MMDD, text or "") is not None


def catalogue_driven_events(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every catalogued dataset with rows, one event type per time variable.

    Cumulative datasets convert only their latest release. The result lists each event
    type and release written, with its number of events, date range and the location of the
    event table. A release that can't be converted is listed with the reason and has
    no events; the other releases of its event type are converted.
    """
    ws = open_workspace(spark, folder, label="catalogue")
    mf.build(ws)
    cat = ws.tables.dataset_catalogue.collect()
    summaries = []
    for row in cat:
        ds = upper_ascii(row["dataset"])
        if ds not in ws.tables.datasets_with_rows() or not row["time_variables"]:
            continue
        specs = catalogue_specs(row)
        cur = sv.bronze_current(ws, ds, cumulative=bool(row["cumulative"]))
        rels = sv.release_infos(ws, cur, [upper_ascii(c) for c in ws.tables.rows_of(ds).columns])
        conv = sv.convert(sv.read_bronze(ws, rels), rels, specs, isolate=True)
        failed = [(name, file.rsplit("/", 1)[-1], 0, None, None, row["dataset"], reason[1], None)
                  for name, files in conv.skipped.items() for file, reason in files.items()]
        if failed:
            summaries.append(spark.createDataFrame(
                failed, "EVENT string, source_filename string, n_events bigint, first_date date, last_date date, "
                        "dataset string, status string, location string"))
        sv.publish(ws, conv)
        for name in conv.events:
            loc = ws.silver_table(name)
            back = sv.events_of_spec(ws, conv.specs[name])
            summaries.append(back.groupBy("EVENT", "source_filename").agg(
                F.count(F.lit(1)).alias("n_events"), F.min("DATE").alias("first_date"),
                F.max("DATE").alias("last_date")).withColumn("dataset", F.lit(row["dataset"]))
                .withColumn("status", F.lit("converted")).withColumn("location", F.lit(loc)))
    res = summaries[0]
    for s in summaries[1:]:
        res = res.unionByName(s)
    return res.select(F.col("EVENT").alias("event_name"), "dataset", "source_filename", "n_events",
                      "first_date", "last_date", "status", "location")


# Reference SQL (DuckDB) for the catalogue report -------------------------------------

UNDATED_DATASETS_SQL = r"""
SELECT dataset, cumulative,
       CAST(len(list_filter(time_variables, lambda x: regexp_matches(x, '^\d{2}-\d{2}$'))) AS INTEGER) AS n_fixed,
       CAST(len(time_variables) - len(list_filter(time_variables, lambda x: regexp_matches(x, '^\d{2}-\d{2}$')))
            AS INTEGER) AS n_columns,
       len(time_variables) = 0 AS skipped
FROM dataset_catalogue"""
