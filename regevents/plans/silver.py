"""Silver jobs: convert the current releases of a dataset into event tables.

One conversion covers all releases of a dataset and any number of its event types:

1. Read the releases' bronze tables together (one scan, ``source_file`` tells them apart).
2. Profile once: a grouped aggregate per release classifies every attribute (on all of
   the release's rows) and every labelled key part (on the rows each event type keeps),
   and counts, per event type, the filtered rows and those with a parseable date.
3. Fail a release whose date parsing keeps 80% of its filtered rows or fewer, showing
   the first ten values that do not parse.
4. Turn the per-release classes into a small rules table (one row per release) and
   join it by broadcast, so one projection cleans every release by its own rules.
5. Write each event type partitioned by ``EVENT`` and ``RELEASE``, range-partitioned and
   sorted by the entity key, date and relations, and record a lineage row per release.

Only the profile rows, the headers and the specifications reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import casts, dates
from ..model import CATEGORICAL, EventSpec, LINEAGE_SCHEMA, MIN_DATED_SHARE_DEN, MIN_DATED_SHARE_NUM, entity_column, upper_ascii
from ..operators import events as ev
from ..operators import keyed, releases
from ..operators.profile import ColumnClass, ReleaseInfo, Target, VarInfo, classify, known_class
from ..operators.stacking import merge_order, stack, widen
from ..sources.storage import child_dirs
from . import bronze as bp
from . import manifest as mf
from .workspace import Workspace, open_workspace

LINEAGE_KEY = ["event_name", "source_path", "source_filename"]

# How a release cleans one attribute, after classification.
ABSENT, KEEP, NAN_TO_NULL, CODES_TO_NULL, TEXT_TO_FLOAT, TEXT_CODES_TO_NULL = range(6)


class DateLossError(RuntimeError):
    """Event-date parsing kept too few rows of a release."""


class SpecError(ValueError):
    """An event specification cannot be converted."""


@dataclass
class Conversion:
    """The outcome of converting one dataset: events per type, classes and lineage facts."""

    events: dict[str, DataFrame]
    classes: dict[tuple[str, str], ColumnClass]
    releases: list[ReleaseInfo]
    attributes: dict[str, dict[str, list[str]]]
    dropped: dict[str, list[str]]
    counts: dict[str, dict]
    specs: dict[str, EventSpec] = field(default_factory=dict)
    #: Why releases were left out: event type -> release file -> status and reason.
    skipped: dict[str, dict[str, tuple[str, str]]] = field(default_factory=dict)
    #: Rows of the study population without a valid date, by event type with a date column.
    undated: dict[str, DataFrame] = field(default_factory=dict)

    def releases_of(self, event_name: str) -> list[ReleaseInfo]:
        """Releases converted into an event type."""
        return [r for r in self.releases if r.source_file not in self.skipped.get(event_name, {})]


def _mode(v: VarInfo, cls: str) -> int:
    if cls == CATEGORICAL:
        return KEEP
    if v.numeric:
        return CODES_TO_NULL if v.k > 0 else NAN_TO_NULL
    return TEXT_CODES_TO_NULL if v.k > 0 else TEXT_TO_FLOAT


def _mode_type(mode: int, v: VarInfo) -> T.DataType:
    if mode == KEEP:
        return T.DoubleType() if v.numeric else T.StringType()
    if mode == NAN_TO_NULL:
        return T.DoubleType()
    return T.FloatType()


def event_date(spec: EventSpec, period: Column) -> Column:
    if spec.event_time_col:
        return dates.parse_date(F.col(spec.time_column), spec.event_time_fmt or "%Y-%m-%d")
    return dates.fixed_date(period, spec.apply_event_time)


def population(spec: EventSpec) -> Column | None:
    """Rows of the study population: the filter column equals the value exactly."""
    if spec.filter_col is None:
        return None
    return F.coalesce(F.col(spec.filter_column) == F.lit(spec.filter_value), F.lit(False))


def attributes_of(spec: EventSpec, rel: ReleaseInfo) -> tuple[list[str], list[str]]:
    """Dropped columns and remaining attributes of a release, in header order.

    A dropped, key or time column missing from the header fails the job.
    """
    dropped = spec.dropped_columns()
    names = rel.names
    needed = dropped + list(spec.key_columns) + list(spec.relation_columns) + \
        ([spec.time_column] if spec.time_column else [])
    missing = [c for c in needed if c not in names]
    if missing:
        raise SpecError(f"{spec.event_name}: {rel.source_filename} lacks columns {missing}")
    skip = set(dropped) | set(spec.key_columns) | set(spec.relation_columns) | \
        ({spec.time_column} if spec.time_column else set())
    return dropped, [n for n in names if n not in skip]


def release_infos(ws: Workspace, current: list, column_order: list[str]) -> list[ReleaseInfo]:
    """Headers of the given manifest rows in bronze order (the raw table's column order)."""
    files = [f"{r['source_path']}/{r['source_filename']}" for r in current]
    headers = bp.header_variables(ws.tables.file_columns, files)
    rank = {c: i for i, c in enumerate(column_order)}
    out = []
    for r in sorted(current, key=lambda r: (r["ref_period"], r["version"] or 0, r["source_filename"])):
        sf = f"{r['source_path']}/{r['source_filename']}"
        hdr = headers.get(sf, [])
        vs = [VarInfo(h["variable"], h["readstat_type"],
                      {p["value"]: p["label"] for p in h["value_labels"]} if h["value_labels"] is not None else None,
                      h["original_variable"]) for h in hdr]
        vs.sort(key=lambda v: rank.get(v.variable, len(rank)))
        out.append(ReleaseInfo(sf, r["source_filename"], r["ref_period"], r["version"],
                               r["bronze_path"], vs))
    return out


def read_bronze(ws: Workspace, rels: list[ReleaseInfo]) -> DataFrame:
    """The bronze tables of several releases in one scan; columns a release lacks are NULL."""
    paths = [ws.physical(r.bronze_path) for r in rels]
    return ws.spark.read.option("mergeSchema", "true").parquet(*paths)


def _bad_values(bronze: DataFrame, rels: list[ReleaseInfo], spec: EventSpec, attributes: list[str],
                keep: Column) -> dict[str, Column]:
    """Conditions for kept rows whose conversion would fail: ids that are no whole number, and
    labelled text that is no number. They matter where the column turns out not to be categorical."""
    out = {}
    for c in spec.key_columns + spec.relation_columns:
        numeric = isinstance(bronze.schema[c].dataType, T.NumericType)
        out[f"bad|{spec.event_name}|{c}"] = keep & F.col(c).isNotNull() & ~casts.is_whole(F.col(c), numeric)
    for a in attributes:
        if any(r.var(a) is not None and not r.var(a).numeric and r.var(a).k for r in rels):
            out[f"bad|{spec.event_name}|{a}"] = keep & F.col(a).isNotNull() & ~casts.is_number(F.col(a))
    return out


def convert(bronze: DataFrame, rels: list[ReleaseInfo], specs: list[EventSpec],
            isolate: bool = False, given: dict[str, str] | None = None) -> Conversion:
    """Plan the events of every spec over the releases' bronze rows (lazily, nothing written).

    A release that breaks a rule fails the job. With ``isolate`` it is only left out of the event
    type, before anything is written, and ``Conversion.skipped`` says why: ``date_loss``, or
    ``failed`` for a missing column, an id that is no whole number, or text where a number belongs.
    ``given`` names attributes whose class the caller knows; they are not profiled.
    """
    given = given or {}
    spark = bronze.sparkSession
    for s in specs:
        probs = s.problems()
        if probs:
            raise SpecError(f"{s.event_name}: " + "; ".join(probs))
    if not rels:
        raise ValueError("no releases to convert")

    attrs: dict[str, dict[str, list[str]]] = {s.event_name: {} for s in specs}
    dropped: dict[str, list[str]] = {}
    skipped: dict[str, dict[str, tuple[str, str]]] = {}
    for s in specs:
        dropped[s.event_name] = s.dropped_columns()
        for r in rels:
            try:
                attrs[s.event_name][r.source_file] = attributes_of(s, r)[1]
            except SpecError as error:
                if not isolate:
                    raise
                attrs[s.event_name][r.source_file] = []
                skipped.setdefault(s.event_name, {})[r.source_file] = ("failed", str(error))
        for c in s.named_columns():
            if isolate and c not in bronze.columns:
                bronze = bronze.withColumn(c, F.lit(None).cast("string"))
    all_attrs = merge_order([a for s in specs for a in attrs[s.event_name].values()])

    period_of = F.col("__ref_period")
    release_fields = T.StructType().add("source_file", "string").add("source_filename", "string") \
        .add("__ref_period", "timestamp").add("RELEASE", "string")
    release_rows = [[r.source_file, r.source_filename, r.ref_period, r.partition] for r in rels]
    release_table = spark.createDataFrame(release_rows, release_fields)
    # One row per release: without the broadcast all rows of a release would meet in one task.
    dated = bronze.join(F.broadcast(release_table), "source_file", "inner")

    targets = [Target(a, a) for a in all_attrs if a not in given]
    extra: dict[str, Column] = {}
    key_targets: dict[tuple[str, str], Target] = {}
    for s in specs:
        pop = population(s)
        d = event_date(s, period_of)
        keep = (d.isNotNull() if pop is None else pop & d.isNotNull())
        if s.event_time_col:
            extra[f"kept|{s.event_name}"] = pop if pop is not None else F.lit(True)
            extra[f"dated|{s.event_name}"] = keep
        if isolate:
            extra["rows"] = F.lit(True)
            extra[f"kept|{s.event_name}"] = pop if pop is not None else F.lit(True)
            extra |= _bad_values(bronze, rels, s, merge_order(list(attrs[s.event_name].values())), keep)
        for c in list(s.key_columns) + list(s.relation_columns):
            if any((r.var(c) is not None and r.var(c).k > 0) for r in rels):
                t = Target(f"{s.event_name}|{c}", c, keep)
                key_targets[(s.event_name, c)] = t
                targets.append(t)
    classes, counts = classify(dated, rels, targets, extra)
    for r in rels:
        classes |= {(r.source_file, v.variable): known_class(r, v, given[v.variable])
                    for v in r.variables if v.variable in given}

    for s in specs:
        if isolate:
            for r in rels:
                bad = _broken(s, r, attrs[s.event_name][r.source_file], classes, counts[r.source_file])
                if bad:
                    skipped.setdefault(s.event_name, {}).setdefault(r.source_file, ("failed", bad))
        if not s.event_time_col:
            continue
        for r in rels:
            kept = int(counts[r.source_file].get(f"kept|{s.event_name}", 0))
            ok = int(counts[r.source_file].get(f"dated|{s.event_name}", 0))
            if not MIN_DATED_SHARE_DEN * ok > MIN_DATED_SHARE_NUM * kept:
                sample = failure_sample(dated.where(F.col("source_file") == r.source_file), s) \
                    .select("raw").collect()
                what = "no rows to date" if kept == 0 else f"{ok} of {kept} rows dated"
                msg = f"{s.event_name}: {r.source_filename}: {what}; failing values: {[x['raw'] for x in sample]}"
                if not isolate:
                    raise DateLossError(msg)
                skipped.setdefault(s.event_name, {})[r.source_file] = ("date_loss", msg)
    undated = {s.event_name: _undated(dated, s) for s in specs if s.event_time_col}
    all_specs = specs
    specs = [s for s in specs if len(skipped.get(s.event_name, {})) < len(rels)]

    unused = {r.source_file for r in rels} - {r.source_file for s in specs for r in rels
                                              if r.source_file not in skipped.get(s.event_name, {})}
    # Per-release rules, joined by broadcast (one row per release).
    rule_fields = list(release_fields)
    rule_rows = [list(row) for row in release_rows]
    attr_modes: dict[str, set[int]] = {}
    attr_type: dict[str, T.DataType] = {}
    for a in all_attrs:
        rule_fields += [T.StructField(f"__mode_{a}", T.IntegerType()),
                        T.StructField(f"__codes_{a}", T.ArrayType(T.DoubleType()))]
        t = None
        modes = set()
        for row, r in zip(rule_rows, rels):
            v = r.var(a)
            if v is None or (r.source_file, a) not in classes or r.source_file in unused:
                row += [ABSENT, None]
                continue
            m = _mode(v, classes[(r.source_file, a)].cls)
            modes.add(m)
            t = widen(t, _mode_type(m, v))
            try:
                row += [m, v.codes() if m in (CODES_TO_NULL, TEXT_CODES_TO_NULL) else None]
            except ValueError:
                # Event types with this attribute leave the release out; others don't need its codes.
                if not isolate:
                    raise
                row += [ABSENT, None]
        attr_modes[a], attr_type[a] = modes, t
    key_cat: dict[tuple[str, str], str] = {}
    for (e, c), t in key_targets.items():
        name = f"__kcat_{len(key_cat)}"
        key_cat[(e, c)] = name
        rule_fields.append(T.StructField(name, T.BooleanType()))
        for row, r in zip(rule_rows, rels):
            cc = classes.get((r.source_file, t.name))
            row.append(cc is not None and cc.cls == CATEGORICAL)
    rules = F.broadcast(spark.createDataFrame([tuple(x) for x in rule_rows], T.StructType(rule_fields)))
    joined = bronze.join(rules, "source_file", "inner")

    def attr_expr(a: str) -> Column:
        raw = F.col(a)
        u = attr_type[a]
        raw_numeric = isinstance(bronze.schema[a].dataType, T.NumericType)
        branch = {
            KEEP: raw,
            NAN_TO_NULL: casts.nan_to_null(raw.cast("double")),
            CODES_TO_NULL: casts.codes_to_null(raw.cast("double"), F.col(f"__codes_{a}")),
            TEXT_TO_FLOAT: casts.lenient_float(raw),
            TEXT_CODES_TO_NULL: casts.codes_to_null(raw.cast("double") if raw_numeric
                                                    else casts.strict_double(raw, a), F.col(f"__codes_{a}")),
        }
        mode = F.col(f"__mode_{a}")
        out = None
        for m in sorted(attr_modes[a]):
            b = branch[m].cast(u)
            out = F.when(mode == m, b) if out is None else out.when(mode == m, b)
        return out if out is not None else F.lit(None).cast(u or T.StringType())

    def key_expr(s: EventSpec, c: str) -> Column:
        numeric = isinstance(bronze.schema[c].dataType, T.NumericType)
        as_id = casts.strict_bigint(F.col(c), c, numeric=numeric)
        flag = key_cat.get((s.event_name, c))
        if flag is None:
            return as_id
        cats = {bool(row[[f.name for f in rule_fields].index(flag)]) for row in rule_rows}
        if cats == {True}:
            return F.col(c).cast("string")
        return F.when(F.col(flag), F.col(c).cast("string")).otherwise(as_id.cast("string"))

    out: dict[str, DataFrame] = {}
    for s in specs:
        pop = population(s)
        d = event_date(s, period_of)
        rows = joined if pop is None else joined.where(pop)
        rows = rows.withColumn("__date", d).where(F.col("__date").isNotNull())
        failed = skipped.get(s.event_name, {})
        if failed:
            rows = rows.where(~F.col("source_file").isin(*failed))
        spec_attrs = merge_order([names for file, names in attrs[s.event_name].items() if file not in failed])
        key = ev.entity_key([key_expr(s, c) for c in s.key_columns])
        rel = ev.relations_struct([(k.entity, [key_expr(s, upper_ascii(c)) for c in k.columns])
                                   for k in s.secondary_keys])
        note = ev.note_struct([(a, attr_expr(a)) for a in spec_attrs])
        cols = ev.event_columns(key, s.primary_entity, s.event_name, F.col("__date"), rel, note)
        out[s.event_name] = rows.select(F.col("source_filename"), *cols, F.col("RELEASE"))
    return Conversion(out, classes, rels, attrs, dropped, counts, {s.event_name: s for s in all_specs}, skipped, undated)


def _broken(spec: EventSpec, rel: ReleaseInfo, attributes: list[str], classes: dict, counts: dict) -> str | None:
    """Why a release can't be cleaned for an event type, from its classes and counts; none if it can."""
    for c in spec.key_columns + spec.relation_columns:
        n = counts.get(f"bad|{spec.event_name}|{c}", 0)
        found = classes.get((rel.source_file, f"{spec.event_name}|{c}"))
        if n and (found is None or found.cls != CATEGORICAL):
            return f"{n} values of id column {c} are no whole number"
    for a in attributes:
        v = rel.var(a)
        if v.k and classes[(rel.source_file, a)].cls != CATEGORICAL:
            n = counts.get(f"bad|{spec.event_name}|{a}", 0)
            if n and not v.numeric:
                return f"{n} values of labelled continuous column {a} are no number"
            try:
                v.codes()
            except ValueError as error:
                return str(error)
    return None


def _undated(rows: DataFrame, spec: EventSpec) -> DataFrame:
    """Rows of the population without a valid event date, with the raw date and all that was delivered."""
    pop = population(spec)
    lost = event_date(spec, F.lit(None).cast("timestamp")).isNull()
    raw = F.col(spec.time_column).cast("string").alias("raw_date")
    return rows.where(lost if pop is None else pop & lost).drop("__ref_period") \
        .select(F.lit(spec.event_name).alias("event_name"), raw, "*")


def failure_sample(rows: DataFrame, spec: EventSpec, n: int = 10) -> DataFrame:
    """The first ``n`` raw time values of the population that do not parse, sorted, NULL last."""
    pop = population(spec)
    d = event_date(spec, F.lit(None).cast("timestamp"))
    bad = rows if pop is None else rows.where(pop)
    bad = bad.where(d.isNull()).select(F.col(spec.time_column).alias("raw"))
    return bad.orderBy(F.col("raw").asc_nulls_last()).limit(n)


# Writing and reading event tables ----------------------------------------------------

def write_events(df: DataFrame, location: str) -> None:
    """Store events under ``location/EVENT=.../RELEASE=...``, replacing only the releases written.

    Rows are range-partitioned on the release and the full sort key, so a hot entity is
    spread over several tasks, and each file is sorted by key, date and relations.
    """
    key = df.columns[1]
    order = ev.sort_leaves(df, key)
    sorted_cols = [F.col(p).asc_nulls_last() for p in order]
    (df.repartitionByRange(F.col("RELEASE"), *sorted_cols)
       .sortWithinPartitions(F.col("RELEASE"), *sorted_cols)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("EVENT", "RELEASE").parquet(location))


def read_events(spark: SparkSession, location: str, key: str | None = None,
                parts: list[str] | None = None) -> DataFrame:
    """An event table read back: the five event columns, ``source_filename``, then ``RELEASE``.

    Releases written at different times may differ in nested types; those are read one by
    one and stacked with widening. ``parts`` names the sub-folders to read; by default all are.
    """
    paths = [location] if parts is None else [f"{location}/{part}" for part in parts]
    try:
        df = spark.read.option("mergeSchema", "true").option("basePath", location).parquet(*paths)
        df = df.withColumn("RELEASE", F.col("RELEASE").cast("string"))
    except Exception as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        df = _read_by_release(spark, location, parts or _parts(spark, location))
    key = key or df.columns[0]
    return df.select(key, "EVENT", "DATE", "RELATIONS", "NOTE", "source_filename", "RELEASE")


def _parts(spark: SparkSession, location: str) -> list[str]:
    """The ``EVENT=.../RELEASE=...`` folders of an event table."""
    return [f"{e}/{r}" for e in child_dirs(spark, location) if "=" in e
            for r in child_dirs(spark, f"{location}/{e}") if "=" in r]


def _read_by_release(spark: SparkSession, location: str, parts: list[str]) -> DataFrame:
    releases_read = []
    for part in parts:
        e, r = part.split("/")
        df = spark.read.parquet(f"{location}/{part}")
        releases_read.append(df.withColumn("EVENT", F.lit(e.split("=", 1)[1]))
                             .withColumn("RELEASE", F.lit(r.split("=", 1)[1])))
    return stack(releases_read)


def lineage_rows(conv: Conversion, event_name: str, location: str, when: datetime) -> list[tuple]:
    """One lineage record per converted release of an event type."""
    s = conv.specs[event_name]
    out = []
    sec = {k.entity: [upper_ascii(c) for c in k.columns] for k in s.secondary_keys} or None
    for r in conv.releases_of(event_name):
        note_types = {a: conv.classes[(r.source_file, a)].cls for a in conv.attributes[event_name][r.source_file]}
        out.append((event_name, r.source_file.rpartition("/")[0], r.source_filename, location,
                    f"EVENT={event_name}/RELEASE={r.partition}",
                    r.bronze_path, list(s.key_columns), sec, s.time_column or s.apply_event_time,
                    conv.dropped[event_name], note_types, when))
    return out


def store_lineage(ws: Workspace, rows: list[tuple], superseded: set[tuple] = frozenset()) -> None:
    """Add lineage records; a rerun for the same event type and release replaces its record.

    Records of ``superseded`` ``(event_name, source_path, source_filename)`` go at the same moment. An
    event table consists of the releases in its lineage, so readers see the old or the new state.
    """
    new = ws.spark.createDataFrame(rows, LINEAGE_SCHEMA)
    if ws.lineage.exists():
        gone = ws.spark.createDataFrame([r[:3] for r in rows] + sorted(superseded),
                                        "event_name string, source_path string, source_filename string")
        kept = ws.lineage.read().join(gone, LINEAGE_KEY, "left_anti")
        table = keyed.append(kept, new, LINEAGE_KEY)
    else:
        table = keyed.append(None, new, LINEAGE_KEY)
    ws.lineage.write(table)


def recorded(ws: Workspace, event_names: list[str]) -> set[tuple]:
    """``(event_name, source_path, source_filename)`` of the releases that event tables hold."""
    rows = ws.lineage.read().where(F.col("event_name").isin(event_names)).select(*LINEAGE_KEY).collect()
    return {tuple(r) for r in rows}


# Whole-dataset jobs ------------------------------------------------------------------

def load_specs(ws: Workspace) -> dict[str, EventSpec]:
    return {r["event_name"]: EventSpec.from_row(r) for r in ws.tables.event_specs.collect()}


def run(ws: Workspace, dataset: str, event_names: list[str], cumulative: bool = False,
        only: list[str] | None = None, skip_recorded: bool = False) -> Conversion:
    """Ingest, convert, write and record the given event types of a dataset's current releases.

    ``cumulative`` converts only the latest release; ``only`` restricts to files given by their whole path;
    ``skip_recorded`` leaves out releases that already have lineage for every event type.
    Unless ``only`` is given, releases that are no longer current leave the event tables, such as
    an older version, or an older release of a cumulative dataset.
    """
    specs = load_specs(ws)
    chosen = [specs[e] for e in event_names]
    current = bronze_current(ws, dataset, cumulative)
    done = recorded(ws, event_names)
    wanted = {(e, r["source_path"], r["source_filename"]) for e in event_names for r in current}
    superseded = done - wanted if only is None else set()
    if only is not None:
        current = [r for r in current if f"{r['source_path']}/{r['source_filename']}" in set(only)]
    if skip_recorded:
        current = [r for r in current if not all((e, r["source_path"], r["source_filename"]) in done for e in event_names)]
    if not current:
        if superseded:
            store_lineage(ws, [], superseded)
        return Conversion({}, {}, [], {}, {}, {})
    rels = release_infos(ws, current, [upper_ascii(c) for c in ws.tables.rows_of(dataset).columns])
    conv = convert(read_bronze(ws, rels), rels, chosen)
    publish(ws, conv, superseded)
    return conv


def publish(ws: Workspace, conv: Conversion, superseded: set[tuple] = frozenset()) -> None:
    """Write the event tables of a conversion, then record the releases they hold."""
    when = datetime.now(timezone.utc)
    rows = []
    for e, df in conv.events.items():
        loc = ws.silver_table(e)
        write_events(df, loc)
        rows += lineage_rows(conv, e, loc, when)
    if rows or superseded:
        store_lineage(ws, rows, superseded)


def bronze_current(ws: Workspace, dataset: str, cumulative: bool = False) -> list:
    """Manifest rows of the releases to convert, ingesting any not yet in bronze.

    A cumulative dataset repeats all history in each release, so only its latest
    release (latest period, then highest version) is converted.
    """
    cur = bp.current_bronze(ws, dataset)
    if cumulative:
        cur = cur.orderBy(F.desc("ref_period"), F.desc_nulls_last("version"), F.asc("source_filename")).limit(1)
    return cur.collect()


def events_of(ws: Workspace, event_name: str) -> DataFrame:
    return events_of_spec(ws, load_specs(ws)[event_name])


def events_of_spec(ws: Workspace, spec: EventSpec) -> DataFrame:
    """The event table as its lineage has it; what superseded releases left in its folder is not read."""
    location = ws.silver_table(spec.event_name)
    held = {r["file_name"] for r in ws.lineage.read().where(F.col("event_name") == spec.event_name)
            .select("file_name").collect()}
    # A release without events has no folder.
    parts = [part for part in _parts(ws.spark, location) if part in held]
    if not parts:
        raise LookupError(f"no events of type {spec.event_name} are stored in {ws.lake}")
    return read_events(ws.spark, location, entity_column(spec.primary_entity), parts)


def _silver(spark: SparkSession, folder: str, dataset: str, events: list[str], label: str,
            cumulative: bool = False) -> tuple[Workspace, Conversion]:
    ws = open_workspace(spark, folder, label=label)
    mf.build(ws)
    conv = run(ws, dataset, events, cumulative=cumulative)
    return ws, conv


def _output(ws: Workspace, event: str) -> DataFrame:
    df = events_of(ws, event)
    return df.select("source_filename", df.columns[0], "EVENT", "DATE", "RELATIONS", "NOTE")


def silver_job_start(spark: SparkSession, folder: str) -> DataFrame:
    """JOB_START events of every current job release, written and read back."""
    ws, _ = _silver(spark, folder, "WERKBAANTAB", ["JOB_START"], "job-start")
    return _output(ws, "JOB_START")


def silver_job_end(spark: SparkSession, folder: str) -> DataFrame:
    """JOB_END events of every current job release, dated by the spell's end."""
    ws, _ = _silver(spark, folder, "WERKBAANTAB", ["JOB_END"], "job-end")
    return _output(ws, "JOB_END")


def silver_income(spark: SparkSession, folder: str) -> DataFrame:
    """INCOME events of every current yearly income release, dated 1 January."""
    ws, _ = _silver(spark, folder, "INKOMENTAB", ["INCOME"], "income")
    return _output(ws, "INCOME")


def silver_address_moves(spark: SparkSession, folder: str) -> DataFrame:
    """MOVE_IN events from the latest release of the cumulative address history."""
    ws, _ = _silver(spark, folder, "ADRESHISTBUS", ["MOVE_IN"], "moves", cumulative=True)
    return _output(ws, "MOVE_IN")


def silver_family_ties(spark: SparkSession, folder: str) -> DataFrame:
    """KIN_TIE events of every current family-network release."""
    ws, _ = _silver(spark, folder, "VERWANTNETTAB", ["KIN_TIE"], "kin")
    return _output(ws, "KIN_TIE")


def job_events_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Both job event types from one profile of each current job release."""
    ws, _ = _silver(spark, folder, "WERKBAANTAB", ["JOB_START", "JOB_END"], "job-fanout")
    return _output(ws, "JOB_START").unionByName(_output(ws, "JOB_END"))


def silver_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage records of the JOB_START and JOB_END conversions."""
    ws, _ = _silver(spark, folder, "WERKBAANTAB", ["JOB_START", "JOB_END"], "lineage")
    return ws.lineage.read().select("event_name", "source_filename", "silver_path", "file_name", "bronze_path",
                                    "bronze_primary_key_cols", "bronze_secondary_key_cols",
                                    "bronze_event_time_col", "bronze_cols_dropped", "event_note_types",
                                    "last_modified")


def silver_write(spark: SparkSession, folder: str) -> DataFrame:
    """JOB_START events written one location per release, one release rewritten, read back."""
    ws, conv = _silver(spark, folder, "WERKBAANTAB", ["JOB_START"], "silver-write")
    first = conv.releases[0].source_file
    run(ws, "WERKBAANTAB", ["JOB_START"], only=[first])
    return _output(ws, "JOB_START")


def silver_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The written JOB_END table registered as ``job_end``, five event columns first."""
    ws, _ = _silver(spark, folder, "WERKBAANTAB", ["JOB_END"], "silver-scan")
    events_of(ws, "JOB_END").drop("RELEASE").createOrReplaceTempView("job_end")
    return spark.table("job_end")


def union_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Each current job release converted alone, then stacked with field and type reconciliation."""
    ws = open_workspace(spark, folder, label="union")
    mf.build(ws)
    spec = load_specs(ws)["JOB_START"]
    current = bp.current_bronze(ws, "WERKBAANTAB").collect()
    rels = release_infos(ws, current, [upper_ascii(c) for c in ws.tables.rows_of("WERKBAANTAB").columns])
    parts = []
    for r in rels:
        conv = convert(read_bronze(ws, [r]), [r], [spec])
        parts.append(conv.events["JOB_START"].drop("RELEASE"))
    return stack(parts)


def releases_of(ws: Workspace, dataset: str) -> DataFrame:
    return releases.current_releases(mf.ensure(ws), dataset)
