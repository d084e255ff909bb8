"""Bronze jobs: ingest selected releases to Parquet, record their dictionary, update the manifest.

A build selects releases from the manifest, writes one bronze table per release (those with
equal headers in one pass, others several at once), replaces the dictionary rows of
those files, and only then stores a manifest snapshot with the new ingest state. A
rerun with ``pending_only`` skips releases already ingested and overwrites a partly
written table, so a stopped build can resume to the same end state.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import names
from ..model import DICTIONARY_KEY, MANIFEST_KEY
from ..operators import bronze as bz
from ..operators import keyed, releases
from ..session import new_run_folder
from ..sources.storage import exists, move
from . import manifest as mf
from .workspace import Workspace, open_workspace

WRITE_CONCURRENCY = 4
#: Most passes over a raw table for groups of releases with equal headers.
MOST_PASSES = 4


@dataclass(frozen=True)
class Selection:
    """Which releases a build takes: LIKE patterns on name and path, and a year range."""

    name_pattern: str
    path_pattern: str = ""
    start_year: int | None = None
    end_year: int | None = None
    dest: str = "/bronze"


JOB_SELECTION = Selection("WERKBAANTAB", "", 2015, 2020, "/bronze/werkbaan")


def bronze_target(dest: str, filename_col) -> F.Column:
    """``<dest>/<file name without suffix>.parquet``."""
    return F.concat(F.lit(dest.rstrip("/") + "/"), names.name_stem(filename_col), F.lit(".parquet"))


def selected(manifest: DataFrame, sel: Selection) -> DataFrame:
    """The newest readable version per directory and period among rows passing the filter."""
    cand = releases.release_filter(manifest, sel.name_pattern, sel.path_pattern, sel.start_year, sel.end_year)
    return releases.latest_version(cand).withColumn("target", bronze_target(sel.dest, F.col("source_filename")))


def _row_table_for(ws: Workspace, name_pattern: str) -> DataFrame:
    for dataset in ws.tables.datasets_with_rows():
        if dataset in name_pattern or name_pattern in dataset:
            return ws.tables.rows_of(dataset)
    raise KeyError(f"no raw rows for releases matching {name_pattern!r}")


def release_bronze(rows: DataFrame, source_file: str, rules: dict[str, tuple]) -> DataFrame:
    """One release's rows in bronze form, with only its header's variables, in file column order."""
    b = bz.release_form(rows.where(F.col("source_file") == source_file), rules)
    return b.select("source_file", *[c for c in b.columns if c in rules])


def _number_of(files: list[str]) -> F.Column:
    return F.create_map(*[F.lit(x) for i, f in enumerate(files) for x in (f, i)])[F.col("source_file")]


def write_alike(ws: Workspace, rows: DataFrame, picks: list, rules: dict[str, dict[str, tuple]]) -> list:
    """Write the bronze tables of releases with equal headers in one pass; return the picks still to write.

    These are the releases whose header few others share, as each header takes a pass over the raw
    rows, those without rows, and those with a partly written table to replace.
    """
    alike: dict[str, list] = {}
    for p in picks:
        if not exists(ws.spark, ws.physical(p["target"])):
            header = rules.get(f"{p['source_path']}/{p['source_filename']}", {})
            alike.setdefault(repr(sorted(header.items())), []).append(p)
    done = set()
    for group in alike.values():
        if len(group) < 2 or len(group) * MOST_PASSES < len(picks):
            continue
        files = [f"{p['source_path']}/{p['source_filename']}" for p in group]
        header = rules.get(files[0], {})
        table = bz.release_form(rows.where(F.col("source_file").isin(files)), header)
        folder = f"{ws.lake}/staging/{uuid.uuid4().hex}"
        table.select("source_file", *[c for c in table.columns if c in header], _number_of(files).alias("__release")) \
            .write.partitionBy("__release").parquet(folder)
        done |= {p["target"] for i, p in enumerate(group)
                 if move(ws.spark, f"{folder}/__release={i}", ws.physical(p["target"]))}
    return [p for p in picks if p["target"] not in done]


def by_release(ws: Workspace, rows: DataFrame, files: list[str]) -> dict[str, DataFrame]:
    """Each release's raw rows, read from a folder of its own.

    A raw table holds its releases in any order. It is read once here, not once for each release.
    """
    if len(files) < 2:
        return {f: rows.where(F.col("source_file") == f) for f in files}
    folder = new_run_folder(ws.spark, "raw-releases")
    rows.where(F.col("source_file").isin(files)).withColumn("__release", _number_of(files)) \
        .write.partitionBy("__release").parquet(folder)
    parts = ws.spark.read.schema(T.StructType([*rows.schema, T.StructField("__release", T.IntegerType())])).parquet(folder)
    return {f: parts.where(F.col("__release") == i).drop("__release") for i, f in enumerate(files)}


def ingest(ws: Workspace, rows: DataFrame, picks: list, run_time: datetime) -> None:
    """Write each picked release's bronze table, then its dictionary rows, then the manifest."""
    if not picks:
        return
    fc = ws.tables.file_columns
    files = [f"{p['source_path']}/{p['source_filename']}" for p in picks]
    rules = bz.header_rules(fc, files)

    rest = write_alike(ws, rows, picks, rules)
    parts = by_release(ws, rows, [f"{p['source_path']}/{p['source_filename']}" for p in rest])

    def write_one(p) -> None:
        sf = f"{p['source_path']}/{p['source_filename']}"
        df = release_bronze(parts[sf], sf, rules.get(sf, {}))
        df.write.mode("overwrite").parquet(ws.physical(p["target"]))

    with ThreadPoolExecutor(max_workers=WRITE_CONCURRENCY) as pool:
        list(pool.map(write_one, rest))

    m = ws.manifest.read()
    batch = bz.dictionary_rows(fc.where(F.col("source_file").isin(files)))
    store_dictionary(ws, batch, m)

    picked = ws.spark.createDataFrame([(p["source_path"], p["source_filename"], p["target"]) for p in picks],
                                      "source_path string, source_filename string, target string")
    updates = m.join(picked, list(MANIFEST_KEY), "inner") \
        .withColumn("bronze_path", F.col("target")) \
        .withColumn("ingested_at", F.lit(run_time).cast("timestamp")).drop("target")
    ws.manifest.write(keyed.update(m, updates, list(MANIFEST_KEY)))


def store_dictionary(ws: Workspace, batch: DataFrame, manifest: DataFrame) -> None:
    """Replace the dictionary rows of the batch's files, checking keys and manifest parents."""
    file_key = ["source_path", "source_filename"]
    if ws.dictionary.exists():
        kept = ws.dictionary.read().join(batch.select(*file_key).distinct(), file_key, "left_anti")
    else:
        kept = None
    table = keyed.append(kept, batch, list(DICTIONARY_KEY), parent=manifest, parent_key=file_key)
    ws.dictionary.write(table)


def build(ws: Workspace, sel: Selection, pending_only: bool = False,
          run_time: datetime | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Ingest the selected releases and return the manifest afterwards.

    Two selected releases with the same target fail the job; an empty selection changes nothing.
    """
    run_time = run_time or datetime.now(timezone.utc)
    m = mf.ensure(ws)
    picks = selected(m, sel).select("source_path", "source_filename", "target", "ingested_at").collect()
    targets = [p["target"] for p in picks]
    clashes = sorted({t for t in targets if targets.count(t) > 1})
    if clashes:
        raise ValueError(f"selected releases share bronze targets: {clashes}")
    if pending_only:
        picks = [p for p in picks if p["ingested_at"] is None]
    if picks:
        ingest(ws, rows if rows is not None else _row_table_for(ws, sel.name_pattern), picks, run_time)
    return ws.manifest.read()


def current_bronze(ws: Workspace, dataset: str) -> DataFrame:
    """Ingest every current release of a dataset that is not yet ingested; return their manifest rows.

    Files of equal name in different directories are different releases, so each directory has a
    folder of its own.
    """
    m = mf.ensure(ws)
    cur = releases.current_releases(m, dataset)
    folder = F.concat(F.lit(f"{dataset.lower()}-"), F.substring(F.sha2("source_path", 256), 1, 8), F.lit("/"))
    picks = cur.withColumn("target", F.concat(F.lit("/bronze/"), folder, names.name_stem("source_filename"), F.lit(".parquet"))) \
        .select("source_path", "source_filename", "target", "ingested_at").collect()
    pending = [p for p in picks if p["ingested_at"] is None]
    if pending:
        run_time = datetime.now(timezone.utc)
        ingest(ws, ws.tables.rows_of(dataset), pending, run_time)
    m = ws.manifest.read()
    return releases.current_releases(m, dataset)


# Jobs over a folder of input tables ---------------------------------------------------

def bronze_build(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest job releases of 2015-2020 and return the manifest after the build."""
    ws = open_workspace(spark, folder, label="bronze")
    return build(ws, JOB_SELECTION)


def bronze_ingest_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw job row in bronze form (computed, not stored)."""
    ws = open_workspace(spark, folder, label="bronze-form")
    return bz.bronze_form(ws.tables.rows_of("WERKBAANTAB"), ws.tables.file_columns)


def dictionary_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store one dictionary row per variable of every release file and return the table."""
    ws = open_workspace(spark, folder, label="dictionary")
    m = mf.build(ws)
    store_dictionary(ws, bz.dictionary_rows(ws.tables.file_columns), m)
    return ws.dictionary.read()


def upper_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every variable's upper-cased name; collisions within a file fail the job."""
    ws = open_workspace(spark, folder, label="names")
    return bz.upper_names(ws.tables.file_columns)


def user_missing_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw job values turned NULL by each file's declared missing values, per file and variable."""
    ws = open_workspace(spark, folder, label="missing")
    rows = ws.tables.rows_of("WERKBAANTAB")
    fc = ws.tables.file_columns.join(rows.select("source_file").distinct(), "source_file", "left_semi")
    return bz.declared_missing_counts(rows, fc)


HEAD_RELEASE = "/srv/regdata/Arbeid/WERKBAANTAB/WERKBAANTAB2016V1.sav"


def head(rows: DataFrame, file_columns: DataFrame, source_file: str, n: int) -> DataFrame:
    """The first ``n`` rows of a release in stored order, in bronze form, numbered from 1.

    Stored order is the row's file and position in it, so the result does not depend on
    how the input is split into tasks.
    """
    mine = rows.where(F.col("source_file") == source_file) \
        .withColumn("__file", F.col("_metadata.file_path")).withColumn("__pos", F.col("_metadata.row_index"))
    b = bz.bronze_form(mine, file_columns.where(F.col("source_file") == source_file),
                       keep=("__file", "__pos"), n_files=1)
    first = b.orderBy("__file", "__pos").limit(n)
    return first.withColumn("row_nr", F.row_number().over(Window.orderBy("__file", "__pos")).cast("bigint"))


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,001 rows of the 2016 V1 job release, in bronze form."""
    ws = open_workspace(spark, folder, label="head")
    return head(ws.tables.rows_of("WERKBAANTAB"), ws.tables.file_columns, HEAD_RELEASE, 2001) \
        .select("row_nr", "RINPERSOON", "BAANNR", "DATUMAANVANGBAAN", "LOON")


def scan_release(ws: Workspace, source_path: str, source_filename: str) -> DataFrame:
    """A release's bronze table, found through the manifest; absent or pending releases fail."""
    m = ws.manifest.read()
    key = ws.spark.createDataFrame([(source_path, source_filename)], "source_path string, source_filename string")
    row = keyed.lookup(m, key, list(MANIFEST_KEY)).select("bronze_path").collect()
    if not row or row[0]["bronze_path"] is None:
        raise LookupError(f"release {source_path}/{source_filename} has no bronze table yet")
    return ws.spark.read.parquet(ws.physical(row[0]["bronze_path"]))


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the bronze table of the current 2017 job release, read through the manifest."""
    ws = open_workspace(spark, folder, label="bronze-scan")
    m = build(ws, JOB_SELECTION)
    pick = releases.current_releases(m, "WERKBAANTAB") \
        .where((F.col("source_path") == "/srv/regdata/Arbeid/WERKBAANTAB") & (F.year("ref_period") == 2017)) \
        .select("source_path", "source_filename").collect()
    if not pick:
        raise LookupError("no current 2017 job release")
    return scan_release(ws, pick[0]["source_path"], pick[0]["source_filename"]) \
        .select("RINPERSOONS", "RINPERSOON", "BAANNR", "DATUMAANVANGBAAN", "LOON", "SECTOR")


def ingested_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested job releases after a build; pending files are never listed."""
    ws = open_workspace(spark, folder, label="ingested")
    m = build(ws, JOB_SELECTION)
    return m.where(F.col("ingested_at").isNotNull() & names.like_substring("source_path", "WERKBAANTAB")) \
        .select("source_path", "source_filename", "ref_period", "bronze_path")


def inventory_rescan_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Rescan the tree into the manifest left by a job build, keeping ingest state."""
    ws = open_workspace(spark, folder, label="rescan")
    build(ws, JOB_SELECTION)
    return mf.rescan(ws)


def append_records(spark: SparkSession, folder: str) -> DataFrame:
    """Create the dictionary from job files, then append the income files' rows with checks."""
    ws = open_workspace(spark, folder, label="append")
    m = mf.build(ws)
    rows = bz.dictionary_rows(ws.tables.file_columns)
    file_key = ["source_path", "source_filename"]
    jobs = rows.where(names.like_substring("source_filename", "WERKBAANTAB"))
    income = rows.where(names.like_substring("source_filename", "INKOMENTAB"))
    existing = ws.dictionary.read() if ws.dictionary.exists() else None
    ws.dictionary.write(keyed.append(existing, jobs, list(DICTIONARY_KEY), parent=m, parent_key=file_key))
    ws.dictionary.write(keyed.append(ws.dictionary.read(), income, list(DICTIONARY_KEY),
                                     parent=m, parent_key=file_key))
    return ws.dictionary.read()


def header_variables(file_columns: DataFrame, source_files: list[str]) -> dict[str, list]:
    """Each file's header rows (upper-cased name, type, labels), collected for planning."""
    rows = (bz.header(file_columns).where(F.col("source_file").isin(source_files))
            .select("source_file", "variable", "original_variable", "readstat_type", "value_labels").collect())
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r["source_file"], []).append(r)
    return out



# Reference SQL (DuckDB) for the name check -------------------------------------------

UPPER_COLUMNS_SQL = """
SELECT DISTINCT source_file, original_variable, upper(original_variable) AS variable FROM file_columns"""
