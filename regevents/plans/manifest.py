"""Manifest jobs: the file tree as a keyed table of releases, built once and rescanned later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import MANIFEST_KEY, MANIFEST_SCHEMA
from ..operators import keyed, releases
from ..sources.listing import listing_from_table
from .workspace import Workspace, open_workspace


def scan(ws: Workspace) -> DataFrame:
    """Manifest rows for the current file listing, with empty ingest state."""
    listing = listing_from_table(ws.tables.release_files)
    return releases.inventory(listing, ws.registry_root, list(ws.exclude_patterns))


def build(ws: Workspace) -> DataFrame:
    """Write a fresh manifest from the listing; a repeated (path, name) fails the job."""
    rows = scan(ws)
    keyed.assert_key(rows, list(MANIFEST_KEY), "manifest")
    ws.manifest.write(rows)
    return ws.manifest.read()


def ensure(ws: Workspace) -> DataFrame:
    """The current manifest, building it first if the workspace has none."""
    return ws.manifest.read() if ws.manifest.exists() else build(ws)


def merge_rescan(prior: DataFrame, scanned: DataFrame) -> DataFrame:
    """Scanned rows keep the prior ingest state of known files; unlisted prior rows stay as they were."""
    key = list(MANIFEST_KEY)
    state = prior.select(*key, F.col("bronze_path").alias("__bp"), F.col("ingested_at").alias("__ia"),
                         F.lit(True).alias("__known"))
    refreshed = scanned.join(state, key, "left").select(
        *[F.when(F.col("__known"), F.col("__bp")).otherwise(F.col("bronze_path")).alias(c) if c == "bronze_path"
          else F.when(F.col("__known"), F.col("__ia")).otherwise(F.col("ingested_at")).alias(c)
          if c == "ingested_at" else F.col(c) for c in MANIFEST_SCHEMA.fieldNames()])
    gone = prior.join(scanned.select(*key), key, "left_anti").select(*MANIFEST_SCHEMA.fieldNames())
    return refreshed.unionByName(gone)


def rescan(ws: Workspace) -> DataFrame:
    """Rescan the tree into the existing manifest and store the result as a new snapshot."""
    prior = ws.manifest.read()
    merged = merge_rescan(prior, scan(ws))
    keyed.assert_key(merged, list(MANIFEST_KEY), "manifest")
    ws.manifest.write(merged)
    return ws.manifest.read()


def registry_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Build the source manifest of the registry tree listed in ``folder``."""
    return build(open_workspace(spark, folder, label="inventory"))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed file whose suffix is exactly ``.sav`` or ``.SAV``."""
    ws = open_workspace(spark, folder, label="files")
    return releases.release_files(listing_from_table(ws.tables.release_files)) \
        .select("path", "source_path", "source_filename")


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """UTC modification time and size in decimal megabytes of each release file."""
    ws = open_workspace(spark, folder, label="files")
    files = releases.release_files(listing_from_table(ws.tables.release_files))
    return files.select("path", F.col("modified_at").alias("last_modified"),
                        releases.file_size_mb(F.col("size_bytes")).alias("file_size"))


def file_read_access(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each release file opens; only a permission error means no access."""
    ws = open_workspace(spark, folder, label="files")
    files = releases.release_files(listing_from_table(ws.tables.release_files))
    return files.select("path", releases.access_flag(F.col("open_error"), F.col("path")).alias("read_access"))


def exclude_dirs(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed file not below a directory whose name contains an exclusion pattern."""
    from ..functions import names
    ws = open_workspace(spark, folder, label="files")
    listing = listing_from_table(ws.tables.release_files)
    return listing.where(~names.below_excluded_dir("file_path", ws.registry_root, list(ws.exclude_patterns))) \
        .select(F.col("file_path").alias("path"))


def extract_ref_period(spark: SparkSession, folder: str) -> DataFrame:
    """The reference period each release file's name gives."""
    from ..functions import names
    return file_inventory(spark, folder).select("path", names.ref_period("source_filename").alias("ref_period"))


def extract_version(spark: SparkSession, folder: str) -> DataFrame:
    """The version each release file's name gives."""
    from ..functions import names
    return file_inventory(spark, folder).select("path", names.version("source_filename").alias("version"))


def release_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readable income releases in the income directory with a period from 2017 to 2021."""
    ws = open_workspace(spark, folder, label="filter")
    m = releases.inventory(listing_from_table(ws.tables.release_files), ws.registry_root,
                           list(ws.exclude_patterns))
    return releases.release_filter(m, "INKOMENTAB", "Inkomen", 2017, 2021) \
        .select("source_path", "source_filename", "ref_period", "version", "read_access")


CORE_DATASETS = ["WERKBAANTAB", "INKOMENTAB", "ADRESHISTBUS", "VERWANTNETTAB"]


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current releases (newest readable version per directory and period) of the core datasets."""
    ws = open_workspace(spark, folder, label="latest")
    m = scan(ws)
    return releases.current_releases_of(m, CORE_DATASETS) \
        .select("dataset", "source_path", "source_filename", "ref_period", "version")


def cumulative_release_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The releases each catalogued dataset needs: the latest if cumulative, else all current ones."""
    ws = open_workspace(spark, folder, label="cumulative")
    m = scan(ws)
    datasets = [r["dataset"] for r in ws.tables.dataset_catalogue.select("dataset").collect()]
    cur = releases.current_releases_of(m, datasets)
    return releases.cumulative_selection(cur, ws.tables.dataset_catalogue) \
        .select("dataset", "source_path", "source_filename", "ref_period", "version", "cumulative")


def version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Directories and periods with several versions, and which one wins."""
    ws = open_workspace(spark, folder, label="conflicts")
    return releases.version_conflicts(scan(ws))


def keyed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows of every current income release, fetched by full key."""
    ws = open_workspace(spark, folder, label="lookup")
    m = build(ws)
    keys = releases.current_releases(m, "INKOMENTAB").select(*MANIFEST_KEY)
    return keyed.lookup(m, keys, list(MANIFEST_KEY)) \
        .select("source_path", "source_filename", "ref_period", "version", "read_access", "file_size")


# Reference SQL (DuckDB) stating what the listing queries return ----------------------

FILES_CTE = r"""
files AS (
    SELECT file_path AS path, size_bytes, modified_at, open_error,
           regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS source_path,
           regexp_extract(file_path, '[^/]*$', 0) AS source_filename
    FROM release_files
    WHERE regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '\.(sav|SAV)$')
)"""

MANIFEST_CTE = FILES_CTE + r""",
parts AS (
    SELECT *,
           regexp_extract(source_filename, '(\d{4})(\d{2})?[^.]*?V\d+(?:\.[^.]+)?$', 0) AS whole,
           regexp_extract(source_filename, '(\d{4})(\d{2})?[^.]*?V\d+(?:\.[^.]+)?$', 1) AS y,
           regexp_extract(source_filename, '(\d{4})(\d{2})?[^.]*?V\d+(?:\.[^.]+)?$', 2) AS m,
           CASE WHEN source_path = '/srv/regdata' THEN ''
                WHEN starts_with(source_path, '/srv/regdata/') THEN substr(source_path, 14)
                ELSE source_path END AS rel_dir
    FROM files
),
manifest AS (
    SELECT source_path, source_filename, open_error IS NULL AS read_access,
           CAST(modified_at AS TIMESTAMP) AS last_modified,
           CAST(size_bytes * 1e-6 AS FLOAT) AS file_size,
           CASE WHEN whole <> '' AND (m = '' OR CAST(m AS INTEGER) BETWEEN 1 AND 12)
                THEN make_timestamp(CAST(y AS BIGINT), CASE WHEN m = '' THEN 1 ELSE CAST(m AS BIGINT) END,
                                    1, 0, 0, 0) END AS ref_period,
           CAST(NULLIF(regexp_extract(source_filename, 'V(\d+)(?:\.[^.]+)?$', 1), '') AS INTEGER) AS version,
           CAST(NULL AS VARCHAR) AS bronze_path, CAST(NULL AS BIGINT) AS schema_hash,
           CAST(NULL AS TIMESTAMP) AS ingested_at
    FROM parts
    WHERE NOT regexp_matches(lower('/' || rel_dir || '/'), '/[^/]*(maatwerk|geconverteerde)[^/]*/')
)"""

FILE_INVENTORY_SQL = "WITH " + FILES_CTE + "\nSELECT path, source_path, source_filename FROM files"

FILE_STATS_SQL = "WITH " + FILES_CTE + """
SELECT path, CAST(modified_at AS TIMESTAMP) AS last_modified, CAST(size_bytes * 1e-6 AS FLOAT) AS file_size
FROM files"""

FILE_READ_ACCESS_SQL = "WITH " + FILES_CTE + "\nSELECT path, open_error IS NULL AS read_access FROM files"

EXCLUDE_DIRS_SQL = r"""
WITH d AS (
    SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dir FROM release_files
)
SELECT file_path AS path FROM d
WHERE NOT regexp_matches(
    lower('/' || CASE WHEN dir = '/srv/regdata' THEN ''
                      WHEN starts_with(dir, '/srv/regdata/') THEN substr(dir, 14) ELSE dir END || '/'),
    '/[^/]*(maatwerk|geconverteerde)[^/]*/')"""

EXTRACT_REF_PERIOD_SQL = "WITH " + MANIFEST_CTE.replace(
    "WHERE NOT regexp_matches(lower('/' || rel_dir || '/'), '/[^/]*(maatwerk|geconverteerde)[^/]*/')", "") + """
SELECT source_path || '/' || source_filename AS path, ref_period FROM manifest"""

EXTRACT_VERSION_SQL = "WITH " + FILES_CTE + r"""
SELECT path, CAST(NULLIF(regexp_extract(source_filename, 'V(\d+)(?:\.[^.]+)?$', 1), '') AS INTEGER) AS version
FROM files"""

REGISTRY_INVENTORY_SQL = "WITH " + MANIFEST_CTE + "\nSELECT * FROM manifest"

RELEASE_FILTER_SQL = "WITH " + MANIFEST_CTE + """
SELECT source_path, source_filename, ref_period, version, read_access FROM manifest
WHERE source_filename LIKE '%INKOMENTAB%' AND source_path LIKE '%Inkomen%'
  AND year(ref_period) BETWEEN 2017 AND 2021 AND read_access"""

CURRENT_CTE = MANIFEST_CTE + """,
datasets AS (SELECT unnest(['WERKBAANTAB', 'INKOMENTAB', 'ADRESHISTBUS', 'VERWANTNETTAB']) AS dataset),
current AS (
    SELECT d.dataset, m.* FROM manifest m JOIN datasets d ON m.source_filename LIKE '%' || d.dataset || '%'
    WHERE m.ref_period IS NOT NULL AND m.read_access
    QUALIFY row_number() OVER (PARTITION BY d.dataset, m.source_path, m.ref_period
                               ORDER BY m.version DESC NULLS LAST, m.source_filename) = 1
)"""

LATEST_VERSION_SQL = "WITH " + CURRENT_CTE + """
SELECT dataset, source_path, source_filename, ref_period, version FROM current"""

VERSION_CONFLICTS_SQL = "WITH " + MANIFEST_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_path, ref_period
                                 ORDER BY version DESC NULLS LAST, source_filename) AS newest,
              row_number() OVER (PARTITION BY source_path, ref_period, read_access
                                 ORDER BY version DESC NULLS LAST, source_filename) AS rrank
    FROM manifest WHERE ref_period IS NOT NULL
)
SELECT source_path, ref_period, CAST(count(*) AS INTEGER) AS n_files,
       CAST(count_if(read_access) AS INTEGER) AS n_readable,
       max(CASE WHEN read_access AND rrank = 1 THEN source_filename END) AS chosen,
       bool_or(newest = 1 AND NOT read_access) AS newest_unreadable
FROM ranked GROUP BY source_path, ref_period HAVING count(*) >= 2"""
