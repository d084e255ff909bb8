"""Release discovery and selection: inventory, filters and the newest version per period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import names
from ..sources.listing import PERMISSION_DENIED


def release_files(listing: DataFrame) -> DataFrame:
    """Files whose suffix is exactly ``.sav`` or ``.SAV``, with directory and name split."""
    return (listing
            .where(names.is_release_file(names.name_part("file_path")))
            .select(F.col("file_path").alias("path"),
                    names.dir_part("file_path").alias("source_path"),
                    names.name_part("file_path").alias("source_filename"),
                    "size_bytes", "modified_at", "open_error"))


def access_flag(open_error: Column, path: Column) -> Column:
    """True when the file opens, false on a permission error; any other error fails the job."""
    return (F.when(open_error.isNull(), F.lit(True))
            .when(open_error == PERMISSION_DENIED, F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit("cannot tell access of "), path,
                                              F.lit(": "), open_error)).cast("boolean")))


def file_size_mb(size_bytes: Column) -> Column:
    """Size in decimal megabytes as a 32-bit float."""
    return (size_bytes * F.lit(1e-6)).cast("float")


def inventory(listing: DataFrame, root: str, exclude_patterns: list[str]) -> DataFrame:
    """Manifest rows for every release file outside excluded directories; empty ingest state."""
    files = release_files(listing).where(~names.below_excluded_dir("path", root, exclude_patterns))
    return files.select(
        "source_path", "source_filename",
        F.col("open_error").isNull().alias("read_access"),
        F.col("modified_at").cast("timestamp").alias("last_modified"),
        file_size_mb(F.col("size_bytes")).alias("file_size"),
        names.ref_period("source_filename").alias("ref_period"),
        names.version("source_filename").alias("version"),
        F.lit(None).cast("string").alias("bronze_path"),
        F.lit(None).cast("bigint").alias("schema_hash"),
        F.lit(None).cast("timestamp").alias("ingested_at"))


def release_filter(manifest: DataFrame, name_pattern: str = "", path_pattern: str = "",
                   start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Readable rows whose name and path contain the patterns (LIKE) and whose period year is in range.

    A NULL period fails the year test.
    """
    cond = names.like_substring("source_filename", name_pattern) & \
        names.like_substring("source_path", path_pattern) & F.col("read_access")
    year = F.year("ref_period")
    if start_year is not None:
        cond = cond & (year >= start_year)
    if end_year is not None:
        cond = cond & (year <= end_year)
    return manifest.where(F.coalesce(cond, F.lit(False)))


def version_rank(*group: str) -> Column:
    """Rank within a group: highest version first, NULL versions last, ties to the smaller name."""
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last("version"), F.asc("source_filename"))
    return F.row_number().over(w)


def latest_version(candidates: DataFrame, group: tuple[str, ...] = ("source_path", "ref_period")) -> DataFrame:
    """The newest version per directory and period among the given (already filtered) rows."""
    return candidates.withColumn("_rank", version_rank(*group)).where("_rank = 1").drop("_rank")


def readable_releases(manifest: DataFrame, dataset: str) -> DataFrame:
    """All versions of a dataset's releases that have a period and can be read."""
    return manifest.where(names.like_substring("source_filename", dataset)
                          & F.col("ref_period").isNotNull() & F.col("read_access"))


def current_releases(manifest: DataFrame, dataset: str) -> DataFrame:
    """Current releases of a dataset: readable, dated, newest version per directory and period."""
    return latest_version(readable_releases(manifest, dataset)).withColumn("dataset", F.lit(dataset))


def current_releases_of(manifest: DataFrame, datasets: list[str]) -> DataFrame:
    """Current releases of several datasets, one row per (dataset, chosen file)."""
    out = None
    for d in datasets:
        part = current_releases(manifest, d)
        out = part if out is None else out.unionByName(part)
    return out


def cumulative_selection(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Only the latest release of cumulative datasets; every current release of the others."""
    cat = F.broadcast(catalogue.select("dataset", "cumulative"))
    joined = current.join(cat, "dataset", "inner")
    w = Window.partitionBy("dataset").orderBy(F.desc("ref_period"), F.desc_nulls_last("version"),
                                              F.asc("source_filename"))
    ranked = joined.withColumn("_rank", F.row_number().over(w))
    return ranked.where(~F.col("cumulative") | (F.col("_rank") == 1)).drop("_rank")


def version_conflicts(manifest: DataFrame) -> DataFrame:
    """Directories and periods with several files: counts, the chosen one, and an unreadable newest."""
    dated = manifest.where(F.col("ref_period").isNotNull())
    newest = F.row_number().over(Window.partitionBy("source_path", "ref_period")
                                 .orderBy(F.desc_nulls_last("version"), F.asc("source_filename")))
    readable_rank = F.row_number().over(Window.partitionBy("source_path", "ref_period", "read_access")
                                        .orderBy(F.desc_nulls_last("version"), F.asc("source_filename")))
    ranked = dated.withColumn("_newest", newest).withColumn("_rrank", readable_rank)
    return (ranked.groupBy("source_path", "ref_period")
            .agg(F.count(F.lit(1)).cast("int").alias("n_files"),
                 F.count_if(F.col("read_access")).cast("int").alias("n_readable"),
                 F.max(F.when(F.col("read_access") & (F.col("_rrank") == 1), F.col("source_filename")))
                 .alias("chosen"),
                 F.max(F.when(F.col("_newest") == 1, ~F.col("read_access"))).alias("newest_unreadable"))
            .where(F.col("n_files") >= 2))
