"""Profiles and cleaning reports over the current releases of a dataset.

These jobs read raw rows in bronze form (computed, not stored) and report per release
and variable: counts, NaN and NULL shares, distinct counts, classes and the effect of
each cleaning rule. Distinct counts are exact where a report promises exactness: the
rows are unpivoted and de-duplicated map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import casts, dates
from ..functions.digests import row_digest
from ..functions.labels import label_codes, label_count, labels_json, labels_map
from ..model import APPROX_SCREEN_FACTOR, CATEGORICAL, CONTINUOUS
from ..operators import bronze as bz
from ..operators import releases
from ..operators.profile import column_stats, exact_distinct, value_sketches
from ..sources.storage import SnapshotTable
from ..sources.tables import ROW_TABLES
from . import manifest as mf
from .workspace import Workspace, open_workspace

EXACT_BELOW = 100
SKETCH_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("variable", T.StringType()),
                              T.StructField("sketch", T.BinaryType())])


def current_files(ws: Workspace, dataset: str) -> DataFrame:
    """Current releases of a dataset from a fresh scan of the listing, with their full path."""
    cur = releases.current_releases(mf.scan(ws), dataset)
    return cur.withColumn("source_file", F.concat_ws("/", "source_path", "source_filename"))


def current_rows(ws: Workspace, dataset: str, bronze: bool = True) -> DataFrame:
    """Rows of the current releases (bronze form unless ``bronze`` is false), with ``source_filename``."""
    files = F.broadcast(current_files(ws, dataset).select("source_file", "source_filename"))
    raw = ws.tables.rows_of(dataset).join(files.select("source_file"), "source_file", "left_semi")
    rows = bz.bronze_form(raw, ws.tables.file_columns) if bronze else raw
    return rows.join(files, "source_file", "inner")


def current_header(ws: Workspace, dataset: str) -> DataFrame:
    """Header rows of the current releases: upper-cased variable, type, labels and ``k``."""
    files = current_files(ws, dataset).select("source_file", "source_filename")
    return bz.header(ws.tables.file_columns).join(F.broadcast(files), "source_file", "inner") \
        .withColumn("labels", labels_map("value_labels")) \
        .withColumn("k", label_count(F.col("labels")))


def class_rule(k: Column, rtype: Column, n_rows: Column, n_null: Column, n_nan: Column,
               n_distinct: Column) -> Column:
    """The class by exact counts: the first matching rule wins."""
    return (F.when(k == 0, F.lit(CONTINUOUS))
            .when((rtype == "double") & ((n_nan == n_rows) | (n_null == n_rows)), F.lit(CONTINUOUS))
            .when(n_distinct <= k, F.lit(CATEGORICAL))
            .otherwise(F.lit(CONTINUOUS)))


def exact_profile(ws: Workspace, dataset: str) -> DataFrame:
    """Per current release and header variable: counts, exact distinct count, labels and class."""
    rows = current_rows(ws, dataset)
    variables = [c for c in rows.columns if c not in ("source_file", "source_filename")]
    stats = column_stats(rows, variables)
    distinct = exact_distinct(rows, variables)
    hdr = current_header(ws, dataset).select("source_file", "source_filename", "variable", "readstat_type",
                                             "k", "labels")
    out = hdr.join(stats, ["source_file", "variable"], "left").join(distinct, ["source_file", "variable"], "left")
    out = out.withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)).cast("bigint")) \
        .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
    return out.withColumn("class", class_rule(F.col("k"), F.col("readstat_type"), F.col("n_rows"),
                                              F.col("n_null"), F.col("n_nan"), F.col("n_distinct")))


def classify_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every header variable of each current job release, by its labels and distinct values."""
    ws = open_workspace(spark, folder, label="classify")
    return exact_profile(ws, "WERKBAANTAB").select(
        "source_filename", "variable", "k", "n_distinct", "class")


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distinct values, labels and class of every variable of every current job release."""
    ws = open_workspace(spark, folder, label="profile")
    return exact_profile(ws, "WERKBAANTAB").select(
        "source_filename", "variable", "n_rows", F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce("n_nan", F.lit(0)).cast("bigint").alias("n_nan"), "n_distinct", "k", "class")


def release_sketches(ws: Workspace, dataset: str) -> DataFrame:
    """``source_file, variable, sketch`` of each current release of a dataset that has rows.

    Sketches are stored in the lake. Releases that have theirs are not read again, so a new release
    costs one pass over its own rows.
    """
    store = SnapshotTable(ws.spark, f"{ws.lake}/meta/value_sketches", SKETCH_SCHEMA)
    stored = store.read()
    files = {r["source_file"] for r in current_files(ws, dataset).select("source_file").collect()}
    new = sorted(files - {r["source_file"] for r in stored.select("source_file").distinct().collect()})
    if new:
        rows = bz.bronze_form(ws.tables.rows_of(dataset).where(F.col("source_file").isin(new)), ws.tables.file_columns)
        store.write(stored.unionByName(value_sketches(rows, [c for c in rows.columns if c != "source_file"])))
    return store.read().where(F.col("source_file").isin(sorted(files)))


def approx_cardinality_screen(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Labelled variables of current job releases screened out by their estimated distinct count."""
    ws = open_workspace(spark, folder, lake, label="screen")
    hdr = current_header(ws, "WERKBAANTAB").where(F.col("k") > 0)
    estimates = release_sketches(ws, "WERKBAANTAB").withColumn("estimate", F.hll_sketch_estimate("sketch"))
    return hdr.join(estimates, ["source_file", "variable"], "inner").select(
        "source_filename", "variable", "k", "estimate",
        (F.col("estimate") > F.lit(APPROX_SCREEN_FACTOR) * F.col("k")).alias("screened_out"))


def all_missing_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Double variables of current job releases that are entirely NaN or entirely NULL."""
    ws = open_workspace(spark, folder, label="missing-screen")
    rows = current_rows(ws, "WERKBAANTAB")
    hdr = current_header(ws, "WERKBAANTAB").where(F.col("readstat_type") == "double")
    variables = [c for c in rows.columns if c not in ("source_file", "source_filename")
                 and isinstance(rows.schema[c].dataType, T.NumericType)]
    stats = column_stats(rows, variables)
    return hdr.join(stats, ["source_file", "variable"], "inner").select(
        "source_filename", "variable", "n_rows", "n_nan", "n_null",
        ((F.col("n_nan") == F.col("n_rows")) | (F.col("n_null") == F.col("n_rows"))).alias("all_missing"))


def exact_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled variables of current income releases: categorical when distinct values do not exceed labels."""
    ws = open_workspace(spark, folder, label="exact")
    return exact_profile(ws, "INKOMENTAB").where(F.col("k") > 0).select(
        "source_filename", "variable", "k", "n_distinct", (F.col("n_distinct") <= F.col("k")).alias("categorical"))


def _norm_value(c: Column, numeric: bool) -> Column:
    return (c.cast("double") + F.lit(0.0)).cast("string") if numeric else c.cast("string")


def label_domain_match(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled variables of current job releases: are the observed values exactly the label values?"""
    ws = open_workspace(spark, folder, label="domain")
    rows = current_rows(ws, "WERKBAANTAB")
    hdr = current_header(ws, "WERKBAANTAB").where(F.col("k") > 0)
    labelled = [r["variable"] for r in hdr.select("variable").distinct().collect()]
    cols = [c for c in labelled if c in rows.columns]
    numeric = {c: isinstance(rows.schema[c].dataType, T.NumericType) for c in cols}
    wide = rows.select("source_file", *[_norm_value(F.col(c), numeric[c]).alias(c) for c in cols])
    observed = wide.unpivot("source_file", cols, "variable", "value").where(F.col("value").isNotNull()) \
        .distinct().withColumn("__obs", F.lit(True))
    lab = hdr.select("source_file", "variable", "readstat_type", F.explode(F.map_keys("labels")).alias("key"))
    lab = lab.select("source_file", "variable",
                     F.when(F.col("readstat_type") == "double",
                            (dates.strip_space(F.col("key")).try_cast("double") + F.lit(0.0)).cast("string"))
                     .otherwise(F.col("key")).alias("value")).distinct().withColumn("__lab", F.lit(True))
    both = observed.join(lab, ["source_file", "variable", "value"], "full")
    per = both.groupBy("source_file", "variable").agg(
        F.count_if(F.col("__obs") & F.col("__lab").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("__lab") & F.col("__obs").isNull()).alias("n_unused"))
    return hdr.select("source_file", "source_filename", "variable").join(per, ["source_file", "variable"], "left") \
        .select("source_filename", "variable",
                ((F.coalesce("n_unlabelled", F.lit(0)) == 0) & (F.coalesce("n_unused", F.lit(0)) == 0))
                .alias("matches"),
                F.coalesce("n_unlabelled", F.lit(0)).cast("bigint").alias("n_unlabelled"),
                F.coalesce("n_unused", F.lit(0)).cast("bigint").alias("n_unused"))


def _codes_by_file(ws: Workspace, dataset: str, variables: list[str]) -> DataFrame:
    """One row per current release: each variable's label values as sorted doubles."""
    hdr = current_header(ws, dataset).where(F.col("variable").isin(variables))
    aggs = [F.first(F.when(F.col("variable") == v, label_codes(F.col("labels"), F.lit(v))), ignorenulls=True)
            .alias(f"__codes_{v}") for v in variables]
    return hdr.groupBy("source_file").agg(*aggs)


def missing_codes_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Wage and hours of every current job row with labelled codes and NaN as NULL, narrowed to float."""
    ws = open_workspace(spark, folder, label="codes")
    rows = current_rows(ws, "WERKBAANTAB")
    codes = F.broadcast(_codes_by_file(ws, "WERKBAANTAB", ["LOON", "UREN"]))
    j = rows.join(codes, "source_file", "left")
    return j.select("source_filename",
                    casts.codes_to_null(F.col("LOON").cast("double"), F.col("__codes_LOON")).alias("LOON"),
                    casts.codes_to_null(F.col("UREN").cast("double"), F.col("__codes_UREN")).alias("UREN"))


def text_to_float(spark: SparkSession, folder: str) -> DataFrame:
    """The number of children of every current income row read leniently as a float."""
    ws = open_workspace(spark, folder, label="text-float")
    rows = current_rows(ws, "INKOMENTAB")
    return rows.select("source_filename", F.col("AANTALKIND").alias("raw"),
                       casts.lenient_float(F.col("AANTALKIND")).alias("value"))


def nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Disposable income of every current income row with NaN as NULL, other values unchanged."""
    ws = open_workspace(spark, folder, label="nan")
    rows = current_rows(ws, "INKOMENTAB")
    return rows.select("source_filename", casts.nan_to_null(F.col("INKBESTEED")).alias("INKBESTEED"))


def missing_code_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows holding a labelled code, per current job release and continuous labelled double."""
    ws = open_workspace(spark, folder, label="code-share")
    prof = exact_profile(ws, "WERKBAANTAB").where(
        (F.col("k") > 0) & (F.col("readstat_type") == "double") & (F.col("class") == CONTINUOUS))
    chosen = [r["variable"] for r in prof.select("variable").distinct().collect()]
    rows = current_rows(ws, "WERKBAANTAB")
    codes = F.broadcast(_codes_by_file(ws, "WERKBAANTAB", chosen))
    j = rows.join(codes, "source_file", "left")
    aggs = [F.count(F.lit(1)).alias("__n")]
    for v in chosen:
        hit = F.coalesce(F.array_contains(F.col(f"__codes_{v}"), F.col(v).cast("double")), F.lit(False))
        aggs.append(F.count_if(hit).alias(v))
    counts = j.groupBy("source_file").agg(*aggs)
    long = counts.unpivot(["source_file", "__n"], chosen, "variable", "n_codes") if chosen else None
    if long is None:
        return spark.createDataFrame([], "source_filename string, variable string, n_rows bigint, "
                                         "n_codes bigint, share double")
    return prof.select("source_file", "source_filename", "variable").join(long, ["source_file", "variable"]) \
        .select("source_filename", "variable", F.col("__n").alias("n_rows"), F.col("n_codes").cast("bigint"),
                (F.col("n_codes") / F.col("__n")).alias("share"))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counts of every column of every release file in the four row tables.

    A HyperLogLog pass estimates every column; columns estimated at most a little above
    100 distinct values get an exact count from bounded sets in a second pass.
    """
    ws = open_workspace(spark, folder, label="approx")
    parts = []
    for table in ROW_TABLES.values():
        rows = ws.tables.table(table)
        cols = [c for c in rows.columns if c != "source_file"]
        stats = column_stats(rows, cols, rsd=0.01)
        small = stats.where(F.col("estimate") <= int(EXACT_BELOW * 1.5)).select("source_file", "variable").collect()
        by_col: dict[str, list[str]] = {}
        for r in small:
            by_col.setdefault(r["variable"], []).append(r["source_file"])
        exact = None
        if by_col:
            aggs = []
            for c, files in by_col.items():
                x = F.col(c)
                keep = F.col("source_file").isin(files)
                numeric = isinstance(rows.schema[c].dataType, T.NumericType)
                if numeric:
                    keep = keep & ~F.isnan(x)
                nan = F.max(F.when(F.col("source_file").isin(files) & F.isnan(x), 1)) if numeric else F.lit(None)
                aggs.append(F.struct(F.size(F.collect_set(F.when(keep, x))).alias("s"), nan.alias("n"))
                            .alias(c))
            wide = rows.where(F.col("source_file").isin(sorted({f for fs in by_col.values() for f in fs}))) \
                .groupBy("source_file").agg(*aggs)
            exact = wide.unpivot("source_file", list(by_col), "variable", "x") \
                .select("source_file", "variable",
                        (F.col("x.s") + F.coalesce(F.col("x.n"), F.lit(0))).cast("bigint").alias("exact"))
            exact = exact.join(F.broadcast(spark.createDataFrame(
                [(f, c) for c, fs in by_col.items() for f in fs], "source_file string, variable string")),
                ["source_file", "variable"], "inner")
        out = stats if exact is None else stats.join(exact, ["source_file", "variable"], "left")
        est = F.col("estimate") if exact is None else F.coalesce(F.col("exact"), F.col("estimate"))
        parts.append(out.select(F.lit(table).alias("table_name"), "source_file",
                                F.col("variable").alias("column"), est.cast("bigint").alias("estimate"),
                                F.col("n_rows").cast("bigint").alias("n_rows")))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def release_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Variables whose class or raw type differs between current releases, or that some lack."""
    ws = open_workspace(spark, folder, label="drift")
    parts = []
    for dataset in ROW_TABLES:
        prof = exact_profile(ws, dataset).withColumn("dataset", F.lit(dataset))
        n_rel = current_files(ws, dataset).count()
        agg = prof.groupBy("dataset", "variable").agg(
            F.countDistinct("source_file").cast("int").alias("n_releases"),
            F.array_sort(F.collect_set("class")).alias("classes"),
            F.array_sort(F.collect_set("readstat_type")).alias("types"))
        parts.append(agg.withColumn("n_missing", (F.lit(n_rel) - F.col("n_releases")).cast("int")))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res.select("dataset", "variable", "n_releases", "n_missing", "classes", "types",
                      ((F.size("classes") > 1) | (F.size("types") > 1) | (F.col("n_missing") > 0)).alias("drift"))


def value_labels_json(spark: SparkSession, folder: str) -> DataFrame:
    """Value labels of every labelled variable as JSON, their number, and numeric codes of doubles."""
    ws = open_workspace(spark, folder, label="labels")
    fc = ws.tables.file_columns.where(F.col("value_labels").isNotNull())
    m = labels_map("value_labels")
    return fc.select("source_file", "original_variable",
                     labels_json(m).alias("labels_json"), label_count(m).alias("k"),
                     F.when(F.col("readstat_type") == "double",
                            label_codes(m, F.col("original_variable"))).alias("codes"))


def bronze_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once within each job release file.

    Rows are grouped by a digest of all columns, where NULL equals NULL and NaN equals NaN.
    Most rows have no copy, so a task holds nearly all that it reads: as digests they take
    a fraction of the memory. The partial aggregate collapses copies on the map side, so a
    large group of copies costs one row per task in the shuffle.
    """
    ws = open_workspace(spark, folder, label="duplicates")
    rows = ws.tables.rows_of("WERKBAANTAB")
    groups = rows.select("source_file", *row_digest(rows.columns)).groupBy("source_file", "digest0", "digest1") \
        .agg(F.count(F.lit(1)).alias("__n"))
    return groups.groupBy("source_file").agg(
        F.sum("__n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")) \
        .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))


def population_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per job release file: all rows and those of registered persons (RINPERSOONS exactly 'R')."""
    ws = open_workspace(spark, folder, label="population")
    rows = ws.tables.rows_of("WERKBAANTAB")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(F.col("RINPERSOONS") == "R", F.lit(False))).alias("n_kept"))


def parse_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Job start dates parsed as %Y%m%d after trimming; rows that do not parse are dropped."""
    ws = open_workspace(spark, folder, label="dates")
    rows = ws.tables.rows_of("WERKBAANTAB")
    d = dates.parse_date(F.col("DatumAanvangBaan"), "%Y%m%d")
    return rows.select("source_file", F.col("DatumAanvangBaan").alias("raw"), d.alias("DATE")) \
        .where(F.col("DATE").isNotNull())


def date_loss_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Per current job release and time column: registered rows, dated rows, and whether enough parse."""
    ws = open_workspace(spark, folder, label="guard")
    rows = current_rows(ws, "WERKBAANTAB").where(F.coalesce(F.col("RINPERSOONS") == "R", F.lit(False)))
    time_cols = ["DATUMAANVANGBAAN", "DATUMEINDEBAAN"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(dates.parse_date(F.col(c), "%Y%m%d").isNotNull()).alias(c) for c in time_cols]
    files = current_files(ws, "WERKBAANTAB").select("source_file", "source_filename")
    counts = files.join(rows.groupBy("source_file").agg(*aggs), "source_file", "left") \
        .fillna(0, subset=["n_rows"] + time_cols)
    long = counts.unpivot(["source_filename", "n_rows"], time_cols, "time_col", "n_dated")
    return long.select("source_filename", "time_col", F.col("n_rows").cast("bigint"),
                       F.col("n_dated").cast("bigint"),
                       (F.lit(5) * F.col("n_dated") > F.lit(4) * F.col("n_rows")).alias("passes"))


def date_failure_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per current job release: the first ten registered rows' start values that do not parse."""
    from pyspark.sql import Window
    ws = open_workspace(spark, folder, label="failures")
    rows = current_rows(ws, "WERKBAANTAB").where(F.coalesce(F.col("RINPERSOONS") == "R", F.lit(False)))
    bad = rows.where(dates.parse_date(F.col("DATUMAANVANGBAAN"), "%Y%m%d").isNull()) \
        .select("source_filename", F.col("DATUMAANVANGBAAN").alias("raw"))
    w = Window.partitionBy("source_filename").orderBy(F.col("raw").asc_nulls_last())
    return bad.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= 10) \
        .select("source_filename", F.col("pos").cast("int"), "raw")


def reference_date(spark: SparkSession, folder: str) -> DataFrame:
    """1 January of the period year of every current income and family-network release."""
    ws = open_workspace(spark, folder, label="refdate")
    m = mf.scan(ws)
    cur = releases.current_releases_of(m, ["INKOMENTAB", "VERWANTNETTAB"])
    return cur.select("source_filename", dates.fixed_date(F.col("ref_period"), "01-01").alias("DATE"))


def id_to_bigint(spark: SparkSession, folder: str) -> DataFrame:
    """Person, job and employer ids of every job row as 64-bit integers, strictly."""
    ws = open_workspace(spark, folder, label="ids")
    rows = ws.tables.rows_of("WERKBAANTAB")
    return rows.select("source_file", *[casts.strict_bigint(F.col(c), c).alias(names_upper)
                                        for c, names_upper in (("RINPERSOON", "RINPERSOON"),
                                                               ("BaanNr", "BAANNR"), ("BEID", "BEID"))])


def id_to_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct values of categorical key parts, per release file, with their rank."""
    from pyspark.sql import Window
    ws = open_workspace(spark, folder, label="category")
    parts = []
    for table, col in (("address_spells", "SOORTOBJECTNUMMER"), ("kin_links", "RINPERSOONSRELATIE")):
        rows = ws.tables.table(table)
        parts.append(rows.select("source_file", F.lit(col).alias("column"), F.col(col).alias("value"))
                     .where(F.col("value").isNotNull()).distinct())
    vals = parts[0].unionByName(parts[1])
    w = Window.partitionBy("source_file", "column").orderBy("value")
    return vals.withColumn("pos", F.row_number().over(w).cast("int"))


# Reference SQL (DuckDB) stating what the simpler row queries return ------------------

POPULATION_FILTER_SQL = """
SELECT source_file, count(*)::BIGINT AS n_rows, count_if(RINPERSOONS = 'R')::BIGINT AS n_kept
FROM job_spells GROUP BY source_file"""

PARSE_EVENT_DATE_SQL = r"""
SELECT source_file, DatumAanvangBaan AS raw, CAST(try_strptime(trim(DatumAanvangBaan), '%Y%m%d') AS DATE) AS "DATE"
FROM job_spells
WHERE regexp_matches(trim(DatumAanvangBaan), '^\d{8}$')
  AND try_strptime(trim(DatumAanvangBaan), '%Y%m%d') IS NOT NULL"""

BRONZE_DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM job_spells GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       (sum(n) - count(*))::BIGINT AS n_extra
FROM g GROUP BY source_file"""

ID_TO_CATEGORY_SQL = """
WITH v AS (
    SELECT DISTINCT source_file, 'SOORTOBJECTNUMMER' AS "column", SOORTOBJECTNUMMER AS value
    FROM address_spells WHERE SOORTOBJECTNUMMER IS NOT NULL
    UNION ALL
    SELECT DISTINCT source_file, 'RINPERSOONSRELATIE', RINPERSOONSRELATIE
    FROM kin_links WHERE RINPERSOONSRELATIE IS NOT NULL
)
SELECT source_file, "column", value,
       CAST(row_number() OVER (PARTITION BY source_file, "column" ORDER BY value) AS INTEGER) AS pos
FROM v"""
