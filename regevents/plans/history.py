"""Comparisons between releases: cumulative history against the release before, and reissued versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.digests import row_digest
from ..operators import releases
from ..session import new_run_folder
from ..sources.tables import ROW_TABLES
from . import manifest as mf
from . import profiles as pr
from .manifest import CURRENT_CTE
from .workspace import open_workspace

#: What identifies an address spell; its end may still change.
ADDRESS_SPELL = ["RINPERSOONS", "RINPERSOON", "RINOBJECTNUMMER", "SOORTOBJECTNUMMER", "DatumAanvangAdres"]
OPEN_END = "88888888"
REVISION_SCHEMA = """dataset string, source_path string, source_filename string, previous_filename string,
    n_same bigint, n_removed bigint, n_added bigint, n_persons bigint"""


def spell_changes(rows: DataFrame, key: list[str], is_open: F.Column, n_releases: int) -> DataFrame:
    """What became of each spell from one release to the next, as ``release, held, change`` rows.

    ``rows`` holds the spells' ``key`` columns and ``release``, the position of their release from 0.
    One grouped pass gives each spell the set of releases that hold it, and of those where it is open;
    both are at most as long as there are releases. ``change`` is ``new``, ``lost``, ``closed`` or NULL,
    and ``held`` tells whether the release has the spell.
    """
    spells = rows.groupBy(*key).agg(F.collect_set("release").alias("held_in"),
                                    F.collect_set(F.when(is_open, F.col("release"))).alias("open_in"))
    each = spells.withColumn("release", F.explode(F.sequence(F.lit(1), F.lit(n_releases - 1))))
    now, before = (F.array_contains("held_in", F.col("release") - back) for back in (0, 1))
    was_open, still_open = (F.array_contains("open_in", F.col("release") - back) for back in (1, 0))
    change = (F.when(now & ~before, "new").when(before & ~now, "lost")
              .when(now & before & was_open & ~still_open, "closed"))
    return each.where(now | before).select(*key, "release", now.alias("held"), change.alias("change"))


def history_check(rows: DataFrame, names: list[str], key: list[str], is_open: F.Column, lost_folder: str) -> DataFrame:
    """Spells that each release adds, loses or closes, against the release before it.

    ``names`` lists the releases in order. Lost spells are stored in ``lost_folder`` with the name of the
    release that lacks them. Spells are equal if all key columns are, NULL equal to NULL.
    """
    spark = rows.sparkSession
    order = spark.createDataFrame([(i, name, names[i - 1]) for i, name in enumerate(names) if i],
                                  "release int, source_filename string, previous_filename string")
    if len(names) < 2:
        return order.select("source_filename", "previous_filename",
                            *[F.lit(0).cast("long").alias(c) for c in ("n_spells", "n_new", "n_lost", "n_closed")])
    changes = spell_changes(rows, key, is_open, len(names))
    changes.where("change = 'lost'").join(order.select("release", "source_filename"), "release") \
        .drop("release", "held", "change").write.parquet(lost_folder)
    counts = changes.groupBy("release").agg(
        F.count_if("held").alias("n_spells"),
        *[F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("new", "lost", "closed")])
    return order.join(counts, "release", "left").select(
        "source_filename", "previous_filename",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_spells", "n_new", "n_lost", "n_closed")])


def cumulative_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each address-history release still holds the spells of the one before."""
    ws = open_workspace(spark, folder)
    current = pr.current_files(ws, "ADRESHISTBUS").orderBy("ref_period", "source_filename") \
        .select("source_file", "source_filename").collect()
    positions = spark.createDataFrame([(r["source_file"], i) for i, r in enumerate(current)],
                                      "source_file string, release int")
    rows = ws.tables.rows_of("ADRESHISTBUS").join(positions, "source_file")
    return history_check(rows, [r["source_filename"] for r in current], ADDRESS_SPELL,
                         F.col("DatumEindeAdres") == OPEN_END, new_run_folder(spark, "lost-spells"))


def revision_changes(rows: DataFrame, places: DataFrame, longest: int, person: str) -> DataFrame:
    """``series, place, n_same, n_removed, n_added, n_persons``: each file of a series against the one before.

    ``places`` gives each ``source_file`` its ``series`` and ``place``, counted from 0; no series has more than
    ``longest`` files. ``rows`` are compared on all columns but ``source_file``, as often as they occur. NULL equals
    NULL and NaN equals NaN. ``n_persons`` counts the known values of ``person`` in changed rows.

    All files of a series are counted in one grouped pass, so a row moves once however many versions hold it.
    It moves as its person and a digest: most rows differ, and a task keeps all different ones that it reads.
    """
    digest = row_digest([c for c in rows.columns if c != "source_file"])
    times = F.array(*[F.count_if(F.col("__place") == i) for i in range(longest)])
    placed = places.select("source_file", F.col("series").alias("__series"), F.col("place").alias("__place"))
    # One row per file: without the broadcast all rows of a file would meet in one task.
    counted = rows.join(F.broadcast(placed), "source_file") \
        .select("__series", "__place", F.col(f"`{person}`").alias("__person"), *digest) \
        .groupBy("__series", "__person", "digest0", "digest1").agg(times.alias("__times"))
    steps = F.array(*[F.struct(F.lit(i).alias("place"), F.get("__times", F.lit(i - 1)).alias("before"),
                               F.get("__times", F.lit(i)).alias("now")) for i in range(1, longest)])
    each = counted.select(F.col("__series").alias("series"), F.col("__person").alias("person"), F.inline(steps)).where("before + now > 0")
    # First for each person, so that persons are counted without a set of them.
    per_person = each.groupBy("series", "place", "person").agg(
        F.sum(F.least("before", "now")).alias("n_same"), F.sum(F.greatest(F.lit(0), F.expr("before - now"))).alias("n_removed"),
        F.sum(F.greatest(F.lit(0), F.expr("now - before"))).alias("n_added"))
    return per_person.groupBy("series", "place").agg(
        *[F.sum(c).alias(c) for c in ("n_same", "n_removed", "n_added")],
        F.count_if(F.col("person").isNotNull() & (F.col("n_removed") + F.col("n_added") > 0)).alias("n_persons"))


def release_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What each reissued version of a release changed, for all datasets.

    A series is the readable files of one dataset, directory and period, oldest version first.
    """
    ws = open_workspace(spark, folder)
    manifest = mf.scan(ws)
    parts = []
    for dataset in ws.tables.datasets_with_rows():
        same_period = Window.partitionBy("source_path", "ref_period")
        by_version = same_period.orderBy(F.asc_nulls_first("version"), F.desc("source_filename"))
        files = releases.readable_releases(manifest, dataset).select(
            "source_path", "source_filename", F.concat_ws("/", "source_path", "source_filename").alias("source_file"),
            F.lag("source_filename").over(by_version).alias("previous_filename"),
            F.xxhash64("source_path", "ref_period").alias("series"),
            (F.row_number().over(by_version) - 1).alias("place"), F.count("*").over(same_period).alias("n_files"))
        # One row for each file of the registry, not for each of its rows.
        files = files.where("n_files > 1").collect()
        if not files:
            continue
        places = spark.createDataFrame(files)
        changes = revision_changes(ws.tables.rows_of(dataset), places, max(f["n_files"] for f in files), "RINPERSOON")
        parts.append(places.where("place > 0").join(changes, ["series", "place"], "left").select(
            F.lit(dataset).alias("dataset"), "source_path", "source_filename", "previous_filename",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_same", "n_removed", "n_added", "n_persons")]))
    if not parts:
        return spark.createDataFrame([], REVISION_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) over the raw tables --------------------------------------------

CUMULATIVE_HISTORY_CHECK_SQL = "WITH " + CURRENT_CTE + """,
ranked AS (
    SELECT source_path || '/' || source_filename AS source_file, source_filename,
           row_number() OVER (ORDER BY ref_period, source_filename) AS n,
           lag(source_filename) OVER (ORDER BY ref_period, source_filename) AS previous_filename
    FROM current WHERE dataset = 'ADRESHISTBUS'
),
spells AS (
    SELECT r.n, hash(a.RINPERSOONS, a.RINPERSOON, a.RINOBJECTNUMMER, a.SOORTOBJECTNUMMER, a.DatumAanvangAdres) AS spell,
           coalesce(bool_or(a.DatumEindeAdres = '88888888'), false) AS is_open
    FROM address_spells a JOIN ranked r USING (source_file) GROUP BY ALL
),
pairs AS (
    SELECT coalesce(now.n, before.n + 1) AS n, now.spell IS NOT NULL AS here, before.spell IS NOT NULL AS there,
           coalesce(before.is_open AND NOT now.is_open, false) AS closed
    FROM spells now FULL JOIN spells before ON before.n = now.n - 1 AND before.spell = now.spell
)
SELECT r.source_filename, r.previous_filename, count_if(p.here)::BIGINT AS n_spells,
       count_if(p.here AND NOT p.there)::BIGINT AS n_new, count_if(p.there AND NOT p.here)::BIGINT AS n_lost,
       count_if(p.here AND p.there AND p.closed)::BIGINT AS n_closed
FROM ranked r LEFT JOIN pairs p USING (n) WHERE r.n > 1 GROUP BY r.n, r.source_filename, r.previous_filename"""


_FILE_ROWS_SQL = """
    SELECT f.dataset, f.source_path, f.ref_period, f.place, r.RINPERSOON AS person, to_json(r) AS content
    FROM (SELECT * EXCLUDE (source_file), source_file AS file FROM {table}) r
    JOIN versions f ON f.dataset = '{dataset}' AND r.file = f.source_path || '/' || f.source_filename"""

RELEASE_REVISION_DIFF_SQL = "WITH " + CURRENT_CTE + """,
versions AS (
    SELECT d.dataset, m.source_path, m.source_filename, m.ref_period, row_number() OVER series AS place,
           lag(m.source_filename) OVER series AS previous_filename
    FROM manifest m JOIN datasets d ON m.source_filename LIKE '%' || d.dataset || '%'
    WHERE m.ref_period IS NOT NULL AND m.read_access
    WINDOW series AS (PARTITION BY d.dataset, m.source_path, m.ref_period
                      ORDER BY m.version NULLS FIRST, m.source_filename DESC)
),
contents AS (""" + " UNION ALL ".join(
    _FILE_ROWS_SQL.format(table=table, dataset=dataset) for dataset, table in ROW_TABLES.items()) + """
),
counted AS (
    SELECT dataset, source_path, ref_period, place, person, regexp_replace(content, '"file":"[^"]*"', '') AS content, count(*) AS n
    FROM contents GROUP BY ALL
),
sides AS (
    SELECT dataset, source_path, ref_period, place, person, content, n AS now, 0 AS before FROM counted
    UNION ALL SELECT dataset, source_path, ref_period, place + 1, person, content, 0, n FROM counted
),
changes AS (
    SELECT dataset, source_path, ref_period, place, person, sum(now) AS now, sum(before) AS before
    FROM sides GROUP BY dataset, source_path, ref_period, place, person, content
)
SELECT f.dataset, f.source_path, f.source_filename, f.previous_filename,
       coalesce(sum(least(c.now, c.before)), 0)::BIGINT AS n_same,
       coalesce(sum(greatest(c.before - c.now, 0)), 0)::BIGINT AS n_removed,
       coalesce(sum(greatest(c.now - c.before, 0)), 0)::BIGINT AS n_added,
       count(DISTINCT c.person) FILTER (c.now <> c.before) AS n_persons
FROM versions f LEFT JOIN changes c USING (dataset, source_path, ref_period, place)
WHERE f.place > 1 GROUP BY ALL"""
