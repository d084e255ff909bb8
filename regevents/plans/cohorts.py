"""Populations and networks from stored event tables: families, panels, moves between employers, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import releases
from ..operators.components import components
from ..operators.numbering import with_previous
from . import manifest as mf
from .manifest import CURRENT_CTE
from .silver import events_of
from .stored import SOURCES, event_lake

#: Key of people who could not be linked to the registry.
UNLINKED_PERSON = 0


def families(ties: DataFrame) -> DataFrame:
    """``person_id, family_id, family_size`` of everyone in ``person, relative`` ties.

    A family is everyone whom a chain of ties joins, and bears its smallest person id. Ties with a
    NULL are ignored. Someone tied only to themselves is a family of one.
    """
    found = components(ties.select(F.col("person").alias("a"), F.col("relative").alias("b")))
    sizes = found.groupBy("component").agg(F.count("*").alias("family_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("family_id"), "family_size")


def kin_families(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Families of registered people in the newest family-network release."""
    ties = events_of(event_lake(spark, folder, ["KIN_TIE"], lake), "KIN_TIE")
    newest = ties.agg(F.max("RELEASE")).first()[0]
    person, relative = F.col("PERSON_ID"), F.col("RELATIONS.PERSON_ID")
    return families(ties.where((F.col("RELEASE") == newest) & (person["KEY1"] == "R") & (relative["KEY1"] == "R"))
                    .select(person["KEY0"].alias("person"), relative["KEY0"].alias("relative")))


def person_years(persons: DataFrame, years: list[int], jobs: DataFrame, income: DataFrame,
                 moves: DataFrame) -> DataFrame:
    """Jobs, income and municipality of each row of ``persons`` in each year.

    ``jobs`` holds ``person_id, year, job_id``, ``income`` holds ``person_id, year, amount`` and
    ``moves`` holds ``person_id, date, municipality``. Jobs are counted once however often they are
    listed, the highest known income counts, and a municipality holds until the next move. Of
    moves on one day the greatest known code counts. People outside ``persons`` are left out.

    Each source is first reduced to a row per person and year, so that a person with very many
    events has only as many rows as years when they are put in order.
    """
    n_jobs = jobs.where("job_id is not null").groupBy("person_id", "year").agg(F.count_distinct("job_id").alias("n_jobs"))
    amounts = income.groupBy("person_id", "year").agg(F.max("amount").alias("gross_income"))
    # As a struct, a last move without a known code still replaces the one before.
    last_moves = moves.where("date is not null").groupBy("person_id", F.year("date").alias("year")) \
        .agg(F.max(F.struct("date", "municipality")).alias("move"))
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        persons.select("person_id", F.explode(F.array(*map(F.lit, years))).alias("year"), F.lit(True).alias("wanted")),
        n_jobs, amounts, last_moves])
    by_year = known.where("person_id is not null").groupBy("person_id", "year").agg(
        F.count("wanted").alias("wanted"), F.max("n_jobs").alias("n_jobs"), F.max("gross_income").alias("gross_income"),
        F.max("move").alias("move"))
    so_far = Window.partitionBy("person_id").orderBy("year")
    return by_year.withColumn("move", F.last("move", ignorenulls=True).over(so_far)).where("wanted > 0").select(
        "person_id", "year", F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"), "gross_income",
        F.col("move.municipality").alias("municipality"))


def person_year_panel(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Every person in every year with an income release: number of jobs, gross income, municipality."""
    ws = event_lake(spark, folder, ["JOB_START", "INCOME", "MOVE_IN"], lake)
    current = releases.current_releases(mf.ensure(ws), "INKOMENTAB")
    years = sorted(r[0] for r in current.select(F.year("ref_period")).distinct().collect())
    person = F.col("PERSON_ID").alias("person_id")
    jobs = events_of(ws, "JOB_START").select(
        person, F.substring("RELEASE", 1, 4).cast("int").alias("year"), F.col("RELATIONS.JOB_ID").alias("job_id"))
    income = events_of(ws, "INCOME").select(person, F.year("DATE").alias("year"), F.col("NOTE.INKBRUTO").alias("amount"))
    moves = events_of(ws, "MOVE_IN").select(
        person, F.col("DATE").alias("date"), F.col("NOTE.GEMEENTE").alias("municipality"))
    return person_years(ws.tables.table("persons"), years, jobs, income, moves)


def flows(jobs: DataFrame) -> DataFrame:
    """Moves between employers, from ``person_id, date, company_id`` of the start of each job.

    Each person's starts are put in order of date, then company. Two neighbours with different
    companies are a move in the year of the later one. Rows with a NULL are left out, and
    repeated ones count once.
    """
    starts = jobs.dropna(subset=["person_id", "date", "company_id"]).select("person_id", "date", "company_id").distinct()
    moves = with_previous(starts, "person_id", ["date", "company_id"]).where("previous.company_id != company_id")
    per_person = moves.groupBy(F.col("previous.company_id").alias("from_company"), F.col("company_id").alias("to_company"),
                               F.year("date").alias("year"), "person_id").agg(F.count("*").alias("n"))
    return per_person.groupBy("from_company", "to_company", "year").agg(
        F.sum("n").alias("n_moves"), F.count("*").alias("n_persons"))


def employer_flows(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """How often linked people moved from one employer to another, for each year."""
    starts = events_of(event_lake(spark, folder, ["JOB_START"], lake), "JOB_START")
    return flows(starts.where(F.col("PERSON_ID") != UNLINKED_PERSON).select(
        F.col("PERSON_ID").alias("person_id"), F.col("DATE").alias("date"),
        F.col("RELATIONS.COMPANY_ID").alias("company_id")))


def coverage(persons: DataFrame, converted: DataFrame, events: DataFrame) -> DataFrame:
    """For each ``EVENT, source_filename`` of ``converted``, how many ``persons`` have no row in ``events``.

    ``events`` holds ``EVENT, source_filename, person_id``. All event types and releases are
    counted in one pass. Those without events are listed too.
    """
    n_persons = persons.count()
    seen = events.where("person_id is not null").distinct().join(persons.select("person_id"), "person_id") \
        .groupBy("EVENT", "source_filename").agg(F.count("*").alias("n"))
    return converted.join(seen, ["EVENT", "source_filename"], "left").select(
        "EVENT", "source_filename", F.lit(n_persons).cast("long").alias("n_persons"),
        (F.lit(n_persons) - F.coalesce("n", F.lit(0))).alias("n_without"))


def event_person_coverage(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """People of the person table without an event, for each event type and release."""
    ws = event_lake(spark, folder, list(SOURCES), lake)
    parts = []
    for event in SOURCES:
        rows = events_of(ws, event)
        person = F.col("PERSON_ID")
        if event == "KIN_TIE":
            rows, person = rows.where(F.col("PERSON_ID.KEY1") == "R"), F.col("PERSON_ID.KEY0")
        parts.append(rows.select("EVENT", "source_filename", person.alias("person_id")))
    converted = ws.lineage.read().where(F.col("event_name").isin(*SOURCES)) \
        .select(F.col("event_name").alias("EVENT"), "source_filename")
    return coverage(ws.tables.table("persons"), converted, reduce(DataFrame.unionByName, parts))


# Reference SQL (DuckDB) over the raw tables --------------------------------------------

STARTS_CTE = CURRENT_CTE + r""",
starts AS (
    SELECT c.source_filename, CAST(trim(j.RINPERSOON) AS BIGINT) AS person_id, CAST(trim(j.BEID) AS BIGINT) AS company_id,
           CAST(trim(j.BaanNr) AS BIGINT) AS job_id, year(c.ref_period) AS release_year,
           CAST(try_strptime(CASE WHEN regexp_matches(trim(j.DatumAanvangBaan), '^\d{8}$')
                             THEN trim(j.DatumAanvangBaan) END, '%Y%m%d') AS DATE) AS start_date
    FROM job_spells j JOIN current c ON j.source_file = c.source_path || '/' || c.source_filename
    WHERE j.RINPERSOONS = 'R' AND c.dataset = 'WERKBAANTAB'
)"""

EMPLOYER_FLOWS_SQL = "WITH " + STARTS_CTE + """,
once AS (
    SELECT DISTINCT person_id, start_date, company_id FROM starts
    WHERE start_date IS NOT NULL AND company_id IS NOT NULL AND person_id <> 0
),
pairs AS (
    SELECT *, lag(company_id) OVER (PARTITION BY person_id ORDER BY start_date, company_id) AS from_company FROM once
)
SELECT from_company, company_id AS to_company, CAST(year(start_date) AS INTEGER) AS year,
       count(*) AS n_moves, count(DISTINCT person_id) AS n_persons
FROM pairs WHERE from_company <> company_id GROUP BY ALL"""

PERSON_YEAR_PANEL_SQL = "WITH " + STARTS_CTE + r""",
income AS (
    SELECT year(c.ref_period) AS year, CAST(trim(i.RINPERSOON) AS BIGINT) AS person_id,
           max(CAST(i.InkBruto AS FLOAT)) AS amount
    FROM income_years i JOIN current c ON i.source_file = c.source_path || '/' || c.source_filename
    WHERE i.RINPERSOONS = 'R' AND NOT isnan(i.InkBruto) AND i.InkBruto NOT IN (9999999999, 9999999998)
    GROUP BY ALL
),
moves AS (
    SELECT CAST(trim(a.RINPERSOON) AS BIGINT) AS person_id, a.Gemeente AS municipality,
           CAST(try_strptime(CASE WHEN regexp_matches(trim(a.DatumAanvangAdres), '^\d{8}$')
                             THEN trim(a.DatumAanvangAdres) END, '%Y%m%d') AS DATE) AS date
    FROM address_spells a
    WHERE a.source_file = (SELECT source_path || '/' || source_filename FROM current WHERE dataset = 'ADRESHISTBUS'
                           ORDER BY ref_period DESC, version DESC NULLS LAST, source_filename LIMIT 1)
),
panel AS (
    SELECT person_id, year FROM persons,
           (SELECT DISTINCT CAST(year(ref_period) AS INTEGER) AS year FROM current WHERE dataset = 'INKOMENTAB')
),
lived AS (
    SELECT p.person_id, p.year, m.municipality FROM panel p
    JOIN moves m ON m.person_id = p.person_id AND m.date <= make_date(p.year, 12, 31)
    QUALIFY row_number() OVER (PARTITION BY p.person_id, p.year ORDER BY m.date DESC, m.municipality DESC NULLS LAST) = 1
),
jobs AS (
    SELECT person_id, release_year AS year, count(DISTINCT job_id) AS n FROM starts
    WHERE start_date IS NOT NULL GROUP BY ALL
)
SELECT p.person_id, p.year, coalesce(j.n, 0) AS n_jobs, i.amount AS gross_income, l.municipality
FROM panel p LEFT JOIN jobs j USING (person_id, year) LEFT JOIN income i USING (person_id, year)
LEFT JOIN lived l USING (person_id, year)"""
