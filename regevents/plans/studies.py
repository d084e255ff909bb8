"""Study designs on register data: careers, income mobility between generations, and matched controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import casts, dates
from ..operators.numbering import count_lower, number_within
from ..sources.storage import written
from . import profiles as pr
from .cohorts import UNLINKED_PERSON
from .manifest import CURRENT_CTE
from .silver import events_of
from .stored import event_lake
from .workspace import open_workspace

#: The end date of a job that still runs.
RUNNING = "88888888"
BIRTH_DATE_FORMAT = "%d-%m-%Y"
#: What the second part of a dwelling's key says about institutions.
INSTITUTION = "I"


def unbroken_periods(spells: DataFrame) -> DataFrame:
    """``person_id, start_date, end_date, n_days, n_jobs``: runs of days that the person's spells cover.

    ``spells`` holds ``person_id, first_day, last_day, job_id``; both days are included. Spells that touch or
    overlap are one run. Those without a person or a day, or that end before they start, are ignored,
    and repeated ones change nothing. A NULL job covers days but isn't counted.

    Runs are found on the last day reached from each first day. However many spells a person has,
    that is at most one row for each day of the calendar.
    """
    # Both uses below start from this aggregate, so its shuffle is done once.
    reach = spells.where("person_id is not null and first_day <= last_day") \
        .groupBy("person_id", "first_day", "job_id").agg(F.max("last_day").alias("last_day"))
    by_day = reach.groupBy("person_id", "first_day").agg(F.max("last_day").alias("last_day"))
    in_order = Window.partitionBy("person_id").orderBy("first_day")
    covered = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = covered.isNull() | (F.col("first_day") > F.date_add(covered, 1))
    placed = by_day.withColumn("opens", F.when(opens, F.col("first_day"))) \
        .withColumn("start_date", F.last("opens", ignorenulls=True).over(in_order))
    runs = placed.groupBy("person_id", "start_date").agg(F.max("last_day").alias("end_date"))
    jobs = reach.where("job_id is not null").join(placed.select("person_id", "first_day", "start_date"), ["person_id", "first_day"]) \
        .groupBy("person_id", "start_date").agg(F.count_distinct("job_id").alias("n_jobs"))
    return runs.join(jobs, ["person_id", "start_date"], "left").select(
        "person_id", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("n_days"),
        F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"))


def employment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken periods of employment of each linked person, over all current job releases.

    A job that still runs lasts to the end of its release's year.
    """
    ws = open_workspace(spark, folder)
    files = pr.current_files(ws, "WERKBAANTAB").select("source_file", F.year("ref_period").alias("year"))
    rows = ws.tables.rows_of("WERKBAANTAB").where("RINPERSOONS = 'R'").join(files, "source_file")
    still_runs = dates.strip_space(F.col("DatumEindeBaan")) == RUNNING
    spells = rows.select(
        casts.strict_bigint("RINPERSOON", "RINPERSOON").alias("person_id"),
        dates.parse_date("DatumAanvangBaan", "%Y%m%d").alias("first_day"),
        F.when(still_runs, F.make_date("year", F.lit(12), F.lit(31)))
        .otherwise(dates.parse_date("DatumEindeBaan", "%Y%m%d")).alias("last_day"),
        casts.strict_bigint("BaanNr", "BaanNr").alias("job_id"))
    return unbroken_periods(spells.where(F.col("person_id") != UNLINKED_PERSON)).withColumnRenamed("person_id", "PERSON_ID")


def mobility(persons: DataFrame, income: DataFrame) -> DataFrame:
    """How children of each fifth of parental income spread over the fifths of their own generation.

    ``persons`` holds ``person_id, birth_date, mother_id, father_id``, once for each person, and ``income``
    holds ``person_id, date, amount``. A person's latest known amount counts, of several on one date the
    highest. Fifths are cut within a year of birth by the share of children with a lower
    amount, so equal amounts share a fifth. Children need an own income and a parent with one.
    """
    latest = income.where("person_id is not null and amount is not null").groupBy("person_id") \
        .agg(F.max(F.struct("date", F.col("amount").cast("double").alias("amount"))).alias("latest")) \
        .select("person_id", F.col("latest.amount").alias("amount"))
    born = persons.where("birth_date is not null")
    parents = born.select("person_id", F.explode(F.array("mother_id", "father_id")).alias("parent")).where("parent is not null") \
        .join(latest.select(F.col("person_id").alias("parent"), "amount"), "parent") \
        .groupBy("person_id").agg(F.sum("amount").alias("parental"))
    children = born.select("person_id", F.year("birth_date").alias("birth_year")).join(latest, "person_id").join(parents, "person_id") \
        .select("birth_year", F.col("amount").alias("own"), "parental")
    # Both ranks and the table itself read these rows, so they are stored.
    children = written(children.groupBy("birth_year", "own", "parental").agg(F.count("*").alias("n")), "incomes")
    for value, name in (("own", "child_fifth"), ("parental", "parent_fifth")):
        ranks = count_lower(children, "birth_year", value, "n")
        fifth = F.expr("int(1 + 5 * n_lower div n_group)")
        children = children.join(ranks.select("birth_year", value, fifth.alias(name)), ["birth_year", value])
    cells = children.groupBy("birth_year", "parent_fifth", "child_fifth").agg(F.sum("n").alias("n_children"))
    all_of = F.sum("n_children").over(Window.partitionBy("birth_year", "parent_fifth"))
    return cells.withColumn("share", F.col("n_children") / all_of)


def with_birth_date(persons: DataFrame) -> DataFrame:
    return persons.withColumn("birth_date", dates.parse_date("birth_date", BIRTH_DATE_FORMAT))


def income_mobility(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Income mobility between generations, for each year of birth."""
    ws = event_lake(spark, folder, ["INCOME"], lake)
    income = events_of(ws, "INCOME").select(
        F.col("PERSON_ID").alias("person_id"), F.col("DATE").alias("date"), F.col("NOTE.INKBRUTO").alias("amount"))
    return mobility(with_birth_date(ws.tables.table("persons")), income)


def match(people: DataFrame, alike: list[str]) -> DataFrame:
    """Pair each case with a person of its own who is ``alike`` but no case; NULL once none is left.

    ``people`` holds ``person_id, index_date`` and the columns ``alike``, once for each person; cases have an
    ``index_date``. Both sides of a group are put in an order drawn from the ids, and equal places are
    a pair. So ids that follow age or region don't decide, and the order of the rows doesn't either.
    """
    marked = people.withColumn("is_case", F.col("index_date").isNotNull())
    placed = number_within(marked, [*alike, "is_case"], [F.xxhash64("person_id")], ["person_id"], "place")
    cases = placed.where("is_case").select(F.col("person_id").alias("case_id"), "index_date", *alike, "place")
    controls = placed.where("not is_case").select(*alike, "place", F.col("person_id").alias("control_id"))
    return cases.join(controls, [*alike, "place"], "left").select("case_id", "index_date", *alike, "control_id")


def matched_controls(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """People who moved into an institution, each with someone of the same sex and year of birth who never did."""
    ws = event_lake(spark, folder, ["MOVE_IN"], lake)
    into = F.col("RELATIONS.DWELLING_ID.KEY1") == INSTITUTION
    moved = events_of(ws, "MOVE_IN").groupBy(F.col("PERSON_ID").alias("person_id")).agg(F.min(F.when(into, F.col("DATE"))).alias("index_date"))
    persons = with_birth_date(ws.tables.table("persons")).where("sex is not null and birth_date is not null")
    people = persons.select("person_id", "sex", F.year("birth_date").alias("birth_year")).join(moved, "person_id")
    return match(people, ["sex", "birth_year"])


# Reference SQL (DuckDB) over the raw tables --------------------------------------------

EMPLOYMENT_PERIODS_SQL = "WITH " + CURRENT_CTE + r""",
spells AS (
    SELECT DISTINCT CAST(trim(j.RINPERSOON) AS BIGINT) AS person_id, CAST(trim(j.BaanNr) AS BIGINT) AS job_id,
           CAST(try_strptime(CASE WHEN regexp_matches(trim(j.DatumAanvangBaan), '^\d{8}$')
                             THEN trim(j.DatumAanvangBaan) END, '%Y%m%d') AS DATE) AS first_day,
           CASE WHEN trim(j.DatumEindeBaan) = '88888888' THEN make_date(year(c.ref_period), 12, 31)
                ELSE CAST(try_strptime(CASE WHEN regexp_matches(trim(j.DatumEindeBaan), '^\d{8}$')
                                       THEN trim(j.DatumEindeBaan) END, '%Y%m%d') AS DATE) END AS last_day
    FROM job_spells j JOIN current c ON j.source_file = c.source_path || '/' || c.source_filename
    WHERE j.RINPERSOONS = 'R' AND c.dataset = 'WERKBAANTAB'
),
marked AS (
    SELECT *, coalesce(first_day > 1 + max(last_day) OVER (PARTITION BY person_id ORDER BY first_day, last_day, job_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM spells WHERE person_id <> 0 AND first_day <= last_day
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY person_id ORDER BY first_day, last_day, job_id ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT person_id AS PERSON_ID, min(first_day) AS start_date, max(last_day) AS end_date,
       CAST(max(last_day) - min(first_day) + 1 AS INTEGER) AS n_days, count(DISTINCT job_id) AS n_jobs
FROM numbered GROUP BY person_id, run"""

INCOME_MOBILITY_SQL = "WITH " + CURRENT_CTE + r""",
latest AS (
    SELECT CAST(trim(i.RINPERSOON) AS BIGINT) AS person_id, CAST(CAST(i.InkBruto AS FLOAT) AS DOUBLE) AS amount
    FROM income_years i JOIN current c ON i.source_file = c.source_path || '/' || c.source_filename
    WHERE c.dataset = 'INKOMENTAB' AND i.RINPERSOONS = 'R' AND NOT isnan(i.InkBruto) AND i.InkBruto NOT IN (9999999999, 9999999998)
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY year(c.ref_period) DESC, amount DESC) = 1
),
children AS (
    SELECT year(try_strptime(trim(p.birth_date), '%d-%m-%Y')) AS birth_year, own.amount AS own,
           coalesce(m.amount, 0) + coalesce(f.amount, 0) AS parental
    FROM persons p JOIN latest own USING (person_id)
    LEFT JOIN latest m ON m.person_id = p.mother_id LEFT JOIN latest f ON f.person_id = p.father_id
    WHERE regexp_full_match(trim(p.birth_date), '\d{2}-\d{2}-\d{4}') AND try_strptime(trim(p.birth_date), '%d-%m-%Y') IS NOT NULL
      AND (m.amount IS NOT NULL OR f.amount IS NOT NULL)
),
fifths AS (
    SELECT birth_year,
           1 + 5 * (rank() OVER (PARTITION BY birth_year ORDER BY parental) - 1) // count(*) OVER (PARTITION BY birth_year) AS parent_fifth,
           1 + 5 * (rank() OVER (PARTITION BY birth_year ORDER BY own) - 1) // count(*) OVER (PARTITION BY birth_year) AS child_fifth
    FROM children
),
cells AS (SELECT birth_year, parent_fifth, child_fifth, count(*) AS n FROM fifths GROUP BY ALL)
SELECT CAST(birth_year AS INTEGER) AS birth_year, CAST(parent_fifth AS INTEGER) AS parent_fifth,
       CAST(child_fifth AS INTEGER) AS child_fifth, n AS n_children, n / sum(n) OVER (PARTITION BY birth_year, parent_fifth) AS share
FROM cells"""
