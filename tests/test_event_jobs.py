"""Bronze and silver jobs over the small tables, checked against brute-force pandas answers."""

from __future__ import annotations

import re
from datetime import datetime

import pandas as pd
import pytest

from regevents.model import EventSpec
from regevents.plans import analysis, bronze, manifest, silver


@pytest.fixture(scope="module")
def job_rows(small) -> pd.DataFrame:
    return pd.read_parquet(f"{small}/job_spells.parquet")


@pytest.fixture(scope="module")
def current_job_files(spark, small) -> set[str]:
    cur = manifest.latest_version(spark, small).where("source_filename LIKE 'WERKBAANTAB%'")
    return {f"{r['source_path']}/{r['source_filename']}" for r in cur.collect()}


def _dates(text: pd.Series) -> pd.Series:
    t = text.str.strip()
    shaped = t.where(t.str.fullmatch(r"\d{8}").fillna(False).astype(bool))
    return pd.to_datetime(shaped, format="%Y%m%d", errors="coerce").dt.date


def test_bronze_form_keeps_every_row_and_nulls_declared_missing(spark, small, job_rows):
    out = bronze.bronze_ingest_jobs(spark, small)
    assert out.columns[0] == "source_file"
    assert all(c == c.upper() for c in out.columns[1:])
    assert out.count() == len(job_rows)
    cols = pd.read_parquet(f"{small}/file_columns.parquet")
    ranges = cols[(cols.original_variable == "Loon") & cols.missing_ranges.notna()]
    declared = {r.source_file: [(m["lo"], m["hi"]) for m in r.missing_ranges] for r in ranges.itertuples()}

    def missing(row) -> bool:
        return any(lo <= row.Loon <= hi for lo, hi in declared.get(row.source_file, []))

    expect_null = int(job_rows.Loon.isna().sum()) + int(job_rows.dropna(subset=["Loon"]).apply(missing, axis=1).sum())
    assert out.where("LOON IS NULL").count() == expect_null


def test_job_start_events_match_registered_dated_rows(spark, small, job_rows, current_job_files):
    out = silver.silver_job_start(spark, small)
    assert out.columns == ["source_filename", "PERSON_ID", "EVENT", "DATE", "RELATIONS", "NOTE"]
    got = out.groupBy("source_filename").count().toPandas().set_index("source_filename")["count"].to_dict()
    rows = job_rows[job_rows.source_file.isin(current_job_files) & (job_rows.RINPERSOONS == "R")].copy()
    rows["DATE"] = _dates(rows.DatumAanvangBaan)
    rows = rows[rows.DATE.notna()]
    expect = rows.groupby(rows.source_file.str.rsplit("/", n=1).str[1]).size().to_dict()
    assert got == expect
    assert out.where("EVENT <> 'JOB_START' OR DATE IS NULL").count() == 0
    first = rows.sort_values(["source_file", "DATE"]).iloc[0]
    assert out.where(f"PERSON_ID = {int(first.RINPERSOON)}").count() >= 1


def test_job_spells_pair_each_start_with_later_ends(spark, small):
    starts = silver.silver_job_start(spark, small).selectExpr(
        "source_filename", "PERSON_ID", "RELATIONS.JOB_ID AS JOB_ID", "DATE").toPandas().drop_duplicates()
    ends = silver.silver_job_end(spark, small).selectExpr(
        "source_filename", "PERSON_ID", "RELATIONS.JOB_ID AS JOB_ID", "DATE").toPandas().drop_duplicates()
    starts = starts.dropna(subset=["PERSON_ID", "JOB_ID"])
    ends = ends.dropna(subset=["PERSON_ID", "JOB_ID"])
    m = starts.merge(ends, on=["source_filename", "PERSON_ID", "JOB_ID"], suffixes=("_s", "_e"))
    m = m[m.DATE_e >= m.DATE_s]
    expect = sorted((r.source_filename, int(r.PERSON_ID), int(r.JOB_ID), r.DATE_s, r.DATE_e,
                     (r.DATE_e - r.DATE_s).days) for r in m.itertuples())
    got = sorted(tuple(r) for r in analysis.job_spells_paired(spark, small).collect())
    assert got == expect


def test_person_timeline_numbers_each_person_in_date_order(spark, small):
    t = analysis.person_timeline(spark, small).toPandas()
    assert t.PERSON_ID.notna().all()
    for _, g in t.groupby("PERSON_ID"):
        g = g.sort_values("seq")
        assert list(g.seq) == list(range(1, len(g) + 1))
        assert (g.n_events == len(g)).all()
        keys = list(zip(g.DATE, g.EVENT, g.source_filename))
        assert keys == sorted(keys)


def test_event_date_range_spans_all_event_types(spark, small):
    out = {r["EVENT"]: r for r in analysis.event_date_range(spark, small).collect()}
    assert {"JOB_START", "JOB_END"} <= set(out)
    for r in out.values():
        assert r["first_date"] <= r["last_date"] and r["n_events"] > 0


def test_silver_job_start_runs_on_odd_tables(spark, odd):
    out = silver.silver_job_start(spark, odd)
    assert out.where("DATE IS NULL").count() == 0
    assert re.match(r"^WERKBAANTAB", out.first()["source_filename"])


def test_release_that_loses_dates_is_left_out_alone(spark):
    """Made-up releases: of five rows, all are dated in the first and four (exactly 80%) in the second."""
    dated = [("2020", i, "20200105") for i in range(5)]
    lossy = [("2021", i, "20210105" if i else "unknown") for i in range(5)]
    rows = spark.createDataFrame([(f"/raw/{year}.sav", i, date, 1.5) for year, i, date in dated + lossy],
                                 "source_file string, ID bigint, DAY string, PAY double")
    header = [silver.VarInfo("ID", "double", None, "ID"), silver.VarInfo("DAY", "string", None, "DAY"),
              silver.VarInfo("PAY", "double", None, "PAY")]
    releases = [silver.ReleaseInfo(f"/raw/{year}.sav", f"{year}.sav", datetime(year, 1, 1), 1, None, header)
                for year in (2020, 2021)]
    spec = EventSpec(event_name="PAID", dataset="PAY", primary_entity="person", primary_key=("ID",),
                     event_time_col="DAY", event_time_fmt="%Y%m%d")

    found = silver.convert(rows, releases, [spec], isolate=True)
    events = found.events["PAID"].toPandas()
    assert sorted(events.PERSON_ID) == [0, 1, 2, 3, 4] and set(events.source_filename) == {"2020.sav"}
    assert list(found.skipped["PAID"]) == ["/raw/2021.sav"]
    assert "4 of 5 rows dated" in found.skipped["PAID"]["/raw/2021.sav"][1]
    with pytest.raises(silver.DateLossError, match="2021.sav"):
        silver.convert(rows, releases, [spec])
    assert "PAID" not in silver.convert(rows.where("source_file like '%2021%'"), releases[1:], [spec],
                                        isolate=True).events


def test_event_table_reads_releases_of_differing_types_and_reports_a_missing_one(spark, tmp_path):
    for release, note in (("2020-01", "1.5d"), ("2021-01", "'a'")):
        spark.sql(f"SELECT 1L PERSON_ID, DATE'2020-01-01' DATE, NULL RELATIONS, named_struct('PAY', {note}) NOTE, "
                  "'file' source_filename").selectExpr("PERSON_ID", "DATE", "CAST(RELATIONS AS INT) RELATIONS", "NOTE",
                                                       "source_filename").write.parquet(
            f"{tmp_path}/events/EVENT=PAID/RELEASE={release}")
    found = silver.read_events(spark, f"{tmp_path}/events")
    assert {(r["RELEASE"], r["NOTE"]["PAY"]) for r in found.collect()} == {("2020-01", "1.5"), ("2021-01", "a")}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        silver.read_events(spark, f"{tmp_path}/none")
