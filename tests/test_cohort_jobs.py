"""Per-person event counts, kin income and lineage drift, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from regevents.plans import analysis

TIES_SCHEMA = "PERSON bigint, PERSON_KIND string, RELATIVE bigint, RELATIVE_KIND string, YEAR int"
INCOME_SCHEMA = "RELATIVE bigint, YEAR int, INKBRUTO double"


def _brute_kin_income(ties: list[tuple], income: list[tuple]) -> dict:
    links = {t for t in ties}
    per_rel: dict[tuple, list] = {}
    for rel, year, amount in income:
        per_rel.setdefault((rel, year), []).append(amount)
    out: dict[tuple, list] = {}
    for person, kind, rel, rel_kind, year in links:
        acc = out.setdefault((person, kind, year), [0, 0, None])
        if rel is not None:
            acc[0] += 1
        amounts = [a for a in per_rel.get((rel, year), []) if a is not None] if rel_kind == "R" else []
        if amounts:
            acc[1] += 1
            acc[2] = (acc[2] or 0.0) + sum(amounts)
    return {k: tuple(v) for k, v in out.items()}


def test_kin_income_matches_brute_force_with_odd_rows(spark):
    ties = [
        (1, "R", 10, "R", 2020), (1, "R", 11, "R", 2020),
        (1, "R", 10, "R", 2020),          # the same tie twice counts once
        (1, "R", 12, "B", 2020),          # a relative outside the register has no income
        (1, "R", 10, "R", 2021),          # the relative's income of another year
        (2, "R", None, None, 2020),       # a tie without a relative
        (3, "B", 10, "R", 2020),
        (4, "R", 13, "R", 2020),          # a relative with no income row
        (None, "R", 11, "R", 2020),
    ]
    income = [
        (10, 2020, 100.0), (10, 2020, 50.0),   # two income rows of one relative in a year
        (10, 2021, 70.0), (11, 2020, None), (11, 2021, 5.0), (12, 2020, 999.0),
    ]
    got = analysis.kin_income(spark.createDataFrame(ties, TIES_SCHEMA),
                              spark.createDataFrame(income, INCOME_SCHEMA)).collect()
    got = {(r["PERSON"], r["PERSON_KIND"], r["YEAR"]): (r["n_relatives"], r["n_relatives_with_income"], r["kin_income"])
           for r in got}
    assert got == _brute_kin_income(ties, income)
    assert got[(1, "R", 2020)] == (3, 1, 150.0)


def test_kin_income_with_one_hot_relative(spark):
    ties = [(p, "R", 7, "R", 2022) for p in range(3000)] + [(p, "R", p + 5000, "R", 2022) for p in range(1000)]
    income = [(7, 2022, 1.5)] + [(p + 5000, 2022, float(p)) for p in range(0, 1000, 2)]
    got = analysis.kin_income(spark.createDataFrame(ties, TIES_SCHEMA),
                              spark.createDataFrame(income, INCOME_SCHEMA)).toPandas()
    expect = _brute_kin_income(ties, income)
    assert len(got) == len(expect)
    for r in got.itertuples():
        n, n_inc, total = expect[(r.PERSON, r.PERSON_KIND, r.YEAR)]
        assert (r.n_relatives, r.n_relatives_with_income) == (n, n_inc)
        assert (pd.isna(r.kin_income) and total is None) or r.kin_income == total


def test_event_counts_match_brute_force(spark):
    d = dt.date
    rows = [
        (1, "JOB_START", d(2020, 1, 5)), (1, "JOB_START", d(2019, 3, 1)), (1, "JOB_START", d(2019, 3, 1)),
        (1, "INCOME", d(2020, 1, 1)), (2, "JOB_END", None), (2, "JOB_END", d(2021, 6, 30)),
        (None, "MOVE_IN", d(2018, 2, 2)), (None, "MOVE_IN", d(2017, 2, 2)),
    ]
    df = spark.createDataFrame(rows, "PERSON_ID bigint, EVENT string, DATE date")
    got = {(r["PERSON_ID"], r["EVENT"]): (r["n_events"], r["first_date"], r["last_date"])
           for r in analysis.event_counts(df).collect()}
    pdf = pd.DataFrame(rows, columns=["PERSON_ID", "EVENT", "DATE"]).astype({"PERSON_ID": "Int64"})
    expect = {}
    for (pid, event), g in pdf.groupby(["PERSON_ID", "EVENT"], dropna=False):
        dates = [x for x in g.DATE if x is not None]
        expect[(None if pd.isna(pid) else int(pid), event)] = (len(g), min(dates), max(dates))
    assert got == expect


def test_person_event_counts_agree_with_the_timeline(spark, small):
    counts = analysis.person_event_counts(spark, small)
    assert counts.columns == ["PERSON_ID", "EVENT", "n_events", "first_date", "last_date"]
    per_person = counts.where("PERSON_ID IS NOT NULL").groupBy("PERSON_ID").sum("n_events").toPandas() \
        .set_index("PERSON_ID")["sum(n_events)"].to_dict()
    timeline = analysis.person_timeline(spark, small).select("PERSON_ID", "n_events").distinct().toPandas() \
        .set_index("PERSON_ID")["n_events"].to_dict()
    assert per_person == timeline
    assert counts.where("first_date > last_date").count() == 0


def test_kin_income_by_year_has_one_row_per_person_and_year(spark, odd):
    out = analysis.kin_income_by_year(spark, odd)
    assert out.columns == ["PERSON", "PERSON_KIND", "YEAR", "n_relatives", "n_relatives_with_income", "kin_income"]
    n = out.count()
    assert n > 0
    assert out.select("PERSON", "PERSON_KIND", "YEAR").distinct().count() == n
    assert out.where("n_relatives_with_income > n_relatives").count() == 0


def test_note_type_changes_against_the_previous_release(spark):
    from regevents.model import LINEAGE_SCHEMA

    def rec(event, name, types, dropped):
        return (event, "/raw", name, None, None, None, None, None, None, dropped, types, None)

    rows = [
        rec("JOB_START", "WERKBAANTAB2019V1.sav", {"LOON": "continuous", "SECT": "categorical"}, ["X"]),
        rec("JOB_START", "WERKBAANTAB2020V1.sav", {"LOON": "categorical", "UREN": "continuous"}, ["X"]),
        rec("JOB_START", "WERKBAANTAB2018V2.sav", {"LOON": "continuous", "SECT": "categorical"}, None),
        rec("JOB_START", "WERKBAANTAB2020V2.sav", {"LOON": "categorical", "UREN": "continuous"}, ["X"]),
        rec("INCOME", "INKOMENTAB2021V1.sav", {}, []),
    ]
    got = {(r["event_name"], r["source_filename"]): r.asDict()
           for r in analysis.note_type_changes(spark.createDataFrame(rows, LINEAGE_SCHEMA)).collect()}
    first = got[("JOB_START", "WERKBAANTAB2018V2.sav")]
    assert first["previous_filename"] is None and not first["drift"]
    second = got[("JOB_START", "WERKBAANTAB2019V1.sav")]
    assert second["previous_filename"] == "WERKBAANTAB2018V2.sav"
    assert (second["added"], second["removed"], second["reclassified"]) == ([], [], [])
    assert second["dropped_changed"] and second["drift"]
    third = got[("JOB_START", "WERKBAANTAB2020V1.sav")]
    assert third["previous_filename"] == "WERKBAANTAB2019V1.sav"
    assert (third["added"], third["removed"], third["reclassified"]) == (["UREN"], ["SECT"], ["LOON"])
    assert not third["dropped_changed"] and third["drift"]
    last = got[("JOB_START", "WERKBAANTAB2020V2.sav")]
    assert last["previous_filename"] == "WERKBAANTAB2020V1.sav" and not last["drift"]
    assert got[("INCOME", "INKOMENTAB2021V1.sav")]["previous_filename"] is None


def test_lineage_drift_has_one_row_per_converted_release(spark, small):
    out = analysis.lineage_drift(spark, small)
    assert out.columns == ["event_name", "source_filename", "previous_filename", "added", "removed",
                           "reclassified", "dropped_changed", "drift"]
    n = out.count()
    assert n > 0 and out.select("event_name", "source_filename").distinct().count() == n
    firsts = out.where("previous_filename IS NULL").groupBy("event_name").count().collect()
    assert all(r["count"] == 1 for r in firsts)
