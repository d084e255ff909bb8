"""Families, panels, employer flows and coverage against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regevents.operators.components import components
from regevents.plans import cohorts, history, stored


def union_find(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_components_equal_union_find(spark):
    draw = random.Random(2)
    chain = list(range(1000, 1400))
    draw.shuffle(chain)
    pairs = list(zip(chain, chain[1:]))
    pairs += [(5000, x) for x in range(5001, 8000)]
    pairs += [(20, 21), (21, 22), (22, 20), (20, 21), (30, 30), (31, 31), (31, 32), (None, 40), (41, None)]
    pairs += [(draw.randint(10_000, 10_800), draw.randint(10_000, 10_800)) for _ in range(500)]
    draw.shuffle(pairs)
    found = components(spark.createDataFrame(pairs, "a long, b long").repartition(7))
    assert {r.node: r.component for r in found.collect()} == union_find(pairs)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_families_of_the_newest_release(spark, odd):
    rows = cohorts.kin_families(spark, odd).collect()
    ws = stored.event_lake(spark, odd, ["KIN_TIE"])
    ties = cohorts.events_of(ws, "KIN_TIE").collect()
    newest = max(t.RELEASE for t in ties)
    pairs = [(t.PERSON_ID.KEY0, t.RELATIONS.PERSON_ID.KEY0) for t in ties if t.RELEASE == newest
             and t.PERSON_ID.KEY1 == "R" and t.RELATIONS.PERSON_ID.KEY1 == "R"]
    expect = union_find(pairs)
    sizes = Counter(expect.values())
    assert {tuple(r) for r in rows} == {(p, f, sizes[f]) for p, f in expect.items()}
    assert len(rows) == len(expect) > 0


def test_flows_follow_neighbours_in_order(spark):
    draw = random.Random(1)
    day = dt.date(2019, 11, 1)
    # Person 1 holds most rows, so their jobs lie in several partitions.
    rows = [(draw.choice([1, 1, 1, 1, 2, 3, 4, None]), day + dt.timedelta(draw.randint(0, 400)),
             draw.choice([10, 11, 12, 13, None])) for _ in range(4000)]
    talks = defaultdict(set)
    for p, d, c in rows:
        if p is not None and c is not None:
            talks[p].add((d, c))
    moves, people = Counter(), defaultdict(set)
    for p, jobs in talks.items():
        jobs = sorted(jobs)
        for (_, a), (d, b) in zip(jobs, jobs[1:]):
            if a != b:
                moves[a, b, d.year] += 1
                people[a, b, d.year].add(p)
    found = cohorts.flows(spark.createDataFrame(rows, "person_id long, date date, company_id long").repartition(6))
    assert {tuple(r) for r in found.collect()} == {(*k, n, len(people[k])) for k, n in moves.items()}


def test_panel_takes_the_latest_address_up_to_each_year(spark):
    day = dt.date
    persons = spark.createDataFrame([(1, "M"), (2, "V"), (3, None)], "person_id long, sex string")
    jobs = spark.createDataFrame([(1, 2020, 7), (1, 2020, 7), (1, 2020, 8), (1, 2021, None), (9, 2020, 1), (None, 2020, 1)],
                                 "person_id long, year int, job_id long")
    income = spark.createDataFrame([(1, 2020, 5.0), (1, 2020, 9.0), (2, 2021, None), (9, 2020, 1.0)],
                                   "person_id long, year int, amount float")
    moves = spark.createDataFrame([
        (1, day(2001, 5, 1), "0001"), (1, day(2020, 12, 31), "0002"), (1, day(2020, 12, 31), "0003"),
        (1, day(2020, 12, 31), None), (1, day(2022, 1, 1), "0009"), (2, day(2019, 1, 1), "0004"),
        (2, day(2021, 3, 3), None), (9, day(2001, 1, 1), "0001"), (1, None, "0008")],
        "person_id long, date date, municipality string")
    found = cohorts.person_years(persons, [2019, 2020, 2021], jobs, income, moves)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 2019, 0, None, "0001"), (1, 2020, 2, 9.0, "0003"), (1, 2021, 0, None, "0003"),
        (2, 2019, 0, None, "0004"), (2, 2020, 0, None, "0004"), (2, 2021, 0, None, None),
        (3, 2019, 0, None, None), (3, 2020, 0, None, None), (3, 2021, 0, None, None)]


def test_coverage_lists_releases_without_events(spark):
    persons = spark.createDataFrame([(i,) for i in range(5)], "person_id long")
    releases = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "x")], "EVENT string, source_filename string")
    events = spark.createDataFrame([("A", "x", 1), ("A", "x", 1), ("A", "x", 2), ("A", "x", 99), ("B", "x", None), ("B", "x", 0)],
                                   "EVENT string, source_filename string, person_id long")
    found = cohorts.coverage(persons, releases, events)
    assert sorted(tuple(r) for r in found.collect()) == [("A", "x", 5, 3), ("A", "y", 5, 5), ("B", "x", 5, 4)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coverage_of_all_event_types(spark, data_root, folder):
    path = str(data_root / folder)
    ws = stored.event_lake(spark, path, list(stored.SOURCES))
    people = {r.person_id for r in ws.tables.table("persons").collect()}
    seen = defaultdict(set)
    for event in stored.SOURCES:
        for r in cohorts.events_of(ws, event).select("source_filename", "PERSON_ID").collect():
            person = r.PERSON_ID if event != "KIN_TIE" else r.PERSON_ID.KEY0 if r.PERSON_ID.KEY1 == "R" else None
            seen[event, r.source_filename].add(person)
    found = {(r.EVENT, r.source_filename): (r.n_persons, r.n_without) for r in cohorts.event_person_coverage(spark, path).collect()}
    assert found == {k: (len(people), len(people - v)) for k, v in seen.items()}


def test_stored_tables_are_not_converted_again(spark, small, monkeypatch):
    cohorts.employer_flows(spark, small)
    monkeypatch.setattr(stored.sv, "run", None)
    assert cohorts.employer_flows(spark, small).count() > 0


def test_lost_spells_are_stored_with_the_release_that_lacks_them(spark, tmp_path):
    rows = [("a", None, 0, "8"), ("a", None, 1, "8"), ("a", None, 1, "1"), ("a", None, 2, "1"), ("b", "x", 0, "8"),
            ("c", "y", 1, "1"), ("b", "x", 2, None), ("a", None, 0, "8")]
    table = spark.createDataFrame(rows, "person string, place string, release int, end string")
    found = history.history_check(table, ["r0", "r1", "r2"], ["person", "place"], F.col("end") == "8", f"{tmp_path}/lost")
    assert sorted(tuple(r) for r in found.collect()) == [("r1", "r0", 2, 1, 1, 0), ("r2", "r1", 2, 1, 1, 1)]
    lost = spark.read.parquet(f"{tmp_path}/lost").collect()
    assert sorted(tuple(r) for r in lost) == [("b", "x", "r1"), ("c", "y", "r2")]
    alone = history.history_check(table, ["r0"], ["person", "place"], F.col("end") == "8", f"{tmp_path}/none")
    assert alone.count() == 0
