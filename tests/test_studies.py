"""Careers, income mobility, matched controls and frequency tables against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from regevents.operators.numbering import count_lower
from regevents.plans import frequencies, history, studies
from regevents.plans.silver import events_of
from regevents.plans.stored import SOURCES, event_lake

DAY = dt.date(2019, 12, 1)


def test_periods_are_the_runs_of_covered_days(spark):
    draw = random.Random(3)
    spells = []
    for _ in range(600):
        first = DAY + dt.timedelta(draw.randint(0, 300))
        spells.append((draw.choice([1, 1, 1, 2, 3, 4, 5, None]), first, first + dt.timedelta(draw.choice([-2, 0, 0, 1, 3])),
                       draw.choice([7, 8, 9, None])))
    spells += spells[:50] + [(6, None, DAY, 1), (6, DAY, None, 1), (7, DAY, DAY, None), (8, DAY, DAY, 1), (8, DAY + dt.timedelta(1), DAY + dt.timedelta(1), 2)]
    days = defaultdict(lambda: defaultdict(set))
    for person, first, last, job in spells:
        if person is not None and first and last:
            for i in range((last - first).days + 1):
                days[person][first + dt.timedelta(i)].add(job)
    expect = set()
    for person, covered in days.items():
        for start in [d for d in covered if d - dt.timedelta(1) not in covered]:
            end, jobs = start, set()
            while end in covered:
                jobs |= covered[end]
                end += dt.timedelta(1)
            expect.add((person, start, end - dt.timedelta(1), (end - start).days, len(jobs - {None})))
    table = spark.createDataFrame(spells, "person_id long, first_day date, last_day date, job_id long")
    found = [tuple(r) for r in studies.unbroken_periods(table.repartition(5)).collect()]
    assert len(found) == len(expect) and set(found) == expect
    assert studies.unbroken_periods(table.limit(0)).count() == 0


def test_lower_rows_are_counted_over_partitions(spark):
    draw = random.Random(5)
    rows = [(draw.choice([1, 1, 1, 2]), float(draw.randint(0, 900)), draw.randint(1, 3)) for _ in range(3000)]
    found = count_lower(spark.createDataFrame(rows, "g int, v double, n int"), "g", "v", "n").collect()
    assert len(found) == len({r[:2] for r in rows})
    for g, v, lower, size in random.Random(1).sample(found, 60):
        assert lower == sum(n for h, w, n in rows if h == g and w < v)
        assert size == sum(n for h, _, n in rows if h == g)


def test_mobility_takes_latest_incomes_and_known_parents(spark):
    day = dt.date
    born = [(i, day(1990, 1, 1), 100 + i, None) for i in range(5)]
    born += [(5, day(1990, 5, 5), 104, 103), (6, None, 100, 101), (7, day(1990, 1, 1), None, None), (8, day(1991, 1, 1), 999, 100)]
    income = [(i, day(2020, 1, 1), 10.0) for i in range(9)] + [(1, day(2021, 1, 1), 20.0), (1, day(2021, 1, 1), 30.0), (1, day(2022, 1, 1), None)]
    income += [(100 + i, day(2020, 1, 1), float(i)) for i in range(5)] + [(None, day(2020, 1, 1), 1.0)]
    found = studies.mobility(spark.createDataFrame(born, "person_id long, birth_date date, mother_id long, father_id long"),
                             spark.createDataFrame(income + income, "person_id long, date date, amount float"))
    # Six children of 1990: only person 1 earns more than the rest, and parental incomes are 0, 1, 2, 3, 4 and 7.
    assert sorted(tuple(r) for r in found.collect()) == [
        (1990, 1, 1, 1, 0.5), (1990, 1, 5, 1, 0.5), (1990, 2, 1, 1, 1.0), (1990, 3, 1, 1, 1.0), (1990, 4, 1, 1, 1.0),
        (1990, 5, 1, 1, 1.0), (1991, 1, 1, 1, 1.0)]


def test_controls_serve_one_case_each(spark):
    draw = random.Random(4)
    people = [(i, DAY if draw.random() < 0.4 else None, draw.choice("MV"), draw.choice([1950, 1950, 1950, 1960, 1970])) for i in range(900)]
    schema = "person_id long, index_date date, sex string, birth_year int"
    found = [tuple(r) for r in studies.match(spark.createDataFrame(people, schema).repartition(6), ["sex", "birth_year"]).collect()]
    draw.shuffle(people)
    again = studies.match(spark.createDataFrame(people, schema), ["sex", "birth_year"]).collect()
    assert set(found) == {tuple(r) for r in again}
    by_id = {p[0]: p for p in people}
    assert sorted(f[0] for f in found) == sorted(p[0] for p in people if p[1])
    controls = [f for f in found if f[4] is not None]
    assert len({f[4] for f in controls}) == len(controls)
    assert all(by_id[f[4]][1] is None and by_id[f[4]][2:] == f[2:4] for f in controls)
    sizes = Counter((p[2:], p[1] is None) for p in people)
    assert Counter(f[2:4] for f in controls) == {g: min(sizes[g, True], sizes[g, False]) for g, _ in sizes if sizes[g, True] and sizes[g, False]}


def test_matched_controls_of_the_person_table(spark, odd):
    rows = studies.matched_controls(spark, odd).collect()
    moves = events_of(event_lake(spark, odd, ["MOVE_IN"]), "MOVE_IN").collect()
    into = defaultdict(list)
    for m in moves:
        if m.RELATIONS.DWELLING_ID.KEY1 == "I":
            into[m.PERSON_ID].append(m.DATE)
    people = studies.with_birth_date(event_lake(spark, odd, ["MOVE_IN"]).tables.table("persons")).collect()
    known = {p.person_id for p in people if p.sex is not None and p.birth_date}
    assert {r.case_id: r.index_date for r in rows} == {p: min(d) for p, d in into.items() if p in known}
    assert not {r.control_id for r in rows} & set(into)


def test_versions_are_compared_row_by_row(spark):
    nan = float("nan")
    rows = [("f0", "a", 1.0), ("f0", "a", 1.0), ("f0", "b", nan), ("f0", None, None), ("f0", "c", 0.0),
            ("f1", "a", 1.0), ("f1", "b", nan), ("f1", None, nan), ("f1", "c", -0.0), ("f2", "a", 1.0), ("other", "z", 1.0)]
    places = spark.createDataFrame([("f0", "s", 0), ("f1", "s", 1), ("f2", "s", 2), ("g0", "t", 0), ("g1", "t", 1)],
                                   "source_file string, series string, place int")
    found = history.revision_changes(spark.createDataFrame(rows, "source_file string, person string, x double"), places, 3, "person")
    assert sorted(tuple(r) for r in found.collect()) == [("s", 1, 3, 2, 1, 1), ("s", 2, 1, 3, 0, 2)]


def test_frequencies_list_labels_without_events(spark):
    notes = [("r1", ("x", 1.0)), ("r1", ("x", 2.0)), ("r1", (None, float("nan"))), ("r1", ("X ", 2.0)), ("r2", ("y", 5.0))]
    events = spark.createDataFrame(notes, "RELEASE string, NOTE struct<KIND:string,CODE:double>")
    labels = spark.createDataFrame([("r1", "CODE", "2.0", "2", "two"), ("r1", "CODE", "3.0", "3", "three"), ("r1", "KIND", "x", "x", "ex"),
                                    ("r3", "KIND", "x", "x", "ex")],
                                   "RELEASE string, variable string, match string, value string, label string")
    found = frequencies.frequencies(events, {"r1": ["KIND", "CODE"], "r2": [], "r3": ["KIND"]}, labels)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted([
        ("r1", "CODE", "1.0", None, 1, 0.25), ("r1", "CODE", "2", "two", 2, 0.5), ("r1", "CODE", "3", "three", 0, 0.0),
        ("r1", "CODE", "NaN", None, 1, 0.25), ("r1", "KIND", "x", "ex", 2, 0.5), ("r1", "KIND", "X ", None, 1, 0.25),
        ("r1", "KIND", None, None, 1, 0.25), ("r3", "KIND", "x", "ex", 0, None)], key=repr)


def test_frequencies_add_up_to_the_events(spark, odd):
    rows = frequencies.category_frequencies(spark, odd).collect()
    assert len({(r.EVENT, r.source_filename, r.variable, r.value) for r in rows}) == len(rows)
    totals = Counter()
    for r in rows:
        totals[r.EVENT, r.source_filename, r.variable] += r.n_events
    ws = event_lake(spark, odd, list(SOURCES))
    sizes = {(e, r.source_filename): r["count"] for e in SOURCES for r in events_of(ws, e).groupBy("source_filename").count().collect()}
    assert totals and all(n == sizes.get(k[:2], 0) for k, n in totals.items())
