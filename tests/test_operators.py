"""Operators on small rows built here, checked against brute-force answers in Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regevents.operators import events, joins, keyed, numbering, releases, stacking


def test_key_violations_counts_repeats_and_null_parts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3), ("b", None)],
                               "k string, j int")
    got = {(r["k"], r["j"], r["n"]) for r in keyed.key_violations(df, ["k", "j"]).collect()}
    assert got == {("a", 1, 2), (None, 3, 2), ("b", None, 1)}
    with pytest.raises(keyed.KeyConstraintError):
        keyed.assert_key(df, ["k", "j"], "t")
    keyed.assert_key(df.where("k = 'a' AND j = 2"), ["k", "j"], "t")


def test_orphans_skip_null_references(spark):
    parent = spark.createDataFrame([("f", "1"), ("f", "2"), ("g", "3")], "src string, id string")
    child = spark.createDataFrame([("f", "1"), ("f", "3"), ("g", "3"), ("g", None), ("f", "3")],
                                  "src string, ref string")
    got = sorted(tuple(r) for r in keyed.orphans(child, parent, ["src", "ref"], ["src", "id"]).collect())
    assert got == [("f", "3"), ("f", "3")]


def test_lookup_update_and_append(spark):
    base = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, None)], "k string, n int, s string")
    got = keyed.lookup(base, spark.createDataFrame([("a",), ("a",), ("c",)], "k string"), ["k"])
    assert sorted(r["k"] for r in got.collect()) == ["a", "c"]
    with pytest.raises(keyed.KeyConstraintError):
        keyed.lookup(base, spark.createDataFrame([("z",)], "k string"), ["k"])
    with pytest.raises(keyed.KeyConstraintError):
        keyed.lookup(base, spark.createDataFrame([(None,)], "k string"), ["k"])

    upd = spark.createDataFrame([("b", 20, None), ("z", 9, "new")], "k string, n int, s string")
    out = {r["k"]: (r["n"], r["s"]) for r in keyed.update(base, upd, ["k"]).collect()}
    assert out == {"a": (1, "x"), "b": (20, None), "c": (3, None)}
    with pytest.raises(keyed.KeyConstraintError):
        keyed.update(base, upd.unionByName(upd), ["k"])

    batch = spark.createDataFrame([("d", 4, "w")], "k string, n int, s string")
    assert keyed.append(base, batch, ["k"]).count() == 4
    with pytest.raises(keyed.KeyConstraintError):
        keyed.append(base, base.where("k = 'a'"), ["k"])


def manifest_rows(spark, rows):
    schema = ("source_path string, source_filename string, read_access boolean, ref_period timestamp, "
              "version int")
    return spark.createDataFrame(rows, schema)


def test_latest_version_prefers_highest_readable_version(spark):
    p = dt.datetime(2019, 1, 1)
    m = manifest_rows(spark, [
        ("/d", "X2019V1.sav", True, p, 1),
        ("/d", "X2019V3.sav", False, p, 3),
        ("/d", "X2019V2.sav", True, p, 2),
        ("/d", "X2020V1.sav", True, dt.datetime(2020, 1, 1), 1),
        ("/d", "X2020V1.SAV", True, dt.datetime(2020, 1, 1), 1),
        ("/e", "X2019V7.sav", True, p, 7),
        ("/d", "X2021.sav", True, None, None),
    ])
    cur = releases.current_releases(m, "X")
    got = sorted((r["source_path"], r["source_filename"]) for r in cur.collect())
    assert got == [("/d", "X2019V2.sav"), ("/d", "X2020V1.SAV"), ("/e", "X2019V7.sav")]
    conflicts = {(r["source_path"], r["ref_period"]): r for r in releases.version_conflicts(m).collect()}
    c = conflicts[("/d", p)]
    assert (c["n_files"], c["n_readable"], c["chosen"], c["newest_unreadable"]) == (3, 2, "X2019V2.sav", True)


def test_cumulative_selection_keeps_only_the_latest_release(spark):
    cur = spark.createDataFrame([
        ("ADRES", "/a", "ADRES2019V1.sav", dt.datetime(2019, 1, 1), 1),
        ("ADRES", "/a", "ADRES2020V2.sav", dt.datetime(2020, 1, 1), 2),
        ("WERK", "/w", "WERK2019V1.sav", dt.datetime(2019, 1, 1), 1),
        ("WERK", "/w", "WERK2020V1.sav", dt.datetime(2020, 1, 1), 1),
        ("OTHER", "/o", "OTHER2020V1.sav", dt.datetime(2020, 1, 1), 1),
    ], "dataset string, source_path string, source_filename string, ref_period timestamp, version int")
    cat = spark.createDataFrame([("ADRES", True), ("WERK", False)], "dataset string, cumulative boolean")
    got = sorted(r["source_filename"] for r in releases.cumulative_selection(cur, cat).collect())
    assert got == ["ADRES2020V2.sav", "WERK2019V1.sav", "WERK2020V1.sav"]


def test_merge_order_and_widening():
    assert stacking.merge_order([["a", "b", "d"], ["a", "c", "d", "e"]]) == ["a", "c", "b", "d", "e"]
    assert stacking.widen(T.FloatType(), T.DoubleType()) == T.DoubleType()
    assert stacking.widen(T.DoubleType(), T.StringType()) == T.StringType()
    s = T.StructType([T.StructField("x", T.FloatType())])
    assert stacking.widen(T.IntegerType(), s, placeholder=True) == s


def test_stack_unions_fields_and_widens_types(spark):
    a = spark.createDataFrame([(1, (1.5,), None)], "ID long, NOTE struct<w:float>, RELATIONS int")
    b = spark.createDataFrame([(2, ("t", 2.0), (7,))],
                              "ID long, NOTE struct<c:string, w:double>, RELATIONS struct<JOB_ID:long>")
    out = stacking.stack([a, b])
    assert out.schema["NOTE"].dataType == T.StructType([T.StructField("c", T.StringType()),
                                                        T.StructField("w", T.DoubleType())])
    assert isinstance(out.schema["RELATIONS"].dataType, T.StructType)
    rows = {r["ID"]: r for r in out.collect()}
    assert rows[1]["NOTE"]["c"] is None and rows[1]["NOTE"]["w"] == 1.5 and rows[1]["RELATIONS"] is None
    assert rows[2]["NOTE"]["c"] == "t" and rows[2]["RELATIONS"]["JOB_ID"] == 7


def test_number_within_matches_sorted_positions(spark):
    rnd = random.Random(7)
    # One hot group holds most rows, as the unlinked person id does in the registry.
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(20)}", rnd.randrange(50), i) for i in range(3000)]
    rows += [(None, 1, 3000), (None, 1, 3001)]
    df = spark.createDataFrame(rows, "g string, v int, rid int").repartition(13)
    got = numbering.number_within(df, ["g"], [F.col("v").asc()], ["rid"]).collect()
    expect = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(members, 1):
            expect[r[2]] = pos
    assert {r["rid"]: r["seq"] for r in got} == expect


def test_group_sizes_counts_null_as_a_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), (None,), ("b",)], "g string")
    got = sorted((r["g"] or "", r["n"]) for r in numbering.group_sizes(df, ["g"]).collect())
    assert got == [("", 3), ("", 3), ("", 3), ("a", 2), ("a", 2), ("b", 1)]


def test_entity_key_relations_and_note(spark):
    df = spark.createDataFrame([(5, "R", 9, 1.5)], "p long, s string, j long, w double")
    key = events.entity_key([F.col("p"), F.col("s")])
    rel = events.relations_struct([("JOB", [F.col("j")])])
    note = events.note_struct([("w", F.col("w"))])
    out = df.select(*events.event_columns(key, "PERSON", "JOB_START", F.lit(dt.date(2020, 1, 1)), rel, note))
    assert out.columns == ["PERSON_ID", "EVENT", "DATE", "RELATIONS", "NOTE"]
    r = out.first()
    assert (r["PERSON_ID"]["KEY0"], r["PERSON_ID"]["KEY1"]) == (5, "R")
    assert r["RELATIONS"]["JOB_ID"] == 9 and r["NOTE"]["w"] == 1.5
    empty = df.select(events.relations_struct([]).alias("R"), events.note_struct([]).alias("N"))
    assert empty.schema["R"].dataType == T.IntegerType() and empty.first()["R"] is None
    with pytest.raises(ValueError):
        events.entity_key([])


def test_leaf_condition_never_matches_null_leaves(spark):
    left = spark.createDataFrame([((1, "R"), "a"), ((2, None), "b")], "K struct<KEY0:long,KEY1:string>, x string")
    right = spark.createDataFrame([((1, "R"), "A"), ((2, None), "B")], "K struct<KEY0:long,KEY1:string>, y string")
    j = left.join(right, joins.leaf_condition(left, "K", right, "K"))
    assert sorted((r["x"], r["y"]) for r in j.collect()) == [("a", "A")]
    js = left.join(right, joins.leaf_condition(left, "K", right, "K", null_safe=True))
    assert js.count() == 2
    assert joins.leaves(left.schema, "K") == ["K.KEY0", "K.KEY1"]


def test_broadcast_only_below_the_row_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in joins.broadcast_if_small(small, 50)._jdf.queryExecution().logical().toString().lower()
    assert joins.broadcast_if_small(big, 50) is big


@pytest.mark.parametrize("which", ["odd", "small"])
def test_release_form_matches_bronze_form_file_by_file(spark, request, which):
    from functools import reduce

    from regevents.operators import bronze as bz
    from regevents.sources.tables import open_tables
    tables = open_tables(spark, request.getfixturevalue(which))
    rows, fc = tables.rows_of("WERKBAANTAB"), tables.file_columns
    files = [r["source_file"] for r in rows.select("source_file").distinct().collect() if r["source_file"]]
    rules = bz.header_rules(fc, files)
    fast = reduce(lambda a, b: a.unionByName(b),
                  [bz.release_form(rows.where(F.col("source_file") == sf), rules.get(sf, {})) for sf in files])
    slow = bz.bronze_form(rows, fc).where(F.col("source_file").isNotNull())
    assert fast.columns == slow.columns
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
