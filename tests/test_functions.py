"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regevents.functions import casts, dates, labels, names


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_release_name_period_and_version(spark):
    rows = [
        ("WERKBAANTAB2019V2.sav", dt.datetime(2019, 1, 1), 2),
        ("WERKBAANTAB201906V1.sav", dt.datetime(2019, 6, 1), 1),
        ("WERKBAANTAB201913V1.sav", None, 1),
        ("INKOMENTAB2023TABV12.sav", dt.datetime(2023, 1, 1), 12),
        ("WERKBAANTAB2019v2.sav", None, None),
        ("WERKBAANTAB2019VX.sav", None, None),
        ("WERKBAANTAB13V1.sav", None, 1),
        ("GBA ADRES 2020V3.SAV", dt.datetime(2020, 1, 1), 3),
        ("NOTES.txt", None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "n string")
    got = df.select("n", names.ref_period("n").alias("p"), names.version("n").alias("v")).collect()
    by = {r["n"]: (r["p"], r["v"]) for r in got}
    for name, period, version in rows:
        assert by[name] == (period, version), name


def test_release_suffix_and_path_parts(spark):
    df = one_col(spark, ["/a/b/X2019V1.sav", "/a/b/X2019V1.SAV", "/a/b/X2019V1.Sav",
                         "/a/b/X2019V1.sav.bak", "/a/X.csv"])
    got = df.select("v", names.is_release_file(names.name_part("v")).alias("ok"),
                    names.dir_part("v").alias("d"), names.name_stem(names.name_part("v")).alias("s")).collect()
    ok = {r["v"]: r["ok"] for r in got}
    assert ok == {"/a/b/X2019V1.sav": True, "/a/b/X2019V1.SAV": True, "/a/b/X2019V1.Sav": False,
                  "/a/b/X2019V1.sav.bak": False, "/a/X.csv": False}
    assert {r["d"] for r in got} == {"/a/b", "/a"}
    assert {r["s"] for r in got} == {"X2019V1", "X2019V1.sav", "X"}


def test_excluded_directories_only_between_root_and_file(spark):
    root = "/srv/regdata"
    df = one_col(spark, [
        "/srv/regdata/Arbeid/WERKBAANTAB/X2019V1.sav",
        "/srv/regdata/Arbeid/Geconverteerde data/X2019V1.sav",
        "/srv/regdata/Maatwerk/sub/X2019V1.sav",
        "/srv/regdata/Arbeid/MAATWERK archief/X2019V1.sav",
        "/srv/regdata/Arbeid/maatwerk_X2019V1.sav",
    ])
    got = {r["v"]: r["x"] for r in df.select(
        "v", names.below_excluded_dir("v", root, ["maatwerk", "geconverteerde"]).alias("x")).collect()}
    assert got == {
        "/srv/regdata/Arbeid/WERKBAANTAB/X2019V1.sav": False,
        "/srv/regdata/Arbeid/Geconverteerde data/X2019V1.sav": True,
        "/srv/regdata/Maatwerk/sub/X2019V1.sav": True,
        "/srv/regdata/Arbeid/MAATWERK archief/X2019V1.sav": True,
        "/srv/regdata/Arbeid/maatwerk_X2019V1.sav": False,
    }


def test_like_substring_keeps_sql_wildcards(spark):
    df = one_col(spark, ["WERKBAANTAB2019V1.sav", "WERKXBAANTAB2019V1.sav", "werkbaantab2019V1.sav"])
    got = sorted(r["v"] for r in df.where(names.like_substring("v", "WERK_AANTAB")).collect())
    assert got == ["WERKBAANTAB2019V1.sav"]


def test_upper_ascii_leaves_accents(spark):
    df = one_col(spark, ["DatumAanvangBaan", "café", None])
    got = [r[0] for r in df.select(names.upper_ascii("v")).collect()]
    assert got == ["DATUMAANVANGBAAN", "CAFé", None]


def test_strptime_translation():
    assert dates.translate_strptime("%Y%m%d") == ("yyyyMMdd", r"^\d{4}\d{2}\d{2}$")
    pattern, shape = dates.translate_strptime("%d-%m-%Y")
    assert pattern == "d-M-yyyy"
    with pytest.raises(ValueError):
        dates.translate_strptime("%Y%q")
    with pytest.raises(ValueError):
        dates.translate_strptime("%Y%")


def test_parse_date_is_strict(spark):
    df = one_col(spark, ["20190315", " 20190315 ", "20190230", "--------", "88888888", "2019031", "201903150",
                         "2019-03-15", None, "00000000", "20200229", "20190229"])
    got = {r["v"]: r["d"] for r in df.select("v", dates.parse_date("v", "%Y%m%d").alias("d")).collect()}
    assert got["20190315"] == dt.date(2019, 3, 15)
    assert got[" 20190315 "] == dt.date(2019, 3, 15)
    assert got["20200229"] == dt.date(2020, 2, 29)
    for bad in ["20190230", "--------", "88888888", "2019031", "201903150", "2019-03-15", None,
                "00000000", "20190229"]:
        assert got[bad] is None, bad


def test_parse_date_takes_only_whole_real_dates(spark):
    df = one_col(spark, ["00000101", "05000101", "20190315\u0085", "\t20190315\r\n", "20191301", "20190100"])
    got = [r["d"] for r in df.select(dates.parse_date("v", "%Y%m%d").alias("d")).collect()]
    assert got == [None, dt.date(500, 1, 1), None, dt.date(2019, 3, 15), None, None]
    loose = one_col(spark, ["2019-3-5", "2019-13-05", "2019-02-30", "0000-01-01", "2019-12-31"])
    got = [r["d"] for r in loose.select(dates.parse_date("v").alias("d")).collect()]
    assert got == [dt.date(2019, 3, 5), None, None, None, dt.date(2019, 12, 31)]


def test_fixed_date_and_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 6, 1),), (dt.datetime(2020, 1, 1),), (None,)], "p timestamp")
    got = [r[0] for r in df.select(dates.fixed_date("p", "12-31")).collect()]
    assert got == [dt.date(2019, 12, 31), dt.date(2020, 12, 31), None]
    leap = [r[0] for r in df.select(dates.fixed_date("p", "02-29")).collect()]
    assert leap == [None, dt.date(2020, 2, 29), None]


def test_strict_bigint_accepts_whole_numbers_and_fails_on_text(spark):
    df = one_col(spark, ["000000000", " 12 ", "-7", None])
    assert [r[0] for r in df.select(casts.strict_bigint("v", "v")).collect()] == [0, 12, -7, None]
    with pytest.raises(Exception):
        one_col(spark, ["12a"]).select(casts.strict_bigint("v", "v")).collect()
    with pytest.raises(Exception):
        one_col(spark, [1.5], "double").select(casts.strict_bigint("v", "v", numeric=True)).collect()


def test_lenient_float(spark):
    df = one_col(spark, ["1.5", " 2 ", "abc", "", "1e3", "1e40", None, ".5", "5."])
    got = [r[0] for r in df.select(casts.lenient_float("v")).collect()]
    assert got == [1.5, 2.0, None, None, 1000.0, None, None, 0.5, 5.0]


def test_nan_and_codes_to_null(spark):
    df = one_col(spark, [1.0, float("nan"), None, 9999999999.0, 3.25], "double")
    assert [r[0] for r in df.select(casts.nan_to_null("v")).collect()] == [1.0, None, None, 9999999999.0, 3.25]
    codes = F.array(F.lit(9999999999.0), F.lit(9999999998.0))
    got = [r[0] for r in df.select(casts.codes_to_null(F.col("v"), codes)).collect()]
    assert got == [1.0, None, None, None, 3.25]


def test_strict_double_fails_on_text(spark):
    assert [r[0] for r in one_col(spark, ["1", " 2.5", None]).select(
        casts.strict_double("v", "v")).collect()] == [1.0, 2.5, None]
    with pytest.raises(Exception):
        one_col(spark, ["x"]).select(casts.strict_double("v", "v")).collect()


def test_value_labels_round_trip(spark):
    df = spark.createDataFrame(
        [([("1", "Ja"), ("2", "Nee")],), (None,), ([("9999999999.0", "Onbekend")],)],
        "value_labels array<struct<value:string,label:string>>")
    out = df.select(labels.labels_json(labels.labels_map("value_labels")).alias("j"),
                    labels.label_count(labels.labels_map("value_labels")).alias("k")).collect()
    assert out[0]["k"] == 2 and out[1]["k"] == 0 and out[2]["k"] == 1
    back = df.select(labels.json_labels(labels.labels_json(labels.labels_map("value_labels"))).alias("m")).collect()
    assert back[0]["m"] == {"1": "Ja", "2": "Nee"}


def test_padded_numbers_are_cast_without_trimming(spark):
    """Trimming by a set of characters takes longer than the cast, which skips white space itself."""
    df = spark.createDataFrame([(" \t12\r\n", " 1.5\x0b"), ("-007", "2e3 "), (None, "1 2"), ("+3\f", "x")], "id string, x string")
    got = df.select(casts.strict_bigint("id", "id").alias("id"), casts.lenient_float("x").alias("x"))
    assert [tuple(r) for r in got.collect()] == [(12, 1.5), (-7, 2000.0), (None, None), (3, None)]
    assert "trim(" not in got._jdf.queryExecution().executedPlan().toString()
