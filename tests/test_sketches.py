"""Stored sketches of distinct values, and what the release inventory and struct keys accept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regevents.operators.joins import leaf_condition
from regevents.operators.profile import value_sketches
from regevents.operators.releases import inventory
from regevents.plans import profiles


def test_united_sketches_equal_fresh_ones(spark):
    rows = [(f"f{i % 3}", f"v{i % 700}", float(i % 40)) for i in range(6000)]
    rows += [("f0", "", float("nan")), ("f0", None, None), ("f0", "", float("nan"))]
    table = spark.createDataFrame(rows, "source_file string, a string, b double")
    parts = value_sketches(table, ["a", "b"]).groupBy("variable").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    whole = value_sketches(table.withColumn("source_file", F.lit("all")), ["a", "b"]).select("variable", F.hll_sketch_estimate("sketch"))
    assert dict(parts.collect()) == dict(whole.collect()) == {"a": 701, "b": 41}


def test_releases_with_sketches_are_not_read_again(spark, odd, tmp_path, monkeypatch):
    exact = {(r.source_filename, r.variable): r.n_distinct for r in profiles.classify_attributes(spark, odd).collect()}
    first = profiles.approx_cardinality_screen(spark, odd, str(tmp_path)).collect()
    assert first and all(abs(r.estimate - exact[r.source_filename, r.variable]) <= 0.05 * exact[r.source_filename, r.variable] for r in first)
    monkeypatch.setattr(profiles, "value_sketches", None)
    assert sorted(profiles.approx_cardinality_screen(spark, odd, str(tmp_path)).collect()) == sorted(first)


def test_files_with_any_error_are_not_readable(spark):
    listing = spark.sql("""SELECT '/r/A2020V1.sav' AS file_path, 1L AS size_bytes, timestamp'2020-01-01' AS modified_at, 'disk error' AS open_error
                           UNION ALL SELECT '/r/A2021V1.sav', 1L, timestamp'2020-01-01', NULL""")
    assert dict(inventory(listing, "/r", []).select("source_filename", "read_access").collect()) == {"A2020V1.sav": False, "A2021V1.sav": True}


def test_struct_keys_of_other_fields_are_refused(spark):
    one = spark.sql("SELECT named_struct('KEY0', 1, 'KEY1', 'R') AS a")
    other = spark.sql("SELECT named_struct('KEY0', 1, 'KEY2', 'R') AS b")
    with pytest.raises(ValueError, match="differ in shape"):
        leaf_condition(one, "a", other, "b")
