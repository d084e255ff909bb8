"""Conversion of large releases: no release is a single task's work, and raw tables are read once."""

from __future__ import annotations

from pyspark.sql import functions as F

from regevents.model import upper_ascii
from regevents.operators.bronze import header_rules
from regevents.operators.profile import ReleaseInfo, Target, VarInfo, classify
from regevents.plans import bronze, manifest, silver
from regevents.plans.workspace import open_workspace


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_not_dealt_by_release(spark, small, tmp_path):
    ws = open_workspace(spark, small, f"file://{tmp_path}/lake")
    manifest.build(ws)
    rels = silver.release_infos(ws, silver.bronze_current(ws, "INKOMENTAB"),
                                [upper_ascii(c) for c in ws.tables.rows_of("INKOMENTAB").columns])
    converted = silver.convert(silver.read_bronze(ws, rels), rels, [silver.load_specs(ws)["INCOME"]])
    events = converted.events["INCOME"]
    assert "BroadcastHashJoin" in plan(events) and "hashpartitioning(source_file" not in plan(events)


def test_each_release_is_read_from_its_own_folder(spark, tmp_path):
    ws = open_workspace(spark, str(tmp_path), f"file://{tmp_path}/lake")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("c", 4), ("a", None)], "source_file string, x int")
    parts = bronze.by_release(ws, rows, ["a", "b", "none"])
    assert {f: sorted(r.x or 0 for r in part.collect()) for f, part in parts.items()} == {"a": [0, 1, 3], "b": [2], "none": []}
    assert all(part.columns == rows.columns for part in parts.values())
    assert "PartitionFilters: [isnotnull(__release" in plan(parts["a"])
    alone = bronze.by_release(ws, rows.where(F.col("source_file") == "none"), ["none", "more"])
    assert alone["none"].count() == 0


def test_releases_with_equal_headers_are_written_in_one_pass(spark, small, tmp_path, monkeypatch):
    ws = open_workspace(spark, small, f"file://{tmp_path}/lake")
    manifest.build(ws)
    single, asked = bronze.by_release, []
    monkeypatch.setattr(bronze, "by_release", lambda ws, rows, files: asked.extend(files) or single(ws, rows, files))
    current = bronze.current_bronze(ws, "INKOMENTAB").collect()
    assert len(current) > 1 and not asked
    rows = ws.tables.rows_of("INKOMENTAB")
    for r in current:
        file = f"{r['source_path']}/{r['source_filename']}"
        stored = spark.read.parquet(ws.physical(r["bronze_path"]))
        wanted = bronze.release_bronze(rows, file, header_rules(ws.tables.file_columns, [file])[file])
        assert stored.columns == wanted.columns and stored.count() == wanted.count()
        assert stored.exceptAll(wanted).isEmpty()


def test_classes_need_labelled_columns_only(spark):
    labels = {str(i): "x" for i in range(40)}
    many, few = VarInfo("MANY", "double", labels), VarInfo("FEW", "string", labels)
    release = ReleaseInfo("a", "a", None, None, None, [many, few, VarInfo("FREE", "string")])
    # A free text that fails when it is read.
    df = spark.range(4000).selectExpr("'a' source_file", "double(id % 41) MANY", "string(id % 40) FEW",
                                      "if(id >= 0, raise_error('read'), '') FREE")
    classes, counts = classify(df, [release], [Target(c, c) for c in ("MANY", "FEW", "FREE")], {"low": F.col("MANY") < 1})
    assert [classes["a", c].cls for c in ("MANY", "FEW", "FREE")] == ["continuous", "categorical", "continuous"]
    assert counts == {"a": {"low": 98}}
