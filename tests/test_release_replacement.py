"""Event tables after newer releases arrive: nothing is lost and no history counts twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from regevents.plans import build, manifest, silver
from regevents.plans.workspace import open_workspace


def test_refreshed_tables_equal_a_fresh_conversion(spark, small, tmp_path):
    ws = open_workspace(spark, small, f"file://{tmp_path}/old")
    ws.manifest.write(manifest.scan(ws).where((F.col("version") == 1) & (F.year("ref_period") < 2023)))
    first = build.refresh_events(ws).collect()
    assert {r.status for r in first} == {"added"}
    manifest.rescan(ws)
    report = build.refresh_events(ws).collect()
    assert {r.status for r in report} == {"added", "removed", "kept"}
    assert sum(r.status != "removed" for r in report if r.EVENT == "MOVE_IN") == 1

    fresh = open_workspace(spark, small, f"file://{tmp_path}/new")
    build.refresh_events(fresh)
    for event in ("MOVE_IN", "INCOME"):
        old, new = (silver.events_of(w, event).withColumn("row", F.xxhash64("*")) for w in (ws, fresh))
        assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0
    assert {tuple(r) for r in ws.lineage.read().select(*silver.LINEAGE_KEY).collect()} == \
        {tuple(r) for r in fresh.lineage.read().select(*silver.LINEAGE_KEY).collect()}

    again = build.refresh_events(ws).collect()
    assert {(r.EVENT, r.source_filename, "kept", r.n_events) for r in report if r.status != "removed"} == \
        {(r.EVENT, r.source_filename, r.status, r.n_events) for r in again}


def test_equal_file_names_in_two_directories_stay_apart(spark, small, tmp_path):
    """The copied directory is made up for the test."""
    files, columns, rows = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("release_files", "file_columns", "income_years"))
    name = "INKOMENTAB"
    for table, column, path in ((files, "file_path", "release_files"), (columns, "source_file", "file_columns"),
                                (rows, "source_file", "income_years")):
        copy = table.where(F.col(column).contains(f"/{name}2019")).withColumn(column, F.regexp_replace(column, f"/{name}/", f"/{name} copy/"))
        table.where(F.col(column).contains(f"/{name}2019")).unionByName(copy).write.parquet(f"{tmp_path}/in/{path}.parquet")
    for path in ("event_specs", "dataset_catalogue"):
        spark.read.parquet(f"{small}/{path}.parquet").write.parquet(f"{tmp_path}/in/{path}.parquet")
    ws = open_workspace(spark, f"{tmp_path}/in", f"file://{tmp_path}/lake")
    manifest.build(ws)
    silver.run(ws, name, ["INCOME"])
    counts = {r.RELEASE: r["count"] for r in silver.events_of(ws, "INCOME").groupBy("RELEASE").count().collect()}
    assert len(counts) == 2 and len(set(counts.values())) == 1
    assert len({r.bronze_path for r in ws.lineage.read().collect()}) == 2
