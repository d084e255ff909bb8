"""The run over all specifications: what fails is reported and leaves the rest as it is."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from regevents.model import EventSpec, SecondaryKey
from regevents.plans import build, silver
from regevents.plans.workspace import open_workspace

RAW = {"JOB_START": ("job_spells", "DatumAanvangBaan"), "JOB_END": ("job_spells", "DatumEindeBaan"),
       "INCOME": ("income_years", None), "KIN_TIE": ("kin_links", None), "MOVE_IN": ("address_spells", "DatumAanvangAdres"),
       "MOVE_OUT": ("address_spells", "DatumEindeAdres")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_agrees_with_the_raw_rows(spark, data_root, tmp_path, folder):
    path = str(data_root / folder)
    report = build.silver_build(spark, path, lake=f"file://{tmp_path}/lake").collect()
    assert len({(r.event_name, r.source_filename) for r in report}) == len(report)
    tables = {t: pd.read_parquet(f"{path}/{t}.parquet") for t in {t for t, _ in RAW.values()}}
    specs = pd.read_parquet(f"{path}/event_specs.parquet").event_name
    assert {r.event_name for r in report} == {*specs, "MOVE_OUT"}
    ws = open_workspace(spark, path, f"file://{tmp_path}/lake")
    seen = set()
    for r in report:
        seen.add(r.status)
        if r.status == "invalid_spec":
            assert tuple(r)[3:] == (None,) * 4 and r.source_filename is None
            continue
        table, date = RAW[r.event_name]
        rows = tables[table][tables[table].source_file.str.endswith("/" + r.source_filename)]
        assert r.n_rows == len(rows)
        if r.event_name in ("JOB_START", "JOB_END", "INCOME"):
            rows = rows[rows.RINPERSOONS == "R"]
        assert r.n_population == len(rows)
        good = len(rows)
        if date:
            text = rows[date].str.strip()
            text = text.where(text.str.fullmatch(r"\d{8}").fillna(False).astype(bool))
            good = int(pd.to_datetime(text, format="%Y%m%d", errors="coerce").notna().sum())
        assert r.n_undated == len(rows) - good
        assert (r.status == "date_loss") == bool(date and good <= 0.8 * len(rows))
        assert r.n_events == (good if r.status == "converted" else 0)
        if date:
            lost = spark.read.parquet(ws.quarantine_table(r.event_name))
            lost = lost.where(F.col("source_filename") == r.source_filename).select("event_name", "raw_date").collect()
            assert len(lost) == r.n_undated and {x.event_name for x in lost} <= {r.event_name}
    assert {"converted", "invalid_spec", "date_loss"} <= seen
    recorded = {(x.event_name, x.source_filename) for x in ws.lineage.read().collect()}
    assert recorded == {(r.event_name, r.source_filename) for r in report if r.status == "converted"}


def test_bad_values_fail_their_release_alone(spark):
    """Made-up releases: one has a broken id, one text among labelled numbers, one lacks a key column."""
    good = [(i, f"{i}", "20200105", f"{i}.5") for i in range(9)]
    rows = [(f"/raw/{n}.sav", str(i), job, date, pay) for n in (2020, 2021, 2022, 2023) for i, job, date, pay in good]
    rows += [("/raw/2021.sav", "12x", "1", "20200105", "1"), ("/raw/2022.sav", "5", "1", "20200105", "much"),
             ("/raw/2020.sav", "12x", "1", "no date", "much")]
    table = spark.createDataFrame(rows, "source_file string, ID string, JOB string, DAY string, PAY string")
    header = [silver.VarInfo("ID", "string"), silver.VarInfo("JOB", "string"), silver.VarInfo("DAY", "string"),
              silver.VarInfo("PAY", "string", {"99": "unknown"})]
    releases = [silver.ReleaseInfo(f"/raw/{n}.sav", f"{n}.sav", datetime(n, 1, 1), 1, None,
                                   header if n != 2023 else [header[0], *header[2:]]) for n in (2020, 2021, 2022, 2023)]
    paid = EventSpec(event_name="PAID", dataset="PAY", primary_entity="person", primary_key=("ID",),
                     event_time_col="DAY", event_time_fmt="%Y%m%d", drop_cols=("JOB",))
    held = EventSpec(event_name="HELD", dataset="PAY", primary_entity="job", primary_key=("JOB",),
                     secondary_keys=(SecondaryKey("person", ("ID",)),), apply_event_time="01-01", drop_cols=("PAY", "DAY"))
    found = silver.convert(table, releases, [paid, held], isolate=True)
    reasons = {(event, file[5:9]): reason for event, files in found.skipped.items() for file, reason in files.items()}
    assert {k: v[0] for k, v in reasons.items()} == {
        ("PAID", "2021"): "failed", ("PAID", "2022"): "failed", ("PAID", "2023"): "failed",
        ("HELD", "2020"): "failed", ("HELD", "2021"): "failed", ("HELD", "2023"): "failed"}
    assert "ID" in reasons["PAID", "2021"][1] and "PAY" in reasons["PAID", "2022"][1] and "JOB" in reasons["HELD", "2023"][1]
    events = found.events["PAID"].toPandas()
    assert set(events.source_filename) == {"2020.sav"} and sorted(events.PERSON_ID) == list(range(9))
    assert [n["PAY"] for n in events.sort_values("PERSON_ID").NOTE] == [i + .5 for i in range(9)]
    assert set(found.events["HELD"].toPandas().source_filename) == {"2022.sav"}
    assert [r.raw_date for r in found.undated["PAID"].collect()] == ["no date"]
    with pytest.raises(Exception, match="12x"):
        silver.convert(table, releases[1:2], [held]).events["HELD"].collect()
