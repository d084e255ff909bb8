"""Events from tables that the caller describes; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from regevents.plans import custom
from regevents.plans.silver import DateLossError
from regevents.plans.workspace import open_workspace

SCHEMA = "person_id long, mother_id long, birth_date string, record_no string, weight string"
ABOUT = replace(custom.PERSONS, secondary_ids=["mother_id"], classes={"record_no": "categorical", "weight": "continuous"})


def test_classes_decide_what_stays_text(spark, small, tmp_path):
    big = 2**60 + 1
    rows = [(big, None, " 03-02-1950 ", "000123", "3.5"), (2, big, "01-01-1960", "x ", "heavy"), (3, 1, "29-02-1960", None, None),
            (4, 1, "30-11-1999", "", "2"), (5, 1, "01-01-2001", "7", " 4 "), (6, 1, "00-00-1950", "8", "1")]
    ws = open_workspace(spark, small, f"file://{tmp_path}")
    found = custom.convert_table(ws, spark.createDataFrame(rows, SCHEMA), ABOUT)["BIRTH"].collect()
    assert {(r.PERSON_ID, r.RELATIONS.MOTHER_ID, r.DATE, r.NOTE.RECORD_NO, r.NOTE.WEIGHT) for r in found} == {
        (big, None, dt.date(1950, 2, 3), "000123", 3.5), (2, big, dt.date(1960, 1, 1), "x ", None),
        (3, 1, dt.date(1960, 2, 29), None, None), (4, 1, dt.date(1999, 11, 30), "", 2.0), (5, 1, dt.date(2001, 1, 1), "7", 4.0)}
    assert [(r.event_name, r.source_filename) for r in ws.lineage.read().collect()] == [("BIRTH", "PERSONS")]


def test_lost_dates_and_unknown_roles_fail(spark, small, tmp_path):
    rows = spark.createDataFrame([(i, None, "01-01-1950" if i else "unknown", "1", "1") for i in range(5)], SCHEMA)
    ws = open_workspace(spark, small, f"file://{tmp_path}")
    with pytest.raises(DateLossError, match="4 of 5"):
        custom.convert_table(ws, rows, ABOUT)
    with pytest.raises(ValueError, match="no entity role"):
        custom.convert_table(ws, rows, replace(ABOUT, roles={"person_id": "person"}))
    assert not ws.lineage.exists()
