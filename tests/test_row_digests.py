"""Rows are counted by digests: equal where grouping on all columns finds them equal, and small in memory."""

from __future__ import annotations

import re

from regevents.functions.digests import row_digest
from regevents.plans import history, profiles


def grouped_by(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"keys=\[(.*?)\], functions", plan))


def test_digests_are_equal_where_rows_are(spark):
    nan = float("nan")
    rows = [("ab", "c", 0.0), ("a", "bc", 0.0), ("ab", "c", -0.0), (None, "a", nan), ("a", None, nan), ("a", None, None),
            ("a", None, nan), ("", None, None), (None, "", None), (None, None, None), ("a ", None, None)]
    table = spark.createDataFrame(rows, "`a.b` string, c string, x double")
    by_digest = table.groupBy(*row_digest(table.columns)).count().select("count").collect()
    by_value = table.groupBy("`a.b`", "c", "x").count().select("count").collect()
    assert sorted(by_digest) == sorted(by_value) and len(by_value) == 9


def test_compared_rows_are_kept_as_digests(spark):
    rows = spark.createDataFrame([("f0", "a", "long text")], "source_file string, person string, wide string")
    places = spark.createDataFrame([("f0", "s", 0)], "source_file string, series string, place int")
    changes = history.revision_changes(rows, places, 2, "person")
    assert "digest0" in grouped_by(changes) and "wide" not in grouped_by(changes)
    assert "BroadcastHashJoin" in changes._jdf.queryExecution().executedPlan().toString()


def test_counted_rows_are_kept_as_digests(spark, small):
    keys = grouped_by(profiles.bronze_duplicate_rows(spark, small))
    assert "digest0" in keys and "Functie" not in keys
