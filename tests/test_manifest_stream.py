"""The manifest stream, row numbers and release names under conditions that once broke them."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from regevents.operators import numbering
from regevents.plans import manifest


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_numbers_with_payload_and_hot_group_equal_a_plain_count(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 100).alias("g"), "id",
        F.hash("id").alias("payload"))
    got = numbering.number_within(rows.repartition(8), ["g"], [F.col("id").desc()], ["id"]).toPandas()
    want = got.sort_values("id", ascending=False).groupby("g").cumcount() + 1
    assert (got.seq == want.reindex(got.index)).all()
    assert got.payload.notna().all()


def test_release_name_does_not_depend_on_the_time_zone():
    code = ("from datetime import datetime, timezone; from regevents.operators.profile import ReleaseInfo;"
            "p = datetime(2018, 1, 1, tzinfo=timezone.utc).astimezone().replace(tzinfo=None);"
            "r = ReleaseInfo.__new__(ReleaseInfo); object.__setattr__(r, 'ref_period', p); print(r.label)")
    for zone in ("America/New_York", "UTC", "Asia/Tokyo"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(sys.path)}
        assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True).stdout == "2018-01\n"
