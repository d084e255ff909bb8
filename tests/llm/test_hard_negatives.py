"""Hard negatives against plain loops over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from regevents.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, rank string"


def by_loops(rows, step):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, v in usable:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            out |= {(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(near, 1)}
    return out


def test_tables_and_planes_give_the_inner_product():
    rng = np.random.default_rng(5)
    for width, top in ((1, 3), (8, 256), (13, 5000), (64, 256)):
        a, c = rng.integers(-top, top + 1, (7, width)), rng.integers(-top, top + 1, (9, width))
        got = hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(c))
        assert (got == c @ a.T).all()


@pytest.mark.parametrize("block", [4, 1000])
def test_equals_plain_loops_with_odd_rows(spark, block):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in rng.normal(0.1, 0.4, 11)], "x") for i in range(300)]
    same = rows[7][2]
    rows += [(300 + i, i % 3, same, "x") for i in range(60)]
    rows += [(990, None, same, "x"), (995, 1, None, "x"), (1000, 1, [*same[:-1], math.nan], "x"),
             (1005, 1, [*same[:-1], None], "x"), (1010, 2, [*same[:-1], math.inf], "x"), (None, 1, same, "x"),
             (1015, 1, same[:4], "x"), (1020, 9, same, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(table, F.col("id") % 15 == 0, block_anchors=block)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == by_loops(rows, 15)


def test_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("id") % 2 == 0).count() == 0
    alone = spark.createDataFrame([(1, 1, [0.5], "x"), (2, 1, [0.5], "x")], SCHEMA)
    assert hard_negatives.mine(alone, F.col("id") == 5).count() == 0
    assert hard_negatives.mine(alone, F.col("id") == 1).count() == 0


def test_embedding_table_has_the_promised_columns(spark, small):
    found = hard_negatives.embedding_negatives(spark, small)
    assert dict(found.dtypes) == {"anchor_id": "bigint", "positive_id": "bigint", "rank": "int",
                                  "negative_id": "bigint", "positive_score": "bigint", "negative_score": "bigint"}
    assert found.groupBy("anchor_id", "positive_id").agg(F.max("rank").alias("n")).where("n > 3").count() == 0
