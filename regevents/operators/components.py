"""Groups of nodes joined by chains of pairs.

Pairs are rewritten until each node points at the smallest one of its group. A round has two steps.
First the larger neighbours of every node are tied to the smallest node next to it, then its smaller
neighbours are. Chains halve in a round, so even long ones take few rounds. A node's neighbours are
never gathered: its smallest one is a partial aggregate, and a join hands it to the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder


def _stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The pairs written to the shared folder, and a digest of them as a set."""
    folder = new_run_folder(pairs.sparkSession, "components")
    pairs.distinct().write.parquet(folder)
    pairs = pairs.sparkSession.read.schema(pairs.schema).parquet(folder)
    return pairs, tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _tie_larger(pairs: DataFrame) -> DataFrame:
    near = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = near.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("near"))
    return pairs.join(least, "lo").select("hi", F.least("lo", "near").alias("lo"))


def _tie_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    both = pairs.join(least, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
    return both.where("hi != lo")


def components(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``a, b``; a component is named by its smallest node.

    A pair of equal nodes makes a node known without joining it to another. Pairs with a NULL are
    ignored, repeated pairs and their direction don't matter. No pairs give no nodes.
    """
    whole = pairs.where("a is not null and b is not null")
    nodes = whole.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ties, digest = _stored(whole.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")))
    before = None
    while digest != before:
        before = digest
        ties, digest = _stored(_tie_smaller(_tie_larger(ties).distinct()))
    return nodes.join(ties.withColumnRenamed("hi", "node"), "node", "left") \
        .select("node", F.coalesce("lo", "node").alias("component"))
