"""Groups of similar items found through shared bucket keys, without all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regevents.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected edges ``a, b``; the root is the smallest.

    Alternates two steps until nothing changes: every node hands its smallest neighbour first
    to its larger neighbours, then to its smaller ones. Each step is an aggregate and a join,
    so a node with very many neighbours is no single task's work.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
                   .distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = staged(small.union(least).distinct(), "edges")
        # Done once every node has one edge to a node that has none itself.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
        ends = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("root"))
        if ends.where("ups > 1 or (ups = 1 and root = 0)").isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def shared_buckets(keys: DataFrame) -> DataFrame:
    """The rows of ``bucket, node`` whose bucket holds more than one node."""
    several = keys.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    return keys.join(several.select("bucket"), "bucket", "left_semi")


def open_members(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several groups, with the bucket's largest group and sizes."""
    members = shared.join(groups, "node")
    buckets = (members.groupBy("bucket", "root").agg(F.count("*").cast("double").alias("n"))
               .groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"),
                                      F.sum("n").alias("size"), F.sum(F.col("n") * F.col("n")).alias("squares")))
    return members.join(buckets.where("roots > 1").drop("roots"), "bucket")


def pairs_with_leaders(members: DataFrame, turn: int) -> DataFrame:
    """Each member with up to four leaders of its bucket; every turn has other leaders."""
    order = [F.xxhash64("node", F.lit(2 * turn + k)) for k in range(2)]
    leaders = members.groupBy("bucket").agg(F.array_distinct(F.array(*[
        pick(F.struct("node", "root"), by) for by in order for pick in (F.min_by, F.max_by)])).alias("leaders"))
    return members.join(leaders, "bucket").select("node", "root", F.explode("leaders").alias("other"))


def pairs_left(members: DataFrame) -> DataFrame:
    """All pairs of a bucket that aren't in one group yet, found from the members outside its largest group."""
    outside = members.where("root <> main").select("bucket", F.struct("node", "root").alias("other"))
    apart = (F.col("root") != F.col("other.root")) & ((F.col("root") == F.col("main")) | (F.col("node") < F.col("other.node")))
    return members.join(outside, "bucket").where(apart).select("node", "root", "other")


def linked(shared: DataFrame, similar: Callable[[DataFrame], DataFrame], groups: DataFrame | None = None,
           rounds: int | None = None) -> DataFrame:
    """``node, root`` for all nodes of ``shared``; ``similar`` keeps the pairs ``a, b`` that are links.

    In each round four members lead each bucket and are compared with all others there, so a
    large group of similar items is joined without its pairs. The last round compares
    whatever isn't in one group yet, so no link is lost. It comes once it costs no more than
    another round of leaders, or once leaders hardly find links any more.

    ``groups`` gives the ``node, root`` to start from; pairs within a group are not compared. With
    ``rounds`` the search ends after so many rounds of leaders, and a later one finds the other links.
    """
    if groups is None:
        groups = shared.select("node", F.col("node").alias("root")).distinct()
    links, new, turn = 0, 0, 0
    while True:
        members = staged(open_members(shared, groups), "members")
        rows, left = members.agg(F.count("*"), F.sum((F.col("size") - F.col("squares") / F.col("size")) / 2)).first()
        if not rows:
            return groups
        # Groups only grow, so a bucket that lies in one group is never looked at again.
        shared = members.select("bucket", "node")
        last = rounds is None and (left <= 4 * rows or new * 1000 < links)
        pairs = (pairs_left(members) if last else pairs_with_leaders(members, turn)).where("root <> other.root")
        pairs = pairs.select(F.greatest("node", "other.node").alias("a"), F.least("node", "other.node").alias("b"),
                             F.greatest("root", "other.root").alias("root_a"), F.least("root", "other.root").alias("root_b"))
        found = staged(similar(pairs.distinct()).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")), "links")
        new = found.count()
        if new:
            merged = components(found).select(F.col("node").alias("root"), F.col("root").alias("into"))
            groups = staged(groups.join(merged, "root", "left").select("node", F.coalesce("into", "root").alias("root")), "groups")
        if last or turn + 1 == rounds:
            return groups
        links, turn = links + new, turn + 1
