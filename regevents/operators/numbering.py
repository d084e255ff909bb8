"""Position of each row within its group, in a given order, without one task per group.

A plain ``row_number`` window sends all rows of a group to one task, so a hot group
(one person holding a tenth of all events) becomes one huge task. Here rows are range-
partitioned on the group, the order and a unique tiebreak, so a hot group is split over
several contiguous partitions. Each row gets its position within (partition, group);
groups that continue from earlier partitions get an offset: the rows they hold in the
earlier partitions. Only groups crossing a partition boundary have an offset, so that
table has at most one row per partition and is broadcast with that bound. NULL group
values form one group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_folder


def number_within(df: DataFrame, group: list[str], order: list[Column], tiebreak: list[str],
                  name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    ``tiebreak`` columns must make rows unique (such as source file and row index) so a
    group of identical rows can still be split between partitions.
    """
    gcols = [F.col(g) for g in group]
    ordering = [c.asc_nulls_last() for c in gcols] + order + [F.col(t).asc() for t in tiebreak]
    # The partition numbers are used twice, so they are written down: a second evaluation may
    # draw other range bounds.
    folder = new_run_folder(df.sparkSession, "numbering")
    df.repartitionByRange(*ordering).withColumn("__pid", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    local_w = Window.partitionBy("__pid", *group).orderBy(*order, *[F.col(t) for t in tiebreak])
    local = ranged.withColumn("__local", F.row_number().over(local_w))
    counts = ranged.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__n"))
    span_w = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.sum("__n").over(span_w)).where(F.col("__offset") > 0) \
        .select(F.col("__pid").alias("__opid"), *[F.col(g).alias(f"__o_{i}") for i, g in enumerate(group)],
                "__offset")
    cond = reduce(lambda a, b: a & b,
                  [F.col("__pid") == F.col("__opid")] +
                  [F.col(g).eqNullSafe(F.col(f"__o_{i}")) for i, g in enumerate(group)])
    joined = local.join(F.broadcast(offsets), cond, "left")
    return joined.withColumn(name, (F.col("__local") + F.coalesce(F.col("__offset"), F.lit(0))).cast("bigint")) \
        .drop("__pid", "__local", "__offset", "__opid", *[f"__o_{i}" for i in range(len(group))])


def group_sizes(df: DataFrame, group: list[str], name: str = "n") -> DataFrame:
    """Rows per group (NULL a group of its own), aggregated map-side first, joined back to every row."""
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias(name)) \
        .select(*[F.col(g).alias(f"__s_{i}") for i, g in enumerate(group)], name)
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__s_{i}")) for i, g in enumerate(group)])
    return df.join(sizes, cond, "left").drop(*[f"__s_{i}" for i in range(len(group))])


def with_previous(df: DataFrame, group: str, order: list[str], name: str = "previous") -> DataFrame:
    """Add ``name``: a struct of the ``order`` columns of the row before, within the group; NULL for its first.

    Rows must be distinct on ``group`` and ``order``, which hold no NULL. As in ``number_within``, a
    hot group is spread over several tasks. Only groups that cross a partition boundary take
    their first predecessor from another partition, at most one for each partition.
    """
    folder = new_run_folder(df.sparkSession, "neighbours")
    df.repartitionByRange(group, *order).withColumn("__pid", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    ends = ranged.groupBy("__pid", group).agg(F.max(F.struct(*order)).alias("__end"))
    carried = ends.withColumn("__carried", F.lag("__end").over(Window.partitionBy(group).orderBy("__pid"))) \
        .where(F.col("__carried").isNotNull()).select("__pid", group, "__carried")
    local = F.lag(F.struct(*order)).over(Window.partitionBy("__pid", group).orderBy(*order))
    return ranged.withColumn(name, local).join(F.broadcast(carried), ["__pid", group], "left") \
        .withColumn(name, F.coalesce(name, "__carried")).drop("__pid", "__carried")


def count_lower(df: DataFrame, group: str, value: str, times: str) -> DataFrame:
    """``group, value, n_lower, n_group`` for each value: rows of its group below it, and all rows of the group.

    A row counts as often as its column ``times`` says; no column may hold a NULL. A group with very many
    values is spread over several tasks as in ``number_within``.
    """
    folder = new_run_folder(df.sparkSession, "ranks")
    df.groupBy(group, value).agg(F.sum(times).alias("__n")).repartitionByRange(group, value) \
        .withColumn("__pid", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("__pid", group).agg(F.sum("__n").alias("__part"))
    carried = parts.withColumn("__carried", F.sum("__part").over(earlier([group], "__pid"))) \
        .where("__carried > 0").select("__pid", group, "__carried")
    local = F.coalesce(F.sum("__n").over(earlier(["__pid", group], value)), F.lit(0))
    sizes = parts.groupBy(group).agg(F.sum("__part").alias("n_group"))
    return ranged.withColumn("__local", local).join(F.broadcast(carried), ["__pid", group], "left").join(sizes, group) \
        .select(group, value, (F.col("__local") + F.coalesce("__carried", F.lit(0))).alias("n_lower"), "n_group")
