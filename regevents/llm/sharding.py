"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is a circle of cells. Every shard owns several of them, its virtual nodes, and a
key belongs to the first virtual node clockwise of its cell. Each shard has a capacity. What
a full shard can't take continues clockwise to the next shard with room, so loads are
balanced by construction, and a change in the number of shards moves few keys.

Keys of one cell take the same way round, so only the row count of each cell decides who
goes where. These counts (at most ``CELLS`` rows, whatever the input) are planned on the
driver; rows are placed by their position within the cell.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from regevents.llm.staging import documents, staged

CELLS = 4096
VIRTUAL_NODES = 64

_SEGMENTS = T.StructType([
    T.StructField("cell", T.IntegerType()), T.StructField("first", T.LongType()),
    T.StructField("until", T.LongType()), T.StructField("shard", T.IntegerType()),
    T.StructField("slot_shift", T.LongType()),
])


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> dict[int, int]:
    """Cell -> shard for every virtual node; a taken cell sends the node one cell on."""
    if not 0 < shards * virtual_nodes <= CELLS:
        raise ValueError(f"{shards} shards of {virtual_nodes} virtual nodes don't fit {CELLS} cells")
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            cell = int.from_bytes(digest, "big") % CELLS
            while cell in nodes:
                cell = (cell + 1) % CELLS
            nodes[cell] = shard
    return nodes


def clockwise(nodes: dict[int, int]) -> list[list[int]]:
    """For each cell, all shards in the order in which a key meets them clockwise."""
    shards = len(set(nodes.values()))
    ways: list[list[int]] = []
    for cell in range(CELLS):
        way: dict[int, None] = {}
        at = cell
        while len(way) < shards:
            if at in nodes:
                way.setdefault(nodes[at])
            at = (at + 1) % CELLS
        ways.append(list(way))
    return ways


def place_cells(counts: dict[int, int], shards: int, slack: float = 0.0,
                virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Segments (cell, first, until, shard, slot_shift) that place all rows of all cells.

    Rows ``first`` to ``until`` of the cell go to ``shard``; position + slot_shift is their
    slot there. First every shard takes from its own cells, then what is left moves on.
    """
    total = sum(counts.values())
    if slack:
        free = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        free = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, done = [0] * shards, dict.fromkeys(counts, 0)
    ways, segments = clockwise(ring_nodes(shards, virtual_nodes)), []
    for step in range(shards):
        for cell in sorted(counts):
            shard, first = ways[cell][step], done[cell]
            take = min(counts[cell] - first, free[shard])
            if take > 0:
                segments.append((cell, first, first + take, shard, used[shard] - first))
                done[cell] += take
                used[shard] += take
                free[shard] -= take
    return segments


def shard_rows(rows: DataFrame, key: str, shards: int = 8, slack: float = 0.0,
               virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, the gapless position within the shard.

    No shard holds more than (1 + slack) times the mean; with no slack, row counts are at
    most one apart. A NULL key is a key like any other. Repeated keys and whole repeated rows
    count one by one and may overflow into different shards. An empty table stays empty.
    Input columns named ``shard`` or ``slot`` are replaced.

    Select narrow rows first: they are written once, in ring order.
    """
    spark = rows.sparkSession
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    spread = (
        rows.select(
            kept.alias("row"),
            F.pmod(F.xxhash64(F.col(f"`{key}`").cast("string")), F.lit(CELLS)).cast("int").alias("cell"),
            # Also parts equal keys, so that a hot key can fill many partitions.
            F.xxhash64(F.monotonically_increasing_id()).alias("tie"))
        .repartitionByRange("cell", "tie")
        .sortWithinPartitions("cell", "tie")
        .select("row", "cell", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().alias("at")))
    placed = staged(spread, "ring-order")

    # A partition holds a run of cells, so there are few more (part, cell) pairs than cells.
    runs = placed.groupBy("part", "cell").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    before = W.Window.partitionBy("cell").orderBy("part").rowsBetween(W.Window.unboundedPreceding, -1)
    runs = staged(runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "ring-runs")
    counts = {r.cell: r.n for r in runs.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    segments = spark.createDataFrame(place_cells(counts, shards, slack, virtual_nodes), _SEGMENTS)

    position = F.col("at") - F.col("start") + F.col("before")
    return (
        placed.join(runs.select("part", "cell", "start", "before"), ["part", "cell"])
        .withColumn("position", position)
        # At most CELLS * shards segments, whatever the input.
        .join(F.broadcast(segments), "cell")
        .where((F.col("position") >= F.col("first")) & (F.col("position") < F.col("until")))
        .select("row.*", "shard", (F.col("position") + F.col("slot_shift")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents with row counts at most one apart (the law ``rows``)."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
