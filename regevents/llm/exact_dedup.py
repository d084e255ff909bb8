"""Exact deduplication of arriving documents against immutable snapshots.

A snapshot is a set of known text digests, cut into buckets that never change once written.
Each bucket carries a static binary-fuse filter over its digests: three reads tell that a
digest is certainly new, at about nine bits a digest. Arriving digests are screened by the
filter of their bucket. Only positives are joined with the bucket's full digests, byte for
byte; all others are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regevents.llm.staging import BLANKS, documents, located, staged, without

BUCKET_DIGESTS = 500_000


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finaliser; other seeds give independent values."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class FuseFilter:
    """Static set filter with 8-bit fingerprints: no false negatives, 1 in 256 false positives.

    A key has three slots in three neighbouring segments; the fingerprints there XOR to the
    key's own. ``build`` removes, again and again, all keys that are alone in some slot, and
    then sets these slots in the opposite order.
    """

    def __init__(self, seed: int, segment: int, segments: int, table: np.ndarray):
        self.seed, self.segment, self.segments, self.table = seed, segment, segments, table

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(keys, self.seed)
        first = ((h >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)).astype(np.int64)
        place = mixed(h, 1)
        mask = np.uint64(self.segment - 1)
        inside = np.stack([place & mask, (place >> np.uint64(20)) & mask, (place >> np.uint64(40)) & mask])
        slots = (first + np.arange(3)[:, None]) * self.segment + inside.astype(np.int64)
        return slots, (h & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys.astype(np.uint64))
        n = len(keys)
        segment = 1 << int(min(18, max(2, np.floor(np.log(max(n, 2)) / np.log(3.33) + 2.25))))
        room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
        segments = max(1, int(np.ceil(n * room / segment)))
        for seed in range(1, 1000):
            self = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            if self._fill(keys):
                return self
            segments += seed % 8 == 0
        raise RuntimeError("no seed gives a filter")

    def _fill(self, keys: np.ndarray) -> bool:
        slots, prints = self._slots(keys)
        size = len(self.table)
        ids = np.arange(len(keys))
        degree = np.bincount(slots.ravel(), minlength=size)
        members = np.zeros(size, np.int64)  # XOR of the keys in a slot: the key itself if alone
        for row in slots:
            np.bitwise_xor.at(members, row, ids)
        rounds, left, alone = [], len(keys), np.flatnonzero(degree == 1)
        while len(alone):
            keys_now, where = np.unique(members[alone], return_index=True)
            rounds.append((keys_now, alone[where]))
            left -= len(keys_now)
            touched = slots[:, keys_now]
            for row in touched:
                np.subtract.at(degree, row, 1)
                np.bitwise_xor.at(members, row, keys_now)
            touched = np.unique(touched)
            alone = touched[degree[touched] == 1]
        if left:
            return False
        for keys_now, free in reversed(rounds):
            # Free slots are still zero and no other key of this round reads them.
            a, b, c = self.table[slots[:, keys_now]]
            self.table[free] = prints[keys_now] ^ a ^ b ^ c
        return True

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, prints = self._slots(keys)
        a, b, c = self.table[slots]
        return (a ^ b ^ c) == prints

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment, self.segments], "<i8").tobytes() + self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        seed, segment, segments = np.frombuffer(data, "<i8", 3).tolist()
        return cls(seed, segment, segments, np.frombuffer(data, np.uint8, offset=24))


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text without white space; NULL counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


def short_key(digest: str) -> Column:
    return F.conv(F.substring(F.hex(digest), 1, 15), 16, 10).cast("long")


class Snapshot:
    """An immutable table of distinct ``digest`` values with any payload, in filtered buckets."""

    def __init__(self, rows: DataFrame, filters: DataFrame, buckets: int):
        self.rows, self.filters, self.buckets = rows, filters, buckets

    @classmethod
    def write(cls, rows: DataFrame, bucket_digests: int = BUCKET_DIGESTS) -> Snapshot:
        """Store rows of distinct digests. The number of buckets follows their count, so a
        filter, and the task that builds it, stays the same size at any scale."""
        known = staged(rows.withColumn("short", short_key("digest")), "snapshot")
        buckets = -(-known.count() // bucket_digests) or 1

        def build(rows: pd.DataFrame) -> pd.DataFrame:
            made = FuseFilter.build(rows["short"].to_numpy())
            return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [made.to_bytes()]})

        filters = (known.select("short", F.pmod("short", F.lit(buckets)).alias("bucket"))
                   .groupBy("bucket").applyInPandas(build, "bucket long, filter binary"))
        return cls(known.drop("short"), staged(filters, "snapshot-filters"), buckets)

    def screen(self, arriving: DataFrame) -> DataFrame:
        """``digest, maybe_known`` of distinct arriving digests; false is certain."""
        def ask(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            known = np.zeros(len(keys), bool)
            if len(filters) and len(keys):
                known = FuseFilter.from_bytes(filters["filter"].iloc[0]).contains(keys["short"].to_numpy())
            return pd.DataFrame({"digest": keys["digest"], "maybe_known": known})

        asked = arriving.select("digest", short_key("digest").alias("short"))
        asked = asked.withColumn("bucket", F.pmod("short", F.lit(self.buckets)))
        return (asked.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
                .applyInPandas(ask, "digest binary, maybe_known boolean"))


def text_groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its row count and the row that stays (longest text, smallest id)."""
    best = F.struct((-F.col("points")).alias("minus_points"), F.col("id").isNull().alias("no_id"), "id", "row")
    return rows.groupBy("digest").agg(F.count("*").alias("n"), F.min(best).alias("best"))


def merge_batch(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """The text groups of snapshot and batch together; both hold ``digest, n, best``.

    Batch groups whose digest the filters exclude are new and pass on untouched. Only the
    others meet the snapshot's buckets, where all 32 digest bytes must agree.
    """
    screened = staged(
        batch.join(snapshot.screen(batch), "digest"), "screened")
    positives = screened.where("maybe_known").select("digest", F.col("n").alias("more"), F.col("best").alias("other"))
    both = snapshot.rows.join(positives, "digest", "full").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n"),
        F.least("best", "other").alias("best"))
    return both.unionByName(screened.where("not maybe_known").select("digest", "n", "best"))


def _marked(docs: DataFrame, bucket_digests: int = BUCKET_DIGESTS) -> DataFrame:
    """``mark_copies`` of ``id, text, row``, with ``row``, which is unique."""
    rows = staged(docs.select(
        "id", F.char_length(F.coalesce("text", F.lit(""))).alias("points"), text_digest(F.col("text")).alias("digest"), "row",
        (F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("")).cast("binary")) % 2 == 0).alias("old")), "digests")
    snapshot = Snapshot.write(text_groups(rows.where("old")), bucket_digests)
    groups = merge_batch(snapshot, text_groups(rows.where("not old")))
    return rows.join(groups, "digest").select(
        F.col("id").alias("doc_id"), F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "row")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_digests: int = BUCKET_DIGESTS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal if they are identical without white space; NULL counts as empty. Of equal
    texts the longest original stays, then the smallest id (NULL ids last); of whole repeated
    rows exactly one stays. Other columns are ignored, and an empty table gives an empty one.

    Half of the rows, chosen by id, form the snapshot; the other half arrives as a batch.
    """
    return _marked(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                               F.monotonically_increasing_id().alias("row")), bucket_digests).drop("row")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = located(docs)
    marks = _marked(rows.select(F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"), "row"))
    return without(rows, marks.where("not kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return mark_copies(documents(spark, folder))
