"""Hard negatives for training an encoder, from exact scores read out of subset-sum tables.

For eight dimensions of an anchor there are only 256 sums of a subset of its components. They
are computed once for each anchor. A candidate's components are cut into bit planes, and each
plane into bytes of eight dimensions: a byte is then the number of a subset, and a lookup gives
eight dimensions of one plane. Lookups added over all bytes and shifted by their plane are the
exact integer inner product, whatever the number of dimensions.

Anchors are handled in blocks of bounded size. A block travels to all tasks, and each task reads
its share of the candidates as they lie: candidates are never shuffled, only the few best of
each task are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regevents.llm.staging import staged

#: Most anchors that are with all tasks at a time.
BLOCK_ANCHORS = 8192
#: Anchors whose tables are in use together, so that they stay in the processor's cache.
TILE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares of its positive, in hundredths.
LEAST, MOST = 50, 95

BEST_SCHEMA = "anchor_id long, near long, id long, score long"
#: Below every score; larger ones than its opposite are refused.
LOWEST = -2**62


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of eight dimensions: ``[group, subset, anchor]``."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[:anchors.shape[1]] = anchors.T
    member = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(anchors.dtype)
    return np.stack([member @ padded[g * 8:g * 8 + 8] for g in range(groups)])


def bit_planes(vectors: np.ndarray) -> list[np.ndarray]:
    """Two's complement planes of integer vectors as bytes ``[row, group]``; the last one is the sign."""
    low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    width = max(high.bit_length(), (-low - 1).bit_length() if low < 0 else 0)
    return [np.packbits((vectors >> p & 1).astype(np.uint8), axis=1) for p in range(width + 1)]


def scores(tables: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Exact inner products ``[row, anchor]`` of the rows behind ``planes`` with the tables' anchors."""
    total = np.zeros((len(planes[0]), tables.shape[2]), tables.dtype)
    part, row = np.empty_like(total), np.empty_like(total)
    for p, plane in enumerate(planes):
        part.fill(0)
        for g in range(min(plane.shape[1], len(tables))):
            np.take(tables[g], plane[:, g], axis=0, out=row, mode="clip")
            part += row
        part <<= p
        if p == len(planes) - 1:
            total -= part
        else:
            total += part
    return total


def scaled(vectors: list, width: int) -> np.ndarray:
    """``floor(256 x)`` of every component; short vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = np.floor(256 * np.asarray(v, np.float64))
    return out


class Best:
    """The ``size`` highest scores under each of several limits, over batches; ties go to smaller ids."""

    def __init__(self, limits: int, size: int):
        self.size = size
        self.scores = np.full((size, limits), LOWEST)
        self.ids = np.full((size, limits), np.iinfo(np.int64).max)

    def add(self, columns: np.ndarray, found: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Take in scores ``found[row, column]`` that lie between ``low`` and ``high`` of their column."""
        span = np.iinfo(found.dtype)
        least = np.clip(np.maximum(low, self.scores[-1, columns]), span.min + 1, span.max).astype(found.dtype)
        fits = (found >= least) & (found <= np.clip(high, span.min, span.max).astype(found.dtype))
        if np.count_nonzero(fits) > 4 * self.size * len(columns) and len(found) > self.size:
            # Early on nearly all fit: raise the bound to the best ones of this batch.
            fitting = np.where(fits, found, span.min)
            fits &= found >= np.partition(fitting, -self.size, axis=0)[-self.size]
        row, column = np.nonzero(fits)
        if not len(row):
            return
        touched = np.unique(column)
        old = columns[touched]
        where = np.concatenate([columns[column], np.tile(old, self.size)])
        score = np.concatenate([found[row, column].astype(np.int64), self.scores[:, old].ravel()])
        name = np.concatenate([ids[row], self.ids[:, old].ravel()])
        order = np.lexsort((name, -score, where))
        where, score, name = where[order], score[order], name[order]
        first = np.searchsorted(where, old)
        for i in range(self.size):
            self.scores[i, old], self.ids[i, old] = score[first + i], name[first + i]


def _search(candidates: DataFrame, anchors: dict[str, np.ndarray], limits: list[dict[str, np.ndarray]], size: int,
            same_label: bool) -> DataFrame:
    """The best candidates of each anchor below each limit, as ``BEST_SCHEMA`` rows of every task.

    ``limits`` holds arrays ``low``, ``high`` and ``near`` over the anchors; ``near`` names the
    limit in the result. An anchor is no candidate of its own.
    """
    shared = candidates.sparkSession.sparkContext.broadcast((anchors, limits))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bounds = shared.value
        n, width = known["vectors"].shape
        best = [Best(n, size) for _ in bounds]
        order = np.argsort(known["labels"], kind="stable")
        labels = known["labels"][order]
        cuts = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
        tiles = [order[at:min(at + TILE, end)] for start, end in zip(cuts, np.r_[cuts[1:], n])
                 for at in range(start, end, TILE)] if same_label else \
            [order[at:at + TILE] for at in range(0, n, TILE)]
        largest = int(np.abs(known["vectors"]).max(initial=0)) * 256
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            theirs = batch.column("label").to_numpy(zero_copy_only=False)
            vectors = scaled(batch.column("vector").to_pylist(), width)
            bound = largest * max(int(np.abs(vectors).max(initial=0)), 1) * width
            if bound >= 2**62:
                raise OverflowError("components are too large for 64-bit scores")
            dtype = np.int32 if bound < 2**30 else np.int64
            for tile in tiles:
                if same_label:
                    rows = np.flatnonzero(theirs == known["labels"][tile[0]])
                else:
                    rows = np.arange(len(ids))
                if not len(rows):
                    continue
                tables = subset_sums(known["vectors"][tile].astype(dtype))
                for at in range(0, len(rows), 1024):
                    part = rows[at:at + 1024]
                    found = scores(tables, bit_planes(vectors[part]))
                    barred = ids[part][:, None] == known["ids"][tile]
                    if not same_label:
                        barred |= theirs[part][:, None] == known["labels"][tile]
                    found[barred] = np.iinfo(dtype).min
                    for kept, limit in zip(best, bounds):
                        kept.add(tile, found, ids[part], limit["low"][tile], limit["high"][tile])
        for kept, limit in zip(best, bounds):
            place, anchor = np.nonzero(kept.scores > LOWEST)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known["ids"][anchor]), pa.array(limit["near"][anchor]),
                 pa.array(kept.ids[place, anchor]), pa.array(kept.scores[place, anchor])],
                names=["anchor_id", "near", "id", "score"])

    return candidates.mapInArrow(search, BEST_SCHEMA)


def _ranked(found: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "near").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine(rows: DataFrame, is_anchor: Column, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest positives.

    ``rows`` holds ``id`` (long), ``label`` (int) and ``vector`` (array of float or double);
    further columns are ignored. Rows with a NULL id, label, vector or component, or with a
    component that is no finite number, take no part. A score is the inner product of the
    vectors' ``floor(256 x)``. Positives are the best ``POSITIVES`` rows of the anchor's label.
    Negatives have another label and score between ``LEAST`` and ``MOST`` hundredths of the
    positive; the best ``NEGATIVES`` are returned. Ties go to smaller ids. A repeated row
    counts each time as a candidate and once as an anchor, and an anchor never meets its own id. An empty table gives no rows.

    Work grows with anchors times rows, as every anchor is scored against every row. An anchor
    block is one pass over the rows, and all that ever leaves the executors at once.
    """
    whole = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    rows = rows.where(whole).select("id", F.col("label").cast("long").alias("label"), "vector")
    anchors = rows.where(is_anchor)
    n_anchors, width = rows.agg(F.count_if(is_anchor), F.max(F.size("vector"))).first()
    blocks = math.ceil(n_anchors / block_anchors)
    results = []
    for block in range(blocks):
        now = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "label", "vector") \
            .toPandas().drop_duplicates("id")
        known = {"ids": now["id"].to_numpy(np.int64), "labels": now["label"].to_numpy(np.int64),
                 "vectors": scaled(list(now["vector"]), width)}
        n = len(known["ids"])
        anything = {"low": np.full(n, LOWEST), "high": np.full(n, np.iinfo(np.int64).max), "near": np.zeros(n, np.int64)}
        near = _ranked(_search(rows, known, [anything], POSITIVES, True), POSITIVES).toPandas()
        place = {a: i for i, a in enumerate(known["ids"].tolist())}
        limits = []
        for rank in range(1, POSITIVES + 1):
            now = near[near["rank"] == rank]
            at = now["anchor_id"].map(place).to_numpy(np.int64)
            score = now["score"].to_numpy(np.int64)
            # Without a positive of this rank the limits cross, and nothing fits.
            limit = {"low": np.full(n, 1), "high": np.full(n, 0), "near": np.full(n, rank)}
            limit["low"][at], limit["high"][at] = -(-score * LEAST // 100), score * MOST // 100
            limits.append(limit)
        positives = rows.sparkSession.createDataFrame(
            near.rename(columns={"id": "positive_id", "score": "positive_score", "rank": "place"})
            [["anchor_id", "place", "positive_id", "positive_score"]],
            "anchor_id long, place long, positive_id long, positive_score long")
        far = _ranked(_search(rows, known, limits, NEGATIVES, False), NEGATIVES)
        results.append(staged(far.withColumnRenamed("near", "place").join(positives, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    if not results:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth row of ``embeddings``, mined from all rows.

    Labels are noisy on purpose: every seventh row takes the next label first, so that some
    negatives are close to their anchor.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.col("embedding").alias("vector"))
    return mine(rows, F.col("id") % 50 == 0)
