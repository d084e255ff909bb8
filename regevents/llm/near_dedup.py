"""Near duplicates by weighted MinHash with darts.

A document is a weighted set: its shingles of five words, each with its count. Every unit of
weight is a region at which a fixed hash throws darts, each with an arrival time. Of the darts
that hit a document's regions early, each of the signature's coordinates keeps the first. Two
documents agree in a coordinate with a probability equal to their weighted Jaccard
similarity. Few darts are needed, so a signature costs one hash for each shingle and not one
for each shingle and coordinate.

Documents that share a band of coordinates are candidates. Their shingles decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regevents.llm.clusters import linked, shared_buckets
from regevents.llm.exact_dedup import mixed
from regevents.llm.staging import documents, located, staged, without

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two bands of 8 share a coordinate at most now and then; at a similarity of 0.8 all 36 miss a
#: pair with a probability of 1 in 750. Texts with a similarity of 0.4 share one in 1 case of 40.
COORDINATES, BANDS, BAND_ROWS = 96, 36, 8
LAYOUT = np.concatenate([np.random.default_rng(turn).permutation(COORDINATES) for turn in range(
    BANDS * BAND_ROWS // COORDINATES)]).reshape(BANDS, BAND_ROWS)
#: Text bytes handled at once.
SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15 | 1
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document number of each word in the lower-case UTF-8 ``data``, where document i
    lies from ``bounds[i]`` to ``bounds[i + 1]``. Words are runs of letters and digits."""
    inside = WORD_BYTE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts |= inside & first[:-1]
    starts = np.flatnonzero(starts)
    # A polynomial over the word's bytes, from running sums over all bytes.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * inside * powers(BASE, len(data)), out=sums[1:])
    ends = np.append(starts[1:], len(data))
    hashes = (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(data) + 1)[starts]
    return mixed(hashes, 2), np.searchsorted(bounds, starts, side="right") - 1


def shingle_units(words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of weight: the n-th occurrence of a shingle in a document is a unit of its own.

    Fewer words than a shingle has make one shingle. Sorted by document and unit.
    """
    n = len(words)
    total, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(SHINGLE_WORDS):
        same, left = np.zeros(n, bool), max(n - k, 0)
        same[:left] = docs[k:] == docs[:left]
        total[same] += words[k:][same[:left]] * np.uint64(pow(BASE, k + 1, 2**64))
        whole &= same
    opens = np.ones(n, bool)
    opens[1:] = docs[1:] != docs[:-1]
    whole |= opens & ~whole
    shingles, docs = mixed(total[whole], 3), docs[whole]
    order = np.lexsort((shingles, docs))
    shingles, docs = shingles[order], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (docs[1:] != docs[:-1])
    at = np.arange(len(docs))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed(shingles + occurrence.astype(np.uint64) * np.uint64(BASE), 4), docs


def signatures(units: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
    """First dart of each coordinate, one row a document; documents without units stay 0."""
    first = np.zeros((n_docs, COORDINATES), np.uint64)
    weight = np.bincount(docs, minlength=n_docs)
    until = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(weight, 1)
    open_docs = weight > 0
    while open_docs.any():
        chosen = open_docs[docs]
        cells, owner, throw = units[chosen], docs[chosen], 0
        times = np.zeros(len(cells))
        arrivals, darts, slots = [], [], []
        while len(cells):
            throw += 1
            dart = mixed(cells, 2 * throw + 5)
            times = times - np.log(((mixed(dart, 1) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            early = times < until[owner]
            cells, owner, times, dart = cells[early], owner[early], times[early], dart[early]
            arrivals.append(times)
            darts.append(dart)
            slots.append(owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64))
        arrivals, darts, slots = map(np.concatenate, (arrivals, darts, slots))
        best = np.full(n_docs * COORDINATES, np.inf)
        np.minimum.at(best, slots, arrivals)
        wins = arrivals == best[slots]
        first.ravel()[slots[wins]] = darts[wins]
        # A coordinate without a dart: look further for this document. Earlier darts stay first.
        open_docs &= np.isinf(best.reshape(n_docs, -1)).any(axis=1)
        until = until * 2
    return first


def sketch_slice(texts: pa.Array) -> tuple[list, list, list]:
    """Digest, band keys and sorted 32-bit units of each text."""
    lowered = pc.utf8_lower(texts)
    parts = [text.as_buffer() for text in lowered]
    bounds = np.cumsum([0, *[part.size for part in parts]])
    words, docs = word_hashes(np.frombuffer(b"".join(parts), np.uint8), bounds)
    units, docs = shingle_units(words, docs)
    keys = signatures(units, docs, len(texts))[:, LAYOUT]
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = mixed(bands + keys[:, :, k], 7)
    bands = (bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    cuts = np.searchsorted(docs, np.arange(len(texts) + 1))
    short = (units >> np.uint64(32)).astype(np.uint32).view(np.int32)
    digests, keys_out, sets = [], [], []
    for i in range(len(texts)):
        a, b = cuts[i], cuts[i + 1]
        digests.append(hashlib.blake2b(units[a:b].tobytes(), digest_size=16).digest())
        keys_out.append(bands[i] if b > a else bands[i, :0])
        sets.append(short[a:b])
    return digests, keys_out, sets


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=0)).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            if b > a:
                digests, bands, sets = sketch_slice(texts.slice(a, b - a))
                yield pa.record_batch([ids.slice(a, b - a), pa.array(digests, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int32()))],
                                      ["doc_id", "content", "bands", "units"])


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every row of ``docs``.

    A class is a connected group of documents with links of at least ``similarity``; its id is
    the smallest doc_id in it, and one of its rows is kept. Words are compared without case
    and punctuation. Texts without a word (NULL and empty ones too) have no near duplicates
    and are all kept. Repeated rows are copies of one another. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(f"`{text_col}`", F.lit("")).alias("text"))
    sketches = staged(
        rows.mapInArrow(sketch, f"doc_id {id_type}, content binary, bands array<bigint>, units array<int>")
        .withColumn("row", F.monotonically_increasing_id())
        # Wordless texts are no copies of each other.
        .withColumn("content", F.when(F.size("bands") > 0, F.col("content")).otherwise(
            F.encode(F.col("row").cast("string"), "utf-8"))), "sketches")

    # Equal shingles: one node, whatever the number of copies.
    copies = staged(sketches.groupBy("content").agg(F.min("row").alias("node")), "copies")
    nodes = sketches.where(F.size("bands") > 0).select(F.col("row").alias("node"), "bands").join(
        copies.select("node"), "node", "left_semi")
    shared = staged(shared_buckets(nodes.select("node", F.explode("bands").alias("bucket"))), "buckets")
    sets = staged(sketches.select(F.col("row").alias("node"), "units").join(
        shared.select("node").distinct(), "node", "left_semi"), "candidates")

    def similar(pairs: DataFrame) -> DataFrame:
        # Most rounds compare few documents: only their shingles are moved.
        pairs = staged(pairs, "pairs")
        compared = staged(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared")
        used = sets.join(compared, "node", "left_semi")
        one, other = (used.select(F.col("node").alias(c), F.col("units").alias(f"of_{c}")) for c in "ab")
        common = F.size(F.array_intersect("of_a", "of_b"))
        total = F.size("of_a") + F.size("of_b")
        near = F.least(F.size("of_a"), F.size("of_b")) >= similarity * F.greatest(F.size("of_a"), F.size("of_b"))
        return pairs.join(one, "a").join(other, "b").where(near).where(common >= similarity * (total - common))

    groups = copies.join(linked(shared, similar), "node", "left").select(
        "content", F.coalesce("root", "node").alias("root"))
    placed = staged(sketches.select("doc_id", "row", "content").join(groups, "content").drop("content"), "placed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    classes = placed.groupBy("root").agg(first.alias("first"), F.count("*").alias("class_size"))
    return placed.join(classes, "root").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near duplicates, with all its columns."""
    rows = located(docs)
    order = F.struct(F.col("doc")[id_col].isNull().alias("no_id"), F.col("doc")[id_col].alias("id"), "row")
    marks = near_groups(rows.select(order.alias("place"), F.col("doc")[text_col].alias("text")), "place")
    return without(rows, marks.where("not kept").select(F.col("doc_id.row").alias("row")))


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_groups(documents(spark, folder))
