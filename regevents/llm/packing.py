"""Packing of documents into training sequences of several context sizes.

A document's whole windows of the longest context stand alone. The rest of it is routed to
the shortest tier that holds it and opens a window there. Gaps are filled from the shorter
documents: first with the longest that fits whole, then with a piece cut to measure. So all
windows are full, but for one at most in each partition. Windows of one tier form step
groups with the same number of tokens.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regevents.llm.staging import documents

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 65_536
END_ID = 1
#: Tokens to gather before they are packed, and words that a worker remembers.
GATHERED = 1_000_000
REMEMBERED = 800_000

PIECES = ("doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, context int, step_group long")


#: Words whose lower case is one letter for one, and which are in composed form already.
LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")


#: Byte-level vocabularies write a byte as its Latin-1 character if that is printable, and the
#: others as the characters from 256 on, in order.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_SYMBOLS = {byte: 256 + place for place, byte in enumerate(UNPRINTABLE)}


class WordCache(dict):
    """Word -> its token ids as little-endian 32-bit integers.

    For tokenizers that lower the case and never join tokens over white space: there a text's
    ids are those of its words, one after the other, and a frequent word is encoded once.
    A Latin word in capitals or before punctuation takes the ids of its plain form.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,;:!?")
        plain = letters.lower()
        if plain != word and LATIN.fullmatch(letters):
            ids = self[plain]
            if len(letters) < len(word):
                ids += self[word[len(letters):]]
        elif LATIN.fullmatch(word):
            # Nothing left to normalise or split, so the merges alone decide.
            found = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_SYMBOLS))
            ids = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """One cache for all tasks that a Python worker runs."""
    return WordCache(path)


Piece = tuple[int, int, int]  # length, document, start


class TierPacker:
    """Windows of pieces, each as long as one of the tiers; what fills none waits in ``pool``."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.pool: list[Piece] = []

    def add(self, doc: int, length: int) -> list[list[Piece]]:
        """The document's whole windows of the longest tier; the rest waits."""
        longest = self.tiers[-1]
        full = length - length % longest
        if length > full:
            insort(self.pool, (length - full, doc, full))
        return [[(longest, doc, start)] for start in range(0, full, longest)]

    def windows(self) -> Iterator[list[Piece]]:
        """Full windows, opened by the longest piece that waits, while the pool can fill them."""
        pool, waiting = self.pool, sum(piece[0] for piece in self.pool)
        while pool:
            size = next(tier for tier in self.tiers if pool[-1][0] <= tier)
            if waiting < size:
                return
            window = [pool.pop()]
            gap = size - window[0][0]
            while gap:
                fitting = bisect_right(pool, (gap, float("inf"))) - 1
                if fitting >= 0:
                    window.append(pool.pop(fitting))
                else:
                    length, doc, start = pool.pop(0)
                    window.append((gap, doc, start))
                    insort(pool, (length - gap, doc, start + gap))
                gap -= window[-1][0]
            waiting -= size
            yield window

    def rest(self) -> list[Piece]:
        """What no full window holds: always shorter than the longest tier."""
        rest, self.pool = self.pool[::-1], []
        return rest


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pieces of all documents with their place in a sequence, packed within each partition.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers; a document ends with
    id 1. ``context`` is the window's size. A NULL or empty text is that end id alone.
    Repeated rows are packed each; an empty table gives an empty one; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(f"`{text_col}`", F.lit("")).alias("text"))

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, packer = word_cache(tokenizer), TierPacker(tiers)
        texts: dict[int, tuple[object, np.ndarray]] = {}
        sequence, filled = TaskContext.get().partitionId() << 33, dict.fromkeys(packer.tiers, 0)
        end = np.array([END_ID], "<u4")

        def placed(windows: list[list[Piece]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for window in windows:
                offset, size = 0, sum(piece[0] for piece in window)
                context = next(tier for tier in packer.tiers if size <= tier)
                group = (filled[context] * context // step_tokens) * len(packer.tiers) + packer.tiers.index(context)
                filled[context] += 1
                for length, doc, start in window:
                    doc_id, ids = texts[doc]
                    out.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence,
                                offset, context, (TaskContext.get().partitionId() << 33) + group))
                    offset += length
                sequence += 1
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": object})

        number, gathered, windows = 0, 0, []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = np.concatenate([words.encode(text), end])
                texts[number] = (None if pd.isna(doc_id) else doc_id, ids)
                windows += packer.add(number, len(ids))
                number, gathered = number + 1, gathered + len(ids)
                if gathered >= GATHERED:
                    yield placed([*windows, *packer.windows()])
                    texts = {doc: texts[doc] for _, doc, _ in packer.pool}
                    gathered, windows = 0, []
        windows += packer.windows()
        if rest := packer.rest():
            windows.append(rest)
        yield placed(windows)

    return rows.mapInPandas(pack_partition, PIECES.format(id=rows.schema["doc_id"].dataType.simpleString()))


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens. ``tokenizers`` is the folder of the
    vocabulary files; the environment variable TOKENIZER_DIR is its default."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, folder), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group")
