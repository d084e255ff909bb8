"""Byte-level BPE with a compiled lexicon of frequent words.

The most frequent words of the corpus become a minimal acyclic transducer: words share their
prefixes and suffixes, and the outputs along a word's path add up to its number in a table of
token ids. The transducer is one file that the workers map into memory. All words of a slice
of text walk through it together. Words that it lacks are merged exactly.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regevents.llm.packing import BYTE_SYMBOLS
from regevents.llm.staging import documents, small_batches, staged
from regevents.session import new_run_folder

LEXICON_WORDS = 60_000
#: A word with its space and no other sign is one unit of the vocabulary's split rule.
PLAIN = re.compile(r" ?[^\W\d_]+")
#: A blank between other white space belongs to a run that can't be cut there.
WIDE = re.compile(r"\s \s")
#: Words to look up at once.
SLICE_WORDS = 100_000
#: Merged words that a worker remembers.
REMEMBERED = 200_000
#: Longer ones, such as whole texts without blanks, are merged each time.
REMEMBERED_CHARS = 40


class Lexicon:
    """Transducer from words (UTF-8 bytes) to token ids, in flat arrays.

    ``edges`` holds sorted keys state * 256 + byte, ``targets`` and ``outputs`` belong to them.
    ``ends`` tells final states; word n has the ids from ``bounds[n]`` to ``bounds[n + 1]``.
    """

    FIELDS = ("edges", "targets", "outputs", "ends", "bounds", "ids")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def compile(cls, words: dict[bytes, list[int]]) -> Lexicon:
        """Add the words in order; what the next word doesn't share is final, and a state equal
        to an earlier one is replaced by it."""
        known: dict[tuple, int] = {}  # (is end, ((byte, target), ...)) -> number
        states: list[tuple] = []
        sizes: list[int] = []  # words below a state

        def freeze(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(states)
                states.append(key)
                sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
            return known[key]

        path, last = [[0, []]], b""
        for word in [*sorted(words), None]:
            shared = 0 if word is None else len(os.path.commonprefix([last, word]))
            while len(path) - 1 > shared:
                target = freeze(path.pop())
                path[-1][1].append((last[len(path) - 1], target))
            if word is not None:
                path += [[0, []] for _ in word[shared:]]
                path[-1][0] = 1
                last = word
        root = freeze(path[0])
        rows = []
        for state, (end, edges) in enumerate(states):
            before = end
            for byte, target in edges:
                rows.append((state * 256 + byte, target, before))
                before += sizes[target]
        edges, targets, outputs = np.array(rows, np.int64).reshape(-1, 3).T
        ids = [words[word] for word in sorted(words)]
        return cls(edges=edges, targets=targets, outputs=outputs, ends=np.array([root, *[s[0] for s in states]]),
                   bounds=np.cumsum([0, *map(len, ids)]), ids=np.array([i for word in ids for i in word], np.int64))

    def to_bytes(self) -> bytes:
        parts = [np.ascontiguousarray(getattr(self, name), "<i8") for name in self.FIELDS]
        return np.array([len(part) for part in parts], "<i8").tobytes() + b"".join(part.tobytes() for part in parts)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map the file into memory; all workers of a machine share its pages."""
        data = np.memmap(path, "<i8", "r")
        n = len(cls.FIELDS)
        cuts = np.cumsum([n, *data[:n]])
        return cls(**{name: data[a:b] for name, a, b in zip(cls.FIELDS, cuts, cuts[1:])})

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words take a step at a time."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at = np.cumsum(sizes) - sizes
        state, number = np.full(len(words), self.ends[0]), np.zeros(len(words), np.int64)
        walking, step = np.flatnonzero(sizes > 0), 0
        if not len(self.edges):
            return np.full(len(words), -1)
        while len(walking):
            key = state[walking] * 256 + data[at[walking] + step]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[edge] == key
            state[walking] = np.where(found, self.targets[edge], -1)
            number[walking] += self.outputs[edge]
            step += 1
            walking = walking[found & (sizes[walking] > step)]
        known = (state >= 0) & (sizes > 0)
        return np.where(known & (self.ends[1:][np.maximum(state, 0)] == 1), number, -1)

    def find(self, words: list[str]) -> dict[str, bytes]:
        """Little-endian 32-bit ids of the words that the lexicon holds."""
        numbers = self.numbers([word.encode() for word in words])
        ids = self.ids.astype("<u4").tobytes()
        bounds = (self.bounds * 4).tolist()
        return {word: ids[bounds[n]:bounds[n + 1]] for word, n in zip(words, numbers.tolist()) if n >= 0}


class Codec:
    """Encodes and decodes texts as the vocabulary file of the tokenizers library does."""

    def __init__(self, vocabulary: str, lexicon: Lexicon | None = None):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lexicon = lexicon
        self.merged: dict[str, bytes] = {}
        symbols = {symbol: byte for byte, symbol in BYTE_SYMBOLS.items()}
        special = self.tokenizer.get_added_tokens_decoder()
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = token.encode() if i in special else bytes(symbols.get(ord(c), ord(c)) for c in token)

    def merge(self, word: str) -> bytes:
        """Ids of a word by the vocabulary's merges."""
        if PLAIN.fullmatch(word):
            ids = [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_SYMBOLS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text. Texts are cut before blanks, where no token can cross."""
        waiting: list[list[str]] = []
        n_words = 0
        for text in texts:
            first, *rest = [text] if WIDE.search(text) else text.split(" ")
            waiting.append([first, *[" " + word for word in rest]])
            n_words += len(rest) + 1
            if n_words >= SLICE_WORDS:
                yield from self.encode_slice(waiting)
                waiting, n_words = [], 0
        yield from self.encode_slice(waiting)

    def encode_slice(self, texts: list[list[str]]) -> Iterator[bytes]:
        distinct = list(set().union(*texts))
        ids = self.lexicon.find(distinct) if self.lexicon and distinct else {}
        for word in distinct:
            if word not in ids:
                found = self.merged.get(word)
                if found is None:
                    found = self.merge(word)
                    if len(self.merged) >= REMEMBERED:
                        self.merged.clear()
                    if len(word) <= REMEMBERED_CHARS:
                        self.merged[word] = found
                ids[word] = found
        for words in texts:
            yield b"".join(map(ids.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent plain words of all texts, each with the blank before it."""
    words = docs.select(F.explode(F.split(f"`{text_col}`", " ")).alias("word")).where("word <> ''")
    top = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(size)
    return [" " + row.word for row in top.collect()]


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Write the lexicon to the shared folder and send it to all executors; returns its file name."""
    path = new_run_folder(spark, "lexicon") + ".bin"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(lexicon.to_bytes())
    out.close()
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


@lru_cache(maxsize=1)
def worker_codec(vocabulary: str, lexicon: str) -> Codec:
    return Codec(vocabulary, Lexicon.open(SparkFiles.get(lexicon)))


def codec_columns(docs: DataFrame, vocabulary: str, text_col: str = "text",
                  ) -> tuple[Callable[[Column], Column], Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode`` (text -> binary of little-endian 32-bit ids), ``decode``, and ``recode``, which
    gives both ``ids`` and the ``text`` decoded from them, with a lexicon compiled from the words of
    ``docs``. NULL stays NULL."""
    codec = Codec(vocabulary)
    words = {word.encode(): list(np.frombuffer(codec.merge(word), "<u4").tolist()) for word in frequent_words(docs, text_col)}
    name = share_lexicon(docs.sparkSession, Lexicon.compile(words))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            ids = pd.Series(list(worker_codec(vocabulary, name).encode_all(texts.fillna("").tolist())), dtype=object)
            yield ids.where(texts.notna().to_numpy(), None)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(worker_codec(vocabulary, name).decode, na_action="ignore")

    @F.pandas_udf("ids binary, text string")
    def recode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            codec = worker_codec(vocabulary, name)
            ids = pd.Series(list(codec.encode_all(texts.fillna("").tolist())), dtype=object).where(texts.notna().to_numpy(), None)
            yield pd.DataFrame({"ids": ids, "text": ids.map(codec.decode, na_action="ignore")})

    return encode, decode, recode


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them. ``tokenizers``
    is the folder of the vocabulary files; the environment variable TOKENIZER_DIR is its default."""
    docs = documents(spark, folder)
    *_, recode = codec_columns(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", recode(F.coalesce("text", F.lit(""))).alias("coded")).select("doc_id", "coded.*")
    digests = coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
    with small_batches(spark):
        return staged(digests, "token-digests")
