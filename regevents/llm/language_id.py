"""Language of whole texts: known words first, then ever shorter character n-grams.

The model knows how often each frequent word occurs in each language. A text's score for a
language is the sum of its words' log frequencies there. A word the model doesn't know is
spelled out instead: at each of its letters counts the longest known n-gram that starts
there, from ``LONGEST`` characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regevents.llm.staging import documents

LONGEST = 5
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")


def words_in(text: str) -> Iterator[str]:
    """Runs of letters. Signs such as fractions and Roman numerals are numbers, though the pattern takes them in."""
    for word in WORD.findall(text.lower()):
        if word.isalpha():
            yield word
        else:
            yield from "".join(c if c.isalpha() else " " for c in word).split()
#: Words that a worker remembers besides those of the model, to score each of them once.
REMEMBERED = 400_000


def log_shares(counts: dict[str, np.ndarray], languages: int) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers of the keys, and their smoothed log frequency by language."""
    table = np.array(list(counts.values()), np.float64).reshape(len(counts), languages) + 0.5
    return {key: i for i, key in enumerate(counts)}, np.log(table / table.sum(axis=0)).astype(np.float32)


def ngrams(word: str) -> Iterator[str]:
    marked = f"^{word}$"
    for start in range(len(marked) - 1):
        for length in range(1, min(LONGEST, len(marked) - start) + 1):
            yield marked[start:start + length]


class LanguageModel:
    """Word and n-gram log frequencies by language; predictions need the text alone."""

    def __init__(self, languages: list[str], word_counts: dict[str, np.ndarray]):
        self.languages = languages
        self.words, self.word_logs = log_shares(word_counts, len(languages))
        grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        for word, counts in word_counts.items():
            for gram, n in Counter(ngrams(word)).items():
                grams[gram] += counts * n
        self.grams, self.gram_logs = log_shares(dict(grams), len(languages))

    def spelled(self, word: str) -> np.ndarray:
        """Mean log frequency of the longest known n-grams, one for each start."""
        marked, rows = f"^{word}$", []
        for start in range(len(marked) - 1):
            for length in range(min(LONGEST, len(marked) - start), 0, -1):
                row = self.grams.get(marked[start:start + length])
                if row is not None:
                    rows.append(row)
                    break
        if not rows:
            return np.zeros(len(self.languages), np.float32)
        return self.gram_logs[rows].mean(axis=0)


class Identifier(dict):
    """Word -> row of ``logs``; unseen words are spelled out on first sight."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.logs = np.zeros((len(model.words) + REMEMBERED, len(model.languages)), np.float32)
        self.logs[:len(model.words)] = model.word_logs
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update(self.model.words)

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.logs[row] = self.model.spelled(word)
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = list(words_in(text)) if text and self.model.languages else []
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), REMEMBERED // 2):
            part = words[start:start + REMEMBERED // 2]
            if len(self) + len(part) > len(self.logs):
                self.forget()
            total += self.logs[list(map(self.__getitem__, part))].sum(axis=0, dtype=np.float64)
        if not words:
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        sample: int = 2_000, min_count: int = 2, max_words: int = 50_000) -> LanguageModel:
    """Learn from about ``sample`` labelled rows of each language, chosen by a hash of the text.

    The model keeps the ``max_words`` most frequent words of each language that occur
    ``min_count`` times, so it has the same size over any input. Rows without text or language
    are ignored; without any labelled row, every text is ``und``.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.select(F.col(f"`{lang_col}`").alias("lang")).where(
        "lang is not null").groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = (chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    languages = sorted(sizes)
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    ranked = words.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= max_words)
    for row in ranked.collect():
        counts[row.word][languages.index(row.lang)] = row.n
    return LanguageModel(languages, dict(counts))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text -> struct of ``lang_pred`` and ``score``, the share of the
    best language in the likelihoods of all. NULL and letterless texts give ``und`` and 0."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(sent.value)
        for texts in batches:
            yield pd.DataFrame([identifier.predict(text) for text in texts], columns=["lang_pred", "score"])

    return identify


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels."""
    docs = documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_of(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
