"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as a table of the shape of ``documents``: it drops
texts without a recognisable language, exact copies and near copies, replaces personal data,
and packs the rest. Between two stages the table is written to the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regevents.llm import exact_dedup, language_id, near_dedup, packing, pii
from regevents.llm.staging import documents, staged

#: Least share of the best language in the likelihoods of all.
CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters and one clearly best language, learned from the labelled ones."""
    language = language_id.language_of(spark, language_id.fit(docs))
    found = docs.select(F.struct("*").alias("doc"), language("text").alias("language"))
    known = (F.col("language.lang_pred") != language_id.UNKNOWN) & (F.col("language.score") >= CERTAIN)
    return found.where(known).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with placeholders for personal data and its new length."""
    clean = docs.withColumn("text", pii.redacted("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their place in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
