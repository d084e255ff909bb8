"""The whole corpus pipeline over odd rows, an empty table and columns with clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regevents.llm import exact_dedup, language_id, language_model, near_dedup
from regevents.llm.staging import documents, staged


def through_stages(spark, docs):
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(staged(stage(spark, kept[-1], ""), name.replace(" ", "-")))
    return kept


def test_odd_documents_pass_every_stage(spark, odd):
    docs = documents(spark, odd)
    start, known, exact, near, clean, packed = through_stages(spark, docs.unionByName(docs.limit(3)).withColumn("row", F.lit("x")))
    for stage in (known, exact, near, clean):
        assert stage.columns == start.columns
    assert start.count() > known.count() > exact.count() > near.count() == clean.count()
    assert known.where("text is null").count() == 0
    marks = exact_dedup.mark_copies(known)
    assert exact.count() == marks.select("text_sha256").distinct().count()
    assert near_dedup.near_groups(near).where("class_size > 1").count() == 0
    assert packed.select("doc_id").distinct().count() == clean.select("doc_id").distinct().count()


def test_empty_table_passes_every_stage(spark, small):
    assert [stage.count() for stage in through_stages(spark, documents(spark, small).where("false"))] == [0] * 6


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_dedup.drop_near_copies])
def test_ids_may_be_text(spark, drop):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([("b", text), ("a", text), ("a", text), (None, text), ("c", "something else here")],
                                 "doc_id string, text string").coalesce(2)
    assert sorted(r.doc_id for r in drop(docs).collect()) == ["a", "c"]


def test_number_signs_are_no_letters(spark):
    model = language_id.LanguageModel(["de", "en"], {"und": [3, 0], "and": [0, 3]})
    identifier = language_id.Identifier(model)
    for text in ("½", "² Ⅷ", "12_3", "", None):
        assert identifier.predict(text) == (language_id.UNKNOWN, 0.0)
    assert identifier.predict("½and")[0] == "en"


def test_without_training_rows_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "One two"), (2, None)], "doc_id long, text string")
    found = language_model.score_documents(docs, "false").orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]


def test_a_long_text_scores_like_the_sum_of_its_steps():
    import numpy as np
    model = language_model.RecurrentModel(3)
    words = [np.random.default_rng(i).integers(0, 1600, n) for i, n in enumerate((1, 100, 33, 7000))]
    found = model.score(words, 5)
    for text, score in zip(words, found):
        h, last, total = np.zeros((1, language_model.HIDDEN), np.float32), np.array([5]), 0.0
        for word in text:
            h, _ = model.step(h, last)
            last = np.array([word])
            total += float(model.outputs(h, last)[1][0])
        assert abs(total - score) < 1e-3 * len(text)
