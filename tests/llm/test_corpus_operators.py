"""Corpus operators on small made-up rows, compared with brute force.

Names, addresses and numbers in the texts are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regevents.llm import (bpe, clusters, exact_dedup, language_id, language_model, near_dedup, packing, pii,
                           quality, sharding)

SCHEMA = "doc_id long, text string, lang string, shard string, kept string"
LONG = " ".join(f"word{i}" for i in range(400))
TEXTS = [None, "", " \n\t", "One two, three.", "one two three", "onetwo three", LONG, LONG.replace("word7 ", "other "),
         LONG + "\n" + LONG, "mail a.b@c.example or +1 (988) 555-2485", "Ünïcode ß 中文 <|endoftext|>  x", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, repeated rows, and columns named like results."""
    rows = [(i, text, "en" if i % 2 else None, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "x", "y")], SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_level_and_growth_moves_few_rows(docs, empty):
    rows = sharding.shard_rows(docs, "doc_id", shards=4).toPandas()
    sizes = rows.groupby("shard").slot.agg(["size", "min", "max"])
    assert sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all()
    assert sharding.shard_rows(empty, "doc_id").count() == 0

    counts = dict.fromkeys(range(sharding.CELLS), 10)
    where = [{(cell, i): shard for cell, first, until, shard, _ in sharding.place_cells(counts, n) for i in range(first, until)}
             for n in (8, 9)]
    assert len(where[0]) == 10 * sharding.CELLS
    assert sum(where[0][k] != where[1][k] for k in where[0]) < 0.4 * len(where[0])


def test_fuse_filter_has_no_false_negative():
    for n in (0, 1, 2, 10, 1000, 50_000):
        keys = np.random.default_rng(n).integers(0, 2**60, 2 * n).astype(np.uint64)
        made = exact_dedup.FuseFilter.from_bytes(exact_dedup.FuseFilter.build(keys[:n]).to_bytes())
        assert made.contains(keys[:n]).all()
        assert made.contains(keys[n:]).mean() < 0.02 or n < 1000


def test_exact_copies(docs, empty):
    found = exact_dedup.mark_copies(docs).toPandas()
    assert len(found) == len(TEXTS) + 2
    assert found.kept.sum() == found.text_sha256.nunique()
    blank = found[found.text_sha256 == hashlib.sha256(b"").hexdigest()]
    assert set(blank.doc_id) == {0, 1, 2} and set(blank.keep_id) == {2}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == found.kept.sum()
    assert exact_dedup.mark_copies(empty).count() == 0


def test_linking_finds_every_link_of_a_large_loose_bucket(spark):
    """One group of 1000 alike nodes, a chain whose members are like their neighbours only, and loners."""
    nodes = [*range(60), *range(100, 200, 2), *range(1000, 2000)]
    shared = spark.createDataFrame([(7, node) for node in nodes] + [(8, 5), (8, 100)], "bucket long, node long")
    found = clusters.linked(shared, lambda pairs: pairs.where("a - b = 1 or (a >= 1000 and b >= 1000)")).toPandas()
    roots = dict(zip(found.node, found.root))
    assert len(found) == len(nodes)
    assert {roots[node] for node in range(60)} == {0}
    assert {roots[node] for node in range(1000, 2000)} == {1000}
    assert all(roots[node] == node for node in range(100, 200, 2))


def test_buckets_that_lie_in_one_group_are_left_out_of_later_rounds(spark, monkeypatch):
    look, seen = clusters.open_members, []

    def watched(shared, groups):
        seen.append({r.bucket for r in shared.select("bucket").distinct().collect()})
        return look(shared, groups)

    monkeypatch.setattr(clusters, "open_members", watched)
    shared = spark.range(80).selectExpr("id div 40 as bucket", "id as node")
    found = clusters.linked(shared, lambda pairs: pairs.where("a < 40 or (a = 41 and b = 40)")).toPandas()
    assert found.groupby("root").node.count().sort_values().tolist() == [1] * 38 + [2, 40]
    assert seen[0] == {0, 1} and len(seen) > 2 and seen[-1] == {1}


def test_near_copies(docs, empty):
    found = near_dedup.near_groups(docs).toPandas()
    classes = found.dropna(subset="doc_id").groupby("doc_id").class_id.first()
    assert classes[7] == classes[11] == classes[6] == 6
    assert classes[4] == 3 and classes[8] == 8
    assert {0, 1, 2} <= set(found[found.kept].doc_id.dropna())
    assert near_dedup.drop_near_copies(docs).count() == found.kept.sum()
    assert near_dedup.near_groups(empty).count() == 0


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_near_copies_of_a_single_short_text(spark, text):
    found = near_dedup.near_groups(spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1)).collect()
    assert [(row.class_id, row.class_size, row.kept) for row in found] == [(1, 1, True)]


def test_personal_data():
    finder = pii.Finder()
    text = "a@b.c@d.e 1.2.3.4.5 999.1.1.1 and 4111 1111 1111 1111 +1 (988) 555-2485 IBAN DE89 3704 0044 0532 0130 00"
    found = {kind: text[a:b] for kind, a, b in finder.find(text)}
    assert found == {"email": "a@b.c", "ip": "1.2.3.4", "card": "4111 1111 1111 1111", "phone": "+1 (988) 555-2485",
                     "account": "DE89 3704 0044 0532 0130 00"}
    assert finder.redact("to a.b@c.example now") == "to [EMAIL] now"


def test_packing_covers_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs.where("doc_id <> 3"), path, tiers=(16, 64), step_tokens=128).toPandas()
    encoder = packing.Tokenizer.from_file(path)
    for doc, of_doc in pieces.sort_values("start").groupby("doc_id"):
        want = np.array([*encoder.encode(TEXTS[doc] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert b"".join(of_doc.ids) == want.tobytes()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() <= 64 and (~sizes.isin([16, 64])).sum() <= 2
    assert packing.pack(empty, path).count() == 0


def test_language_backs_off_to_ngrams(spark, empty):
    rows = [("the house and the garden", "en")] * 5 + [("das haus und der garten", "de")] * 5
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    identifier = language_id.Identifier(model)
    assert [identifier.predict(t)[0] for t in ("THE garden", "hausgarten", "12 !", None)] == ["en", "de", "und", "und"]
    assert language_id.Identifier(language_id.fit(empty)).predict("the") == ("und", 0.0)


def test_bpe_round_trip_with_lexicon():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = bpe.Codec(path)
    words = {w.encode(): np.frombuffer(plain.merge(w), "<u4").tolist() for w in (" word1", " word12", " two", " three")}
    codec = bpe.Codec(path, bpe.Lexicon.compile(words))
    texts = [text or "" for text in TEXTS] + ["a  b   c\n \n d ", "I'm 12 x"]
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_binomial_tail_and_quality(spark, docs):
    n, k, p = 50, 3, 0.1
    want = sum(np.prod([(n - j) / (j + 1) for j in range(i)]) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    got = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert abs(got - want) < 1e-9
    labels = spark.createDataFrame([(6, 1), (6, 1), (8, 0)], "doc_id long, quality int")
    found = quality.judge(docs, labels).toPandas().dropna(subset="doc_id").set_index("doc_id")
    assert found.n_repeat_words[8] == 800 and found.n_dup_lines[8] == 1 and not found.kept[8]
    assert found.kept[6] and found.n_words[0] == 0


def test_few_clean_labels_are_enough_for_rules(spark):
    """Made-up texts: in each of four languages 220 good ones, and one full of symbols."""
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1000 * k + i, words + " #*$%" * 20 * (i == 220), lang) for k, lang in enumerate(("de", "en", "es", "fr"))
            for i in range(221)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality.judge(docs, docs.select("doc_id", F.when(F.col("doc_id") % 1000 < 220, 1).otherwise(0).alias("quality")))
    assert {row.doc_id for row in found.where("not kept").collect()} == {220, 1220, 2220, 3220}


def test_model_gradient_and_scores(docs):
    model = language_model.RecurrentModel()
    words = np.random.default_rng(0).integers(0, 1600, (4, 6))
    start = np.zeros((4, language_model.HIDDEN), np.float32)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    _, gradient, _ = model.gradients(start, words)
    for name, at in (("u", (3, 5)), ("c", (2, 7)), ("x", (words[0, 1], 30))):
        losses = []
        for move in (1e-4, -2e-4):
            model.p[name][at] += move
            losses.append(model.gradients(start, words)[2])
        model.p[name][at] += 1e-4
        assert abs((losses[0] - losses[1]) / 2e-4 - gradient[name][at]) < 1e-3
    found = language_model.score_documents(docs.select("doc_id", "text"), "doc_id % 2 = 0").toPandas()
    assert len(found) == len(TEXTS) + 2 and np.isfinite(found.score).all() and (found.score < 0).all()


def test_network_learns_from_all_rows(spark):
    """Ten groups of equal texts, each with its own order of the same words."""
    orders = [np.random.default_rng(i).permutation(12) for i in range(10)]
    texts = [" ".join(f"g{i}w{k}" for k in order) for i, order in enumerate(orders)]
    docs = spark.createDataFrame([(i, texts[i % 10]) for i in range(8000)], "doc_id long, text string").coalesce(2)
    found = language_model.score_documents(docs, "true").where("doc_id < 10").toPandas()
    assert (found.score > found.base_score / 2).all()
