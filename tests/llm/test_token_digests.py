"""Digests of token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import struct

from tokenizers import Tokenizer

from regevents.llm import bpe


def test_digests_equal_the_library(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = bpe.document_tokens(spark, odd).collect()
    assert {r.doc_id for r in found} == texts.keys()
    for r in found[:300]:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
