"""Token files: every id, offset and document survives the round trip."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabline.llm import token_files as tf

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")

# Made-up texts with the white space, scripts and lengths that splitting must survive.
TEXTS = ["", None, " ", "   ", "a  b", "a   b", "a  \nb", "x \n  y", "\n\n z\t\t q ", "it's 'll",
         "word " * 3000, "ñandú 東京 🙂 e  f  g", "end. ", " lead", "<|endoftext|> a", "b  <|endoftext|><|endoftext|>\n c",
         "line one\nline two\r\n  indented", "A" * 5000]


def test_encoder_equals_whole_text_encoding():
    whole = Tokenizer.from_file(VOCABULARY)
    texts = [t or "" for t in TEXTS]
    for text, packed in zip(texts, map(tf.Encoder(VOCABULARY, "<u2").encode, texts)):
        assert np.frombuffer(packed, "<u2").tolist() == whole.encode(
            text, add_special_tokens=False).ids


def test_round_trip_with_null_and_repeated_ids(spark, scratch):
    rows = [(None if i % 7 == 3 else 100 - i // 2, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    index = tf.write_token_files(docs, f"{scratch}/out", VOCABULARY)
    got = tf.token_digests(spark, f"{scratch}/out").collect()
    whole, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0,
                                                       r[1] is not None, r[1] or "")):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    assert index.agg({"tokens": "sum"}).first()[0] == start


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_files(docs, f"{scratch}/none", VOCABULARY)
    assert tf.token_digests(spark, f"{scratch}/none").count() == 0
