"""Byte-level BPE against the tokenizers library; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.byte_pairs import byte_pair_round_trip, codec, decode_byte_pairs, encode_byte_pairs, read_definition

ODD = ["", None, " ", "  two  spaces ", "line\n\nbreaks\tand tabs\r\n", "日本語🙂 é", "x" * 70_000, "Don't. It's 12,5!",
       "before<|endoftext|> after<|endoftext|><|endoftext", "a b\u0085c", "\U0001e6c0՘ letters that are new"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_random_texts_match_the_library(library):
    own, draw = codec(read_definition(None)), random.Random(5)
    pool = ["a", "aa", "é", "日本", "🙂", " ", "  ", "\n", "\t", "1", "23", "'s", "'re", "!", "the", "ing", "----", "=", "ÃÂ", "<|endoftext|>"]
    texts = ["".join(draw.choice(pool) * draw.choice([1, 1, 2, 3, 17]) for _ in range(draw.randint(0, 12))) for _ in range(3_000)]
    for text, found, ids in zip(texts, library.encode_batch(texts, add_special_tokens=False), own.encode(texts)):
        assert ids.tolist() == found.ids
        assert own.decode(ids).decode() == library.decode(found.ids, skip_special_tokens=False) == text


def test_every_kind_of_character(library):
    own = codec(read_definition(None))
    text = "".join(f"a{chr(point)}1{chr(point)}! " for point in range(0, 0x30000, 7) if not 0xD800 <= point < 0xE000)
    known = "".join(c for c in text if unicodedata.category(c) != "Cn")
    for one in (text, known):
        assert next(own.encode([one])).tolist() == library.encode(one, add_special_tokens=False).ids


def test_all_tokens_and_broken_bytes_decode_alike(library):
    own = codec(read_definition(None))
    for ids in (np.arange(50_257), np.arange(50_256, -1, -3), np.array([160, 94, 1, 160]), np.array([], int)):
        assert own.decode(ids).decode() == library.decode(ids.tolist(), skip_special_tokens=False)


def test_round_trip_in_spark(spark, library):
    docs = spark.createDataFrame([(n, text, "own") for n, text in enumerate([*ODD, ODD[3]])], "doc_id long, text string, ids string")
    encoded = encode_byte_pairs(docs)
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == [
        library.encode(text or "", add_special_tokens=False).ids for text in [*ODD, ODD[3]]]
    assert [r.text for r in decode_byte_pairs(encoded).orderBy("doc_id").collect()] == [text or "" for text in [*ODD, ODD[3]]]
    digests = byte_pair_round_trip(docs).orderBy("doc_id").collect()
    assert digests[0][1:] == digests[1][1:] and digests[3][1:] == digests[-1][1:] and digests[0].n_tokens == 0
    assert byte_pair_round_trip(docs.limit(0)).count() == 0
