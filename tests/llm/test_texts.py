"""Tokens, pieces, licences, languages and toxicity on small rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyspark.llm.languages import LanguageModel, predict_languages, train_languages
from tallyspark.llm.licenses import PHRASES, evaluate, scan, scan_licenses
from tallyspark.llm.packed_tokens import encodes_words_alone, pack, read_tokens, token_table, unpack
from tallyspark.llm.pieces import codec, encode_pieces, read_model
from tallyspark.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

ODD = ["", None, " ", "  two  spaces ", "line\n\nbreaks\tand tabs", "▁", "日本語🙂 é", "x" * 700, "<s> <0x41>", "Don't. It's 12,5!"]


def _docs(spark, texts=ODD):
    return spark.createDataFrame([(n, text, "other") for n, text in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 24])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 101).astype(np.uint32)
    assert unpack(pack(ids, bits), bits, 0, 101).tolist() == ids.tolist()
    assert unpack(pack(ids, bits), bits, 37, 20).tolist() == ids[37:57].tolist()


def test_packed_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = set(), 0
    for n, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.add((n, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in read_tokens(token_table(_docs(spark))).collect()} == want


def test_packed_tokens_keep_case_and_spaces(spark, tmp_path):
    fixed = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    assert encodes_words_alone(fixed)
    tokenizer = Tokenizer(BPE({c: n for n, c in enumerate(sorted(ByteLevel.alphabet()))}, []))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "bytes.json"))
    want = {(n, zlib.crc32(np.array([*tokenizer.encode(text or "").ids, 1], "<u4").tobytes())) for n, text in enumerate(ODD)}
    found = read_tokens(token_table(_docs(spark), str(tmp_path / "bytes.json")))
    assert {(r.doc_id, r.ids_crc32) for r in found.collect()} == want


def test_pieces_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model(None))
    own = codec(read_model(None))
    for row in encode_pieces(_docs(spark)).collect():
        assert row.ids == library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert own.decode(np.array(row.ids)) == library.decode(row.ids)


def test_licence_expressions():
    assert evaluate("MIT OR GPL-3.0-only") == (0.3, {"mit", "gpl"})
    assert evaluate("MIT AND (GPL-2.0 WITH Classpath-exception-2.0)") == (pytest.approx(0.6), {"mit", "gpl"})
    assert evaluate("MIT OR Apache-2.0 AND GPL-2.0")[0] == 0.3
    assert evaluate("MIT OR") is None and evaluate("(MIT") is None and evaluate("") is None


def test_licence_notices(spark):
    texts = ["Under the MIT-License. CC BY cc by 4.0", "mit licenses", None, "# SPDX-License-Identifier: Apache-2.0 OR GPL-2.0\nx"]
    assert [tuple(r)[1:] for r in scan_licenses(_docs(spark, texts)).orderBy("doc_id").collect()] == [
        (10, 3, 2, 6, "cc-by,mit", "cc-by,mit", 0.4), (2, 0, None, None, "", "", 0.0), (0, 0, None, None, "", "", 0.0),
        (11, 0, None, None, "", "apache,gpl", 0.4)]


def test_languages_back_off_to_ngrams(spark):
    model = LanguageModel.train([("the house and the garden", "en"), ("das schloss und die burg", "de")] * 3, ["de", "en"])
    found = predict_languages(_docs(spark, ["the garden", "schlosses", "12 !", None]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_toxicity_reaches_unseen_spellings(spark):
    rows = [(f"we walk home {n} today", 0) for n in range(30)] + [(f"we walk home grumbold {n} today", 1) for n in range(30)]
    scores = [r.score for r in score_toxicity(_docs(spark, ["we walk home grumboldy today", "we walk home today", None]),
                                              ToxicityModel.train(rows, 0.5)).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1


@pytest.mark.parametrize(("size", "rows"), [(12_000, 60), (1_000_000, 24)])
def test_models_learn_from_long_texts_that_are_not_held_out(spark, size, rows):
    """Without the held-out documents, whose labels are wrong here, both classes are told apart."""
    kinds = {0: "the calm garden lies behind our house ", 1: "der grumbold steht neben dem alten schloss "}
    texts, labels = [], []
    for n in range(rows * 2):
        out = zlib.crc32(str(n).encode()) % 4 == 2
        texts.append((kinds[n % 2] + f"own{n} ") * (size // 45))
        labels.append((n, 1 - n % 2 if out else n % 2, "de" if (n % 2 == 1) != out else "en"))
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int, lang string")
    short = _docs(spark, ["the calm garden", "der alte grumbold", None])
    scores = [r.score for r in score_toxicity(short, train_toxicity(docs, known)).orderBy("doc_id").collect()]
    assert scores[0] < 0.2 and scores[1] > 0.8
    model = train_languages(docs.join(known, "doc_id"))
    assert [r.lang_pred for r in predict_languages(short, model).orderBy("doc_id").collect()] == ["en", "de", "und"]


def test_texts_without_a_letter_have_no_language(spark):
    model = LanguageModel.train([("the house", "en"), ("das schloss", "de")] * 3, ["de", "en"])
    found = predict_languages(_docs(spark, ["½ ² ①", "12²", "", "x²"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False]


def test_licence_scan_against_brute_force():
    words = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "x", "é", "lesser"]
    draw = np.random.default_rng(6)
    for _ in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", ". ", "-", "\n"]) for _ in range(draw.integers(0, 60)))
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = {at: label for phrase, label in PHRASES.items() for at in range(len(found))
                  if found[at:at + phrase.count(" ") + 1] == phrase.split()}
        assert scan(text.encode())[:5] == (len(found), len(places), min(places, default=None), max(places, default=None),
                                           ",".join(sorted(set(places.values()))))


def test_licence_scan_takes_linear_time():
    start = time.process_time()
    assert scan(b"cc by " * 800_000)[1:4] == (800_000, 0, 1_599_998)
    assert scan(b"SPDX-License-Identifier: MIT OR GPL-2.0\n" * 120_000)[5] == "gpl,mit"
    assert time.process_time() - start < 60
