"""Byte-level BPE encoding by longest matches and backtracking, and decoding by offsets.

BPE applies its merges by rank.  The tokens it arrives at can be told without
replaying the merges: each is the encoding of its own bytes, and of no two
neighbours would an earlier merge have joined symbols across their border.
Only one split of a word has that property.  The encoder looks for it from the
left, taking the longest token that an Aho-Corasick automaton finds, a shorter
one where the neighbours are not compatible, and one step back where none is
left.  Borders that failed are marked, so the time grows with the length alone.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from tallyspark.llm.words import WordMemo, slices

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PAIRS = 1_000_000
#: Stands between words where bytes are written as characters.
BORDER = chr(256)


def byte_characters() -> dict[int, int]:
    """Character that byte-level vocabularies write for each byte, to that byte.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {256 + at: b for at, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of a tokenizer definition (the content of its JSON file).

    Tokens are handled as strings with one character for each byte.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splitter, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        if (model["type"] != "BPE" or any(model.get(one) for one in extras) or spec["normalizer"]
                or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter.get("use_regex", True)
                or any(one["single_word"] or one["lstrip"] or one["rstrip"] for one in added)):
            raise ValueError("only byte-level BPE over unchanged text is supported")
        plain = byte_characters()
        names = {name.translate(plain): i for name, i in model["vocab"].items()}
        size = 1 + max(chain(names.values(), (one["id"] for one in added)))
        self.special = {one["content"]: one["id"] for one in added}
        self.borders = (regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
                        if added else None)

        # A merge's rank is the time at which its symbol forms; single bytes are there from the start.
        self.formed, self.first, self.last = [-1] * size, [-1] * size, [-1] * size
        self.joined: dict[tuple[int, int], int] = {}
        ready = set(map(names.get, map(chr, range(256))))
        own = set(ready)  # tokens that their own bytes are encoded as
        for rank, pair in enumerate(model["merges"]):
            parts = [part.translate(plain) for part in (pair.split(" ") if isinstance(pair, str) else pair)]
            left, right, whole = (names.get(name) for name in (*parts, "".join(parts)))
            if None in ready or whole in ready or not {left, right} <= ready:
                raise ValueError("only vocabularies whose merges form each token once, from earlier ones, are supported")
            if {left, right} <= own and self._crossing(left, right, rank) is None:
                own.add(whole)
            ready.add(whole)
            self.joined[left, right] = rank
            self.formed[whole], self.first[whole], self.last[whole] = rank, left, right

        surfaces = {i: name.encode("latin-1") for name, i in names.items()} | {i: s.encode() for s, i in self.special.items()}
        self.sizes = [len(surfaces.get(i, b"")) for i in range(size)]
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.surface = np.frombuffer(b"".join(surfaces.get(i, b"") for i in range(size)), np.uint8)
        self.tokens = ahocorasick.Automaton()
        self.shorter = [-1] * size
        for name, i in names.items():
            if i in own:
                self.tokens.add_word(name, i)
                self.shorter[i] = next((j for n in range(len(name) - 1, 0, -1) if (j := names.get(name[:n])) in own), -1)
        self.tokens.make_automaton()
        self.whole = {name: i for name, i in names.items() if i in own}
        self.compatible: dict[int, bool] = {}  # by left * len(self.sizes) + right
        self.library = ByteLevel(add_prefix_space=False, use_regex=True)
        self.assigned: set[str] = set()
        self.memo = WordMemo(self._encode_words)

    def _crossing(self, left: int, right: int, limit: int) -> int | None:
        """Rank below ``limit`` of a merge across the border of two tokens, None if there is none.

        The symbols at the border are followed back in time.  Equal merges are
        applied from the left, so of two symbols of one rank the right one is
        the younger, and a merge over the border comes before an equal one
        to its right, but after an equal one to its left.
        """
        while True:
            rank = self.joined.get((left, right))
            if rank is not None and rank < limit:
                return rank
            if self.formed[left] > self.formed[right]:
                left, limit = self.last[left], self.formed[left]
            elif self.formed[right] >= 0:
                right, limit = self.first[right], self.formed[right] + 1
            else:
                return None

    def _split(self, words: list[str]) -> Iterator[list[int]]:
        """Tokens of each word; a word is given as one character for each byte."""
        line = BORDER.join([*words, ""])
        sizes, shorter, size, pairs = self.sizes, self.shorter, len(self.sizes), self.compatible
        longest = [-1] * len(line)
        for end, token in self.tokens.iter(line):
            longest[end - sizes[token] + 1] = token
        usable = bytearray(b"\1") * (len(line) + 1)
        at = 0
        for word in words:
            if len(pairs) >= PAIRS:
                pairs.clear()
            end = at + len(word)
            found: list[int] = []
            last, token = -1, longest[at]
            while at < end:
                while token >= 0:
                    if usable[at + sizes[token]]:
                        if last < 0:
                            break
                        pair = last * size + token
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = pairs[pair] = self._crossing(last, token, size) is None
                        if fits:
                            break
                    token = shorter[token]
                if token >= 0:
                    found.append(token)
                    at += sizes[token]
                    last, token = token, longest[at]
                else:
                    usable[at] = 0
                    token = found.pop()
                    at -= sizes[token]
                    last, token = found[-1] if found else -1, shorter[token]
            yield found
            at = end + 1

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        given = [word.encode().decode("latin-1") for word in words]
        whole = list(map(self.whole.get, given))
        split = self._split([word for word, token in zip(given, whole) if token is None])
        for token in whole:
            yield array("I", next(split) if token is None else [token]).tobytes()

    def _words(self, text: str) -> list[str]:
        """Words of a text.  Characters that are newer than Python's tables are left to the library."""
        if not text.isascii() and (new := set(text) - self.assigned):
            if any(unicodedata.category(c) == "Cn" for c in new):
                return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]
            self.assigned |= new
        return WORDS.findall(text)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; null counts as empty, and added tokens are found in the text."""
        split = []
        for text in texts:
            if not text:
                split.append([([], b"")])
                continue
            inside = list(self.borders.finditer(text)) if self.borders else []
            starts, ends = [0, *(m.end() for m in inside)], [*(m.start() for m in inside), len(text)]
            marks = [np.array([self.special[m[0]]], "<u4").tobytes() for m in inside] + [b""]
            split.append([(self._words(text[start:end]), mark) for start, end, mark in zip(starts, ends, marks)])
        known = self.memo.load(chain.from_iterable(words for parts in split for words, _ in parts))
        for parts in split:
            yield np.frombuffer(b"".join(one for words, mark in parts for one in (*map(known.__getitem__, words), mark)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids; bytes that are no UTF-8 become replacement characters."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        places = np.arange(int(sizes.sum())) + np.repeat(starts - ends + sizes, sizes)
        return self.surface[places].tobytes().decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The codec of a definition, kept for a Python worker's later tasks."""
    return BytePairCodec(definition)


def read_definition(path: str | None) -> str:
    """Content of a tokenizer file, by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_byte_pairs(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Id and ``ids`` (array of int) of every row's whole text.

    Null and empty texts have no ids, repeated rows are encoded each, an empty
    table gives an empty result, and other columns are not read.
    """
    definition = read_definition(tokenizer_path)
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for part in (part for batch in batches for part in slices(batch, "_text")):
            ids = [one.view(np.int32) for one in own.encode(part.column("_text").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], schema.names)

    return source.mapInArrow(encode, schema)


def decode_byte_pairs(encoded: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                      ids_col: str = "ids") -> DataFrame:
    """Id and ``text`` of every row's ids; null ids give a null text."""
    definition = read_definition(tokenizer_path)
    schema = T.StructType([encoded.schema[id_col], T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for batch in batches:
            texts = [own.decode(ids.values.to_numpy(zero_copy_only=False)).decode() if ids.is_valid else None
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], schema.names)

    return encoded.select(F.col(id_col), F.col(ids_col).alias("_ids")).mapInArrow(decode, schema)


def byte_pair_round_trip(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Encode and decode every row's whole text, and return digests of both.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the UTF-8 text).  A
    null text counts as empty, repeated rows are encoded each, an empty table
    gives an empty result, and other columns are not read.
    """
    definition = read_definition(tokenizer_path)
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = T.StructType([docs.schema[id_col], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for part in (part for batch in batches for part in slices(batch, "_text")):
            encoded = list(own.encode(part.column("_text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, encoded), pa.int64()),
                 pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
                 pa.array([hashlib.sha256(own.decode(ids)).hexdigest() for ids in encoded], pa.string())], schema.names)

    return source.mapInArrow(both_ways, schema)
