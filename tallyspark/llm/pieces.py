"""SentencePiece encoding and decoding for vocabularies of merges with byte fallback.

Adjacent symbols are merged in the order of the score of the piece they form,
the leftmost first among equals, until no pair forms a piece.  No piece holds
a space after another character, so a text falls apart into chunks that are
encoded alone and remembered.  Unseen chunks of equal length are merged side by
side as rows of one array; very long ones use a heap.  Each unseen chunk is
checked against the sentencepiece library, and a difference ends the job.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from tallyspark.llm.words import WordMemo, slices

SPACE = "▁"
LONG_CHUNK = 200

# The library writes one replacement character for each byte that is not UTF-8.
codecs.register_error("bytewise", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encoder and decoder of one model file's content."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        names = [p.piece for p in spec.pieces]
        kinds = np.array([p.type for p in spec.pieces])
        normal = [i for i, kind in enumerate(kinds) if kind == 1]
        rules = spec.normalizer_spec
        if (spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or not set(kinds) <= {1, 2, 3, 6}
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in normal)):
            raise ValueError("only merge-type models with byte fallback, unchanged text and leading spaces are supported")
        self.first, self.last = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.bytes_at = names.index("<0x00>")
        symbols = {names[i]: i for i in normal}
        for character in sorted({c for i in normal for c in names[i]} - symbols.keys()):
            symbols[character] = len(names) + ord(character)
        self.vocabulary = len(names)
        self.width = self.vocabulary + 0x110000
        merges = {}
        for i in normal:
            for cut in range(1, len(names[i])):
                left, right = symbols.get(names[i][:cut]), symbols.get(names[i][cut:])
                if left is not None and right is not None:
                    merges[left * self.width + right] = i
        self.keys = np.array(sorted(merges), np.int64)
        self.formed = np.array([merges[k] for k in self.keys.tolist()], np.int64)
        self.scores = np.array([p.score for p in spec.pieces], np.float32)
        self.characters = np.arange(self.vocabulary, self.width)
        for name, i in symbols.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        newline = "" if any("\n" in names[i] and len(names[i]) > 1 for i in normal) else "\n"
        self.chunks = re.compile(f"{SPACE}+[^{SPACE}{newline}]*|[^{SPACE}{newline}]+" + (f"|{newline}" if newline else ""))
        self.surfaces = [b"" if kind == 3 else bytes([i - self.bytes_at]) if kind == 6
                         else " ⁇ ".encode() if kind == 2 else name.replace(SPACE, " ").encode()
                         for i, (name, kind) in enumerate(zip(names, kinds))]
        rules.add_dummy_prefix = False  # chunks bring their own spaces
        self.spaced = {i for i in normal if names[i][0] == SPACE}
        self.library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.memo = WordMemo(self._encode_chunks)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece that each two symbols form and its score, minus infinity where none."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        formed = self.formed[at]
        return formed, np.where(self.keys[at] == wanted, self.scores[formed], np.float32(-np.inf))

    def _merge_rows(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Final symbols of chunks of one length, with the rows they belong to."""
        rows = np.arange(len(symbols))
        formed, scores = self._pairs(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1 and len(rows):
            best = scores.argmax(axis=1)
            open_ones = scores[np.arange(len(rows)), best] > -np.inf
            yield rows[~open_ones], symbols[~open_ones]
            rows, symbols, formed, scores, best = (x[open_ones] for x in (rows, symbols, formed, scores, best))
            if not len(rows):
                return
            each, columns = np.arange(len(rows)), np.arange(symbols.shape[1])
            symbols[each, best] = formed[each, best]
            symbols = symbols[columns != best[:, None] + 1].reshape(len(rows), -1)
            rest = columns[:-1] != best[:, None]
            formed, scores = formed[rest].reshape(len(rows), -1), scores[rest].reshape(len(rows), -1)
            for pair in (best - 1, best):
                inside = (pair >= 0) & (pair < scores.shape[1])
                row, column = each[inside], pair[inside]
                formed[row, column], scores[row, column] = self._pairs(symbols[row, column], symbols[row, column + 1])
        yield rows, symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one chunk, in time that grows as n log n."""
        following = list(range(1, len(symbols))) + [-1]
        preceding = list(range(-1, len(symbols) - 1))
        formed, scores = self._pairs(np.array(symbols[:-1]), np.array(symbols[1:]))
        agenda = [(-float(s), at, symbols[at], symbols[at + 1], int(f))
                  for at, (f, s) in enumerate(zip(formed, scores)) if s > -np.inf]
        heapq.heapify(agenda)
        while agenda:
            _, at, left, right, piece = heapq.heappop(agenda)
            after = following[at]
            if symbols[at] != left or after < 0 or symbols[after] != right:
                continue
            symbols[at], symbols[after] = piece, -1
            following[at] = following[after]
            if following[at] >= 0:
                preceding[following[at]] = at
            for one in (preceding[at], at):
                if one >= 0 and following[one] >= 0:
                    pair = symbols[one], symbols[following[one]]
                    f, s = self._pairs(np.array(pair[:1]), np.array(pair[1:]))
                    if s[0] > -np.inf:
                        heapq.heappush(agenda, (-float(s[0]), one, *pair, int(f[0])))
        return [s for s in symbols if s >= 0]

    def _ids(self, symbols: list[int]) -> list[int]:
        """Symbols as ids; a character outside the vocabulary becomes its UTF-8 bytes."""
        return [i for s in symbols for i in
                ([s] if s < self.vocabulary else [self.bytes_at + b for b in chr(s - self.vocabulary).encode()])]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encoded: list = [b""] * len(chunks)
        by_length: dict[int, list[int]] = {}
        for at, chunk in enumerate(chunks):
            by_length.setdefault(len(chunk), []).append(at)
        for length, places in by_length.items():
            points = np.frombuffer("".join(chunks[at] for at in places).encode("utf-32-le"), np.uint32)
            symbols = self.characters[points].reshape(-1, length)
            if length > LONG_CHUNK:
                merged = (([row], np.array([self._merge_long(symbols[row].tolist())])) for row in range(len(places)))
            else:
                merged = self._merge_rows(symbols)
            for rows, final in merged:
                data, step = final.astype("<u4").tobytes(), 4 * final.shape[1]
                for at, row in enumerate(rows):
                    encoded[places[row]] = data[at * step:(at + 1) * step]
                for at in np.flatnonzero((final >= self.vocabulary).any(axis=1)):
                    encoded[places[rows[at]]] = np.array(self._ids(final[at].tolist()), "<u4").tobytes()
        self._check(chunks, encoded)
        return encoded

    def _check(self, chunks: list[str], encoded: list[bytes]) -> None:
        expected = self.library.encode(chunks, num_threads=1)
        sizes = [4 * len(ids) for ids in expected]
        flat = np.fromiter(chain.from_iterable(expected), "<u4", sum(sizes) // 4)
        if sizes != list(map(len, encoded)) or flat.tobytes() != b"".join(encoded):
            wrong = next(c for c, own, ids in zip(chunks, encoded, expected) if own != np.array(ids, "<u4").tobytes())
            raise ValueError(f"the encoding differs from the sentencepiece library's at {wrong[:100]!r}")

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text with the begin and end ids; null counts as empty."""
        split = [self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known = self.memo.load(chain.from_iterable(split))
        first, last = (np.array([i], "<u4").tobytes() for i in (self.first, self.last))
        for chunks in split:
            yield np.frombuffer(b"".join([first, *map(known.__getitem__, chunks), last]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: control ids vanish, and so does the space put before the first piece.

        Bytes that are not UTF-8 become replacement characters, one each.
        """
        surfaces = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        shown = next((i for i in ids.tolist() if self.surfaces[i]), None)
        return surfaces[shown in self.spaced:].decode("utf-8", "bytewise")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, kept for a Python worker's later tasks."""
    return PieceCodec(model)


def read_model(path: str | None) -> bytes:
    """Content of a model file, by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Id and ``ids`` (array of int, with begin and end ids) of every row's whole text.

    A null text is encoded as the empty one; repeated rows are encoded each.
    """
    model = read_model(model_path)
    source = docs.select(id_col, F.col(text_col).alias("_text"))
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in slices(batch, "_text"):
                ids = [i.view(np.int32) for i in own.encode(part.column("_text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(ids, pa.list_(pa.int32()))],
                                                 schema.names)

    return source.mapInArrow(encode, schema)


def piece_round_trip(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode and decode every row's whole text, and return digests of both.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the UTF-8 text).  A
    null text counts as empty; an empty table gives an empty result.
    """
    model = read_model(model_path)
    source = docs.select(id_col, F.col(text_col).alias("_text"))
    schema = T.StructType([docs.schema[id_col], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for part in (part for batch in batches for part in slices(batch, "_text")):
            sizes, encoded, decoded = [], [], []
            for ids in own.encode(part.column("_text").to_pylist()):
                sizes.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(sizes, pa.int64()),
                                              pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], schema.names)

    return source.mapInArrow(both_ways, schema)
