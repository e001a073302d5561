"""Token ids in a packed binary table.

Each row is a block of whole documents in ascending id order.  Its ``packed``
bytes hold every token id in the fewest bits that the vocabulary needs, the
first id in the lowest bits.  ``doc_ids`` and ``lengths`` say whose ids they
are, and ``first`` is the number of ids before the block in its file part, so a
reader can skip to a block, and within it to any token, without unpacking the
rest.  Blocks are rows of a Parquet table: lost tasks are redone by Spark, and
any store that Spark reaches can hold them.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyspark.llm.words import WordMemo, slices
from tallyspark.session import run_folder

#: Words whose case and final stop or comma don't change how the rest is encoded.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: Words that the tokenizer's normalizer leaves alone and its splitter keeps whole.
STEM = re.compile(r"[a-zà-öø-ÿ]+")
#: The steps before the model with which the ids of a text are those of its words.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive little-endian fields of ``bits`` bits."""
    if bits % 8 == 0:
        return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :bits // 8]).tobytes()
    fields = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(fields.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on."""
    first = start * bits
    part = np.frombuffer(packed, np.uint8)[first // 8:(first + count * bits + 7) // 8]
    if bits % 8 == 0:
        wide = np.zeros((count, 4), np.uint8)
        wide[:, :bits // 8] = part.reshape(count, bits // 8)
        return wide.view("<u4").ravel()
    fields = np.unpackbits(part, bitorder="little")[first % 8:first % 8 + count * bits].reshape(count, bits)
    return (fields.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class WordEncoder:
    """The tokenizer's ids of whole texts, put together from those of their words.

    For byte-level tokenizers that lower the case and drop white space, so that
    words are encoded alone.  Plain lower-case words go straight to the model.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.level = {ord(c): level.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        self.stems = WordMemo(self._encode)
        self.words = WordMemo(self._lookup)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self.tokenizer.model.tokenize
        others = [word for word in words if not STEM.fullmatch(word)]
        found = {word: array("I", encoding.ids).tobytes() for word, encoding in
                 zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False))}
        for word in words:
            yield (found[word] if word in found else
                   array("I", [token.id for token in tokenize(word if word.isascii() else word.translate(self.level))]).tobytes())

    def _lookup(self, words: list[str]) -> Iterator[bytes]:
        parts = [(m[1].lower(), m[2]) if (m := PLAIN.fullmatch(word)) else (word, "") for word in words]
        known = self.stems.load(chain.from_iterable(parts))
        return (known[stem] + known[stop] for stem, stop in parts)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``end_id`` after it, and how many each has; null counts as empty."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        # Each distinct word is looked up once, and Arrow puts the ids of the texts together.
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.words.load(distinct)
        held = pa.array([*map(known.__getitem__, distinct), np.array([end_id], "<u4").tobytes()], pa.large_binary())
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        joined = held.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(distinct))))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1] // 4
        lengths = np.diff(offsets[ends + np.arange(1, len(ends) + 1)], prepend=0)
        return np.frombuffer(joined.buffers()[2], "<u4", offsets[-1]), lengths


class TextEncoder:
    """The ids of whole texts from any tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``end_id`` after it, and how many each has; null counts as empty."""
        found = self.tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)
        ids = [np.array([*encoding.ids, end_id], "<u4") for encoding in found]
        return np.concatenate(ids), np.array([len(one) for one in ids])


def encodes_words_alone(definition: str) -> bool:
    """Whether a text's ids are those of its words, so that ``WordEncoder`` can be used."""
    parts = json.loads(definition)
    return (parts["normalizer"] == NORMALIZER and parts["pre_tokenizer"] == SPLITTER
            and not parts.get("truncation") and not parts.get("padding")
            and not any(token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"]
                        or re.search(r"\s", token["content"]) or PLAIN.fullmatch(token["content"])
                        for token in parts["added_tokens"]))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder | TextEncoder:
    """The encoder of a definition, kept for a Python worker's later tasks."""
    return WordEncoder(definition) if encodes_words_alone(definition) else TextEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the packed table to ``path``.

    A null text counts as empty.  Rows that repeat an id follow one another,
    rows without an id come first, and an empty table gives an empty one.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    bits = max(1, int(Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length())
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("ids", T.LongType()), T.StructField("bits", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("packed", T.BinaryType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, first = encoder(definition), TaskContext.get().partitionId(), 0
        for rows in (rows for batch in batches for rows in slices(batch, "text")):
            ids, lengths = own.encode(rows.column("text"), end_id)
            doc_ids = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([bits], pa.int32()), doc_ids, pa.array([lengths], pa.list_(pa.int32())),
                 pa.array([pack(ids, bits)], pa.binary())], schema.names)
            first += len(ids)

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, schema).write.parquet(path))


def read_tokens(table: DataFrame) -> DataFrame:
    """Per document of a packed table its ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part that was written, so as many as a shuffle has partitions.
    parts = (table.groupBy("part").agg(F.sum("ids").alias("held"))
             .select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset")))
    blocks = (table.join(F.broadcast(parts), "part")
              .select((F.col("offset") + F.col("first")).alias("start"), "bits", "doc_ids", "lengths", "packed"))
    schema = T.StructType([T.StructField("doc_id", table.schema["doc_ids"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, bits, packed = (batch.column(name)[row].as_py() for name in ("start", "bits", "packed"))
                lengths = batch.column("lengths")[row].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(unpack(packed, bits, 0, int(ends[-1])).tobytes())
                checks = [zlib.crc32(data[4 * (end - n):4 * end]) for end, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(start + ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(checks, pa.int64())], schema.names)

    return blocks.mapInArrow(documents, schema)


def token_table(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write ``docs`` to a packed table in the shared folder and open it."""
    path = run_folder(docs.sparkSession, "packed-tokens")
    write_tokens(docs, path, tokenizer_path, end_id)
    return docs.sparkSession.read.parquet(path)
