"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Documents with the same set of word shingles form one class, and one member
stands for it.  Each representative is posted under its (coordinate, value)
pairs.  Two documents of the wanted similarity agree in at least ``matches``
of the coordinates except with probability ``miss``, so they meet in the
``coordinates - matches + 1`` rarest pairs of each (its prefix), and pairs
held by one document alone are skipped.

Within a posting the document whose pairs are the most common is the centre.
Every other member is compared with it: first by counting agreeing
coordinates, then on the full shingle sets.  A family of copies is connected
by that alone.  Postings that still span several components are compared in
full if they fit one block.  The documents of larger ones, mostly pages that
share a template, are posted again by the rarest shingles of their full sets;
length and position there rule out pairs that cannot be similar.  Only links
that connect something are returned, so no group is gathered in one task or
expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.shingles import shingle_set, signature
from tallyspark.llm.tables import stored
from tallyspark.operators.graphs import connected_components

BLOCK_DOCS = 512
BLOCK_SHINGLES = 250_000
#: Counters of a table that tells frequent shingles from rare ones (8 MB).
COUNTERS = 2**20


def least_matches(coordinates: int, similarity: float, miss: float = 1e-6) -> int:
    """Most agreeing coordinates to ask for so that a pair is lost with probability ``miss``."""
    below = 0.0
    for matches in range(coordinates):
        below += comb(coordinates, matches) * similarity**matches * (1 - similarity) ** (coordinates - matches)
        if below > miss:
            return max(1, matches)
    return coordinates


def _profiles(docs: DataFrame, width: int, coordinates: int) -> DataFrame:
    """Per row its text key, set size, a key of the whole set and the signature."""
    schema = T.StructType([docs.schema["id"], docs.schema["text_key"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_key", T.BinaryType()),
                           T.StructField("signature", T.ArrayType(T.LongType()))])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles, coordinates).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64()))], schema.names)

    return docs.mapInArrow(profile, schema)


def _prefix_postings(representatives: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """The rarest shared (coordinate, value) pairs of each representative."""
    postings = representatives.select("id", "n_shingles", F.posexplode("signature").alias("slot", "value"))
    shared = postings.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    hits = (postings.join(shared, ["slot", "value"]).groupBy("id", "n_shingles")
            .agg(F.collect_list(F.struct("held", "slot", "value")).alias("hits"),
                 F.sum("held").alias("popularity")))
    # Pairs that no other document holds are the rarest and fill the prefix first.
    taken = F.size("hits") - (matches - 1)
    return (hits.where(taken > 0)
            .select("id", "n_shingles", "popularity",
                    F.explode(F.slice(F.sort_array("hits"), F.lit(1), taken)).alias("hit"))
            .select("id", "n_shingles", "popularity", "hit.slot", "hit.value"))


def _similar(shared: np.ndarray | int, size: np.ndarray | int, other: np.ndarray | int,
             similarity: Fraction) -> np.ndarray | bool:
    return shared * similarity.denominator >= similarity.numerator * (size + other - shared)


def _centre_links(pairs: DataFrame, texts: DataFrame, width: int, matches: int,
                  similarity: Fraction) -> DataFrame:
    """Pairs (a, b) that agree in enough coordinates and whose full sets are similar."""
    rows = (pairs.join(texts.toDF("b", "text_b", "signature_b"), "b")
            .join(texts.toDF("a", "text_a", "signature_a"), "a"))
    schema = T.StructType([rows.schema["a"], rows.schema["b"]])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_set = None, np.empty(0, np.uint64)
        for batch in batches:
            linked = []
            for row in range(batch.num_rows):
                one, other = (batch.column(f"signature_{side}")[row].values.to_numpy() for side in "ab")
                similar = False
                if (one == other).sum() >= matches:
                    text = batch.column("text_a")[row].as_py()
                    if text != centre:
                        centre, centre_set = text, shingle_set(text, width)
                    member = shingle_set(batch.column("text_b")[row].as_py(), width)
                    both = len(np.intersect1d(centre_set, member, assume_unique=True))
                    similar = bool(_similar(both, len(centre_set), len(member), similarity))
                linked.append(similar)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return rows.mapInArrow(confirm, schema)


def _connecting(sets: list[np.ndarray], components: list, similarity: Fraction) -> list[tuple[int, int]]:
    """Positions of similar sets that connect components which were apart."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    held = np.bincount(column, minlength=len(values)) > 1
    keep = held[column]
    row, column = row[keep], (np.cumsum(held) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(held.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    similar = np.triu(_similar(shared.astype(np.int64), sizes[:, None], sizes[None, :], similarity), 1)
    above = {c: c for c in components}

    def top(c):
        while above[c] != c:
            c = above[c]
        return c

    links = []
    for one, other in zip(*np.nonzero(similar)):
        a, b = top(components[one]), top(components[other])
        if a != b:
            above[b] = a
            links.append((int(one), int(other)))
    return links


def _open_postings(placed: DataFrame) -> DataFrame:
    """Postings of several components, with the number of blocks each is cut into.

    Of postings with the same members one is returned.
    """
    # Sums tell members apart also where ids repeat; each adds half of the hash, so that none overflows.
    member = F.xxhash64("id")
    return (placed.groupBy("slot", "value")
            .agg(F.min("component").alias("least"), F.max("component").alias("most"),
                 F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"),
                 F.sum(F.shiftrightunsigned(member, 32)).alias("high"),
                 F.sum(member.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
            .where("least <> most")
            .dropDuplicates(["high", "low", "docs", "shingles"])
            .select("slot", "value", "docs", F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS),
                                                        F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")))


def _links_in(placed: DataFrame, open_ones: DataFrame, texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Links between components within the given postings.

    A posting is cut into blocks, and every two blocks are one group, so a
    group holds about twice a block whatever the size of the posting.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    grouped = (placed.join(open_ones, ["slot", "value"])
               .select("slot", "value", "id", "component", block.alias("own"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
               .select("slot", "value", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high"), "id", "component")
               .join(texts.select("id", "text"), "id"))
    schema = T.StructType([T.StructField(name, grouped.schema["id"].dataType) for name in "ab"])

    def compare(group: pa.Table) -> pa.Table:
        ids, components = group.column("id").to_pylist(), group.column("component").to_pylist()
        links = []
        if len(set(components)) > 1:
            sets = [shingle_set(text.as_py(), width) for text in group.column("text")]
            links = _connecting(sets, components, similarity)
        kind = group.schema.field("id").type
        return pa.table([pa.array([ids[one] for one, _ in links], kind),
                         pa.array([ids[other] for _, other in links], kind)], ["a", "b"])

    return grouped.groupBy("slot", "value", "low", "high").applyInArrow(compare, schema)


def _shingle_counts(rows: DataFrame, width: int) -> np.ndarray:
    """How many sets hold a shingle of each of ``COUNTERS`` remainders."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, shingle_set(text.as_py(), width) % np.uint64(COUNTERS), 1)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["counter", "sets"])

    counted = (rows.select("text").mapInArrow(count, "counter long, sets long")
               .groupBy("counter").agg(F.sum("sets").alias("sets")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted.column("counter").to_numpy()] = counted.column("sets").to_numpy()
    return counts


def _rare_postings(members: DataFrame, texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Documents posted under the rarest shingles of their full sets, where those can still tell.

    With all sets in one order, rare shingles first, two similar sets share a
    shingle so early that enough others follow it in both.  A shared template
    comes last in that order, and its postings fall away unread, unless so
    little precedes it that the pages are similar.
    """
    rows = stored(members.join(texts.select("id", "text"), "id"), "near-dedup")
    counts = _shingle_counts(rows, width)
    whole, part = similarity.numerator + similarity.denominator, similarity.numerator
    schema = T.StructType([rows.schema["id"], rows.schema["component"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("value", T.LongType()), T.StructField("following", T.LongType())])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, following, sizes, posted = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                size = len(shingles)
                held = counts[shingles % np.uint64(COUNTERS)]
                early = np.lexsort((shingles, held))[:size + 1 - ceil(size * similarity)]
                shared = np.flatnonzero(held[early] > 1)
                values.append(shingles[early[shared]].view(np.int64))
                following.append(size - shared)
                sizes.append(size)
                posted.append(len(shared))
            own = np.repeat(np.arange(batch.num_rows), posted)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(own)), batch.column("component").take(pa.array(own)),
                 pa.array(np.array(sizes, np.int64)[own]), pa.array(np.concatenate(values)),
                 pa.array(np.concatenate(following))], schema.names)

    postings = stored(rows.mapInArrow(post, schema), "near-dedup")
    # The smaller set of a similar pair needs the most shingles after the shared one.
    smaller = F.col("following") * whole >= 2 * part * F.col("n_shingles")
    useful = (postings.groupBy("value")
              .agg(F.min(F.when(smaller, F.col("n_shingles"))).alias("smallest"),
                   F.min("component").alias("least"), F.max("component").alias("most"))
              .where("smallest is not null and least <> most").select("value", "smallest"))
    return (postings.join(useful, "value")
            .where(F.col("following") * whole >= part * (F.col("n_shingles") + F.col("smallest")))
            .select(F.lit(0).alias("slot"), "value", "id", "n_shingles", "component"))


def _block_links(postings: DataFrame, components: DataFrame, texts: DataFrame, width: int,
                 similarity: Fraction) -> DataFrame:
    """Links between components that meet in a posting, apart from those to its centre.

    Postings of one block are compared in full.  The members of larger ones are
    first posted again by their rarest shingles, so that pages which only share
    a template don't meet.
    """
    placed = (postings.join(components.toDF("id", "component"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    open_ones = stored(_open_postings(placed).where("docs > 2"), "near-dedup")
    crowded = (placed.join(open_ones.where("blocks > 1"), ["slot", "value"], "left_semi")
               .select("id", "component").distinct())
    rare = stored(_rare_postings(crowded, texts, width, similarity), "near-dedup")
    return (_links_in(placed, open_ones.where("blocks = 1"), texts, width, similarity)
            .unionByName(_links_in(rare, _open_postings(rare), texts, width, similarity)))


def _text_key(text_col: str) -> F.Column:
    return F.xxhash64(F.col(text_col).cast("binary"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity: float = 0.8,
                          coordinates: int = 48) -> DataFrame:
    """Groups of documents connected by links of at least ``similarity`` (Jaccard).

    Returns one row for each row of ``docs``: the id, ``n_shingles`` (size of
    its set), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether that is the row's own id).  Null and blank texts have no shingles
    and are their own group.  Rows that repeat an id count as one document and
    all carry its group.  A row without an id takes the group of documents with
    its very shingles, else null.  An empty table gives an empty result; other
    columns are not read.
    """
    return _groups_by_text(docs, id_col, text_col, shingle_words, similarity, coordinates).drop("text_key")


def _groups_by_text(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, similarity: float,
                    coordinates: int = 48) -> DataFrame:
    """``near_duplicate_groups`` with a ``text_key`` that tells the texts of an id apart."""
    least = least_matches(coordinates, similarity)
    exact = Fraction(str(similarity))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    profiles = stored(_profiles(source.withColumn("text_key", _text_key("text")), shingle_words, coordinates), "near-dedup")
    classes = (profiles.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("id").alias("representative")))
    representatives = profiles.join(classes.select("set_key", F.col("representative").alias("id")),
                                    ["set_key", "id"], "left_semi")
    postings = stored(_prefix_postings(representatives, coordinates, least), "near-dedup")

    wanted = postings.select("id").distinct()
    signatures = representatives.join(wanted, "id", "left_semi").select("id", "signature")
    texts = stored(source.join(signatures.hint("shuffle_hash"), "id").select("id", "text", "signature"),
                   "near-dedup")

    centres = (postings.groupBy("slot", "value")
               .agg(F.min(F.struct((-F.col("popularity")).alias("p"), "id")).alias("centre"))
               .select("slot", "value", F.col("centre.id").alias("a")))
    pairs = (postings.join(centres, ["slot", "value"]).where("a <> id")
             .select("a", F.col("id").alias("b")).distinct())
    links = stored(_centre_links(pairs, texts, shingle_words, least, exact), "near-dedup")
    further = stored(_block_links(postings, connected_components(links, "a", "b"), texts,
                                  shingle_words, exact), "near-dedup")
    components = connected_components(links.unionByName(further), "a", "b")

    placed = (classes.join(components.toDF("representative", "component"), "representative", "left")
              .select("set_key", F.coalesce("component", "representative").alias("component_id")))
    return (profiles.join(placed, "set_key", "left")
            .select(F.col("id").alias(id_col), "text_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
                    .alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without those that another document of their group stands for.

    Rows without an id stay, and of different texts with one id each follows its
    own ``kept``.  All columns are kept as they are.
    """
    groups = _groups_by_text(docs, id_col, text_col, shingle_words, similarity)
    dropped = groups.where(~F.col("kept")).select(F.col(id_col).alias("_dropped_id"), F.col("text_key").alias("_dropped_text"))
    same = (F.col(id_col) == F.col("_dropped_id")) & (_text_key(text_col) == F.col("_dropped_text"))
    return docs.join(dropped.distinct().hint("shuffle_hash"), same, "left_anti").select(docs.columns)
