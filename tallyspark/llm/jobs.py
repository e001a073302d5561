"""Corpus jobs over a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import byte_pairs, exact_dedup, lexical_search, near_dedup, pieces, sharding, source_mix, vector_search
from tallyspark.llm import languages as language_model
from tallyspark.llm import licenses as license_scan
from tallyspark.llm import packed_tokens as token_files
from tallyspark.llm import toxicity as toxicity_model
from tallyspark.llm.samples import held_out
from tallyspark.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name, spark))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their three-word shingles."""
    return near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards that can grow."""
    return sharding.numbered_shards(_table(spark, data_dir, "documents"), shards=8)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture with evened-out sources, in issuing order by ``progress``."""
    mixture = source_mix.mix_sources(_table(spark, data_dir, "documents"), repeats=source_mix.REPEATS)
    return mixture.select(F.col("document.doc_id").alias("doc_id"), "source", "tokens", "pass", "progress")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_round_trip(_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model.train_toxicity(docs, _table(spark, data_dir, "labels"))
    return (toxicity_model.score_toxicity(docs, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model of those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    return (language_model.predict_languages(docs, language_model.train_languages(docs))
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in a packed token table written from all of them."""
    return token_files.read_tokens(token_files.token_table(_table(spark, data_dir, "documents")))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_pairs.byte_pair_round_trip(_table(spark, data_dir, "documents"))
