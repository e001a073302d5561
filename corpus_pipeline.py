"""From raw documents to token ids of a training corpus.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before
it kept, and returns a table.  ``run`` writes every stage's result and reads it
again, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.exact_dedup import drop_exact_copies
from tallyspark.llm.near_dedup import drop_near_duplicates
from tallyspark.llm.pieces import encode_pieces
from tallyspark.llm.source_mix import REPEATS, mix_sources
from tallyspark.llm.tables import stored
from tallyspark.llm.toxicity import drop_toxic, train_toxicity
from tallyspark.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels", spark))
    return drop_toxic(docs, train_toxicity(docs, labels))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def with_mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight in the mixture asks for."""
    return mix_sources(docs, repeats=REPEATS).select("document.*")


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mixture", with_mixed_sources),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(data_dir, "documents", spark))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
