"""From raw documents to an encoded training corpus.

Each stage works on all documents that the stage before it kept. ``run`` writes
every stage's result as Parquet and reads it again, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmart.llm import language_id, mixing, near_duplicates, pieces, quality
from creditmart.llm.queries import tokenizer_file
from creditmart.llm.tables import read_table, written

#: Texts less like every language profile than this are rejected. Prose in a known language scores above 0.4.
MIN_LANGUAGE_SCORE = 0.25


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with enough words, little repetition and a perplexity usual for their language."""
    return quality.keep_good_documents(docs)


def language_filter(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents written in one of the corpus's languages."""
    return language_id.keep_identified(docs, MIN_LANGUAGE_SCORE)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often, and in the order, that the mix of sources asks for."""
    return mixing.mix_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_filter),
    ("near-duplicates", near_duplicate_filter),
    ("source mix", source_mix),
    ("SentencePiece encoding", encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
