"""Jobs over the tables of a source folder: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import class_ngrams, language_id, merkle, mixing, near_duplicates, neighbours, passages, pieces, quality, sharding, token_files, whitening
from creditmart.llm.tables import read_table

SHARDS = 24
END_ID = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards by consistent hashing of their doc_id."""
    return sharding.shard_documents(read_table(spark, source_dir, "documents"), SHARDS)


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token files, and where each one lies in them, read back from the files."""
    files = token_files.write_token_files(
        read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in training order."""
    plan = mixing.plan_mix(read_table(spark, source_dir, "documents"))
    return (plan.select("doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).cast("long").alias("taken"),
                        "source", "times")
            .orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", *quality.MEASURES, "base_failed", "kept", "log_perplexity")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    documents = read_table(spark, source_dir, "documents")
    held_out = language_id.hashed_part(F.col("doc_id"), 4) == 2
    profiles = language_id.learn_profiles(documents.where(~held_out))
    return language_id.identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their 4-word shingles."""
    return near_duplicates.group_near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4).drop("fingerprint", "group")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a class bigram model learned from nine tenths of them."""
    held_out = language_id.hashed_part(F.col("doc_id"), 10) == 0
    return class_ngrams.score_texts(read_table(spark, source_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, source_dir, "embeddings"), every=50, k=5)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, with the text that these decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.decode_parts(pieces.encode_documents(read_table(spark, source_dir, "documents"), model), model)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Merkle proof for every document, by source, and whether it still holds.

    To show that the proofs notice changes, every fifth document (by the hash of its
    id) is checked with its text in lower case.
    """
    def leaf(text: Column) -> Column:
        return merkle.leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    changed = leaf(F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    leaves = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed).alias("changed"))
    siblings = F.flatten("proof.siblings")
    return (merkle.build_manifest(leaves, tree="source", order="doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    merkle.folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their eight leading components, each with variance 1."""
    return whitening.whiten(read_table(spark, source_dir, "embeddings"), components=8)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document belong to passages of 35 words that stand elsewhere too, and what is left."""
    return passages.remove_repeated_passages(read_table(spark, source_dir, "documents"), window_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
