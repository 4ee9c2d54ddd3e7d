"""Each operator over the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.config import work_dir
from granary.llm import bpe, pii, quality
from granary.llm.alignment import align_documents
from granary.llm.decontaminate import find_leaks
from granary.llm.language_model import score_texts
from granary.llm.line_dedup import remove_boilerplate
from granary.llm.reshard import own_name, plan_blocks, record_size, rewrite_affected, text_crc32
from granary.llm.secret_scan import count_and_digest, find_secrets
from granary.llm.simhash import near_duplicates
from granary.llm.spelling import group_variants
from granary.llm.token_counts import count_tokens, piece_scores
from granary.llm.toxicity import ToxicityModel, score_documents, train
from granary.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
VOCABULARY_FILE = "byte_bpe_50k.json"

# The corpus grows from 16 shards, dealt by a hash of the id, to 24.
OLD_SHARDS = 16
NEW_SHARDS = 24


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"), 4, 4)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the full policy."""
    entries = quality.ledger(read_table(spark, folder, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(F.col("failed"), "base")).alias("base_failed"),
        quality.passes(F.col("failed"), "full").alias("kept"),
        "failed",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces, byte_score = piece_scores(tokenizer_file(PIECE_FILE))
    return count_tokens(read_table(spark, folder, "documents"), pieces, byte_score)


def resharding(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus in its new shards, and return what they hold.

    As few bytes as possible change their shard.
    """
    docs = read_table(spark, folder, "documents")
    present = F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS))
    plan = plan_blocks(docs, present, OLD_SHARDS, NEW_SHARDS)
    target, place = work_dir(spark, "shards"), own_name(docs, "place")
    if rewrite_affected(docs, present, plan, OLD_SHARDS, target, place):
        docs = spark.read.parquet(target)
    else:
        docs = docs.withColumn(place, F.expr("CAST(NULL AS struct<shard:int,slot:bigint,old_shard:int>)"))
    return docs.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        text_crc32(F.col("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        f"{place}.shard",
        f"{place}.slot",
        F.lit(None).cast("int").alias("grown_shard"),
        f"{place}.old_shard",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    ranks = bpe.read_ranks(tokenizer_file(RANK_FILE))
    return score_texts(read_table(spark, folder, "documents"), held_out, ranks)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokenizer's tokens of every document meet the piece tokenizer's."""
    with open(tokenizer_file(VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(tokenizer_file(PIECE_FILE), "rb") as file:
        model = file.read()
    return align_documents(read_table(spark, folder, "documents"), vocabulary, model)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the frequent form that each may be a slip of."""
    return group_variants(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_removed", "text")


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_file(RANK_FILE))
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, digest of the strong spans, all spans."""
    return count_and_digest(find_secrets(read_table(spark, folder, "documents")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, digest of the valid spans, all spans."""
    return pii.count_and_digest(
        pii.find_personal_data(read_table(spark, folder, "documents"))
    )


def held_out() -> Column:
    """Whether a row is kept from training: a fifth of the ids, by their CRC-32."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return train(read_table(spark, folder, "documents"), labels)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
