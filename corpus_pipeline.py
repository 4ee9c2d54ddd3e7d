"""From raw documents to token ids, in five stages.

Each stage takes what the one before it kept.  Texts that are insulting go first,
then lines that stand on many sites, so that near-duplicates are compared by their
own content.  Documents that hold benchmark passages are dropped before the rest
is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.config import work_dir
from granary.llm import bpe
from granary.llm.decontaminate import drop_leaks
from granary.llm.line_dedup import remove_boilerplate
from granary.llm.queries import RANK_FILE, tokenizer_file, toxicity_model
from granary.llm.simhash import drop_near_duplicates
from granary.llm.toxicity import drop_toxic
from granary.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half by a model of the folder's labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand on many sources; lengths follow the texts."""
    cleaned = remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers."""
    ranks = bpe.read_ranks(tokenizer_file(RANK_FILE))
    return bpe.encode_documents(docs, ranks).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each one written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
