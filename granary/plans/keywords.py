"""Keywords of audience categories: the words that set their texts apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.labels import parse_labels

KEYWORDS = 10


def category_keywords(labels: DataFrame, categories: DataFrame, size: int = KEYWORDS) -> DataFrame:
    """The category table with ``keywords`` filled, heaviest word first.

    A word weighs the share of the category's texts that contain it, less the share of
    all other texts that do.  Each distinct text and each word in it count once.
    """
    ids = categories.select("category_id").distinct()
    given = labels.where("target_groups IS NOT NULL").select(
        F.col("target_groups").alias("text"), F.explode_outer(parse_labels("labels").cast("array<bigint>")).alias("category_id")
    )
    known = given.join(ids.withColumn("known", F.col("category_id")), "category_id", "left")
    # Words and categories of a text meet in its row, so no word carries the text along.
    texts = known.groupBy("text").agg(F.collect_set("known").alias("categories"))
    lowered = F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    words = texts.select("categories", F.explode(F.array_distinct(lowered)).alias("word"))

    n = lambda name: F.count(F.lit(1)).cast("decimal(19,0)").alias(name)
    of_category = texts.select(F.explode("categories").alias("category_id")).groupBy("category_id").agg(n("texts"))
    of_word = words.groupBy("word").agg(n("with_word"))
    both = words.select(F.explode("categories").alias("category_id"), "word").groupBy("category_id", "word").agg(n("both"))
    # All weights of a category have one denominator, so whole numbers order them exactly.
    weight = F.when(F.col("texts") == F.col("all_texts"), F.col("both")).otherwise(
        F.col("both") * F.col("all_texts") - F.col("with_word") * F.col("texts")
    )
    heaviest = Window.partitionBy("category_id").orderBy(F.desc("weight"), "word")
    kept = (
        both.join(of_category, "category_id")
        .join(of_word, "word")
        .crossJoin(F.broadcast(texts.agg(n("all_texts"))))
        .select("category_id", "word", weight.alias("weight"))
        .where("weight > 0")
        .withColumn("place", F.row_number().over(heaviest))
        .where(F.col("place") <= size)
    )
    joined = kept.groupBy("category_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "word"))).getField("word"), ", ").alias("found")
    )
    return categories.join(joined, "category_id", "left").select(
        "category_id", "category_name", "category_description", F.coalesce("found", F.lit("")).alias("keywords")
    )
