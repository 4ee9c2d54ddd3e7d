"""Audience categories for target-group texts that have no label row.

A multi-label naive Bayes model learned from the labelled texts:

* texts are lower-cased and split into words (letters and digits, at least
  three characters); each text counts a word once;
* each category is a yes/no decision with log-odds
  ``log P(c)/P(not c) + sum over words w of log P(w | c)/P(w | not c)``,
  with add-``alpha`` smoothing; words never seen in training are ignored;
* the predicted set is every category whose probability reaches
  ``threshold``.

Only (word, category) pairs that occur together in training are joined to
a text's words.  The evidence of the text's other words is the same
expression with a zero count, so it follows from two sums per text and two
constants per category.  No pair of texts is compared and no text is
crossed with every category; the per-category table is bounded by the fixed
category list and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.labels import parse_labels

WORD_SPLIT = r"[^\p{L}\p{N}]+"


def fingerprint(text_col: str = "text") -> F.Column:
    """SHA-256 of a text: the key word rows carry instead of the text."""
    return F.sha2(F.col(text_col), 256)


def text_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct words of each text: ``fp`` (the text's fingerprint), ``word``.

    Word rows carry the fingerprint rather than the text, so exploding a long
    text does not copy it once per word.
    """
    words = F.filter(
        F.split(F.lower(F.col(text_col)), WORD_SPLIT),
        lambda w: w != "",
    )
    return texts.select(
        fingerprint(text_col).alias("fp"), F.explode(F.array_distinct(words)).alias("word")
    )


def labelled_texts(labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (text, category) pairs of the label rows, known categories only."""
    known = categories.select(F.col("category_id").cast("int").alias("category_id")).distinct()
    return (
        labels.where(F.col("target_groups").isNotNull() & (F.trim("target_groups") != ""))
        .select(
            F.col("target_groups").alias("text"),
            F.explode(parse_labels("labels")).alias("category_id"),
        )
        .join(known, "category_id", "left_semi")
        .distinct()
    )


def train(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Model tables: per (word, category) evidence, per word, per category.

    * ``pairs``: ``word, category_id, g, lw`` where ``g`` is the word's
      log-likelihood ratio for the category and ``lw = log(n_word + alpha)``;
    * ``words``: ``word, lw`` for every word seen in training;
    * ``cats``: ``category_id, prior, absent`` where ``prior`` is the
      category's log prior odds and ``absent - lw`` is the log-likelihood
      ratio of a word that never occurs with the category.
    """
    a = F.lit(alpha)
    docs = labelled.select("text").distinct()
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    cats = labelled.groupBy("category_id").agg(F.count(F.lit(1)).alias("n_c")).select(
        "category_id",
        "n_c",
        (F.log(F.col("n_c") + a) - F.log(n_docs - F.col("n_c") + a)).alias("prior"),
        (F.log(a) - F.log(F.col("n_c") + 2 * a) + F.log(n_docs - F.col("n_c") + 2 * a)).alias(
            "absent"
        ),
    )
    words = text_words(docs)
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    pairs = (
        words.join(labelled.select(fingerprint().alias("fp"), "category_id"), "fp")
        .groupBy("word", "category_id")
        .agg(F.count(F.lit(1)).alias("n_both"))
        .join(per_word, "word")
        .join(cats, "category_id")
        .select(
            "word",
            "category_id",
            (
                F.log(F.col("n_both") + a)
                - F.log(F.col("n_c") + 2 * a)
                - F.log(F.col("n_word") - F.col("n_both") + a)
                + F.log(n_docs - F.col("n_c") + 2 * a)
            ).alias("g"),
            F.log(F.col("n_word") + a).alias("lw"),
        )
    )
    seen = per_word.select("word", F.log(F.col("n_word") + a).alias("lw"))
    return pairs, seen, cats.select("category_id", "prior", "absent")


def predict(
    texts: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame], threshold: float = 0.5
) -> DataFrame:
    """Predicted categories of each text: ``text``, ``category_ids``, ``top_score``.

    ``top_score`` is the highest category probability among categories that
    share a word with the text (NULL when none does).
    """
    pairs, seen, cats = model
    words = text_words(texts)
    per_text = words.join(seen, "word").groupBy("fp").agg(
        F.count(F.lit(1)).alias("m_seen"), F.sum("lw").alias("s_seen")
    )
    logit = F.log(F.lit(threshold)) - F.log(F.lit(1.0 - threshold))
    scored = (
        words.join(pairs, "word")
        .groupBy("fp", "category_id")
        .agg(
            F.sum("g").alias("g"),
            F.count(F.lit(1)).alias("m_both"),
            F.sum("lw").alias("s_both"),
        )
        .join(per_text, "fp")
        .join(cats, "category_id")
        .select(
            "fp",
            "category_id",
            (
                F.col("prior")
                + F.col("g")
                + (F.col("m_seen") - F.col("m_both")) * F.col("absent")
                - (F.col("s_seen") - F.col("s_both"))
            ).alias("score"),
        )
    )
    per_category = scored.groupBy("fp").agg(
        F.sort_array(
            F.collect_list(F.when(F.col("score") >= logit, F.col("category_id")))
        ).alias("category_ids"),
        (1 / (1 + F.exp(-F.max("score")))).alias("top_score"),
    )
    all_texts = texts.select("text", fingerprint().alias("fp")).distinct()
    return all_texts.join(per_category, "fp", "left").select(
        "text",
        F.coalesce("category_ids", F.array().cast("array<int>")).alias("category_ids"),
        "top_score",
    )


def predict_unlabelled_texts(
    applications: DataFrame,
    labels: DataFrame,
    categories: DataFrame,
    threshold: float = 0.5,
    alpha: float = 1.0,
) -> DataFrame:
    """Predicted audience categories of application texts with no label row.

    Output: ``target_groups``, ``n_applications`` (application rows with
    that text), ``predicted_category_ids``, ``top_score``.
    """
    model = train(labelled_texts(labels, categories), alpha)
    label_texts = labels.select(
        F.coalesce(F.col("target_groups"), F.lit("")).alias("text")
    ).distinct()
    texts = (
        applications.where(F.col("target_groups").isNotNull())
        .groupBy(F.col("target_groups").alias("text"))
        .agg(F.count(F.lit(1)).alias("n_applications"))
        .join(label_texts, "text", "left_anti")
    )
    predicted = predict(texts.select("text"), model, threshold)
    return texts.join(predicted, "text").select(
        F.col("text").alias("target_groups"),
        "n_applications",
        F.col("category_ids").alias("predicted_category_ids"),
        "top_score",
    )
