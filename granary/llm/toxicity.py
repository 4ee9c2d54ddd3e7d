"""Toxicity scores from a subsequence string-kernel support vector machine.

Two strings are alike under the kernel if they share subsequences of letters;
the wider the gaps that a subsequence spans, the less it counts.  An insult with
dropped, inserted or separated letters therefore stays close to its plain form.

The machine judges single words.  Labels belong to whole texts, of which most
words are harmless, so training first takes the words that occur mostly in toxic
texts for insults and then adds the harmless words that it scores highest.  Kernel
values against a set of landmark words (the Nystroem method) turn each word into a
short vector, on which a linear machine is trained.  The kernel is an inner product
over letter triples, so the trained machine folds into one weight for each triple
and scores a word without comparing it with any landmark.

A text's score follows from its most toxic word and the number of toxic words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts used for training at most, half of them toxic if there are
# enough, and the words of each class.
TRAINING_TEXTS = 8000
TRAINING_WORDS = 4000
LANDMARKS = 512

# Subsequences have three letters, span at most so many, and lose this factor for
# each letter spanned.
SPAN = 6
DECAY = 0.6

# Words scored by a task before it forgets them, and texts split into words at once.
REMEMBERED_WORDS = 200_000
TEXTS_AT_ONCE = 100

# Codes of letters: 1 to 26 for a to z, 27 to 31 for groups of other letters, and 0
# for the start and end of a word.
_LETTERS = 32
_TRIPLES = _LETTERS**3

# A word is what white space separates, without its digits and signs.  Single
# letters in a row are read as one word.
_NO_LETTER = re.compile(r"[\W\d_]+")


def words_of(text: str | None) -> list[str]:
    words, single = [], []
    for token in (text or "").lower().split():
        word = token if token.isalpha() else _NO_LETTER.sub("", token)
        if len(word) == 1:
            single.append(word)
            continue
        if len(single) > 2:
            words.append("".join(single))
        single = []
        if word:
            words.append(word)
    if len(single) > 2:
        words.append("".join(single))
    return words


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of the words: word number, triple, and its weight.

    A word's weights have a sum of squares of 1 if no triple repeats in it.
    """
    framed = "".join(f"\0{word}\0" for word in words)
    codes = np.frombuffer(framed.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    word = (np.cumsum(codes == 0) - 1) // 2
    letter = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 5)
    letter[codes == 0] = 0
    found = []
    for second in range(1, SPAN - 1):
        for third in range(second + 1, SPAN):
            first = np.flatnonzero(word[: max(0, len(word) - third)] == word[third:])
            code = (letter[first] * _LETTERS + letter[first + second]) * _LETTERS + letter[first + third]
            found.append((word[first], code, np.full(len(first), DECAY ** (third + 1))))
    rows, codes, weights = map(np.concatenate, zip(*found))
    squares = np.bincount(rows, weights**2, minlength=len(words))
    return rows, codes, weights / np.sqrt(squares[rows])


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    rows, codes, weights = triples(landmarks)
    table = np.zeros((_TRIPLES, len(landmarks)), np.float32)
    np.add.at(table, (codes, rows), weights)
    rows, codes, weights = triples(words)
    values = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(rows), 5000):
        part = slice(start, start + 5000)
        np.add.at(values, rows[part], table[codes[part]] * weights[part, None])
    return values


def train_machine(vectors: np.ndarray, labels: np.ndarray, penalty: float = 30.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps.

    Both classes have the same total weight.  The last weight is the bias.
    """
    x = np.c_[vectors, np.ones(len(vectors))]
    y = np.where(labels, 1.0, -1.0)
    cost = penalty * len(y) / 2 / np.where(labels, labels.sum(), (~labels).sum())
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ weights) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


@dataclass
class ToxicityModel:
    """Weight of each letter triple, and how word scores make a text's score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_TRIPLES, np.float32))
    bias: float = -1.0
    text_weights: tuple[float, float, float] = (0.0, 0.0, -3.0)

    def score_words(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty(0)
        rows, codes, weights = triples(words)
        return np.bincount(rows, self.weights[codes] * weights, minlength=len(words)) + self.bias

    def text_features(self, texts: pd.Series, known: dict[str, float]) -> np.ndarray:
        """Highest word score, limited to -2 to 2, and the logarithm of one plus the
        number of words scored above 0.  ``known`` keeps word scores between calls."""
        found = [
            self._few_features(texts[start : start + TEXTS_AT_ONCE], known)
            for start in range(0, len(texts), TEXTS_AT_ONCE)
        ]
        return np.concatenate([np.empty((0, 2)), *found])

    def _few_features(self, texts: pd.Series, known: dict[str, float]) -> np.ndarray:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        words = [words_of(text) for text in texts]
        new = list(set().union(*words) - known.keys())
        known.update(zip(new, self.score_words(new).tolist()))
        found = np.zeros((len(words), 2))
        for i, own in enumerate(words):
            scores = list(map(known.__getitem__, own))
            found[i] = max(scores, default=-2.0), sum(s > 0 for s in scores)
        return np.c_[np.clip(found[:, 0], -2, 2), np.log1p(found[:, 1])]

    def score_texts(self, features: np.ndarray) -> np.ndarray:
        highest, number, bias = self.text_weights
        return 1 / (1 + np.exp(-(features @ [highest, number] + bias)))


def fit_words(insults: list[str], harmless: list[str]) -> tuple[np.ndarray, float]:
    """Triple weights and bias of a machine that tells the two sets of words apart."""
    landmarks = insults[: LANDMARKS // 2]
    landmarks = landmarks + harmless[: LANDMARKS - len(landmarks)]
    between = kernel(landmarks, landmarks)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    useful = values > 1e-6 * values[-1]
    projection = vectors[:, useful] / np.sqrt(values[useful])
    words = insults + harmless
    labels = np.arange(len(words)) < len(insults)
    machine = train_machine(kernel(words, landmarks) @ projection, labels)
    rows, codes, weights = triples(landmarks)
    folded = np.bincount(codes, weights * (projection @ machine[:-1])[rows], minlength=_TRIPLES)
    return folded.astype(np.float32), float(machine[-1])


def fit_texts(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression from text features to the probability of the label."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - labels) + 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``TRAINING_TEXTS`` labelled texts ``(text, toxic, words)``, by the order
    of a hash of their ids.

    The rows are chosen by id, so that only their own texts leave the scan.  Of equal
    texts one stays, and so does one of those that share their smallest hash of a long
    word, which are mostly near copies: a text copied often would pass its own words
    off as insults.  A text without a long word is only like its equals.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", (F.col("toxic") == 1).alias("toxic")
    )
    toxic, other = (
        marked.where(F.col("toxic") == value)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_TEXTS // 2)
        for value in (True, False)
    )
    # The limits bound the size of what is broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(toxic.union(other)), "doc_id")

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(words_of(text))) for text in texts])

    long_words = F.filter("words", lambda word: F.char_length(word) > 7)
    return (
        rows.dropDuplicates(["toxic", "text"])
        .select("text", "toxic", distinct_words("text").alias("words"))
        .withColumn(
            "like",
            F.coalesce(F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))), F.xxhash64("text")),
        )
        .dropDuplicates(["toxic", "like"])
        .select("text", "toxic", "words")
    )


def odds_beyond_sample(labels: DataFrame) -> float:
    """Log of how many times as likely toxic texts are among all labels as in the sample.

    The sample takes as many texts of either label as it holds, so the rarer one is
    over-represented once the labels are many.
    """
    n_toxic, n_other = labels.where("doc_id IS NOT NULL").select(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)
    ).first()
    if not n_toxic or not n_other:
        return 0.0
    most = TRAINING_TEXTS // 2
    return math.log(n_toxic / n_other) - math.log(min(n_toxic, most) / min(n_other, most))


def find_insults(sample: DataFrame, counts: DataFrame, n_toxic: int, n_other: int) -> list[str]:
    """Words ten times as frequent in toxic texts, without those that come as a set.

    They stand in one toxic text of a hundred at least, and in so many that among
    all words not even one is expected to do so by chance.
    Words that stand in the same few texts belong to a repeated passage; insults
    are used in different company.
    """
    share = n_toxic / (n_toxic + n_other)
    by_chance = math.log(20 * max(1, counts.count())) / -math.log(share)
    telling = (F.col("toxic") * n_other >= 10 * n_toxic * F.col("other")) & (
        F.col("toxic") > max(by_chance, n_toxic / 100)
    )
    found = counts.where(telling).orderBy(F.desc("toxic"), "word").limit(TRAINING_WORDS // 4)
    words = [r.word for r in found.collect()]
    if not words:
        return []
    place = {word: i for i, word in enumerate(words)}
    texts = sample.where("toxic").select(
        F.array_intersect("words", F.lit(words)).alias("words")
    ).collect()
    stands = np.zeros((len(words), len(texts)), np.float32)
    for i, text in enumerate(texts):
        stands[[place[word] for word in text.words], i] = 1
    both = stands @ stands.T
    alone = np.diag(both)
    likeness = both / (alone[:, None] + alone - both)
    np.fill_diagonal(likeness, 0)
    return [word for word, most in zip(words, likeness.max(axis=1)) if most < 0.6]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` whose ``doc_id`` has a row ``(doc_id, toxic)`` in ``labels``.

    Labels without an id or a value are left out.  If no word tells toxic texts
    from others, the model gives every text the same low score.
    """
    sample = training_sample(docs, labels).checkpoint()
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel()
    counts = (
        sample.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
        .checkpoint()
    )
    insults = find_insults(sample, counts, totals[True], totals[False])
    if not insults:
        return ToxicityModel()
    others = counts.where(F.col("other") > 0).select("word").where(~F.col("word").isin(insults))
    some = others.orderBy(F.xxhash64("word")).limit(TRAINING_WORDS // 2)
    harmless = [r.word for r in some.collect()]
    model = ToxicityModel(*fit_words(insults, harmless))

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        return pd.Series(model.score_words(list(words)))

    hardest = (
        others.select("word", score("word").alias("score"))
        .orderBy(F.desc("score"), "word")
        .limit(TRAINING_WORDS // 2)
    )
    harmless = list(dict.fromkeys([r.word for r in hardest.collect()] + harmless))
    fitted = ToxicityModel(*fit_words(insults, harmless))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(fitted.text_features(texts, {}).tolist())

    rows = sample.select("toxic", features("text").alias("features")).collect()
    x = np.array([r.features for r in rows])
    highest, number, bias = fit_texts(x, np.array([r.toxic for r in rows], float))
    fitted.text_weights = highest, number, bias + odds_beyond_sample(labels)
    return fitted


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row: how likely its text is toxic, from 0 to 1.

    NULL and empty texts score as texts without a toxic word.  Ids may be NULL or
    repeat, and other columns are ignored.
    """
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in texts:
            yield pd.Series(model.score_texts(model.text_features(batch, known)))

    return of_texts(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
