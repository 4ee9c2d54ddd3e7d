"""Scores of whole texts under a language model of the corpus.

A word's probability is the mean of two: its share of all words, from counts over
every training text, and that of a causal self-attention model over subword ids,
which knows what stands before the word and can spell words never seen.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.llm import blocks
from granary.llm.attention import AttentionModel, Vocabulary, arrange, word_log_probabilities
from granary.llm.bpe import encoding, parts

# Characters that share a dictionary, and words that are scored together.
BLOCK_CHARS = 8_000_000
STEP_WORDS = 200_000

# Characters that the attention model learns from at a time.
LEARN_CHARS = 2_000_000

# The attention weights set out from a fit on the beginnings of about this many
# training texts.  They are then learned from every training text whole.
START_TEXTS = 1_000
START_CHARS = 50_000

# Weight of a word's own count in its probability.
COUNTED = 0.5

_OTHER_SPACE = re.compile(r"[^\S ]")


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def subwords(words: list[bytes], encoder: tiktoken.Encoding, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, each after a space, and how many belong to each word."""
    joined = b"".join(b" " + word for word in words).decode()
    if not _OTHER_SPACE.search(joined):
        # Only a word's first token begins with a space.
        found = [encoder.encode_to_numpy(part, disallowed_special=()) for part in parts(joined)]
        ids = np.concatenate(found).astype("int64")
        return ids, np.diff(np.append(np.flatnonzero(begins[ids]), len(ids)))
    found = [encoder.encode_ordinary(" " + word.decode()) for word in words]
    return np.array([i for ids in found for i in ids], "int64"), np.array([len(ids) for ids in found])


def spelled(words: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Token ids of a run of ``words``, which are positions in a dictionary.

    ``ids`` are the tokens of its words one after the other, ``lengths`` how many each has.
    """
    size = lengths[words]
    starts = (np.cumsum(lengths) - lengths)[words]
    return ids[np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)]


@lru_cache(maxsize=1)
def begins_word(encoder: tiktoken.Encoding) -> np.ndarray:
    """Whether each token begins with a space; the id after the last ends a text."""
    tokens = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
    return np.array([token.startswith(b" ") for token in tokens] + [True])


def count_subwords(totals: DataFrame, ranks: bytes, n_texts: int) -> np.ndarray:
    """How often each token stands in the training texts, from their counted words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        begins = begins_word(encoder)
        counts = np.zeros(len(begins), "int64")
        for batch in batches:
            ids, lengths = subwords(batch["word"].to_pylist(), encoder, begins)
            np.add.at(counts, ids, np.repeat(batch["total"].to_numpy(), lengths))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"token": seen, "n": counts[seen]})

    counts = np.zeros(encoding(ranks).n_vocab + 1, "int64")
    found = totals.select("word", "total").mapInArrow(read, "token long, n long")
    for row in found.groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row.token] = row.n
    counts[-1] = n_texts
    return counts


def fit_attention(texts: list[str], words: Vocabulary, encoder: tiktoken.Encoding) -> AttentionModel:
    begins, end = begins_word(encoder), encoder.n_vocab
    encoded = [np.append(subwords(split_words(text), encoder, begins)[0], end) for text in texts]
    model = AttentionModel()
    if encoded:
        lengths = np.array([len(ids) for ids in encoded])
        _, symbols, continues, targets = arrange(np.concatenate(encoded), lengths, words)
        model.fit(symbols, continues, targets)
    return model


def first_texts(docs: DataFrame, n_texts: int) -> list[str]:
    """How about ``START_TEXTS`` of the training texts begin, and never twice as many."""
    share = min(1, START_TEXTS / max(n_texts, 1))
    chosen = docs.where("NOT held_out AND text IS NOT NULL").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))
    )
    begun = chosen.select(F.substring("text", 1, START_CHARS).alias("text"))
    return sorted(row.text for row in begun.limit(2 * START_TEXTS).collect())


def learn_texts(docs: DataFrame, model: AttentionModel, vocabulary: Vocabulary, ranks: bytes) -> AttentionModel:
    """The model after one pass over every training text, whole.

    Each task goes on from ``model`` with its own texts.  The result is the mean of
    their weights, by how much text each has read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        begins = begins_word(encoder)

        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for _, texts in blocks.text_blocks(batches, LEARN_CHARS):
                known: dict[bytes, int] = defaultdict()
                known.default_factory = known.__len__
                words = [np.fromiter(map(known.__getitem__, split_words(text)), "int64") for text in texts]
                ids, lengths = subwords(list(known), encoder, begins) if known else (np.zeros(0, "int64"),) * 2
                ids, lengths = np.append(ids, encoder.n_vocab), np.append(lengths, 1)
                words = [np.append(of_text, len(known)) for of_text in words]
                of_texts = np.array([lengths[of_text].sum() for of_text in words])
                tokens = spelled(np.concatenate(words), ids, lengths)
                yield arrange(tokens, of_texts, vocabulary)[1:]

        learned = AttentionModel()
        learned.weights = {name: value.copy() for name, value in model.weights.items()}
        n = learned.learn(parts())
        if n:
            flat = np.concatenate([value.ravel() for value in learned.weights.values()]).astype("float64")
            yield pa.RecordBatch.from_pydict(
                {"place": np.arange(len(flat)), "weighted": flat * n, "n": np.full(len(flat), n)}
            )

    found = docs.where("NOT held_out").select("text").mapInArrow(read, "place long, weighted double, n long")
    mean = found.groupBy("place").agg((F.sum("weighted") / F.sum("n")).alias("mean")).orderBy("place").toArrow()
    learned = AttentionModel()
    if len(mean):
        flat, start = mean["mean"].to_numpy().astype("float32"), 0
        for name, value in model.weights.items():
            learned.weights[name] = flat[start : start + value.size].reshape(value.shape)
            start += value.size
    return learned


def score_texts(docs: DataFrame, held_out: Column, ranks: bytes) -> DataFrame:
    """Log10-probabilities of every text of ``docs``, learned from those not ``held_out``.

    ``base_score`` is by word counts alone, with one added to each; ``score`` is the
    model's.  A text's tokens are its words and its end; ``n_known`` of them occur in
    training texts.  NULL and empty texts have only the end.  Repeated rows each
    count, ids may be NULL, a NULL ``held_out`` counts as false, and other columns are
    ignored.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = f"block long, {key}, held_out boolean, words array<int>, position int, word binary, n long"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, held, texts in blocks.text_blocks(batches, BLOCK_CHARS):
            known: dict[bytes, int] = defaultdict()
            known.default_factory = known.__len__
            words = [np.fromiter(map(known.__getitem__, split_words(text)), "int32") for text in texts]
            trained = [w for w, out in zip(words, held) if not out]
            counts = np.bincount(np.concatenate([*trained, np.zeros(0, "int32")]), minlength=len(known))
            of_texts = {
                "doc_id": ids,
                "held_out": held,
                "words": blocks.ragged(np.concatenate(words), np.array([len(w) for w in words])),
            }
            yield blocks.rows(block, of_texts, arrow_schema)
            entries = {"position": np.arange(len(known)), "word": list(known), "n": counts}
            yield blocks.rows(block, entries, arrow_schema)

    texts, entries = blocks.store(docs, read, schema)
    # A word has one entry in a block at most, so no word fills a task.
    of_word = Window.partitionBy("word").orderBy("block")
    whole = of_word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = blocks.write_once(
        entries.select(
            "block",
            "position",
            "word",
            F.sum("n").over(whole).alias("total"),
            (F.row_number().over(of_word) == 1).alias("first"),
        )
    )
    totals = counted.where("first AND total > 0")
    n_texts = texts.where("NOT held_out").count()
    in_words, distinct = totals.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("total")).first()
    n_tokens, n_distinct = in_words + n_texts, distinct + (n_texts > 0)

    encoder = encoding(ranks)
    vocabulary = Vocabulary.from_counts(count_subwords(totals, ranks, n_texts), begins_word(encoder))
    start = fit_attention(first_texts(docs, n_texts), vocabulary, encoder)
    model = learn_texts(docs, start, vocabulary, ranks)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        encoder = encoding(ranks)
        found = found.take(np.argsort(found["position"].to_numpy()))
        # The end of a text follows the words.
        end = len(found)
        total = np.append(found["total"].to_numpy(), n_texts)
        ids, lengths = subwords(found["word"].to_pylist(), encoder, begins_word(encoder))
        ids, lengths = np.append(ids, encoder.n_vocab), np.append(lengths, 1)
        shares = (total + 1) / (n_tokens + n_distinct + 1)

        n_words = texts["n_words"].to_numpy()
        held = texts["words"].combine_chunks().flatten().to_numpy()
        words = np.insert(held, np.cumsum(n_words), end)
        ends = np.cumsum(n_words + 1)
        scores = []
        first = 0
        while first < len(texts):
            from_word = ends[first] - n_words[first] - 1
            last = max(np.searchsorted(ends, from_word + STEP_WORDS, "right"), first + 1)
            step = words[from_word : ends[last - 1]]
            tokens = spelled(step, ids, lengths)
            attended = word_log_probabilities(model, vocabulary, tokens, lengths[step], n_words[first:last] + 1)
            scores.append(np.log10(COUNTED * shares[step] + (1 - COUNTED) * np.exp(attended)))
            first = last
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": n_words + 1,
                "n_known": blocks.sums((total > 0).astype("int64")[words], n_words + 1),
                "train_tokens": np.full(len(texts), n_tokens),
                "base_score": blocks.sums(np.log10(shares)[words], n_words + 1),
                "score": blocks.sums(np.concatenate(scores), n_words + 1),
            }
        )

    return (
        texts.select("block", "doc_id", "held_out", "words", F.size("words").cast("long").alias("n_words"))
        .groupBy("block")
        .cogroup(counted.select("block", "position", "word", "total").groupBy("block"))
        .applyInArrow(
            score,
            f"{key}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
