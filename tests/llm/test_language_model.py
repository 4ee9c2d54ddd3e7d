import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm import bpe, language_model
from granary.llm.attention import AttentionModel, Vocabulary, arrange, word_log_probabilities
from granary.llm.queries import RANK_FILE, tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_file(RANK_FILE))


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(3)
    model = AttentionModel(n_classes=7)
    model.weights = {k: v.astype("float64") for k, v in model.weights.items()}
    vocabulary = Vocabulary(np.arange(7), np.arange(7), np.zeros(7), np.arange(7) < 3)
    _, symbols, continues, targets = arrange(rng.integers(0, 7, 90), np.array([40, 3, 47]), vocabulary)
    from granary.llm.attention import _windows

    windows, mask = _windows(symbols, continues)
    _, found = model.gradients(windows, mask, targets)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(model.gradients(windows, mask, targets)[0])
        weights[at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(found[name][at], rel=1e-3)


def test_windows_score_each_token_by_what_stands_before_it():
    """A plain loop over positions, one window at a time."""
    rng = np.random.default_rng(4)
    model = AttentionModel(n_classes=7)
    w = model.weights
    vocabulary = Vocabulary(np.arange(7), np.arange(7), np.zeros(7), np.arange(7) < 3)
    ids, lengths = rng.integers(0, 7, 100), np.array([1, 70, 16, 13])
    places, symbols, continues, targets = arrange(ids, lengths, vocabulary)
    found, begins = model.log_probabilities(symbols, continues, targets, vocabulary.begins)
    expected, start = [], 0
    for length in lengths:
        text = [ids[start - 1], *ids[start : start + length - 1]]
        for i in range(length):
            first = max(0, i // 16 * 16 - 16)
            x = w["embed"][text[first : i + 1]]
            scores = (x[-1] @ w["query"]) @ (x @ w["key"]).T / 4 + w["distance"][i - np.arange(first, i + 1)]
            attention = np.exp(scores - scores.max())
            seen = attention / attention.sum() @ (x @ w["value"])
            odds = np.exp(np.maximum(x[-1] @ w["direct"] + seen + w["hidden_bias"], 0) @ w["out"] + w["out_bias"])
            expected.append((math.log(odds[ids[start + i]] / odds.sum()), math.log(odds[:3].sum() / odds.sum())))
        start += length
    got = np.stack([found.ravel()[places], begins.ravel()[places]], axis=1)
    assert np.allclose(got, expected, atol=1e-3)


def test_word_probabilities_add_up_to_the_texts():
    """Ends of words that are followed by a known beginning cancel out."""
    begins = np.array([True, True, False, False, True])
    vocabulary = Vocabulary.from_counts(np.array([5, 3, 4, 1, 2]), begins)
    model = AttentionModel()
    ids, lengths = np.array([0, 2, 3, 1, 4, 1, 4, 4]), np.array([3, 1, 1, 1, 1, 1])
    of_words = word_log_probabilities(model, vocabulary, ids, lengths, np.array([3, 2, 1]))
    places, symbols, continues, targets = arrange(ids, np.array([5, 2, 1]), vocabulary)
    of_ids, start = model.log_probabilities(symbols, continues, targets, vocabulary.begins)
    whole = of_ids.ravel()[places][:5].sum() + vocabulary.share[ids[:5]].sum() - start.ravel()[places][0]
    assert of_words[:3].sum() == pytest.approx(whole, abs=1e-4)


def corpus(n):
    rng = random.Random(9)
    follows = {"red": "apple", "green": "pear", "blue": "plum"}
    texts = []
    for _ in range(n):
        first = rng.choices(list(follows), k=15)
        texts.append("\n".join(f"{a.title()} {follows[a]}" for a in first))
    return texts


def test_counts_equal_a_plain_computation_and_context_helps(spark, ranks, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 3000)
    monkeypatch.setattr(language_model, "STEP_WORDS", 50)
    odd = ["", None, "\t\n ", "unseen word ÀB", "x" * 9000, "Red apple", "Red apple"]
    rows = [(i, t, 1, "w") for i, t in enumerate(corpus(300) + odd)] + [(None, "red", 1, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, total int, word string").repartition(3)
    got = language_model.score_texts(docs, F.col("doc_id") % 7 == 2, ranks).collect()
    assert len(got) == len(rows)

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w] + ["\n"]

    counts = Counter(w for i, t, *_ in rows if i is None or i % 7 != 2 for w in tokens(t))
    total = sum(counts.values())
    by_id = {r[0]: tokens(r[1]) for r in rows}
    for r in got:
        words = by_id[r.doc_id]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.train_tokens) == (len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(expected)
        assert r.score < 0
    held_out = [r for r in got if r.held_out and r.doc_id < 300]
    # Every second word follows from the one before it, which counts cannot tell.
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_attention_learns_from_texts_to_their_end(spark, ranks):
    """Long texts whose beginnings do not show which word follows which."""
    rng = random.Random(5)
    colours, fruits = ["red", "green", "blue"], ["apple", "pear", "plum"]

    def text():
        mixed = " ".join(rng.choice(colours + fruits) for _ in range(10_000))
        pairs = (rng.randrange(3) for _ in range(15_000))
        return mixed + " " + " ".join(f"{colours[i]} {fruits[i]}" for i in pairs)

    short = " ".join(f"{colours[i]} {fruits[i]}" for i in (rng.randrange(3) for _ in range(500)))
    rows = [(i, text()) for i in range(40)] + [(-1, short)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scored = language_model.score_texts(docs, F.col("doc_id") < 0, ranks).where("held_out").first()
    assert scored.score > 0.8 * scored.base_score


def test_nothing_to_learn_from(spark, ranks):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = language_model.score_texts(docs, F.lit(True), ranks).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert language_model.score_texts(docs.limit(0), F.lit(True), ranks).collect() == []
