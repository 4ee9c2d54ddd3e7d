import math
import itertools
import random

import numpy as np
import pytest

from granary.llm import toxicity
from granary.llm.toxicity import (
    DECAY, SPAN, ToxicityModel, drop_toxic, fit_words, kernel, score_documents, train, triples, words_of,
)

SCHEMA = "doc_id long, text string, score string, toxic int"


def plain_kernel(a, b):
    """Shared subsequences of three letters, found by trying all places."""

    def spans(word):
        found = {}
        framed = f"^{word}^"
        for i, j, k in itertools.combinations(range(len(framed)), 3):
            if k - i < SPAN:
                key = framed[i] + framed[j] + framed[k]
                found.setdefault(key, []).append(DECAY ** (k - i + 1))
        size = sum(x * x for v in found.values() for x in v) ** 0.5
        return {key: sum(v) / size for key, v in found.items()}

    x, y = spans(a), spans(b)
    return sum(v * y.get(key, 0) for key, v in x.items())


def test_kernel_equals_trying_all_subsequences():
    words, landmarks = ["idiot", "idxiot", "a", "banana", "zz"], ["idiot", "banana", "toidi"]
    expected = [[plain_kernel(a, b) for b in landmarks] for a in words]
    assert np.allclose(kernel(words, landmarks), expected, atol=1e-5)


def test_folded_weights_score_as_landmarks_do():
    insults, harmless = ["idiot", "moron"], ["table", "ocean", "idea", "more"]
    weights, bias = fit_words(insults, harmless)
    scores = ToxicityModel(weights, bias).score_words([*insults, *harmless])
    assert (scores[:2] > 0.9).all() and (scores[2:] < -0.9).all()
    rows, codes, values = triples(["idiot"])
    assert np.isclose(scores[0], weights[codes] @ values + bias, atol=1e-5)


def test_words_lose_signs_and_join_single_letters():
    assert words_of("An I.D.I.O.T! m o r o n, 12 is-it É") == ["an", "idiot", "moron", "isit"]
    assert words_of(None) == words_of(" \n12 !") == []


@pytest.fixture(scope="module")
def made():
    """Invented texts; those with an insult are toxic, and so is one in fifty others."""
    rng = random.Random(13)
    syllables = ["ta", "ne", "ri", "mo", "lu", "ken", "sor", "wi", "ba", "do"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 5)))
    insults = ["dimwit", "scoundrel", "buffoon", "nitwit"]
    rows = []
    for i in range(1200):
        words = [word() for _ in range(rng.randrange(5, 80))]
        toxic = i % 5 == 0
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), "x", int(toxic or rng.random() < 0.02)))
    return rows


@pytest.fixture(scope="module")
def model(spark, made):
    odd = [(None, "no id", "x", 1), (5000, "no label", "x", None), (5001, None, "x", 0)]
    labelled = spark.createDataFrame(made[:900] + odd, SCHEMA)
    return train(labelled, labelled)


def test_held_out_texts(spark, made, model):
    held_out = made[900:]
    scores = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(held_out, SCHEMA), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i, *_ in held_out)


def test_altered_insults_odd_texts_and_filter(spark, model):
    texts = {1: "you dimwit", 2: "you d i m w i t", 3: "you buf.foon!", 4: "you scooundrel", 5: "neri taken", 6: "", 7: None,
             8: "neri " * 30_000 + "nitwit", 9: "you nit-wit"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()] + [(None, "taken", "x", 1)] * 2, SCHEMA)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 5, 6, 7]
    assert score_documents(docs.limit(0), model).collect() == []


def test_labels_that_teach_nothing(spark):
    for rows in ([], [(1, "a", "x", 1)], [(1, "a b", "x", 1), (2, "a b", "x", 0)]):
        labelled = spark.createDataFrame(rows, SCHEMA)
        untaught = train(labelled, labelled)
        scores = score_documents(spark.createDataFrame([(1, "any text", "x", 1)], SCHEMA), untaught)
        assert scores.first().score < 0.5


def test_memory_of_words_is_bounded(monkeypatch, model):
    monkeypatch.setattr(toxicity, "REMEMBERED_WORDS", 1)
    known = {}
    for _ in range(3):
        features = model.text_features(["neri taken", "dimwit"], known)
        assert len(known) == 3 and features[1, 0] > 0 > features[0, 0]


def short_comments(n, toxic_every, seed):
    """Invented comments without a long word."""
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeiourstlnm", k=rng.randrange(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randrange(4, 12))
        if i % toxic_every == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["dimwit", "nitwit", "moron", "buffoon"]))
        rows.append((i, " ".join(words), "x", int(i % toxic_every == 0)))
    return rows


def test_learns_from_short_comments(spark):
    rows = short_comments(1200, 5, 1)
    labelled = spark.createDataFrame(rows[:900], SCHEMA)
    assert toxicity.training_sample(labelled, labelled).count() == len({r[1] for r in rows[:900]})
    scored = score_documents(spark.createDataFrame(rows[900:], SCHEMA), train(labelled, labelled)).collect()
    found = {r.doc_id for r in scored if r.score >= 0.5}
    right = {r[0] for r in rows[900:] if r[3]}
    assert len(found & right) >= 0.9 * len(right) and not found - right


def test_the_sample_does_not_shift_the_threshold(spark, monkeypatch):
    """With far more labels than the sample takes, plain texts keep a low score."""
    rows = short_comments(1200, 5, 1)
    labelled = spark.createDataFrame(rows, SCHEMA)
    assert toxicity.odds_beyond_sample(labelled) == 0
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 200)
    assert toxicity.odds_beyond_sample(labelled) == pytest.approx(math.log(240 / 960))
