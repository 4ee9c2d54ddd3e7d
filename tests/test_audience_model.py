"""The audience-category model against a brute-force computation and on
held-out texts."""

import math
import random
import re
from collections import Counter

from granary.plans.audience_model import labelled_texts, predict, train

CATEGORIES = "category_id long, category_name string, category_description string, keywords string"


def categories(spark, n=6):
    return spark.createDataFrame([(i, f"c{i}", None, "") for i in range(1, n + 1)], CATEGORIES)


def words_of(text):
    return {w for w in re.split(r"[\W_]+", text.lower()) if w}


def brute_force(train_rows, texts, alpha=1.0, threshold=0.5):
    pairs = {(t, c) for t, cs in train_rows for c in cs}
    docs = {t for t, _ in pairs}
    n = len(docs)
    n_c = Counter(c for _, c in pairs)
    n_word, n_both = Counter(), Counter()
    for d in docs:
        for w in words_of(d):
            n_word[w] += 1
            for t, c in pairs:
                if t == d:
                    n_both[(w, c)] += 1
    out = {}
    for text in texts:
        seen = [w for w in words_of(text) if n_word[w]]
        scores = {}
        for c in n_c:
            if not any(n_both[(w, c)] for w in seen):
                continue
            s = math.log(n_c[c] + alpha) - math.log(n - n_c[c] + alpha)
            for w in seen:
                s += math.log((n_both[(w, c)] + alpha) / (n_c[c] + 2 * alpha))
                s -= math.log((n_word[w] - n_both[(w, c)] + alpha) / (n - n_c[c] + 2 * alpha))
            scores[c] = s
        best = max(scores.values(), default=None)
        out[text] = (
            sorted(c for c, s in scores.items() if 1 / (1 + math.exp(-s)) >= threshold),
            None if best is None else 1 / (1 + math.exp(-best)),
        )
    return out


def test_scores_match_brute_force(spark):
    # Made-up labelled texts for the test.
    rows = [
        ("дети и подростки школы", [1, 2]),
        ("пожилые люди и ветераны", [12]),
        ("дети школы района", [1]),
        ("ветераны труда района", [12, 13]),
        ("волонтеры района", [5]),
    ]
    labels = spark.createDataFrame(
        [(i, t, str(cs)) for i, (t, cs) in enumerate(rows)],
        "target_group_id long, target_groups string, labels string",
    )
    model = train(labelled_texts(labels, categories(spark, 13)))
    texts = ["дети района", "ветераны и пожилые", "незнакомые слова"]
    got = {
        r["text"]: (r["category_ids"], r["top_score"])
        for r in predict(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    }
    expected = brute_force(rows, texts)
    for t in texts:
        assert got[t][0] == expected[t][0]
        if expected[t][1] is None:
            assert got[t][1] is None
        else:
            assert math.isclose(got[t][1], expected[t][1], rel_tol=1e-9)


def test_held_out_texts(spark):
    rnd = random.Random(7)
    # Made-up vocabulary: each category has its own words, plus shared filler.
    vocab = {c: [f"слово{c}x{i}" for i in range(8)] for c in range(1, 7)}
    filler = [f"общее{i}" for i in range(30)]
    rows = []
    for i in range(400):
        cats = sorted(rnd.sample(range(1, 7), rnd.choice([1, 1, 2])))
        words = [rnd.choice(vocab[c]) for c in cats for _ in range(3)] + rnd.sample(filler, 4)
        rnd.shuffle(words)
        rows.append((i, " ".join(words), str(cats), cats))
    train_rows, test_rows = rows[:300], rows[300:]
    labels = spark.createDataFrame(
        [r[:3] for r in train_rows], "target_group_id long, target_groups string, labels string"
    )
    model = train(labelled_texts(labels, categories(spark)))
    texts = spark.createDataFrame([(r[1],) for r in test_rows], "text string")
    got = {r["text"]: set(r["category_ids"]) for r in predict(texts, model).collect()}
    exact = sum(got[r[1]] == set(r[3]) for r in test_rows) / len(test_rows)
    assert exact >= 0.8
