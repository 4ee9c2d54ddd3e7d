import random
import re
from collections import Counter, defaultdict

import pytest

from granary.llm import quality

SCHEMA = "doc_id long, text string, n_words string, failed int, words int"


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_upper": sum(c.isupper() for c in text),
        "n_exclamations": text.count("!"),
        "n_letterless": sum(not any(c.isalpha() for c in w) for w in words),
    }


def made_texts():
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a a a", "é ü 漢字\x0b#", "x y z\nx y z\n\nx y z",
             "go on " * 20_000, "A! B! " * 40, "12 ## | -- ok"]
    for _ in range(80):
        vocabulary = ["one", "Two", "#3", "fünf", "a!", "b|c", "12", "\n", "line\n", "\t"][: rng.randrange(2, 11)]
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(150))))
    return texts


@pytest.fixture(scope="module")
def entries(spark):
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(made_texts())]
    return quality.ledger(spark.createDataFrame(rows, SCHEMA)).cache()


def test_measurements_equal_a_plain_count(entries):
    got = {r.doc_id: r.asDict() for r in entries.collect()}
    for i, text in enumerate(made_texts()):
        expected = plain_measures(text)
        assert {k: got[i][k] for k in expected} == expected, text and text[:80]


def test_bits_say_which_rules_fail(entries):
    for r in entries.collect():
        failed = {name for bit, name in enumerate(quality.RULES) if r.failed >> bit & 1}
        assert ("few_words" in failed) == (r.n_words < 50)
        assert ("repeated_words" in failed) == (100 * r.n_repeat_words > 50 * r.n_words)
        assert ("symbols" in failed) == (10 * r.n_symbols > r.n_words)


def test_ablation_equals_applying_each_reduced_policy(entries):
    rows = entries.collect()
    for r in quality.ablation(entries).collect():
        bit = 1 << list(quality.RULES).index(r.rule)
        enforced = quality.policy_bits(r.policy)
        assert r.n_failed == sum(bool(x.failed & bit) for x in rows)
        kept = Counter(x.failed & enforced == 0 for x in rows)[True]
        kept_without = sum(x.failed & enforced & ~bit == 0 for x in rows)
        assert r.n_only == kept_without - kept


def test_verdict_agrees_with_labelled_quality(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.ledger(docs).join(labels, "doc_id").withColumn(
        "kept", quality.passes(quality.F.col("failed"), "full")
    ).where("n_words >= 50").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) > 0.97 * len(rows)


def test_no_rows_missing_and_repeated_ids(spark):
    assert quality.ledger(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a", None, None, None), (1, "b", None, None, None), (1, "b", None, None, None)]
    assert quality.ledger(spark.createDataFrame(rows, SCHEMA)).count() == 3
