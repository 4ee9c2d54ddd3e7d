import itertools
import math
import random
import re

import pytest

from granary.llm import decontaminate
from granary.llm.decontaminate import OVERLAP, SEEDS, SHORT_SEED, SPANS, WHOLE, drop_leaks, find_leaks

DOCS = "doc_id long, text string, item_id long, hash string, words int"
ITEMS = "item_id long, text string, doc_id string, hash int"


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain_leaks(docs, items):
    """Compare every stretch of 13 words of every text with every one of every item."""
    found = set()
    for (i, text, *_), (j, passage, *_) in itertools.product(docs, items):
        a, b = words_of(text), words_of(passage)
        if len(b) < SPANS[SHORT_SEED]:
            continue
        need = math.ceil(0.8 * min(OVERLAP, len(b))) if len(b) >= WHOLE else len(b)
        for shift in range(-len(b), len(a)):
            equal = [0 <= k + shift < len(a) and a[k + shift] == w for k, w in enumerate(b)]
            if any(sum(equal[s : s + OVERLAP]) >= need for s in range(max(1, len(b) - OVERLAP + 1))):
                found.add((i, j))
                break
    return found


def made_tables():
    """Invented items, and texts that hold them whole, in part, changed or not at all."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "Ünder", "7"]
    words = lambda n: rng.choices(vocabulary, k=n)
    items = [(j, " ".join(words(rng.randrange(13, 40))), "x", 1) for j in range(12)]
    docs = []
    for i in range(150):
        text = words(rng.randrange(60))
        if i % 2:
            passage = rng.choice(items)[1].split()
            first = rng.randrange(max(1, len(passage) - 12))
            passage = passage[first : first + rng.randrange(10, 40)]
            for k in rng.sample(range(len(passage)), rng.randrange(4)):
                passage[k] = "changed"
            text[len(text) // 2 : len(text) // 2] = passage
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text), 5, "x", 1))
    docs += [(900, None, 5, "x", 1), (901, "", 5, "x", 1), (902, items[0][1].upper() + "!!", 5, "x", 1)] * 2
    docs += [(903, "pad " * 30_000 + items[1][1], None, None, None)]
    return docs, items + [(70, None, "x", 1), (71, "too short", "x", 1)]


@pytest.mark.parametrize("most_bits", [1 << 22, 64])
def test_equals_comparing_everything(spark, monkeypatch, most_bits):
    monkeypatch.setattr(decontaminate, "_MOST_BITS", most_bits)
    docs, items = made_tables()
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    expected = plain_leaks(docs, items)
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert len(got) == len(expected) > 40


def test_seeds_tolerate_any_two_changed_words():
    for changed in itertools.combinations(range(OVERLAP), 2):
        assert any(
            not {start + place for place in seed} & set(changed)
            for seed in SEEDS[:SHORT_SEED]
            for start in range(OVERLAP - SPANS[0] + 1)
        )


def test_short_items_are_found_with_every_change_they_may_have(spark):
    """Invented items of 2 to 12 words, each with every set of words changed."""
    docs, items, expected = [], [], set()
    for n in range(2, OVERLAP):
        item = [f"{chr(97 + k)}{n}" for k in range(n)]
        items.append((n, " ".join(item), "x", 1))
        for changed in (c for k in range(4) for c in itertools.combinations(range(n), k)):
            text = ["before", *("other" if k in changed else w for k, w in enumerate(item)), "after"]
            docs.append((len(docs), " ".join(text), 5, "x", 1))
            if n >= 3 and len(changed) <= (n - math.ceil(0.8 * n) if n >= WHOLE else 0):
                expected.add((docs[-1][0], n))
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected


def test_leaking_documents_go_and_others_stay_whole(spark):
    docs, items = made_tables()
    table = spark.createDataFrame(docs, DOCS)
    kept = drop_leaks(table, spark.createDataFrame(items, ITEMS))
    leaked = {i for i, _ in plain_leaks(docs, items)}
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((d for d in docs if d[0] not in leaked), key=str)


def test_rows_without_id_and_no_rows(spark):
    docs, items = made_tables()
    table = spark.createDataFrame([(None, items[0][1], 5, "x", 1)], DOCS)
    items = spark.createDataFrame(items, ITEMS)
    assert [(r.doc_id, r.item_id) for r in find_leaks(table, items).collect()] == [(None, 0)]
    assert drop_leaks(table, items).count() == 1
    assert find_leaks(table.limit(0), items).collect() == []
    assert find_leaks(table, items.limit(0)).collect() == []
