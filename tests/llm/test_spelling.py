import random
import re
import zlib
from collections import Counter

from granary.llm.spelling import group_variants, neighbours

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(rows, slip_every, min_length, min_count):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if doc_id is not None and h % slip_every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    found = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return found


def texts(seed, n):
    rng = random.Random(seed)
    letters = "aabBÉéü"
    stems = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(12)]
    return [
        (i % 37 or None, " ".join(rng.choice(stems)[rng.randint(0, 1) :] + rng.choice(["", "a", "b"]) for _ in range(20)))
        for i in range(n)
    ]


def test_equals_a_comparison_of_all_words(spark):
    rows = texts(1, 120) + [(5, None), (6, ""), (7, "12 -- !?"), (8, "x" * 5000)] + [(9, "words words")] * 3
    docs = spark.createDataFrame([(*r, "w", 0) for r in rows], "doc_id long, text string, word string, n int")
    for limits in [(5, 3, 2), (97, 5, 3), (1, 1, 1)]:
        got = group_variants(docs.repartition(5), *limits)
        assert got.columns == COLUMNS
        rows_found = [tuple(r) for r in got.collect()]
        assert len(rows_found) == len(set(rows_found)) > 5
        assert set(rows_found) == brute_force(rows, *limits)


def test_long_chains_of_forms_end_at_their_root(spark):
    chain = ["a" * i + "b" * (12 - i) for i in range(12)]
    text = " ".join(" ".join([w] * 2**i) for i, w in enumerate(chain))
    docs = spark.createDataFrame([(None, text)], "doc_id long, text string")
    found = {r.word: r.root for r in group_variants(docs, min_count=1).collect()}
    assert found == dict.fromkeys(chain, chain[-1])


def test_doubled_letters_count_one_neighbour(spark):
    words = spark.createDataFrame([("lettter", 1), ("letter", 9), ("leter", 2)], "word string, n long")
    found = {r.word: (r.n_near, r.form) for r in neighbours(words).collect()}
    assert found == {"lettter": (1, "letter"), "letter": (2, "leter"), "leter": (1, "letter")}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert group_variants(docs).collect() == []
