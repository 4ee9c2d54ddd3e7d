import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from granary.llm import simhash
from granary.llm.bktree import BkForest
from granary.operators.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, shard int"


def plain_fingerprint(text, size=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest id reachable, by comparing every pair."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in prints}


def made_texts(seed, n=150):
    """Invented texts: originals, exact copies, copies with a changed word, odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "One two", "a b c", "É é Ａ a", "x " * 30_000]
    while len(texts) < n:
        if len(texts) > 20 and rng.random() < 0.6:
            copy = rng.choice(texts[8:]).split(" ")
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randrange(3, 300))))
    return texts


@pytest.mark.parametrize("sizes", [(256, 8192), (2, 8192), (256, 8)])
def test_components_equal_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(simhash, "SHARD_SIZE", sizes[0])
    monkeypatch.setattr(simhash, "TREE_SIZE", sizes[1])
    texts = made_texts(7)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    expected = plain_components(prints, 4)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(set(prints.values()))


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e", "x", 1), (3, "a b c d e", "x", 1), (3, "a b c d e", "x", 1),
            (None, "only here and nowhere else", None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_document_of_each_component_stays_whole(spark):
    rows = [(5, "a b c d e f", "x", 1), (2, "A b c  d e f", "y", 2), (9, "g h i j k", "z", 3), (None, "q", "n", 4)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[3]], key=str)


@pytest.mark.parametrize("radius", [0, 3, 4, 9])
def test_tree_search_finds_exactly_the_near_values(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 300).astype(np.uint64)
    for _ in range(4):
        flipped = values ^ (np.uint64(1) << rng.integers(0, 64, len(values)).astype(np.uint64))
        values = np.unique(np.r_[values, flipped[:150]])
    groups = np.sort(rng.integers(0, 3, len(values)))
    groups = np.unique(groups, return_inverse=True)[1]
    found = {(int(q), int(n)) for qs, ns in BkForest(values, groups).search(values, groups, radius)
             for q, n in zip(qs, ns)}
    near = np.bitwise_count(values[:, None] ^ values) <= radius
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(near & (groups[:, None] == groups)))))


def test_shards_hold_every_near_pair_at_any_scale():
    rng = random.Random(1)
    for distinct in (10, 10**6, 10**8, 10**11):
        masks = simhash.shard_masks(distinct, 4)
        for _ in range(200):
            changed = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(changed & m == 0 for m in masks)


def test_components_of_long_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1200)]
    edges += [(5000, 4000), (4500, 5000), (7, 7), (None, 3)]
    random.Random(2).shuffle(edges)
    links = spark.createDataFrame(edges, "x long, y long")
    got = defaultdict(set)
    for r in connected_components(links, "x", "y").collect():
        assert r.node not in got[r.component]
        got[r.component].add(r.node)
    assert dict(got) == {0: set(range(61)), 1000: set(range(1000, 1200)), 4000: {4000, 4500, 5000}}
