import math
import random

import pytest

from granary.llm import token_counts
from granary.llm.queries import PIECE_FILE, tokenizer_file
from granary.llm.token_counts import WORD_START, TokenTrie, count_tokens, piece_scores


def plain_count(word, pieces, byte_score):
    """Fewest-regret split by trying every split of the word."""
    marked, found = WORD_START + word, []

    def split(start, score, n):
        if start == len(marked):
            found.append((score, n))
            return
        size = len(marked[start].encode())
        split(start + 1, score + size * byte_score, n + size)
        for end in range(start + 1, len(marked) + 1):
            if marked[start:end] in pieces:
                split(end, score + pieces[marked[start:end]], n + 1)

    split(0, 0.0, 0)
    best = max(score for score, _ in found)
    return {n for score, n in found if math.isclose(score, best, abs_tol=1e-9)}


def test_trie_counts_equal_trying_every_split(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 50)
    rng = random.Random(5)
    pieces = {"".join(rng.choices("abcé" + WORD_START, k=rng.randrange(1, 5))): -rng.uniform(1, 9) for _ in range(60)}
    trie = TokenTrie(pieces, -9.5)
    for _ in range(10):
        words = {"".join(rng.choices("abcéx漢", k=rng.randrange(1, 9))) for _ in range(30)}
        trie.insert(words)
        for word in words:
            assert trie.counts[word] in plain_count(word, pieces, -9.5)


@pytest.fixture(scope="module")
def vocabulary():
    return piece_scores(tokenizer_file(PIECE_FILE))


def test_documents(spark, vocabulary):
    texts = {1: "the the of", 2: None, 3: "", 4: " \n", 5: "Ωmega 漢字 🙂", 6: "a" * 20_000, 7: "the " * 30_000}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(None, "the", "x", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, counted int")
    got = count_tokens(docs, *vocabulary).collect()
    assert len(got) == len(rows)
    counts = {r.doc_id: (r.n_words, r.n_tokens) for r in got}
    assert counts[1] == (3, 3) and counts[None] == (1, 1) and counts[7] == (30_000, 30_000)
    assert counts[2] == counts[3] == counts[4] == (0, 0)
    assert counts[5][0] == 3
    assert count_tokens(docs.limit(0), *vocabulary).collect() == []
