import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from granary.llm import alignment
from granary.llm.queries import PIECE_FILE, VOCABULARY_FILE, tokenizer_file

SPACE = "▁"


def read(name, mode):
    with open(tokenizer_file(name), mode) as file:
        return file.read()


@pytest.fixture(scope="module")
def files():
    return read(VOCABULARY_FILE, "r"), read(PIECE_FILE, "rb")


def token_ends(tokens):
    ends, at = [], 0
    for token in tokens:
        at += len(token)
        ends.append(at)
    return ends


def plain_tokens(text):
    """(id, bytes) by both libraries, or none where the bytes are not the text's."""
    a_library = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_FILE))
    alphabet = alignment.byte_alphabet()
    whole = (" " + text).encode()
    a = [
        (i, bytes(alphabet[c] for c in a_library.id_to_token(i)))
        for i in a_library.encode(" " + text, add_special_tokens=False).ids
    ]
    b = []
    for i in b_library.encode(text):
        piece = b_library.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if b_library.is_byte(i) else piece.replace(SPACE, " ").encode()))
    same = all(b"".join(t for _, t in side) == whole for side in (a, b))
    return (a, b) if text and same else ([], [])


def brute_force(texts):
    """Every pair of tokens compared, and every common end looked up."""
    found, counts = [], Counter()
    for text in texts:
        a, b = plain_tokens(text or "")
        a_ends, b_ends = token_ends(t for _, t in a), token_ends(t for _, t in b)
        links = [
            (i, j)
            for (i, ta), ea in zip(a, a_ends)
            for (j, tb), eb in zip(b, b_ends)
            if max(ea - len(ta), eb - len(tb)) < min(ea, eb)
        ]
        counts.update(links)
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [
                ",".join(str(i) for (i, _), e in zip(side, ends) if start < e <= end)
                for side, ends in ((a, a_ends), (b, b_ends))
            ]
            groups.append("|".join(sides))
            start = end
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (
            n_a, n_b, len(groups), len(links),
            sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links),
            sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in found
    ]


# Made up for the test: white space, special tokens as text, other scripts.
ODD = [
    "", None, " ", "\n\n \n a", "it's they'll", "naïve café Ünïcode 漢字 🙂", "a  b   c \t d", "<|endoftext|> <s>",
    f"a {SPACE} b", "xyzzy" * 40, "same words same words", "same words same words", "\x00 nul",
]


def test_equals_a_comparison_of_all_token_pairs(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 60)
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choices(["the", "thing", "señor", "größe", "12,5", "--", "x"], k=12)) for _ in range(30)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, position int").repartition(3)
    got = {
        r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
        for r in alignment.align_documents(docs, *files).collect()
    }
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_cutting_long_texts_changes_nothing(files):
    pair = alignment.tokenizer_pair(*files)
    text = "word und 漢字  größer, " * 6000
    assert pair.cuttable
    assert pair.encode(text) == (pair.a.encode_ordinary(" " + text), pair.b.encode(text))


def test_no_rows_and_repeated_ids(spark, files):
    assert os.path.exists(tokenizer_file(VOCABULARY_FILE))
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id int, text string")
    assert alignment.align_documents(docs.limit(0), *files).collect() == []
    found = alignment.align_documents(docs, *files).collect()
    assert len(found) == 3 and {r.count_sum for r in found} == {6}
