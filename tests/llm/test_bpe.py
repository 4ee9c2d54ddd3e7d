import os
import random

import numpy as np
import pytest

from granary.llm import bpe
from granary.llm.queries import RANK_FILE, tokenizer_file

ODD = [
    "", " ", "\n\n \n a", "it's they'll I'd", "naïve café Ünïcode 漢字 🙂🙂", "a  b   c \t d",
    "<|endoftext|>", "x" * 3000, " " * 2000 + "y", "1234567 89,0 -- !!\x1c\x85 z  q",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_file(RANK_FILE))


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    encoder = bpe.encoding(ranks)
    rows = [(i, t, "x", 0) for i, t in enumerate(ODD)] + [(None, "no id", "x", 0), (77, None, None, 0)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, token_ids string, n_tokens int")
    encoded = bpe.encode_documents(docs, ranks)
    got = encoded.withColumn("bytes", bpe.decode(encoded.token_ids, ranks)).collect()
    assert len(got) == len(rows) + 2
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        text = texts[r.doc_id]
        assert np.frombuffer(r.token_ids, "<u4").tolist() == encoder.encode_ordinary(text)
        assert r.n_tokens == len(r.token_ids) // 4
        assert bytes(r.bytes).decode() == text


def test_cutting_long_texts_does_not_change_the_tokens(ranks):
    encoder = bpe.encoding(ranks)
    rng = random.Random(3)
    pieces = ["word", " ", "  ", "\n", " \n", "'s", "12", ".", ",", "é", "漢", " ", "\x1c", "_", "²", "́"]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=rng.randrange(60)))
        assert "".join(bpe.parts(text, 5)) == text
        ids = np.frombuffer(bpe.encode_text(text, encoder, 5), "<u4").tolist()
        assert ids == encoder.encode_ordinary(text)


def test_no_rows(spark, ranks):
    assert os.path.exists(tokenizer_file(RANK_FILE))
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(docs, ranks).collect() == []
