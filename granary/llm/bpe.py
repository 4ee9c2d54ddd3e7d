"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are stored as packed little-endian unsigned 32-bit integers, the form
in which training jobs map them from disk.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Longer texts are encoded part by part.
PART_CHARS = 50_000

# No piece holds a word character followed by a space, so a text may be cut
# there without changing its pieces.
_SAFE_CUT = re.compile(r"(?<=\w) ")


def read_ranks(path: str) -> bytes:
    """The rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte-bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe place after each ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, encoder: tiktoken.Encoding, size: int = PART_CHARS) -> bytes:
    ids = [i for part in parts(text or "", size) for i in encoder.encode_ordinary(part)]
    return np.array(ids, dtype="<u4").tobytes()


def encode(text: Column, ranks: bytes) -> Column:
    """``token_ids`` of a text, and ``decoded``, the bytes they stand for.

    NULL counts as the empty text.  Both come from one pass over the texts, so
    that a job can store the ids and prove that nothing was lost.
    """

    @F.pandas_udf("token_ids binary, decoded binary")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoding(ranks)
        for batch in texts:
            ids = [encode_text(t, encoder) for t in batch]
            yield pd.DataFrame(
                {"token_ids": ids, "decoded": [decode_ids(i, encoder) for i in ids]}, dtype=object
            )

    return of_texts(text)


def decode_ids(token_ids: bytes, encoder: tiktoken.Encoding) -> bytes:
    return encoder.decode_bytes(np.frombuffer(token_ids, "<u4").tolist())


def decode(token_ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for; they need not be valid UTF-8."""

    @F.pandas_udf("binary")
    def of_ids(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoding(ranks)
        for batch in packed:
            yield pd.Series(
                [
                    None if p is None else decode_ids(p, encoder)
                    for p in batch
                ],
                dtype=object,
            )

    return of_ids(token_ids)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, token_ids, decoded)`` for every row of ``docs``.

    Empty and NULL texts have no tokens.  Repeated rows are each encoded, ids
    may be NULL, and other columns are ignored.
    """
    encoded = docs.select("doc_id", encode(F.col("text"), ranks).alias("encoded"))
    return encoded.select(
        "doc_id",
        (F.octet_length("encoded.token_ids") / 4).cast("long").alias("n_tokens"),
        "encoded.token_ids",
        "encoded.decoded",
    )
