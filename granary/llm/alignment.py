"""Alignment of two tokenizers' tokens over the same texts.

Tokens are intervals of bytes.  Sorted by their start, with the running maximum
of their ends, they fall into groups wherever a start reaches that maximum: there
both tokenizers end a token.  Within a group each distinct start adds one link,
between the two tokens that cover it.

A link's weight is the number of links in the corpus between the same two ids,
so a token's usual counterpart stands out from chance overlaps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.llm import blocks
from granary.llm.bpe import SPLIT_PATTERN, parts

# Characters of one block: its tokens are aligned together, in memory.
BLOCK_CHARS = 2_000_000

_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(vocabulary: str) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level ``tokenizer.json``.

    Ids must follow the order of the merges, as they do where each merge added
    one token; then they serve as merge ranks.
    """
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the token ids do not follow the order of the merges")
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in token): i for token, i in ids.items()}


class TokenizerPair:
    """Tokenizer A (byte-level) and tokenizer B (SentencePiece) with their tokens' bytes."""

    def __init__(self, vocabulary: str, model: bytes):
        tokens = byte_level_tokens(vocabulary)
        self.a = tiktoken.Encoding(
            "a", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={}
        )
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
            for p in pieces
        ]
        # A long text may be cut before a space if no piece runs across one.
        self.cuttable = not any(re.search("[^▁]▁", p) for p in pieces)
        self.a_lengths = np.array([len(t) for t in self.a_bytes], "int32")
        self.b_lengths = np.array([len(t) for t in self.b_bytes], "int32")
        self.first_b = len(self.a_bytes)
        # Each id as text, within a group and at the end of its side.
        self.written = [f"{i}{end}" for i in range(self.first_b) for end in ",|"]
        self.written += [f"{i}{end}" for i in range(len(pieces)) for end in ",;"]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids by A and by B of a space and ``text``; none if a side does not give it back."""
        whole = " " + text
        a, b = [], []
        for part in parts(whole) if self.cuttable else [whole]:
            a += self.a.encode_ordinary(part)
            b += self.b.encode(part[1:])
        expected = whole.encode()
        if not text or any(
            b"".join(map(table.__getitem__, ids)) != expected
            for table, ids in ((self.a_bytes, a), (self.b_bytes, b))
        ):
            return [], []
        return a, b


@lru_cache(maxsize=1)
def tokenizer_pair(vocabulary: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(vocabulary, model)


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups and links of two rows of adjoining intervals.

    Returns the group of each A token, that of each B token, and for every link
    the place of its A and of its B token.
    """
    a_ends, b_ends = np.cumsum(a_lengths, dtype="int64"), np.cumsum(b_lengths, dtype="int64")
    starts = np.concatenate([a_ends - a_lengths, b_ends - b_lengths])
    is_b = np.arange(len(starts)) >= len(a_ends)
    order = np.lexsort((is_b, starts))
    starts, is_b = starts[order], is_b[order]
    reached = np.maximum.accumulate(np.concatenate([a_ends, b_ends])[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] >= reached[:-1]
    group = np.cumsum(opens, dtype="int32") - 1
    last_of_start = np.ones(len(starts), bool)
    last_of_start[:-1] = starts[1:] != starts[:-1]
    b_seen = np.cumsum(is_b, dtype="int32")
    a_seen = np.arange(1, len(starts) + 1, dtype="int32") - b_seen
    return group[~is_b], group[is_b], a_seen[last_of_start] - 1, b_seen[last_of_start] - 1


def in_written_order(a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each A and each B token when every group lists A's tokens, then B's."""
    n_groups = a_group[-1] + 1 if len(a_group) else 0
    b_before = np.cumsum(np.bincount(b_group, minlength=n_groups)) - np.bincount(b_group, minlength=n_groups)
    a_through = np.cumsum(np.bincount(a_group, minlength=n_groups))
    return np.arange(len(a_group)) + b_before[a_group], np.arange(len(b_group)) + a_through[b_group]


def _ends_group(group: np.ndarray) -> np.ndarray:
    return np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)


def align_block(texts: list[str], pair: TokenizerPair) -> tuple[dict, dict]:
    """Columns of the texts, and of the block's dictionary of linked id pairs."""
    encoded = [pair.encode(text) for text in texts]
    n_a = np.array([len(a) for a, _ in encoded])
    n_b = np.array([len(b) for _, b in encoded])
    a = np.fromiter((i for ids, _ in encoded for i in ids), "int32", n_a.sum())
    b = np.fromiter((i for _, ids in encoded for i in ids), "int32", n_b.sum())
    a_group, b_group, a_linked, b_linked = coalesce(pair.a_lengths[a], pair.b_lengths[b])

    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    n_links = np.bincount(text_of_a[a_linked], minlength=len(texts))
    n_groups = np.bincount(text_of_a[_ends_group(a_group)], minlength=len(texts))

    written = np.empty(len(a) + len(b), "int32")
    a_place, b_place = in_written_order(a_group, b_group)
    written[a_place] = 2 * a + _ends_group(a_group)
    written[b_place] = 2 * (pair.first_b + b) + _ends_group(b_group)
    digests, start = [], 0
    for length in n_a + n_b:
        groups = "".join(map(pair.written.__getitem__, written[start : start + length].tolist()))
        digests.append(sha256(groups[:-1].encode()).hexdigest() if length else "")
        start += length

    position, pairs = pd.factorize(a[a_linked].astype("int64") << 32 | b[b_linked])
    of_texts = {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_links,
        "groups_sha256": digests,
        "links": blocks.ragged(position, n_links),
    }
    entries = {
        "position": np.arange(len(pairs)),
        "a": pairs >> 32,
        "b": pairs & 0xFFFFFFFF,
        "n": np.bincount(position, minlength=len(pairs)),
    }
    return of_texts, entries


def align_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Tokens, groups and weighted links of every row of ``docs``.

    ``vocabulary`` is the text of A's ``tokenizer.json``, ``model`` B's model
    file.  ``n_best`` counts the links to the A id that the B token is linked to
    most often in the corpus, and ``count_sum`` adds up the weights of all links.
    NULL and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens.  Repeated rows each count, ids may be NULL or repeat,
    and other columns are ignored.
    """
    columns = (
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    )
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = f"block long, {key}, {columns}, links array<int>, position int, a int, b int, n long"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(vocabulary, model)
        for block, ids, texts in blocks.text_blocks(batches, BLOCK_CHARS):
            of_texts, entries = align_block(texts, pair)
            yield blocks.rows(block, {"doc_id": ids} | of_texts, arrow_schema)
            yield blocks.rows(block, entries, arrow_schema)

    aligned, entries = blocks.store(docs.select("doc_id", "text"), read, schema)
    totals = entries.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    weights = totals.join(highest, "b").selectExpr("a", "b", "total", "total = highest AS best")
    weighted = entries.select("block", "position", "a", "b").join(weights, ["a", "b"])

    out_schema = f"{key}, {columns}, n_best long, count_sum long"
    kept = [c.split()[0] for c in f"{key}, {columns}".split(", ")]

    def weigh(texts: pa.Table, found: pa.Table) -> pa.Table:
        total = np.zeros(len(found), "int64")
        best = np.zeros(len(found), "int64")
        at = found["position"].to_numpy()
        total[at], best[at] = found["total"].to_numpy(), found["best"].to_numpy()
        links = texts["links"].combine_chunks().flatten().to_numpy()
        n_links = texts["n_links"].to_numpy()
        return (
            texts.select(kept)
            .append_column("n_best", pa.array(blocks.sums(best[links], n_links)))
            .append_column("count_sum", pa.array(blocks.sums(total[links], n_links)))
        )

    return (
        aligned.select("block", *kept, "links")
        .groupBy("block")
        .cogroup(weighted.select("block", "position", "total", "best").groupBy("block"))
        .applyInArrow(weigh, out_schema)
    )
