"""Token counts under a unigram vocabulary, shared between words by a trie.

The tokens of a word are the split into vocabulary pieces with the best total
score.  The best score of a prefix does not depend on what follows it, so words
are placed in a trie and the score of each node is computed once for all words
below it; a word's own node stores its number of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"

# Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def piece_scores(model_path: str) -> tuple[dict[str, float], float]:
    """Log-probability of every piece of a SentencePiece model, and of a byte.

    The pieces are listed by falling frequency.  Their probabilities follow
    from that rank by Zipf's law.  Characters outside the vocabulary are
    written as bytes, each as unlikely as the rarest piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    pieces = [
        model.id_to_piece(i)
        for i in range(size)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, size + 1)))
    scores = {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}
    return scores, -math.log(size) - total


class TokenTrie:
    """Counts the tokens of words; ``counts`` holds the trie's terminal nodes.

    New words are visited in sorted order, which is the depth-first order of
    their trie.  ``scores`` and ``tokens`` are the nodes on the path to the
    current word, so nodes that two neighbours share are computed once and
    those that are done take no memory.
    """

    def __init__(self, pieces: dict[str, float], byte_score: float):
        self.pieces = pieces
        self.byte_score = byte_score
        self.longest = max(map(len, pieces))
        self.counts: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        if len(self.counts) > REMEMBERED_WORDS:
            self.counts.clear()
        pieces, longest = self.pieces, self.longest
        scores, tokens, path = [0.0], [0], ""
        for word in sorted(words - self.counts.keys()):
            marked = WORD_START + word
            shared = 0
            for a, b in zip(path, marked):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                n_bytes = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                best = scores[end - 1] + n_bytes * self.byte_score
                count = tokens[end - 1] + n_bytes
                for start in range(max(0, end - longest), end):
                    score = pieces.get(marked[start:end])
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            path = marked


def count_tokens(docs: DataFrame, pieces: dict[str, float], byte_score: float) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs``.

    Words are separated by white space, which takes no tokens of its own: a
    word's first piece marks its start.  NULL and empty texts have no tokens,
    ids may be NULL or repeat, and other columns are ignored.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = TokenTrie(pieces, byte_score)
        for batch in texts:
            words = [(text or "").split() for text in batch]
            trie.insert(set().union(*words))
            yield pd.DataFrame(
                {
                    "n_words": [len(w) for w in words],
                    "n_tokens": [sum(map(trie.counts.__getitem__, w)) for w in words],
                },
                dtype="int64",
            )

    return docs.select("doc_id", of_texts("text").alias("counted")).select(
        "doc_id", "counted.n_words", "counted.n_tokens"
    )
