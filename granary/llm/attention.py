"""A small causal self-attention language model, trained and run in numpy.

Text is cut into segments.  A window is a segment with the one before it: each
position of the later segment attends to what stands before it in both, and only
that segment is scored.  So windows overlap, and each token is scored once with at
least a segment of context, except near the start of a text.

Frequent tokens are predicted one by one.  The others share a few classes, within
which their corpus counts set the odds.  No class mixes tokens that begin a word with
others, so the model also says how likely a word is to end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

SEGMENT = 16
WIDTH = 16
HIDDEN = 32
# Tokens with an embedding of their own; the rest share the last one.
INPUTS = 4096
# Tokens with a class of their own, and classes for all others: first those that
# begin a word, then as many for the rest.
SINGLE = 240
SHARED = 8
CLASSES = SINGLE + 2 * SHARED

# Segments computed together, and positions whose classes are.
BATCH = 256
ROWS = 1024

EPOCHS = 3
LEAST_STEPS = 300

# Scores beyond this are cut, so that no exponential overflows.
HIGHEST = 60


@dataclass
class Vocabulary:
    """What the counts of all tokens say about each of them.

    ``symbol`` is the row of its embedding, ``of_class`` its class and ``share`` the
    log-probability of the token within that class.  ``begins`` marks the classes
    whose tokens begin a word.  The last token is the end of a text, which counts as
    a word.
    """

    symbol: np.ndarray
    of_class: np.ndarray
    share: np.ndarray
    begins: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, begins_word: np.ndarray) -> Vocabulary:
        """Tokens never seen count as seen once."""
        mass = np.maximum(counts, 1).astype("float64")
        order = np.argsort(-mass, kind="stable")
        order = np.concatenate([[len(mass) - 1], order[order != len(mass) - 1]])
        of_class = np.empty(len(mass), "int64")
        of_class[order[:SINGLE]] = np.arange(min(SINGLE, len(order)))
        begins = np.zeros(CLASSES, bool)
        begins[: len(order)] = begins_word[order[:CLASSES]]
        begins[SINGLE:] = np.arange(2 * SHARED) < SHARED
        for first, side in ((SINGLE, True), (SINGLE + SHARED, False)):
            rare = order[SINGLE:][begins_word[order[SINGLE:]] == side]
            if len(rare):
                reached = np.cumsum(mass[rare])
                of_class[rare] = first + np.minimum(reached * SHARED // reached[-1], SHARED - 1)
        symbol = np.empty(len(mass), "int64")
        symbol[order] = np.minimum(np.arange(len(mass)), INPUTS - 1)
        share = np.log(mass / np.bincount(of_class, weights=mass)[of_class])
        return cls(symbol, of_class, share, begins)


def segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token goes when every text starts a new segment.

    Returns the places of all tokens and, for each segment, whether it continues a
    text.
    """
    n_segments = -(-lengths // SEGMENT)
    padding = n_segments * SEGMENT - lengths
    places = np.arange(lengths.sum()) + np.repeat(np.cumsum(padding) - padding, lengths)
    continues = np.ones(n_segments.sum(), bool)
    continues[(np.cumsum(n_segments) - n_segments)[n_segments > 0]] = False
    return places, continues


# For each position of a segment and each of its window: how far back that lies.
_DISTANCE = SEGMENT + np.arange(SEGMENT)[:, None] - np.arange(2 * SEGMENT)
_HIDDEN_FROM = _DISTANCE < 0
_DISTANCE = np.maximum(_DISTANCE, 0)


def _mask(continues: np.ndarray) -> np.ndarray:
    """For each window, -inf at what may not be seen."""
    mask = np.where(_HIDDEN_FROM, -np.inf, 0).astype("float32")
    alone = mask.copy()
    alone[:, :SEGMENT] = -np.inf
    return np.where(continues[:, None, None], mask, alone)


def _windows(symbols: np.ndarray, continues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of every window, and its mask."""
    earlier = np.concatenate([symbols[:1], symbols[:-1]])
    return np.concatenate([earlier, symbols], axis=1), _mask(continues)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


class Moments:
    """Running means of gradients and of their squares, and the steps taken."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.of = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in weights.items()}
        self.steps = 0


class AttentionModel:
    """Weights by name, and the steps that learn and use them."""

    def __init__(self, n_classes: int = CLASSES, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {
            "embed": (INPUTS, WIDTH),
            "query": (WIDTH, WIDTH),
            "key": (WIDTH, WIDTH),
            "value": (WIDTH, HIDDEN),
            "direct": (WIDTH, HIDDEN),
            "out": (HIDDEN, n_classes),
        }
        self.weights = {
            name: rng.normal(0, shape[0] ** -0.5 if name != "embed" else 1, shape).astype("float32")
            for name, shape in shapes.items()
        }
        self.weights["distance"] = -0.1 * np.arange(2 * SEGMENT, dtype="float32")
        self.weights["hidden_bias"] = np.zeros(HIDDEN, "float32")
        self.weights["out_bias"] = np.zeros(n_classes, "float32")

    def gradients(self, windows, mask, targets) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all ``targets`` that are not negative, and its gradients."""
        w, scale = self.weights, WIDTH**-0.5
        x = w["embed"].take(windows, 0)
        shown = x.reshape(-1, WIDTH)
        current = x[:, SEGMENT:].reshape(-1, WIDTH)
        q = (current @ (w["query"] * scale)).reshape(-1, SEGMENT, WIDTH)
        k, v = ((shown @ w[name]).reshape(*windows.shape, -1) for name in ("key", "value"))
        attention = _softmax(q @ k.transpose(0, 2, 1) + w["distance"][_DISTANCE] + mask)
        hidden = (attention @ v).reshape(-1, HIDDEN) + current @ w["direct"] + w["hidden_bias"]
        np.maximum(hidden, 0, out=hidden)

        targets = targets.ravel()
        n = max((targets >= 0).sum(), 1)
        g = {"out": 0, "out_bias": 0}
        d_hidden = np.empty_like(hidden)
        loss = 0
        # Few rows at a time stay in the processor's cache.
        for start in range(0, len(hidden), ROWS):
            now = slice(start, start + ROWS)
            odds = hidden[now] @ w["out"]
            odds += w["out_bias"]
            np.minimum(odds, HIGHEST, out=odds)
            np.exp(odds, out=odds)
            total = odds @ np.ones(odds.shape[1], odds.dtype)
            scored = np.flatnonzero(targets[now] >= 0)
            at = scored, targets[now][scored]
            loss -= np.log(np.maximum(odds[at] / total[scored], 1e-30)).sum() / n
            odds[at] -= total[scored]
            share = np.zeros_like(total)
            share[scored] = 1 / (total[scored] * n)
            g["out"] += (hidden[now] * share[:, None]).T @ odds
            g["out_bias"] += share @ odds
            d_hidden[now] = odds @ w["out"].T * share[:, None]
        d_hidden *= hidden > 0

        g["hidden_bias"] = d_hidden.sum(0)
        g["direct"] = current.T @ d_hidden
        d_seen = d_hidden.reshape(-1, SEGMENT, HIDDEN)
        d_v = (attention.transpose(0, 2, 1) @ d_seen).reshape(-1, HIDDEN)
        d_attention = d_seen @ v.transpose(0, 2, 1)
        d_attention -= (d_attention * attention).sum(-1, keepdims=True)
        d_scores = attention * d_attention
        g["distance"] = np.bincount(
            _DISTANCE.ravel(), weights=d_scores.sum(0).ravel(), minlength=2 * SEGMENT
        ).astype("float32")
        d_q = (d_scores @ k).reshape(-1, WIDTH) * scale
        d_k = (d_scores.transpose(0, 2, 1) @ q).reshape(-1, WIDTH)
        g["query"], g["key"], g["value"] = current.T @ d_q, shown.T @ d_k, shown.T @ d_v
        d_x = (d_k @ w["key"].T + d_v @ w["value"].T).reshape(x.shape)
        d_x[:, SEGMENT:] += (d_q @ w["query"].T + d_hidden @ w["direct"].T).reshape(-1, SEGMENT, WIDTH)
        places = windows.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        g["embed"] = np.bincount(places.ravel(), weights=d_x.ravel(), minlength=INPUTS * WIDTH).reshape(INPUTS, WIDTH)
        return float(loss), g

    def _steps(self, symbols, continues, targets, rates: Iterator[float], moments: Moments) -> None:
        """One Adam step for each ``BATCH`` segments, all in random order."""
        order = np.random.default_rng(2 + moments.steps).permutation(len(symbols))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            earlier = np.maximum(chosen - 1, 0)
            windows = np.concatenate([symbols[earlier], symbols[chosen]], axis=1)
            _, found = self.gradients(windows, _mask(continues[chosen]), targets[chosen])
            moments.steps += 1
            now, step = next(rates), moments.steps
            for name, g in found.items():
                mean, square = moments.of[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                self.weights[name] -= (
                    now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                ).astype("float32")

    def fit(self, symbols, continues, targets, rate: float = 0.01) -> None:
        """Adam over all segments in random order, with a falling rate.

        Each segment is used ``EPOCHS`` times, or more often if that makes fewer than
        ``LEAST_STEPS`` steps.
        """
        batches = math.ceil(len(symbols) / BATCH)
        epochs = max(EPOCHS, math.ceil(LEAST_STEPS / max(batches, 1)))
        steps = epochs * batches
        rates = (rate * (1 - step / (steps + 1)) for step in count(1))
        moments = Moments(self.weights)
        for _ in range(epochs):
            self._steps(symbols, continues, targets, rates, moments)

    def learn(self, parts: Iterator[tuple[np.ndarray, ...]], rate: float = 0.003) -> int:
        """Use each segment of all ``parts`` once; returns how many there were.

        The rate falls with the root of the steps taken, as their number is not known.
        """
        rates = (rate / math.sqrt(1 + step / LEAST_STEPS) for step in count(1))
        moments, n = Moments(self.weights), 0
        for symbols, continues, targets in parts:
            self._steps(symbols, continues, targets, rates, moments)
            n += len(symbols)
        return n

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What every symbol asks with, and what it shows, ready to look up.

        The first is its query and direct part, the second its key and value.  One more
        hidden value is always 1, so that the classes' bias is one of its weights.
        """
        w = self.weights
        one, zero = np.ones((INPUTS, 1), "float32"), np.zeros((INPUTS, 1), "float32")
        query = w["embed"] @ w["query"] * np.float32(WIDTH**-0.5)
        direct = w["embed"] @ w["direct"] + w["hidden_bias"]
        return np.hstack([query, direct, one]), np.hstack([w["embed"] @ w["key"], w["embed"] @ w["value"], zero])

    def log_probabilities(self, symbols, continues, targets, begins) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of every target class, and that a word begins there."""
        w, (asks, shows) = self.weights, self.tables()
        near = np.where(_HIDDEN_FROM, -np.inf, w["distance"][_DISTANCE]).astype("float32")
        out = np.vstack([w["out"], w["out_bias"]])
        sides = np.stack([np.ones(len(begins)), begins], axis=1).astype("float32")
        found = np.empty(targets.shape, "float32")
        beginning = np.empty(targets.shape, "float32")
        for start in range(0, len(symbols), BATCH):
            now = slice(start, start + BATCH)
            # One segment more, as context for the first one.
            earlier = symbols[max(start - 1, 0) : start + BATCH]
            if start == 0:
                earlier = np.concatenate([earlier[:1], earlier])
            shown = shows.take(earlier, 0)
            shown = np.concatenate([shown[:-1], shown[1:]], axis=1)
            asked = asks.take(earlier[1:], 0)
            scores = asked[..., :WIDTH] @ shown[..., :WIDTH].transpose(0, 2, 1)
            np.minimum(scores, HIGHEST, out=scores)
            scores += near
            scores[~continues[now], :, :SEGMENT] = -np.inf
            np.exp(scores, out=scores)
            scores /= scores.sum(-1, keepdims=True)
            hidden = scores @ shown[..., WIDTH:]
            hidden += asked[..., WIDTH:]
            np.maximum(hidden, 0, out=hidden)
            odds = hidden.reshape(-1, HIDDEN + 1) @ out
            np.minimum(odds, HIGHEST, out=odds)
            np.exp(odds, out=odds)
            picked = odds[np.arange(len(odds)), np.maximum(targets[now], 0).ravel()]
            total, begun = (odds @ sides).T
            found[now] = np.log(picked / total).reshape(-1, SEGMENT)
            beginning[now] = np.log(begun / total).reshape(-1, SEGMENT)
        return found, beginning


def arrange(ids: np.ndarray, lengths: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, ...]:
    """Segments of texts that each end with the end id.

    Returns places, symbols, whether a segment continues, and target classes; what
    stands before a text's first token is the end id.
    """
    places, continues = segments(lengths)
    before = np.concatenate([ids[-1:], ids[:-1]])
    symbols = np.zeros(len(continues) * SEGMENT, "int64")
    targets = np.full(len(continues) * SEGMENT, -1)
    symbols[places], targets[places] = words.symbol[before], words.of_class[ids]
    return places, symbols.reshape(-1, SEGMENT), continues, targets.reshape(-1, SEGMENT)


def word_log_probabilities(
    model: AttentionModel, words: Vocabulary, ids: np.ndarray, word_lengths: np.ndarray, text_words: np.ndarray
) -> np.ndarray:
    """Natural log-probability of every word, given what stands before it.

    ``ids`` are the tokens of all texts, ``word_lengths`` how many belong to each word
    and ``text_words`` how many words to each text, its end being the last.  A word is
    its tokens and a token after them that begins a new word; that this word began is
    known.
    """
    first = np.cumsum(word_lengths) - word_lengths
    ends = np.cumsum(text_words)
    lengths = np.add.reduceat(word_lengths, ends - text_words)
    places, symbols, continues, targets = arrange(ids, lengths, words)
    found, begins = (x.ravel()[places] for x in model.log_probabilities(symbols, continues, targets, words.begins))
    of_words = np.add.reduceat(found + words.share[ids], first) - begins[first]
    closed = np.append(begins[first[1:]], 0)
    closed[ends - 1] = 0
    return of_words + closed
