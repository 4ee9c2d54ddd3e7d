"""Benchmark passages in training texts, found by spaced seeds.

A seed is a fixed mask over a few neighbouring words.  The words under its ones
are hashed and those under its zeros ignored, so a replaced word hides a
passage only from the seeds that look at it.  The two seeds below are chosen so
that any 13 neighbouring words keep a common seed when any two of them change.

Hashes of all benchmark windows are joined with those of the training texts, and
the words around each hit are then compared one by one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places of the words that each seed looks at.  The last one is for items of fewer
# words than are compared: however the few changes that they may have fall, three
# neighbouring words stay.
SEEDS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7), (0, 1, 2))
SHORT_SEED = 2
SPANS = tuple(places[-1] + 1 for places in SEEDS)

# So many neighbouring words are compared, and this share of them must agree.
OVERLAP = 13
AGREEMENT = 0.8

# Items of fewer words must occur whole.
WHOLE = 8

# Bits of the filters that keep most training windows out of the join: so many
# for each benchmark hash, and at most this many altogether (512 KB).
_BITS_PER_HASH = 16
_MOST_BITS = 1 << 22


def word_hashes(text: str = "text") -> Column:
    """Hashes of a text's runs of letters and digits, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def _seed_hash(words: Column, start: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *(F.get(words, start + place) for place in SEEDS[seed]))


def _around(words: Column, start: Column, seed: int) -> Column:
    """The compared words around a window; NULL beyond either end of the text."""
    return F.transform(
        F.sequence(start - (OVERLAP - SPANS[seed]), start + (OVERLAP - 1)), lambda place: F.get(words, place)
    )


def _starts(words: Column, seed: int) -> Column:
    return F.when(
        F.size(words) >= SPANS[seed], F.sequence(F.lit(0), F.size(words) - SPANS[seed])
    ).otherwise(F.array().cast("array<int>"))


class HashFilter:
    """Bitmap of fixed maximum size that tells which hashes cannot be in a set.

    If the set is too large for it, more hashes pass and the join that follows
    has more to do, with the same result.
    """

    def __init__(self, hashes: DataFrame):
        hashes = hashes.toDF("hash").where("hash is not null").distinct()
        n, self.bits = hashes.count(), 64
        while self.bits < min(n * _BITS_PER_HASH, _MOST_BITS):
            self.bits *= 2
        words = np.zeros(self.bits // 64, np.int64)
        bucket = F.col("hash").bitwiseAND(F.lit(self.bits - 1))
        for place, bits in (
            hashes.select(bucket.alias("bucket"))
            .selectExpr("bucket div 64 AS place", "shiftleft(1L, cast(bucket % 64 AS int)) AS bit")
            .groupBy("place")
            .agg(F.bit_or("bit"))
            .collect()
        ):
            words[place] = bits
        self.words = F.lit(words)

    def may_hold(self, value: Column) -> Column:
        bucket = value.bitwiseAND(F.lit(self.bits - 1))
        word = F.get(self.words, F.shiftright(bucket, 6).cast("int"))
        bit = F.call_function("shiftright", word, bucket.bitwiseAND(F.lit(63)).cast("int"))
        return bit.bitwiseAND(F.lit(1)) == 1


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(seed, hash, item_id, n_words, item_words)`` for each seed at each place of an item."""
    items = benchmark.select("item_id", word_hashes().alias("words")).withColumn("n_words", F.size("words"))

    def windows_of(seed: int) -> DataFrame:
        fitting = items.where(F.col("n_words") < OVERLAP) if seed == SHORT_SEED else items
        places = fitting.select("*", F.explode(_starts(F.col("words"), seed)).alias("start"))
        return places.select(
            F.lit(seed).alias("seed"),
            _seed_hash(F.col("words"), F.col("start"), seed).alias("hash"),
            "item_id",
            "n_words",
            _around(F.col("words"), F.col("start"), seed).alias("item_words"),
        )

    return reduce(DataFrame.union, map(windows_of, range(len(SEEDS))))


def text_windows(
    docs: DataFrame, known_words: HashFilter, known_windows: HashFilter, seeds: list[int]
) -> DataFrame:
    """``(hash, doc_id, doc_words)`` of the windows that may occur in the benchmark.

    Words that are in no benchmark item are set to NULL first.  Most windows
    hold one and are passed over without hashing.
    """
    known = F.transform(word_hashes(), lambda h: F.when(known_words.may_hold(h), h))

    def hit(seed: int):
        def test(start: Column) -> Column:
            present = F.get("words", start).isNotNull()
            for place in SEEDS[seed][1:]:
                present = present & F.get("words", start + place).isNotNull()
            return present & known_windows.may_hold(_seed_hash(F.col("words"), start, seed))

        return test

    def hits_of(seed: int) -> Column:
        starts = F.filter(_starts(F.col("words"), seed), hit(seed))
        return F.transform(
            starts, lambda start: F.struct(F.lit(seed).alias("seed"), start.alias("start"))
        )

    found = docs.select("doc_id", known.alias("words")).select(
        "doc_id", "words", F.flatten(F.array(*map(hits_of, seeds))).alias("hits")
    )
    # The outer form keeps Spark from testing for hits in a filter below, where it
    # would hash all words again for each window.
    hits = found.select("doc_id", "words", F.inline_outer("hits")).where("seed is not null")
    hashed, around = F.lit(None).cast("long"), F.lit(None).cast("array<long>")
    for seed in seeds:
        chosen = F.col("seed") == seed
        hashed = F.when(chosen, _seed_hash(F.col("words"), F.col("start"), seed)).otherwise(hashed)
        around = F.when(chosen, _around(F.col("words"), F.col("start"), seed)).otherwise(around)
    return hits.select(hashed.alias("hash"), "doc_id", around.alias("doc_words"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n_equal)``: documents that hold a passage of an item.

    ``n_equal`` of 13 neighbouring words agree, at least four fifths of them, or
    of the item's words if it has fewer.  Items of fewer than eight words must occur
    whole, and those of one or two are too short to tell and match nothing, as do
    NULL texts.  Case, punctuation and white space do not matter.  Repeated rows are found once, rows without an id
    under NULL.  Other columns are ignored.
    """
    windows = benchmark_windows(benchmark)
    known_words = HashFilter(benchmark.select(F.explode(word_hashes())))
    known_windows = HashFilter(windows.select("hash"))
    seeds = sorted(row.seed for row in windows.select("seed").distinct().collect()) or [0]
    equal = F.zip_with(
        "doc_words", "item_words", lambda a, b: F.when(a == b, 1).otherwise(0)
    )
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("equal") - (OVERLAP - 1)),
        lambda start: F.aggregate(
            F.slice("equal", start, OVERLAP), F.lit(0), lambda total, one: total + one
        ),
    )
    needed = F.when(F.col("n_words") < WHOLE, F.col("n_words")).otherwise(
        F.ceil(AGREEMENT * F.least("n_words", F.lit(OVERLAP)))
    )
    return (
        text_windows(docs, known_words, known_windows, seeds)
        .join(windows, "hash")
        .select("doc_id", "item_id", "n_words", equal.alias("equal"))
        .select("doc_id", "item_id", "n_words", F.array_max(stretches).alias("n_equal"))
        .where(F.col("n_equal") >= needed)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_equal").alias("n_equal"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Rows without ``doc_id`` stay, as a leak cannot be traced to one of them.
    """
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
