"""Blocks of texts that share one dictionary.

Scores that rest on counts over the whole corpus need each token's total back at
its text.  A join of every token of every text would shuffle the corpus several
times.  Here a task reads its texts in blocks, gives each block a dictionary of
its distinct tokens and stores texts as positions in it.  Only the dictionaries
are counted and joined, and each block gets its own totals back.

One table holds both kinds of rows: texts, whose ``position`` is NULL, and
dictionary entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from granary.config import work_dir

# A task numbers its blocks from its own number times this.
BLOCKS_A_TASK = 1 << 32


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """The block's number and its columns as lists, for batches with the text last.

    NULL texts count as empty.  A block ends at the text that fills ``size``
    characters, so a longer text ends up last in its block, whole.
    """
    block = TaskContext.get().partitionId() * BLOCKS_A_TASK
    held, filled = [], 0
    for batch in batches:
        for *others, text in zip(*(column.to_pylist() for column in batch.columns)):
            held.append((*others, text or ""))
            filled += len(held[-1][-1])
            if filled >= size:
                yield block, *map(list, zip(*held))
                block, held, filled = block + 1, [], 0
    if held:
        yield block, *map(list, zip(*held))


def rows(block: int, columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Rows of one block; columns of the schema that are not given are NULL."""
    length = len(next(iter(columns.values())))
    given = columns | {"block": np.full(length, block)}
    return pa.RecordBatch.from_arrays(
        [
            pa.array(given[field.name], field.type) if field.name in given else pa.nulls(length, field.type)
            for field in schema
        ],
        schema=schema,
    )


def ragged(flat: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column whose values stand one after the other in ``flat``."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype("int32")
    return pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32()))


def sums(flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``lengths`` values; empty runs give zero."""
    running = np.concatenate([np.zeros(1, flat.dtype), np.cumsum(flat)])
    ends = np.cumsum(lengths)
    return running[ends] - running[ends - lengths]


def write_once(table: DataFrame) -> DataFrame:
    """The table, read back from where it is now written."""
    path = work_dir(table.sparkSession, "blocks")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def store(docs: DataFrame, read: Callable, schema: str) -> tuple[DataFrame, DataFrame]:
    """Run ``read`` over the batches of ``docs``; its texts and its dictionary entries.

    Both are read back from one written table, so a lost executor cannot
    number the blocks anew.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "blocks")
    docs.mapInArrow(read, schema).write.parquet(path)
    texts, entries = spark.read.parquet(path), spark.read.parquet(path)
    return texts.where("position IS NULL"), entries.where("position IS NOT NULL")
