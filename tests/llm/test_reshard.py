import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

from granary.llm.queries import resharding
from granary.llm.reshard import cheapest_flow, plan_blocks, reshard, rewrite_affected

SCHEMA = "doc_id long, text string, shard string, block int, size int"


def plain_cheapest(sizes, capacities, cost):
    """Least cost of moving single bytes, by trying every assignment."""
    units = [i for i, n in enumerate(sizes) for _ in range(n)]
    best = None
    for chosen in itertools.product(range(len(capacities)), repeat=len(units)):
        if all(chosen.count(j) <= c for j, c in enumerate(capacities)):
            total = sum(cost(i, j) for i, j in zip(units, chosen))
            best = total if best is None else min(best, total)
    return best


def test_flow_is_the_cheapest():
    rng = random.Random(6)
    for _ in range(60):
        sizes = [rng.randrange(3) for _ in range(3)]
        capacities = [rng.randrange(3) for _ in range(3)]
        capacities[0] += max(0, sum(sizes) - sum(capacities))
        prices = [[rng.randrange(5) for _ in range(3)] for _ in range(3)]
        flow = cheapest_flow(sizes, capacities, lambda i, j: prices[i][j])
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(3)] == sizes
        assert all(sum(n for (_, j), n in flow.items() if j == k) <= capacities[k] for k in range(3))
        cost = sum(n * prices[i][j] for (i, j), n in flow.items())
        assert cost == plain_cheapest(sizes, capacities, lambda i, j: prices[i][j])


def made_docs(spark, n=3000):
    rng = random.Random(7)
    rows = [(i, None if i % 97 == 0 else "é" * rng.randrange(400), "x", 1, 2) for i in range(n)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_gapless_and_few_bytes_move(spark):
    rows, docs = made_docs(spark)
    moves = reshard(docs, F.pmod("doc_id", F.lit(4)), 4, 6).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert sorted(m.doc_id for m in moves) == sorted(texts)
    assert all(m.size == len(texts[m.doc_id]) + 8 and m.text_crc32 == zlib.crc32(texts[m.doc_id]) for m in moves)
    sizes = []
    for shard in range(6):
        mine = [m for m in moves if m.shard == shard]
        assert sorted(m.slot for m in mine) == list(range(len(mine)))
        sizes.append(sum(m.size for m in mine))
    total = sum(sizes)
    assert max(sizes) - min(sizes) < 1000
    old = [sum(m.size for m in moves if m.old_shard == s) for s in range(4)]
    least = sum(max(0, n - total / 6) for n in old)
    assert sum(m.size for m in moves if m.shard != m.old_shard) < least + 4 * 1000


def test_missing_repeated_and_no_ids(spark):
    rows = [(None, "a", "x", 1, 1), (None, None, "x", 1, 1), (5, "b", "x", 1, 1), (5, "b", "x", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = reshard(docs, F.lit(0), 1, 2).collect()
    assert len({(r.shard, r.slot) for r in got}) == 4
    assert reshard(docs.limit(0), F.lit(0), 1, 2).collect() == []


@pytest.mark.parametrize("new_shards", [3, 4])
def test_only_affected_shards_are_written(spark, scratch, new_shards):
    rows, docs = made_docs(spark, 300)
    docs = docs.withColumn("doc_id", F.col("doc_id") + 1)
    old = F.pmod("doc_id", F.lit(3))
    old_paths = {}
    for s in range(3):
        old_paths[s] = f"{scratch}/old-{s}"
        docs.where(old == s).write.parquet(old_paths[s])
    plan = plan_blocks(docs, old, 3, new_shards)
    if new_shards == 3:
        # Only blocks of shards 1 and 2 change places.
        plan = plan.withColumn("shard", F.when(F.col("shard") == 2, 2).otherwise(F.col("old_shard")))
        plan = plan.withColumn("shard", F.when(F.col("old_shard") == 0, 0).otherwise(F.col("shard")))
    paths = rewrite_affected(docs, old, plan, old_paths, f"{scratch}/new")
    blocks = F.pmod(F.xxhash64("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))), F.lit(65_536 // 3))
    moves = docs.select("doc_id", old.cast("int").alias("old_shard"), blocks.cast("int").alias("block"))
    moves = moves.join(plan, ["old_shard", "block"]).cache()
    assert moves.count() == len(rows)
    if new_shards == 3:
        assert paths[0] == old_paths[0]
    for shard, path in paths.items():
        expected = {r.doc_id for r in moves.where(F.col("shard") == shard).collect()}
        stored = spark.read.parquet(path)
        assert stored.columns == docs.columns
        assert {r.doc_id for r in stored.collect()} == expected


def test_columns_may_have_any_name(spark, scratch):
    names = ["doc_id", "text", "slot", "old_shard", "_id", "_shard", "place", "block", "shard", "doc"]
    rows = [(i, "a" * i, *[i] * 8) for i in range(50)]
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/documents.parquet")
    got = resharding(spark, scratch)
    stored = spark.read.parquet(*got.inputFiles()).select(*names).collect()
    assert sorted(map(tuple, stored)) == rows
    assert len({(r.shard, r.slot) for r in got.collect()}) == 50


def test_texts_are_shuffled_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    moves = reshard(docs, F.pmod("doc_id", F.lit(4)), 4, 6)
    plan = moves._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1
    assert "hashpartitioning" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_the_whole_corpus_is_written_in_its_new_shards(spark, scratch):
    texts = {i: f"text {i} " * (i % 9) for i in range(200)}
    rows = [*texts.items(), (5, texts[5]), (5, "other"), (None, "a"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = resharding(spark, scratch)
    files = got.inputFiles()
    assert files and not any("documents.parquet" in f for f in files)
    stored = spark.read.parquet(*files).select("doc_id", "text").collect()
    assert sorted(map(repr, map(tuple, stored))) == sorted(map(repr, rows))
    found = got.collect()
    assert len({(r.shard, r.slot) for r in found}) == len(rows)
