"""Bounded-load sharding: exact balance, gapless slots and little movement."""

import pytest
from pyspark.sql import functions as F

from switchyard.llm.sharding import ring_shards


@pytest.mark.parametrize(("rows", "shards"), [(0, 24), (1, 24), (30, 24), (5003, 24), (400, 3)])
def test_counts_and_slots(spark, rows, shards):
    docs = spark.range(rows).select(F.expr("if(id % 7 = 0, null, id)").alias("doc_id"), F.lit("x").alias("slot"), F.lit(1).alias("home"))
    found = ring_shards(docs, shards, [F.col("doc_id")])
    assert found.columns == ["doc_id", "home", "shard", "slot"]
    slots = [[] for _ in range(shards)]
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots)) == rows and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_another_shard_moves_few_rows(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (ring_shards(docs, n, [F.col("doc_id")]).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (24, 25))
    moved = before.join(after, "doc_id").where("s24 != s25").count()
    assert moved < 0.4 * 20_000  # dealing by remainder would move 24 of 25
