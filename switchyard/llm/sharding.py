"""Deal rows to shards on a consistent-hash ring with bounded loads.

The ring has equal cells; each shard owns the cells up to its virtual nodes. A
row belongs to the owner of the cell its key hashes to. Shards have room for
an equal number of rows, at most one apart. Rows that find their shard full
continue clockwise to the next one with room, so counts are exact, and only
the overflow leaves its place on the ring.

Rows are only ranked within their cell. What flows where follows from one
count per cell, a table of fixed size, so no task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from switchyard.llm.tables import written

CELLS = 8192
VIRTUAL_NODES = 64


def _owners(df: DataFrame, shards: int) -> DataFrame:
    """The shard that owns each cell: that of the next virtual node clockwise."""
    spark = df.sparkSession
    nodes = (
        spark.range(shards * VIRTUAL_NODES)
        .select(F.floor(F.col("id") / VIRTUAL_NODES).alias("shard"), F.pmod(F.xxhash64("id", F.lit("node")), F.lit(CELLS)).alias("cell"))
        .groupBy("cell")
        .agg(F.min("shard").alias("shard"))
    )
    ahead = W.orderBy("cell").rowsBetween(0, W.unboundedFollowing)
    cells = spark.range(CELLS).select(F.col("id").alias("cell")).join(F.broadcast(nodes), "cell", "left")
    first = F.first("shard", True).over(W.orderBy("cell").rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    return cells.select("cell", F.coalesce(F.first("shard", True).over(ahead), first).cast("int").alias("home"))


def _flow(cells: DataFrame, shards: int) -> list:
    """Which shard takes which part of the overflow, in ring order.

    One fold over the cells, twice round the ring: on reaching a cell its owner
    takes as much of the waiting overflow as it has room for, then the cell's
    own overflow joins the queue.
    """
    lap = F.sort_array(F.collect_list(F.struct("cell", "home", "overflow", "room")))
    again = F.transform(lap, lambda c: F.struct(c["cell"].alias("cell"), c["home"].alias("home"), F.lit(0).cast("long").alias("overflow"), c["room"].alias("room")))
    packed = cells.agg(F.concat(lap, again).alias("ring"))
    room = f"transform(sequence(0, {shards - 1}), s -> coalesce(filter(ring, c -> c.home = s)[0].room, 0L))"
    step = """
        aggregate(ring,
          named_struct('waiting', 0L, 'done', 0L, 'room', room, 'takes', cast(array() as array<struct<first: bigint, size: bigint, shard: int, left: bigint>>)),
          (s, c) -> named_struct(
            'waiting', s.waiting - least(s.waiting, s.room[c.home]) + c.overflow,
            'done', s.done + least(s.waiting, s.room[c.home]),
            'room', if(s.waiting > 0 and s.room[c.home] > 0, transform(s.room, (r, i) -> if(i = c.home, r - least(s.waiting, r), r)), s.room),
            'takes', if(s.waiting > 0 and s.room[c.home] > 0,
                        concat(s.takes, array(named_struct('first', s.done, 'size', least(s.waiting, s.room[c.home]), 'shard', c.home, 'left', s.room[c.home]))),
                        s.takes)),
          s -> s.takes) AS takes
    """
    return packed.selectExpr("ring", f"{room} AS room").selectExpr(step).first()["takes"]


def ring_shards(docs: DataFrame, shards: int, key: list[Column]) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard from 0.

    Shards hold the same number of rows, at most one apart. ``key`` places a
    row on the ring; null keys hash like any value, and equal rows fill
    neighbouring slots. Columns of ``docs`` named ``shard`` or ``slot`` are
    replaced.
    """
    kept = docs.drop("shard", "slot")
    row = F.struct(*(F.col(f"`{c}`") for c in kept.columns))
    point = F.xxhash64(*key)
    placed = kept.select(row.alias("row"), point.alias("point"), F.pmod(point, F.lit(CELLS)).alias("cell"))
    counts = placed.groupBy("cell").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(W.partitionBy())
    room = F.floor(total / shards) + F.when(F.col("home") < total % shards, 1).otherwise(0)
    before = W.partitionBy("home").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy("home")
    cells = (
        _owners(docs, shards)
        .join(F.broadcast(counts), "cell", "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
        .withColumn("capacity", room.cast("long"))
        .withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .withColumn("stay", F.greatest(F.lit(0), F.least("rows", F.col("capacity") - F.col("before"))))
        .withColumn("overflow", F.col("rows") - F.col("stay"))
        .withColumn("room", F.col("capacity") - F.sum("stay").over(whole))
        .withColumn("queued", F.coalesce(F.sum("overflow").over(W.orderBy("cell").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    )
    # One row for each cell: small at any number of rows.
    flow = written(cells.select("cell", "home", "before", "stay", "queued", "overflow", "room", "capacity"), "ring")
    takes = _flow(flow, shards)
    taken = F.array(*(F.struct(*(F.lit(v).cast("long").alias(n) for n, v in t.asDict().items())) for t in takes)) if takes else None
    ranked = placed.join(F.broadcast(flow), "cell").withColumn("rank", F.row_number().over(W.partitionBy("cell").orderBy("point", "row")) - 1)
    home = F.struct(F.col("home").cast("int").alias("shard"), (F.col("before") + F.col("rank")).cast("long").alias("slot"))
    if taken is not None:
        place = F.col("queued") + F.col("rank") - F.col("stay")
        into = F.filter(taken, lambda t: (t["first"] <= place) & (place < t["first"] + t["size"]))[0]
        sizes = F.array(*(F.lit(c).cast("long") for c in _capacities(flow, shards)))
        moved = F.struct(into["shard"].cast("int").alias("shard"), (sizes[into["shard"].cast("int")] - into["left"] + place - into["first"]).alias("slot"))
        home = F.when(F.col("rank") < F.col("stay"), home).otherwise(moved)
    return ranked.withColumn("to", home).select("row.*", "to.shard", "to.slot")


def _capacities(cells: DataFrame, shards: int) -> list[int]:
    found = {r.home: r.capacity for r in cells.select("home", "capacity").distinct().collect()}
    return [found.get(s, 0) for s in range(shards)]
