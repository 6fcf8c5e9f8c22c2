"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has at least 2**12 cells and one per point, and every shard owns many points.  A row
belongs to the first point at or after the cell of its key's hash.  No shard
takes more rows than its share: rows beyond it continue clockwise to the next
point whose shard has room.  So shards are balanced whatever the keys, and
most rows keep their shard when one is added.

Where rows go is settled from the number of rows per cell, a table of fixed
size, which one aggregate expression walks; each row then finds its shard by
its rank within its cell.  Tasks work on cells, not on shards, so there can
be more of them than shards.

Results for unusual input: null keys hash like any other value; rows with
equal keys are placed one by one; an empty table gives an empty result; a
column that is added replaces one of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 12
POINTS_PER_SHARD = 64


def assign_shards(
    rows: DataFrame, key: str, shards: int, headroom: float = 0.0, points_per_shard: int = POINTS_PER_SHARD
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    With ``headroom`` 0 the shards' row counts differ by at most one.  A
    larger value lets a shard exceed the mean by that fraction, and fewer
    rows move when the number of shards changes.
    """
    hashed = F.xxhash64(F.col(key))
    bits = max(RING_BITS, (shards * points_per_shard - 1).bit_length())
    cell = F.shiftrightunsigned(hashed, 64 - bits).cast("int")
    counts = rows.select(cell.alias("_cell")).groupBy("_cell").agg(F.count("*").alias("rows"))
    routes = _routes(_ring(rows.sparkSession, shards, points_per_shard, 1 << bits), counts, shards, headroom)

    in_cell = Window.partitionBy("_cell").orderBy("_hash", key)
    ranked = rows.withColumns({"_hash": hashed, "_cell": cell}).withColumn("_rank", F.row_number().over(in_cell) - 1)
    waits = F.col("_rank") - F.col("_route.stays")  # its place among the cell's rows that continue
    queued = F.col("_route.queued") + waits
    taken = F.filter("_route.next", lambda x: (x["first"] <= queued) & (queued < x["first"] + x["rows"]))[0]
    return (
        ranked.join(F.broadcast(routes), "_cell")
        .withColumn("_taken", F.when(waits >= 0, taken))
        .withColumns(
            {
                "shard": F.coalesce("_taken.shard", "_route.shard"),
                "slot": F.coalesce(F.col("_taken.slot") + queued - F.col("_taken.first"), F.col("_route.slot") + F.col("_rank")),
            }
        )
        .drop("_hash", "_cell", "_rank", "_route", "_taken")
    )


def _ring(spark, shards: int, points_per_shard: int, cells: int) -> DataFrame:
    """Each cell and the shard of the first point at or after it."""
    points = (
        spark.range(shards * points_per_shard)
        .select(F.pmod(F.xxhash64("id"), F.lit(cells)).alias("_cell"), F.floor(F.col("id") / points_per_shard).cast("int").alias("point"))
        .groupBy("_cell")
        .agg(F.min("point").alias("point"))
    )
    # Going back from the last cell, the latest point seen is the next one clockwise.
    back = Window.orderBy(F.col("_cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    start = F.min_by("point", F.when(F.col("point").isNotNull(), F.col("_cell"))).over(Window.partitionBy())
    clockwise = F.coalesce(F.last("point", True).over(back), start)
    return spark.range(cells).select(F.col("id").alias("_cell")).join(points, "_cell", "left").select(
        F.col("_cell").cast("int"), clockwise.alias("shard")
    )


def _routes(ring: DataFrame, counts: DataFrame, shards: int, headroom: float) -> DataFrame:
    """Per cell: how many rows stay with its shard from which slot on, and who takes the others.

    A shard's own rows come first, in the order of the ring.  The others form
    one queue in that order, and going round the ring each shard takes from
    its head as many as it has room for.
    """
    total = F.sum("rows").over(Window.partitionBy())
    if headroom:
        room = F.ceil(total * (1 + headroom) / shards)
    else:
        room = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stays = F.greatest(F.lit(0), F.least(F.col("rows"), F.col("room") - F.col("slot")))
    queued = F.sum(F.col("rows") - F.col("stays")).over(Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0))
    cells = (
        ring.join(counts, "_cell", "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)))
        .withColumns({"room": room, "slot": before})
        .withColumn("stays", stays)
        .withColumn("beyond", F.col("rows") - F.col("stays"))
        .withColumn("queued", queued - F.col("beyond"))
    )
    owned = cells.groupBy("shard").agg(F.max("room").alias("room"), F.sum("stays").alias("stays"))
    free = owned.agg(F.map_from_entries(F.collect_list(F.struct("shard", F.struct("room", "stays")))).alias("owned")).select(
        F.transform(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            lambda s: F.coalesce(F.try_element_at("owned", s), F.struct(F.lit(0).cast("long").alias("room"), F.lit(0).cast("long").alias("stays"))),
        ).alias("free")
    )
    walk = cells.agg(F.sort_array(F.collect_list(F.struct("_cell", "shard", "beyond"))).alias("lap"))
    walked = F.aggregate(
        F.concat("lap", F.transform("lap", lambda x: F.struct(x["_cell"], x["shard"], F.lit(0).cast("long").alias("beyond")))),
        F.struct(F.col("free"), _long(0).alias("seen"), _long(0).alias("done"), F.expr("cast(array() as array<struct<shard:int,first:bigint,rows:bigint,slot:bigint>>)").alias("next")),
        lambda state, cell: _take(state, cell),
        lambda state: state["next"],
    )
    queue = walk.join(F.broadcast(free), F.lit(True)).select(walked.alias("next"))
    mine = F.filter("next", lambda x: (x["first"] < F.col("queued") + F.col("beyond")) & (x["first"] + x["rows"] > F.col("queued")))
    return cells.join(F.broadcast(queue), F.lit(True)).select("_cell", F.struct("shard", "slot", "stays", "queued", mine.alias("next")).alias("_route"))


def _long(x: int) -> Column:
    return F.lit(x).cast("long")


def _take(state: Column, cell: Column) -> Column:
    """The shard of this cell takes from the head of the queue what it has room for."""
    own = F.get(state["free"], cell["shard"])
    seen = state["seen"] + cell["beyond"]
    rows = F.least(own["room"] - own["stays"], seen - state["done"])
    free = F.transform(state["free"], lambda x, i: F.struct(x["room"].alias("room"), F.when(i == cell["shard"], x["stays"] + rows).otherwise(x["stays"]).alias("stays")))
    part = F.struct(cell["shard"].alias("shard"), state["done"].alias("first"), rows.alias("rows"), own["stays"].alias("slot"))
    moved = F.struct(free.alias("free"), seen.alias("seen"), (state["done"] + rows).alias("done"), F.concat(state["next"], F.array(part)).alias("next"))
    return F.when(rows > 0, moved).otherwise(F.struct(state["free"].alias("free"), seen.alias("seen"), state["done"].alias("done"), state["next"].alias("next")))
