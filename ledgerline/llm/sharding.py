"""Documents dealt into shards of equal size that keep linked documents together.

Balanced label propagation (Ugander and Backstrom, "Balanced label propagation
for partitioning massive graphs", 2013): every document starts in a shard
drawn from its row number.  In each round the linked ones look where most of
their neighbours are and ask to move there; a shard admits as many as its
quota has room for, drawn by hash.  The rows of a small group are drawn
together; a group larger than a shard fills one after another.  Unlinked
documents then fill the shards up, so that the numbers of rows end at most one
apart.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved
from ledgerline.session import table_path

#: Rows that one task numbers, about.
NUMBERED_ROWS = 100_000
#: Share of a shard from which the rows of a group move one by one.
LARGE_GROUP = 0.05


def _entry(values: list[int], at: Column) -> Column:
    """The entry of a short list that a column points to."""
    return F.element_at(F.array(*map(F.lit, values)), at + 1)


def _draw(*seed: Column | int) -> Column:
    """A number from 0 to 1 that the seed alone decides."""
    return F.pmod(F.xxhash64(*(F.lit(s) if isinstance(s, int) else s for s in seed)), F.lit(1 << 30)) / (1 << 30)


def propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """Move the rows of ``linked`` (row, link, unit, shard) towards the rows of the same ``link``, within ``quotas``.

    Rows of the same ``unit`` are admitted together.  Quotas may be passed by
    a few rows, as places are drawn.

    Rounds go on until no row asks to move.  They end: a round that turns rows
    away closes a shard for good, and once all are admitted, each group has
    gathered in its shard within a few rounds.
    """
    shards = range(len(quotas))
    closed = [False] * len(quotas)  # shards that had to turn rows away
    for turn in count():
        votes = linked.groupBy("link", "shard").agg(F.struct(F.count("*"), F.xxhash64("link", "shard")).alias("votes"))
        choices = votes.groupBy("link").agg(
            F.max_by("shard", "votes").alias("first"), F.max_by("shard", F.when(~_entry(closed, F.col("shard")), F.col("votes"))).alias("second")
        )
        # Where the best choice is closed, rows of closed shards stay and the others take the second.
        stays = _entry(closed, F.col("shard"))
        liked = F.when(~_entry(closed, F.col("first")), F.col("first")).when(stays, F.col("shard")).otherwise(F.coalesce("second", "shard"))
        # Written first, so that Spark can split the rows of a very common link in the join.
        choices = saved(choices, "sharding-choices")
        asking = saved(linked.join(choices, "link").select("row", "link", "unit", "shard", liked.alias("liked")), "sharding")
        counts = asking.groupBy("shard", "liked").count().collect()
        wanted = [sum(r["count"] for r in counts if r["liked"] == s != r["shard"]) for s in shards]
        if not any(wanted):
            return linked
        room = [max(0, quotas[s] - sum(r["count"] for r in counts if r["shard"] == r["liked"] == s)) for s in shards]
        share = [min(1.0, room[s] / max(wanted[s], 1)) for s in shards]
        closed = [closed[s] or share[s] < 1 for s in shards]
        admitted = _draw(F.col("unit"), turn) < _entry(share, F.col("liked"))
        linked = asking.select("row", "link", "unit", F.when(admitted, F.col("liked")).otherwise(F.col("shard")).alias("shard"))


def even_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """(row, shard, slot) for ``rows`` (row, link): numbers of rows at most one apart, equal ``link`` values together where they fit.

    ``row`` is unique.  Rows with a null ``link`` are linked to none.  Slots
    number a shard's rows from 0 without gaps.
    """
    start = F.floor(_draw(F.col("row"), -1) * n_shards).cast("int")
    n = rows.count()
    capacity = [n // n_shards + (s < n % n_shards) for s in range(n_shards)]
    groups = saved(rows.where("link is not null").groupBy("link").count().where("count > 1"), "sharding-groups")
    unit = F.when(F.col("count") > LARGE_GROUP * n / n_shards, F.xxhash64("row")).otherwise(F.xxhash64("link"))
    linked = propagate(rows.join(groups, "link").select("row", "link", unit.alias("unit"), start.alias("shard")), capacity)
    moved = linked.select("row", "unit", F.col("shard").alias("moved"))
    placed = rows.join(moved, "row", "left").select(
        "row", F.coalesce("moved", start).alias("shard"), F.col("moved").isNull().alias("free"), F.coalesce("unit", F.xxhash64("row")).alias("unit")
    )
    placed = saved(placed, "shards")

    # Number each shard's rows, linked ones first: by bucket, then within it.
    n_buckets = -(-n // (NUMBERED_ROWS * n_shards)) or 1
    bucketed = placed.withColumn("bucket", F.pmod("unit", F.lit(n_buckets)))
    bucket = ["shard", "free", "bucket"]
    before = Window.partitionBy("shard").orderBy("free", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy(*bucket).count().select(*bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(*bucket).orderBy("unit", "row")) - 1
    numbered = bucketed.withColumn("within", within).join(offsets, bucket).select("row", "shard", (F.col("offset") + F.col("within")).alias("slot"))

    # Rows beyond a shard's capacity take the vacant slots of the others, in order.
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    kept = [min(held.get(s, 0), capacity[s]) for s in range(n_shards)]
    surplus_before = [0, *accumulate(held.get(s, 0) - kept[s] for s in range(n_shards))]
    vacant_before = [0, *accumulate(capacity[s] - kept[s] for s in range(n_shards))]
    shard, slot = F.col("shard"), F.col("slot")
    turn = slot - _entry(capacity, shard) + _entry(surplus_before, shard)
    goes_to = F.size(F.filter(F.array(*map(F.lit, vacant_before[1:])), lambda v: v <= F.col("turn")))
    over = slot >= _entry(capacity, shard)
    return numbered.withColumn("turn", turn).withColumn("goes_to", goes_to).select(
        "row",
        F.when(over, F.col("goes_to")).otherwise(shard).alias("shard"),
        F.when(over, F.col("turn") - _entry(vacant_before, F.col("goes_to")) + _entry([*kept, 0], F.col("goes_to"))).otherwise(slot).cast("bigint").alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document; equal texts are linked, and shards hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    documents = saved(
        spark.read.parquet(table_path(tables_dir, "documents")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
        ),
        "documents",
    )
    shards = even_shards(documents.select("row", "link"), n_shards)
    return documents.join(shards, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
