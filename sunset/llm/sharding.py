"""Shards of nearly equal size that never part equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sunset.llm.staging import stage
from sunset.sources import read_table

#: Equal texts share a hash, and the hash's first 16 bits number their group: at most 65,536 ordered groups.
GROUP_BITS = 16

#: Groups with more than this share of the rows are numbered in this many parts.
HOT_SHARE, HOT_PARTS = 1 / 256, 256


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest size of the largest shard when ordered groups are cut into ``shards`` runs."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _shards_needed(ends: np.ndarray, capacity: int) -> int:
    """Fill one shard after the other up to ``capacity``."""
    filled, count = 0, 0
    while filled < ends[-1]:
        filled = int(ends[np.searchsorted(ends, filled + capacity, side="right") - 1])
        count += 1
    return count


def cut(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of every shard after the first, with no shard above the smallest capacity.

    Among such cuts each is the one nearest to an even share of what is left.
    """
    ends = np.concatenate(([0], np.cumsum(sizes)))
    capacity = smallest_capacity(sizes, shards)
    least = [len(sizes)]  # from the back: how far the shards before must reach at least
    for _ in range(shards - 1):
        least.append(int(np.searchsorted(ends, ends[least[-1]] - capacity, side="left")))
    least = least[::-1]
    cuts, at = [], 0
    for shard in range(shards - 1):
        share = ends[at] + (ends[-1] - ends[at]) / (shards - shard)
        near = int(np.searchsorted(ends, share))
        if near and share - ends[near - 1] < ends[min(near, len(sizes))] - share:
            near -= 1
        most = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        at = min(max(near, least[shard], at), most)
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none if null, plus 1),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard without gaps.

    Equal texts share a group and so a shard.  Groups stand in hash order.  A group
    larger than an even share gets a shard of its own; the others are cut into runs
    whose largest is as small as it can be.  Only the sizes of the at most 65,536
    groups reach the driver.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group")), "sizes")
    groups = sized.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("group").collect()
    total, giants = sum(g["size"] for g in groups), []
    for group in sorted(groups, key=lambda g: -g["size"]):  # each leaves less for the rest, so the even share falls
        if len(giants) == shards - 1 or group["size"] * (shards - len(giants)) <= total:
            break
        giants.append(group["group"])
        total -= group["size"]
    rest = [g for g in groups if g["group"] not in giants]
    starts = cut(np.array([g["size"] for g in rest], dtype=np.int64), shards - len(giants)) if rest else []
    rows = sum(g["rows"] for g in groups)
    hot = [g["group"] for g in groups if g["rows"] > HOT_SHARE * rows]

    placed = sized.withColumn("shard", _shard_of(giants, [rest[s]["group"] if s < len(rest) else 1 << GROUP_BITS for s in starts]))
    placed = placed.withColumn("part", F.when(F.col("group").isin(hot), F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS))).otherwise(0))
    cells = placed.groupBy("shard", "group", "part").agg(F.count("*").alias("rows"))  # bounded by groups and parts
    before = Window.partitionBy("shard").orderBy("group", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("group", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy("group", "part").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("rank", rank).join(F.broadcast(cells), ["group", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).cast("long").alias("slot"))


def _shard_of(giants: list[int], starts: list[int]) -> Column:
    """Giants have the first shards; after them, a group's shard is the number of cuts up to it."""
    shard = F.lit(len(giants))
    for start in starts:
        shard = shard + (F.col("group") >= start).cast("int")
    for number, group in enumerate(giants):
        shard = F.when(F.col("group") == group, number).otherwise(shard)
    return shard.cast("int")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of the ``documents`` table with nearly equal numbers of bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
