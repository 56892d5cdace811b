"""Stable shards for documents by jump consistent hashing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
#: Rows that get their places in one unit of work, on average.
UNIT_ROWS = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (from 0) of a 64-bit key, by jump consistent hashing.

    The key draws a chain of ever larger shard numbers; its shard is the last
    one below ``shards``. With one more shard, a key stays where it is unless
    its chain lands on exactly the new number, which happens to one key in
    ``shards + 1``. No table of shards is kept. The draw that follows a shard
    is a hash of the key and that shard, scaled to (0, 1]; a chain below
    ``shards`` has fewer steps than there are shards.
    """
    def follow(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        following = F.floor((at + 1) / draw)
        return F.when(following < shards, following).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), follow).cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to shards and number the rows of every shard.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the UTF-8 bytes
    of the text plus 8, the text's checksum (0 for null, as for an empty text),
    the law that the shards keep (``key``: doc_id and the number of shards
    decide), the shard, the row's place in it without gaps, and the shard it
    would have if there were one more. Rows without a doc_id are dealt by their
    checksum instead, so that they don't all meet in one shard.

    Places are counted in two steps, so no task sorts a whole shard: rows are
    ordered inside small units, and each unit starts where those before it end.
    """
    body = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("long"), -1 - F.col("text_crc32"))
    units = 1 + docs.count() // (shards * UNIT_ROWS)
    dealt = rows.select(
        "*", jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(units)).alias("unit"))
    starts = dealt.groupBy("shard", "unit").count().select(
        "shard", "unit", (F.sum("count").over(Window.partitionBy("shard").orderBy("unit")) - F.col("count")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "unit").orderBy("doc_id", "text_crc32", "size"))
    return (dealt.withColumn("place", place).join(starts, ["shard", "unit"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))
