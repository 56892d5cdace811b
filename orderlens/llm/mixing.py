"""A training mix in which every source has its target share of words.

The words of a source lie end to end and are cut into equal blocks. The
Sainte-Laguë method deals the blocks of the mix to the sources, and those of a
source to its shards: the next block always goes to the highest quotient of
votes and twice the blocks held, plus one. Within a shard, a seeded start and
equal steps pick the blocks, from documents in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import Workspace

#: Documents of one shard, about; a large source has many shards.
SHARD_ROWS = 1 << 13
#: Every shard of a source gets so many blocks at least, unless they would be shorter than a word.
LEAST_BLOCKS, MOST_BLOCK_WORDS = 500, 2048
_BLANK = r" \x09-\x0D"


def word_count(text: str = "text"):
    """Runs of characters other than ASCII white space; a null text has none."""
    runs = F.regexp_replace(F.col(text).cast("string"), f"[^{_BLANK}]++", "w")
    return F.coalesce(F.length(F.regexp_replace(runs, f"[{_BLANK}]++", "")), F.lit(0)).cast("long")


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Deal ``seats`` by the Sainte-Laguë method, ``most[i]`` of them at most to party ``i``.

    The result is that of dealing seat by seat to the highest quotient. A common
    divisor is searched for instead, which gives nearly all seats at once; only
    ties are dealt one by one, to earlier parties first.
    """
    votes, most = np.asarray(votes, dtype=np.float64), np.where(np.asarray(votes) > 0, most, 0)
    seats = min(int(seats), int(most.sum()))
    if seats <= 0:
        return np.zeros(len(votes), dtype=np.int64)

    def held(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(votes / divisor + 0.5), most).astype(np.int64)

    few, many = 2.0 * votes.max() + 1, votes[votes > 0].min() / (most.max() + 1)
    for _ in range(200):
        middle = (few + many) / 2
        if not many < middle < few:
            break
        if held(middle).sum() > seats:
            many = middle
        else:
            few = middle
    found = held(few)
    queue = [(-votes[i] / (2 * found[i] + 1), i) for i in np.flatnonzero(found < most).tolist()]
    heapify(queue)
    for _ in range(seats - int(found.sum())):
        i = queue[0][1]
        found[i] += 1
        heapreplace(queue, (-votes[i] / (2 * found[i] + 1) if found[i] < most[i] else np.inf, i))
    return found


def target_words(sizes: np.ndarray, weights: np.ndarray, share: float, limit: float) -> np.ndarray:
    """Split ``share`` of all words by weight; what a source can't give within ``limit`` times its size goes to the others."""
    sizes, weights = np.asarray(sizes, dtype=np.float64), np.asarray(weights, dtype=np.float64)
    full = np.zeros(len(sizes), dtype=bool)
    while True:
        rest = max(share * sizes.sum() - limit * sizes[full].sum(), 0.0)
        given = np.where(full, limit * sizes, rest * weights / max(weights[~full].sum(), 1e-300))
        over = ~full & (given > limit * sizes)
        if not over.any():
            return given
        full |= over


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Mapping[str | None, float],
                share: float = 1.5, limit: int = 2, seed: int = 0) -> DataFrame:
    """Choose the words of a mix from whole texts.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, which may be null; other
    columns are ignored. The mix has ``share`` times the words of all texts. Its
    sources get words by ``weights`` (0 if missing), but none more than ``limit``
    times its own. Returns per row ``doc_id, source, size, source_size, target,
    copies, spans, taken``: the words of the text and of its source; the words
    that the source should give; how often the mix has the whole text; the word
    ranges that it has once more, as ``first`` (from 0) and ``end``; and all
    words taken. Null and blank texts give none. Reruns choose the same words.

    One row per source passes through the driver; everything else stays on the cluster.
    """
    work = Workspace(spark, "mixing")
    rows = work.keep(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")).toPandas()
    # Ties go to the first source in code-point order.
    sources = sources.sort_values("source", na_position="last", ignore_index=True)
    names = [None if pd.isna(s) else s for s in sources["source"]]
    sizes = sources["source_size"].to_numpy(np.int64)
    shards = 1 + sources["rows"].to_numpy(np.int64) // SHARD_ROWS
    targets = target_words(sizes, np.array([weights.get(s, 0) for s in names]), share, limit)
    wanted = targets > 0
    block = int(np.clip((targets[wanted] / shards[wanted]).min(initial=np.inf) / LEAST_BLOCKS, 1, MOST_BLOCK_WORDS))
    blocks = -(-sizes // block)
    # A source's last block may be short, so votes count blocks of its mean length.
    votes = targets * blocks / np.maximum(sizes, 1)
    quotas = apportion(votes, round(votes.sum()), limit * blocks)
    plan = spark.createDataFrame(
        list(zip(names, sizes.tolist(), targets.tolist(), shards.tolist(), quotas.tolist())),
        "name string, source_size long, target double, shards long, quota long")
    rows = (rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("shard", F.pmod("place", "shards")).drop("name", "shards"))

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("shard")
        blocks = (-(-group["words"] // block)).clip(lower=1)
        return group.assign(blocks=blocks, own=apportion(group["words"], group["quota"].iloc[0], limit * blocks))[["source", "shard", "blocks", "own"]]

    parts = (rows.groupBy("source", "shard", "quota").agg(F.sum("size").alias("words"))
             .groupBy("source").applyInPandas(deal, "source string, shard long, blocks long, own long")
             .select(F.col("source").alias("name"), F.col("shard").alias("part"), "blocks", "own"))
    order = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("end", F.sum("size").over(order))
              .join(parts, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part"))))
    return _chosen(placed, block, seed).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "spans",
        (F.col("copies") * F.col("size") + F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["end"] - s["first"])).alias("taken"))


def _chosen(placed: DataFrame, block: int, seed: int) -> DataFrame:
    """Add ``copies`` and ``spans`` to documents that end at word ``end`` of a shard with ``own`` places for ``blocks`` blocks.

    Every block is taken ``own div blocks`` times. The rest goes to one block each,
    in equal steps from a seeded start: block i is the k-th of them for the
    smallest i with ``(i + 1) * rest + shift >= k * blocks``.
    """
    shift, rest, start = F.col("shift"), F.col("rest"), F.col("end") - F.col("size")

    def before(i):
        return F.floor((i * rest + shift) / F.col("blocks"))

    def span(k):
        first = (F.ceil((k * F.col("blocks") - shift) / rest) - 1) * block
        return F.struct((F.greatest(first, start) - start).alias("first"), (F.least(first + block, F.col("end")) - start).alias("end"))

    return (placed
            .withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("own") / F.col("blocks"))).otherwise(0).cast("long"))
            .withColumn("rest", F.when(F.col("size") > 0, F.col("own") % F.col("blocks")).otherwise(0))
            .withColumn("shift", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks")))
            .withColumn("low", before(F.floor(start / block)) + 1)
            .withColumn("high", before(F.floor((F.col("end") - 1) / block) + 1))
            .withColumn("spans", F.when((rest > 0) & (F.col("low") <= F.col("high")), F.transform(F.sequence("low", "high"), span))
                        .otherwise(F.array().cast("array<struct<first:bigint,end:bigint>>"))))
