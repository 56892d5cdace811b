"""Near-duplicate vectors by products of int8 tiles with error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import Workspace

THRESHOLD = 0.9
#: Vectors per tile side.
BLOCK_ROWS = 4096
#: Rows of one tile that are multiplied at a time.
_STRIP = 512
#: Pairs that are computed again at a time.
_PAIRS = 100_000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, scale and error bound of every unit vector.

    The bound is the length of the difference between a vector and its decoded
    form, a little enlarged to cover rounding.
    """
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12
    return codes, scale, error


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float = THRESHOLD):
    """Yield (first row, link matrix) for strips of all rows of ``left`` against all of ``right``.

    Products of int8 codes are sums of whole numbers below 2**24, which 32-bit
    floats hold exactly, so a matrix product over the codes is exact. By the
    triangle inequality, the true cosine is off the decoded one by no more than
    both error bounds and their product. Pairs beyond that margin are settled;
    only those within it are computed again in double precision.
    """
    (a, sa, ea), (b, sb, eb) = quantise(left), quantise(right)
    a, b = a.astype(np.float32), b.astype(np.float32)
    for start in range(0, len(a), _STRIP):
        rows = slice(start, start + _STRIP)
        cosine = (a[rows] @ b.T) * sa[rows, None] * sb[None, :]
        margin = ea[rows, None] + eb[None, :] + ea[rows, None] * eb[None, :]
        links = cosine >= threshold + margin
        unsure, others = np.nonzero((cosine >= threshold - margin) & ~links)
        for at in range(0, len(unsure), _PAIRS):
            i, j = unsure[at:at + _PAIRS], others[at:at + _PAIRS]
            links[i, j] = np.einsum("ij,ij->i", left[start + i], right[j]) >= threshold
        yield start, links


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; none of the given ones is zero."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(block: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(block["vector"].to_numpy())
    return pd.DataFrame({"width": [vectors.shape[1]], "block": [block["block"].iloc[0]], "ids": [block["id"].to_numpy(np.int64).tobytes()],
                         "vectors": [vectors.tobytes()], "kind": [vectors.dtype.str]})


def _compare(tile: pd.DataFrame) -> pd.DataFrame:
    """Links within one tile: their number per vector, and enough of them to connect what they connect."""
    tile = tile.sort_values("block")
    ids = [np.frombuffer(x, dtype=np.int64) for x in tile["ids"]]
    sides = [_directions(np.frombuffer(v, dtype=k).reshape(len(i), -1)) for v, k, i in zip(tile["vectors"], tile["kind"], ids)]
    alone = len(ids) == 1
    per_row, per_column = np.zeros(len(ids[0]), dtype=np.int64), np.zeros(len(ids[-1]), dtype=np.int64)
    last_row, found = np.full(len(ids[-1]), -1), []
    for start, links in tile_links(sides[0], sides[-1]):
        if alone:
            rows = np.arange(len(links))
            links[rows, start + rows] = False
        per_row[start:start + len(links)] += links.sum(axis=1)
        per_column += links.sum(axis=0)
        for row in np.flatnonzero(links.any(axis=1)):
            linked = np.flatnonzero(links[row])
            before = last_row[linked]
            new = ids[-1][linked[before < 0]]
            met = ids[0][np.unique(before[before >= 0])]
            other = np.concatenate([new, met])
            found.append(np.stack([np.full(len(other), ids[0][start + row]), other]))
            last_row[linked] = start + row
    counts = [(ids[0], per_row)] if alone else [(ids[0], per_row), (ids[1], per_column)]
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    return pd.concat([
        *(pd.DataFrame({"a": i[n > 0], "b": i[n > 0], "n": n[n > 0]}) for i, n in counts),
        pd.DataFrame({"a": pairs[0], "b": pairs[1], "n": 0})])


def near_duplicate_vectors(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Link all vectors whose cosine is at least the threshold and group them.

    ``embeddings`` needs ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored. Returns one row per vec_id: ``vec_id, n_links,
    component_id, kept``. Vectors that are null, empty or zero or that hold null
    or non-finite numbers link with nothing, and vectors of different lengths
    don't link. Rows without a vec_id are left out; of rows that repeat one, the
    smallest vector counts.

    Vectors are dealt to blocks by a hash of their ids, and every two blocks meet
    in one task as a tile of bounded size. A tile returns counts and connecting
    links, at most a few per vector, so a group of copies yields no list of its
    pairs. Comparing all with all is quadratic in their number by nature.
    """
    work = Workspace(spark, "near-vectors")
    known = embeddings.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector"))
    known = work.keep(known, "vectors")
    usable = known.where(
        F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists("vector", lambda x: x != 0))
    blocks = usable.count() // BLOCK_ROWS + 1
    packs = (usable.withColumn("width", F.size("vector"))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .groupBy("width", "block").applyInPandas(_pack, "width int, block long, ids binary, vectors binary, kind string"))
    packs = work.keep(packs, "packs")
    tiles = packs.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = work.keep(tiles.groupBy("width", "low", "high").applyInPandas(_tile, "a long, b long, n long"), "links")
    groups = connected_components(work, found.where("n = 0").select("a", "b"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "id")
    return known.select("id").join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _tile(tile: pd.DataFrame) -> pd.DataFrame:
    """A tile of two different blocks needs both; where one has no vectors, there is nothing to compare."""
    if len(tile) == 1 and tile["low"].iloc[0] != tile["high"].iloc[0]:
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)
    return _compare(tile)
