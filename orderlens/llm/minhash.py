"""Near-duplicate documents by SuperMinHash signatures, banding and exact confirmation.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets overlap by at least the threshold (Jaccard similarity).
Signatures only propose pairs; every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import Workspace, text_bytes
from orderlens.llm.words import byte_chunks, mix64, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
#: Similarity as a fraction of whole numbers, so that the test is exact.
THRESHOLD = (75, 100)
SIGNATURE = 128
BAND_ROWS = 4
#: Members per side of a tile in which the components of a bucket are compared.
TILE_ROWS = 256
_U64 = np.uint64
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def super_minhash(elements: np.ndarray, bounds: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signatures of many sets at once, one row of ``size`` values per set.

    Every element draws a random permutation of the positions and a random
    fraction per step. In step j it offers j plus its fraction to the j-th
    position of its permutation, and each position keeps the smallest offer.
    Ranks within one permutation exclude each other, so values spread more
    evenly over the positions than independent hashes do. All elements take
    step j together; once every position of a set is filled, later offers are
    larger than all that it holds, and the set stops early. Empty sets keep the
    largest value everywhere.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * size, _EMPTY, dtype=_U64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    state, order = elements, None
    for step in range(size):
        if not len(state):
            break
        draw = mix64(state + _U64((2 * step + 1) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF))
        chosen = step + ((draw >> _U64(40)) * _U64(size - step) >> _U64(24)).astype(np.int64)
        if order is None:
            position = chosen
        else:
            rows = np.arange(len(state))
            position = order[rows, chosen].astype(np.int64)
            order[rows, chosen] = order[:, step]
        offer = (_U64(step) << _U64(56)) | (mix64(draw) >> _U64(8))
        np.minimum.at(signature, owner * size + position, offer)
        full = (signature.reshape(sets, size) != _EMPTY).all(axis=1)
        going = ~full[owner]
        if order is None:
            state, owner, chosen = state[going], owner[going], chosen[going]
            order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.int32), (len(state), 1))
            order[np.arange(len(state)), chosen] = 0
        elif going.sum() < 0.7 * len(going):
            state, owner, order = state[going], owner[going], order[going]
    return signature.reshape(sets, size)


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of every text."""
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        values = np.sort(hashes[a:b])
        sets.append(values[np.concatenate([[True], values[1:] != values[:-1]])] if b > a else values)
    return sets


def _text_sets(texts: list[bytes]) -> list[np.ndarray]:
    return _distinct(*shingle_hashes(*word_hashes(texts), SHINGLE_WORDS))


def _profiles(batches):
    """Per document: size and digest of its shingle set, and its signature in two bytes a position."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("body").to_pylist()
        for start, end in byte_chunks(texts, 1 << 20):
            sets = _text_sets(texts[start:end])
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            joined = np.concatenate(sets) if sets else np.zeros(0, dtype=_U64)
            short = super_minhash(joined, np.concatenate([[0], np.cumsum(sizes)]))
            short = mix64(short).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                ids[start:end], pa.array(sizes),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([row.tobytes() for row in short], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_id", "signature"])


def _sets(batches):
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("body").to_pylist()
        for start, end in byte_chunks(texts):
            yield pa.RecordBatch.from_arrays(
                [ids[start:end], pa.array([s.tobytes() for s in _text_sets(texts[start:end])], pa.binary())],
                names=["id", "shingles"])


def _alike(batches):
    """Pairs whose signatures agree in more than half of the positions.

    Sets at the threshold agree in three quarters of them, with a standard
    deviation below 4%, so this leaves out none that can be linked.
    """
    for batch in batches:
        left, right = ([np.frombuffer(x, dtype=np.uint16) for x in batch.column(c).to_pylist()] for c in ("sa", "sb"))
        if left:
            agree = (np.stack(left) == np.stack(right)).mean(axis=1) > 0.5
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(agree)) for c in ("a", "b")], names=["a", "b"])


def _confirmed(batches):
    """Pairs whose full sets overlap by the threshold or more."""
    part, whole = THRESHOLD
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("xa"), batch.column("xb")):
            x, y = np.frombuffer(x.as_buffer(), dtype=_U64), np.frombuffer(y.as_buffer(), dtype=_U64)
            both = np.sort(np.concatenate([x, y]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(whole * common >= part * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("a", "b")], names=["a", "b"])


def _links_across(around: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the components that share buckets with one root.

    ``around`` has ``root, id, component``. Members outside the root's component
    are compared with all members. Both sides are dealt to blocks, and every two
    blocks meet in one task, so no pair is written down unless it is a link that
    joins two components.
    """
    outside = F.col("component") != F.col("root")
    sizes = around.groupBy("root").agg(
        (F.count(F.when(outside, 1)) / TILE_ROWS + 1).cast("int").alias("rows"), (F.count("*") / TILE_ROWS + 1).cast("int").alias("columns"))
    members = around.join(sizes, "root").join(sets, "id")
    row, column = (F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("rows", "columns"))
    left = members.where(outside).select("*", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), F.lit(True).alias("left"))
    right = members.select("*", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column"), F.lit(False).alias("left"))
    columns = ["root", "row", "column", "left", "id", "component", "shingles"]
    return left.select(columns).union(right.select(columns)).groupBy("root", "row", "column").applyInArrow(_tile_links, "a long, b long")


def _tile_links(tile: pa.Table) -> pa.Table:
    """One link for every member of the left side and every other component that it belongs to."""
    sides = []
    for left in (True, False):
        side = tile.filter(pc.equal(tile.column("left"), left))
        found = [np.frombuffer(x.as_buffer(), dtype=_U64) for x in side.column("shingles")]
        sides.append((side.column("id").to_numpy(), side.column("component").to_numpy(), found, np.array([len(x) for x in found])))
    (a, ca, xa, na), (b, cb, xb, nb) = sides
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    if len(a) and len(b):
        known = np.intersect1d(np.concatenate(xa), np.concatenate(xb))
        at = [[np.searchsorted(known, x[np.isin(x, known)]) for x in side] for side in (xa, xb)]
        for start in range(0, len(known), 4096):
            marks = []
            for side in at:
                mark = np.zeros((len(side), min(4096, len(known) - start)), dtype=np.float32)
                for i, x in enumerate(side):
                    low, high = np.searchsorted(x, [start, start + 4096])
                    mark[i, x[low:high] - start] = 1
                marks.append(mark)
            common += marks[0] @ marks[1].T
    part, whole = THRESHOLD
    i, j = np.nonzero((whole * common >= part * (na[:, None] + nb[None, :] - common)) & (ca[:, None] != cb[None, :]))
    _, first = np.unique(np.stack([i, cb[j]]), axis=1, return_index=True)
    return pa.table({"a": a[i[first]], "b": b[j[first]]})


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row of ``docs``: ``doc_id, n_shingles, component_id, kept``. The
    component is the smallest doc_id that links reach, and that document alone
    is kept. A null, empty or blank text has no shingles and no links. Rows
    without a doc_id are left out, since nothing could refer to them; rows that
    repeat a doc_id each get a row, with one component between them.

    1. Documents with equal sets form a class, whose smallest doc_id stands for
       it from here on, so thousands of copies cost one signature.
    2. Classes that agree in a band of the signature share a bucket. Each is
       compared with the smallest of its bucket: a bucket yields as many pairs
       as it has members. Most groups of near copies are joined here.
    3. Where a bucket still holds separate components, members outside the
       first one's component are compared with all others, tile by tile.
    """
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("body")).where("doc_id is not null")
    profiles = work.keep(texts.mapInArrow(
        _profiles, "doc_id long, n_shingles long, set_id binary, signature binary"), "profiles")
    classes = work.keep(profiles.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")), "classes")

    width = 2 * BAND_ROWS
    bands = F.array(*[F.substring("signature", 1 + width * i, width) for i in range(SIGNATURE // BAND_ROWS)])
    rows = classes.select("id", "n", F.posexplode(bands).alias("band", "part"))
    firsts = rows.groupBy("band", "part").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    buckets = work.keep(rows.join(firsts.drop("members"), ["band", "part"]), "buckets")

    # The ids aren't bounded, so they are never broadcast, and one pass over the texts serves both comparisons.
    involved = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = work.keep(texts.join(involved.hint("merge"), "doc_id", "left_semi").mapInArrow(_sets, "id long, shingles binary"), "sets")

    signatures = classes.select("id", "signature")
    pairs = buckets.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    alike = (pairs.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b").mapInArrow(_alike, "a long, b long"))
    links = work.keep(alike.join(sets.toDF("a", "xa"), "a").join(sets.toDF("b", "xb"), "b").mapInArrow(_confirmed, "a long, b long"), "links")
    groups = connected_components(work, links)

    labelled = buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    roots = labelled.where("id = first").select("band", "part", F.col("component").alias("root"))
    around = labelled.join(roots, ["band", "part"])
    split = around.where("component <> root").select("root").distinct()
    around = work.keep(around.join(split, "root", "left_semi").select("root", "id", "component").distinct(), "around")
    if not around.isEmpty():
        groups = connected_components(work, links.union(_links_across(around, sets)))

    members = profiles.join(classes.select("set_id", "id"), "set_id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
