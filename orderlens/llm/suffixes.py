"""Removal of passages that other documents repeat, by a suffix order of the collection.

A byte is removed if it lies in a 50-byte string that also starts in a document
with a smaller doc_id. Matches never cross documents.

Equal strings are found in the Burrows-Wheeler order of all suffixes. So that no
task has to hold the order of the whole corpus, texts are cut into short
segments around anchors that depend on their content alone: every 50-byte string
has an anchor inside it, and equal strings have equal anchors. Segments with the
same anchor meet in one task, which orders their suffixes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import Workspace, from_planes, text_bytes, to_planes
from orderlens.llm.words import mix64

#: Length of a repeated string.
LENGTH = 50
#: Length of an anchor.
ANCHOR = 24
#: Bytes of text that are handled together, on average.
PACK_BYTES = 8 << 20
_STARTS = LENGTH - ANCHOR + 1
#: Bytes for a segment, in whole words: all strings of full length around one anchor, at most 76 bytes.
_WIDTH = 80
#: Bytes whose anchors are found at once; their hashes fit into a processor's cache.
_SLICE = 1 << 16
_U64 = np.uint64
_LAST = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, pick, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours, by doubling."""
    have = 1
    while have * 2 <= width:
        values, have = pick(values[:-have], values[have:]), have * 2
    return pick(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of the anchors of joined texts: in every string of ``LENGTH`` bytes, the ones with the smallest hash.

    ``ends`` has the end of every text; strings that run over one don't count.
    """
    found, keys = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=_U64)]
    for start in range(0, len(data) - LENGTH + 1, _SLICE):
        # Neighbouring slices overlap, so that each sees all strings that hold its anchors.
        low, stop = max(0, start - LENGTH), start + _SLICE if start + _SLICE <= len(data) - LENGTH else len(data)
        part = np.ascontiguousarray(data[low:start + _SLICE + 2 * LENGTH])
        words = np.ndarray(len(part) - 7, dtype="<u8", buffer=part, strides=(1,))
        n = len(part) - ANCHOR + 1
        hashes = words[:n] * _U64(0x9E3779B97F4A7C15) + words[8:8 + n] * _U64(0xC2B2AE3D27D4EB4F) + words[16:16 + n] * _U64(0x165667B19E3779F9)
        order = (hashes >> _U64(32)).astype(np.uint32) | np.uint32(1)
        least = _sliding(order, np.minimum, _STARTS)
        near = ends[np.searchsorted(ends, low, "right"):np.searchsorted(ends, low + len(part))] - low
        over = (near[:, None] - np.arange(1, LENGTH)).ravel()
        least[over[(over >= 0) & (over < len(least))]] = 0
        pad = np.zeros(_STARTS - 1, dtype=np.uint32)
        at = np.flatnonzero(order == _sliding(np.concatenate([pad, least, pad]), np.maximum, _STARTS))
        own = at[(at + low >= start) & (at + low < stop)]
        # The smallest hashes were picked; mixed, the keys spread evenly over buckets.
        found.append(own + low), keys.append(mix64(hashes[own]))
    return np.concatenate(found), np.concatenate(keys)


def distinct_segments(data: np.ndarray, low: np.ndarray, size: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct segments of ``data``, whose last ``_WIDTH`` bytes are padding.

    Segments are equal if bytes and anchor key are. Returns the number of each
    segment, the first segment with each number, and all segments as rows filled
    up with zeros. Numbers follow a hash of the content, whatever the order of rows.
    """
    rows = np.lib.stride_tricks.sliding_window_view(data, _WIDTH)[low]
    rows[np.arange(_WIDTH) >= size[:, None]] = 0
    words = rows.view("<u8")
    hashes = keys + size.astype(_U64)
    for column in words.T:
        hashes = mix64(hashes * _U64(0x9E3779B97F4A7C15) + column)
    order = np.argsort(hashes, kind="stable")
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = False
    for values in (hashes, keys, size, *words.T):
        value = values[order]
        fresh[1:] |= value[1:] != value[:-1]
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(fresh) - 1
    return number, order[fresh], rows


def suffix_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order all suffixes of a collection of short strings, column by column.

    Each round puts one more symbol in front of every string's latest suffix and
    inserts the new suffixes into the order. Their places follow from the
    Burrows-Wheeler transform so far, which holds the symbol before each suffix:
    among suffixes with the same first symbol, the rests decide, and their order
    is known. Returns for each place the string and the suffix's start.
    """
    sizes = np.array([len(s) for s in strings], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(strings) + b"\0", dtype=np.uint8)

    def before(who: np.ndarray, size: int) -> np.ndarray:
        """The symbol before each suffix of the given size; 0 where the string begins, else its byte plus 1."""
        inner = sizes[who] > size
        return np.where(inner, data[np.where(inner, offsets[who + 1] - size - 1, 0)].astype(np.int16) + 1, 0)

    who = np.arange(len(strings), dtype=np.int32)
    length = np.zeros(len(strings), dtype=np.int32)
    transform = before(who, 0)
    latest = np.arange(len(strings))
    for size in range(1, int(sizes.max(initial=0)) + 1):
        latest = latest[transform[latest] > 0]
        if not len(latest):
            break
        # Suffixes that begin with smaller symbols come first; the empty ones come before all.
        rank = np.empty(len(transform), dtype=np.int32)
        rank[np.argsort(transform, kind="stable")] = np.arange(len(transform), dtype=np.int32)
        places = rank[latest] + (len(strings) - np.count_nonzero(transform == 0))
        order = np.argsort(places)
        places, new = places[order], who[latest[order]]
        old = np.ones(len(who) + len(new), dtype=bool)
        old[places] = False
        merged = []
        for values, added in ((who, new), (length, size), (transform, before(new, size))):
            row = np.empty(len(old), dtype=values.dtype)
            row[old], row[places] = values, added
            merged.append(row)
        who, length, transform = merged
        latest = places
    return who, sizes[who] - length


def repeated_starts(strings: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each string, the starts (as bits) of 50-byte strings that a string with a smaller owner also holds."""
    found = np.zeros(len(strings), dtype=np.uint32)
    if not len(strings):
        return found
    who, start = suffix_order(strings)
    sizes = np.array([len(s) for s in strings], dtype=np.int64)
    full = sizes[who] - start >= LENGTH
    who, start = who[full], start[full]
    if not len(who):
        return found
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    at = (np.cumsum(sizes) - sizes)[who] + start
    # Neighbours with a common prefix of full length form a run; all equal strings are in one.
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = False
    for step in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        value = words[at + step]
        fresh[1:] |= value[1:] != value[:-1]
    runs = np.flatnonzero(fresh)
    least = np.minimum.reduceat(owners[who], runs)[np.cumsum(fresh) - 1]
    hit = least < owners[who]
    np.bitwise_or.at(found, who[hit], (1 << start[hit]).astype(np.uint32))
    return found


class _Pack:
    """The documents of one pack in doc_id order, with their anchors."""

    def __init__(self, group: pa.Table):
        self.rows = group.sort_by([("id", "ascending")])
        self.ids = self.rows.column("id").to_numpy()
        self.texts = self.rows.column("body").to_pylist()
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.data = np.frombuffer(b"".join(self.texts) + bytes(_WIDTH), dtype=np.uint8)
        self.at, keys = anchors(self.data[:-_WIDTH], self.ends)
        self.doc = np.searchsorted(self.ends, self.at, "right")
        self.keys, self.key = np.unique(keys, return_inverse=True)

    def ask(self, bits: int):
        """The distinct keys by bucket."""
        return [(b, self.keys[s:e]) for b, s, e in _buckets(self.keys, bits)]

    def segments(self, elsewhere: np.ndarray) -> None:
        """Cut a segment around every anchor that another document has.

        ``elsewhere`` tells which keys other packs have. Sets ``cut_doc``, ``low``
        and ``size`` of all segments and their ``number``, which equal segments
        around one anchor share; ``lead`` has the first segment of each number,
        from the smallest doc_id, and ``filled`` the bytes.
        """
        first, last = np.full(len(self.keys), len(self.ids)), np.full(len(self.keys), -1)
        np.minimum.at(first, self.key, self.doc)
        np.maximum.at(last, self.key, self.doc)
        shared = (elsewhere | (first < last))[self.key]
        at, self.cut_doc, self.cut_key = self.at[shared], self.doc[shared], self.keys[self.key[shared]]
        self.low = np.maximum(at + ANCHOR - LENGTH, self.begins[self.cut_doc])
        self.size = np.minimum(at + LENGTH, self.ends[self.cut_doc]) - self.low
        self.number, self.lead, self.filled = distinct_segments(self.data, self.low, self.size, self.cut_key)

    def repeated(self, starts: np.ndarray) -> np.ndarray:
        """Which bytes to remove, given the repeated starts (as bits) of every distinct segment."""
        earlier = (self.ids[self.cut_doc[self.lead]][self.number] < self.ids[self.cut_doc]) & (self.size >= LENGTH)
        some = np.flatnonzero(~earlier & (starts[self.number] > 0))
        row, start = np.nonzero(starts[self.number[some], None] >> np.arange(_STARTS, dtype=np.uint32) & np.uint32(1))
        inside = start + LENGTH <= self.size[some[row]]
        found = self.low[some[row[inside]]] + start[inside]
        cover = np.zeros(len(self.data), dtype=np.int32)
        np.add.at(cover, np.concatenate([self.low[earlier], found]), 1)
        np.add.at(cover, np.concatenate([(self.low + self.size)[earlier], found + LENGTH]), -1)
        return np.cumsum(cover, dtype=np.int32) > 0


def _buckets(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Buckets of sorted keys by their first bits, with start and end; empty ones are left out."""
    edges = np.searchsorted(keys >> _U64(64 - bits), np.arange(2 ** bits + 1, dtype=_U64))
    return [(b, s, e) for b, (s, e) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if e > s]


def _joined(answers: pa.Table, kind: int, dtype) -> np.ndarray:
    rows = sorted((r for r in answers.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    return np.concatenate([from_planes(r["answer"], dtype) for r in rows]) if rows else np.zeros(0, dtype=dtype)


_ANSWER = "pack long, kind int, bucket int, answer binary"


def remove_repeats(spark: SparkSession, docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Remove from every text what a document with a smaller doc_id also says.

    ``docs`` needs ``doc_id`` and ``text``. Returns all its columns except
    ``text`` and a struct ``repeats``: ``n_bytes`` of the text, ``n_removed``
    bytes, ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes,
    or with ``as_text`` the remaining text without characters that were cut in half.
    Strings are judged on the texts as given, not on what is left of them. A null
    text counts as empty, texts under 50 bytes stay whole, and rows with the same
    doc_id don't remove each other's text. A row without a doc_id counts as the
    last one.

    Texts are dealt to packs of a few megabytes. Packs first ask which of their
    anchors others have, then which strings in the segments around those start in
    an earlier document. Within a pack, equal anchors and segments are sent once,
    so a passage in a third of all documents stays small.
    """
    work = Workspace(spark, "repeats")
    # Columns that are never null must be declared like the rest, as the rows go through Python functions.
    others = [c for c in docs.columns if c != "text"]
    kind = docs.select([F.col(f"`{c}`") for c in others]).schema.simpleString()
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).cast(kind).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), text_bytes().alias("body"))
    packs = 1 + (texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // PACK_BYTES
    bits = max(1, int(packs - 1).bit_length())
    fine = bits + 2  # ordering suffixes takes longer than comparing keys, so it has smaller buckets
    texts = texts.withColumn("pack", F.pmod(F.xxhash64("id", F.crc32("body")), F.lit(packs)))
    plain = texts.drop("row")

    def ask_keys(group: pa.Table) -> pa.Table:
        pack = _Pack(group)
        rows = [{"pack": group.column("pack")[0].as_py(), "bucket": b, "keys": to_planes(k)} for b, k in pack.ask(bits)]
        return pa.Table.from_pylist(rows, pa.schema([("pack", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary())]))

    def answer_keys(group: pa.Table) -> pa.Table:
        keys = [from_planes(k) for k in group.column("keys").to_pylist()]
        _, at, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        parts = np.split((count[at] > 1).astype(np.uint8), np.cumsum([len(k) for k in keys])[:-1])
        return _answered(group, 0, parts)

    known = work.keep(plain.groupBy("pack").applyInArrow(ask_keys, "pack long, bucket int, keys binary")
                      .groupBy("bucket").applyInArrow(answer_keys, _ANSWER), "keys")
    work.release()

    def ask_segments(group: pa.Table, answers: pa.Table) -> pa.Table:
        pack = _Pack(group)
        pack.segments(_joined(answers, 0, np.uint8).astype(bool))
        keys, rows = pack.cut_key[pack.lead], []
        numbers = np.argsort(keys, kind="stable")
        for b, s, e in _buckets(keys[numbers], fine):
            own = numbers[s:e]
            lead = pack.lead[own]
            size = pack.size[lead]
            rows.append({
                "pack": group.column("pack")[0].as_py(), "bucket": b, "numbers": to_planes(own.astype(np.uint32)),
                "owners": to_planes(pack.ids[pack.cut_doc[lead]]), "keys": to_planes(keys[own]), "sizes": size.astype(np.uint8).tobytes(),
                "segments": pack.filled[lead][np.arange(_WIDTH) < size[:, None]].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("pack", pa.int64()), ("bucket", pa.int32()), *((c, pa.binary()) for c in ("numbers", "owners", "keys", "sizes", "segments"))]))

    def answer_segments(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        owners, keys = (np.concatenate([from_planes(r[c], kind) for r in rows]) for c, kind in (("owners", np.int64), ("keys", _U64)))
        size = np.frombuffer(b"".join(r["sizes"] for r in rows), dtype=np.uint8).astype(np.int64)
        joined = b"".join(r["segments"] for r in rows) + bytes(_WIDTH)
        low = np.cumsum(size) - size
        number, lead, _ = distinct_segments(np.frombuffer(joined, dtype=np.uint8), low, size, keys)
        lowest = np.full(len(lead), _LAST)
        np.minimum.at(lowest, number, owners)
        # A segment can share strings only with others around the same anchor.
        _, anchor, partners = np.unique(keys[lead], return_inverse=True, return_counts=True)
        compared = np.flatnonzero(partners[anchor] > 1)
        starts = np.zeros(len(lead), dtype=np.uint32)
        starts[compared] = repeated_starts([joined[s:s + n] for s, n in zip(low[lead[compared]].tolist(), size[lead[compared]].tolist())], lowest[compared])
        found = np.where(lowest[number] < owners, np.uint32(2 ** _STARTS - 1), starts[number])
        numbers = [from_planes(r["numbers"], np.uint32) for r in rows]
        parts = np.split(found, np.cumsum([len(n) for n in numbers])[:-1])
        return _answered(group, 1, [np.stack([n, p], axis=1).ravel() for n, p in zip(numbers, parts)])

    keyed = known.groupBy("pack")
    found = work.keep(plain.groupBy("pack").cogroup(keyed).applyInArrow(
        ask_segments, "pack long, bucket int, numbers binary, owners binary, keys binary, sizes binary, segments binary")
        .repartition(2 ** fine, "bucket").groupBy("bucket").applyInArrow(answer_segments, _ANSWER), "segments")
    work.release()

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        pack = _Pack(group)
        pack.segments(_joined(answers, 0, np.uint8).astype(bool))
        pairs = _joined(answers, 1, np.uint32).reshape(-1, 2)
        starts = np.zeros(len(pack.lead), dtype=np.uint32)
        starts[pairs[:, 0]] = pairs[:, 1]
        repeated, out = pack.repeated(starts), []
        for text, begin, end in zip(pack.texts, pack.begins.tolist(), pack.ends.tolist()):
            gone = repeated[begin:end]
            removed = int(np.count_nonzero(gone))
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if removed else 0
            kept = pack.data[begin:end][~gone].tobytes() if removed else text
            out.append({"n_bytes": len(text), "n_removed": removed, "n_spans": spans, "kept": kept.decode(errors="ignore") if as_text else kept})
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string() if as_text else pa.binary())])
        return pa.Table.from_arrays([pack.rows.column("row"), pa.array(out, kind)], names=["row", "repeats"])

    done = texts.groupBy("pack").cogroup(known.union(found).groupBy("pack")).applyInArrow(
        remove, f"row {kind}, repeats struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:{'string' if as_text else 'binary'}>")
    return done.select("row.*", "repeats")


def _answered(group: pa.Table, kind: int, parts: list[np.ndarray]) -> pa.Table:
    return pa.Table.from_arrays(
        [group.column("pack"), pa.array(np.full(len(parts), kind, dtype=np.int32)), group.column("bucket"), pa.array([to_planes(p) for p in parts], pa.binary())],
        names=["pack", "kind", "bucket", "answer"])
