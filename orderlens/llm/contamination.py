"""Documents that hold benchmark items, word for word or paraphrased.

Long items are cut into pieces of passage length. Passages that resemble a piece
in a latent semantic space, and all that hold enough of its words, are compared
with the whole item word by word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import text_bytes
from orderlens.llm.words import byte_chunks, word_hashes

#: Words of a passage; every second passage begins in the middle of another.
PASSAGE_WORDS = 64
#: Least cosine of a passage and an item for a closer look.
CANDIDATE_COSINE = 0.35
#: Terms in a larger share of passages say little; a piece of an item keeps its rarest ones in any case.
COMMON_SHARE = 0.01
RAREST_TERMS = 8
#: Shares of an item's words, in order, that prove a copy, and that suffice if its answer is there too.
COPY_SHARE, PARAPHRASE_SHARE, ANSWER_SHARE = 0.8, 0.5, 0.5
#: Those words must lie within a stretch of about this many times the item's length. In ordinary text, the words of
#: a short item soon turn up in order by chance, so a paraphrase has CHANCE_WORDS words more, and items of fewer
#: than EXACT_WORDS words only count word for word.
SPREAD, CHANCE_WORDS, EXACT_WORDS = 1.5, 3, 12
#: Pieces of items that share one latent space, and directions in it.
PIECES_AT_ONCE, DIRECTIONS = 1000, 128
#: Numbers that travel in one row, and groups of tasks whose sums are added first.
_BLOCK, _GROUPS = 1 << 17, 64
_U64 = np.uint64
_MARKS = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without ASCII punctuation."""
    return word_hashes([t.translate(_MARKS) for t in texts])


def _piece_count(words: int) -> int:
    return -(-words // PASSAGE_WORDS)


@dataclass
class BenchmarkIndex:
    """Terms of the items and, once learned, the latent space in which passages are compared with them.

    ``pieces`` are the items, cut where they are longer than a passage, ``owner``
    has the item of each, and ``held[term, piece]`` says how often it has a term.
    """
    item_ids: list
    items: list[np.ndarray]
    answers: list[int]
    terms: np.ndarray
    pieces: list[np.ndarray] = field(init=False)
    owner: np.ndarray = field(init=False)
    held: np.ndarray = field(init=False)
    weights: np.ndarray = field(default=None)
    weighted: np.ndarray = field(default=None)
    latent: np.ndarray = field(default=None)

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.terms >> _U64(44)] = True
        cuts = [np.array_split(item, _piece_count(len(item))) for item in self.items]
        self.pieces = [piece for own in cuts for piece in own]
        self.owner = np.repeat(np.arange(len(cuts)), [len(own) for own in cuts])
        self.held = np.zeros((len(self.terms), len(self.pieces)), dtype=np.uint8)
        for number, piece in enumerate(self.pieces):
            self.held[:, number] = np.bincount(piece, minlength=len(self.terms))

    def hits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and term of all words that occur in any item, and the bounds of the texts' words."""
        words, bounds = _words(texts)
        place = np.flatnonzero(self.maybe[words >> _U64(44)])
        term = np.minimum(np.searchsorted(self.terms, words[place]), len(self.terms) - 1)
        right = self.terms[term] == words[place]
        return place[right], term[right], bounds

    def halves(self, place: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The half passage in which each place lies, and the first half passage of every text."""
        half = PASSAGE_WORDS // 2
        first = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // half))])
        text = np.searchsorted(bounds, place, side="right") - 1
        return first[text] + (place - bounds[text]) // half, first

    def least_told(self) -> np.ndarray:
        """Half of the words of each piece that have a weight."""
        return np.maximum(np.ceil((self.weights > 0) @ self.held / 2), 1).astype(self.held.dtype)

    def least_copied(self) -> np.ndarray:
        """Words of each piece that some passage holds if the text has a copy, wherever the copy begins."""
        sizes = np.array([len(piece) for piece in self.pieces])
        inside = np.minimum(sizes, (PASSAGE_WORDS // 2 + sizes) / 2)
        return np.ceil(inside - (1 - COPY_SHARE) * sizes - 1e-9).astype(self.held.dtype)

    def rows(self) -> np.ndarray:
        """Weighted term vectors of the pieces, each of length 1."""
        rows = np.multiply(self.held.T, self.weights, dtype=float)
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _index(items: list) -> BenchmarkIndex:
    texts = [r["text"].encode() for r in items]
    words, bounds = _words(texts)
    terms, at = np.unique(words, return_inverse=True)
    last = [len(_words([re.split(rb"[.?!]+\s+", t.strip())[-1]])[0]) for t in texts]
    return BenchmarkIndex([r["item_id"] for r in items], [at[a:b] for a, b in zip(bounds[:-1], bounds[1:])], last, terms)


def _sum_arrays(frame: DataFrame, task, width: int) -> np.ndarray:
    """Add up one array of ``width`` numbers per task on the cluster; only the sum reaches the driver.

    The arrays travel in blocks, and the tasks' blocks are added up in two steps,
    so that many tasks don't meet in one.
    """
    def run(batches):
        total = np.zeros(width)
        for batch in batches:
            texts = batch.column("body").to_pylist()
            for start, end in byte_chunks(texts):
                total += task(texts[start:end])
        blocks = [total[at:at + _BLOCK].tobytes() for at in range(0, width, _BLOCK)]
        group = pa.array([TaskContext.get().partitionId() % _GROUPS] * len(blocks), pa.int32())
        yield pa.RecordBatch.from_arrays([group, pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], names=["group", "block", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_buffer()) for x in group.column("sums")], axis=0)
        return pa.table({"group": pa.array([0], pa.int32()), "block": group.column("block")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    kind = "group int, block int, sums binary"
    sums = (frame.mapInArrow(run, kind).groupBy("group", "block").applyInArrow(add, kind)
            .groupBy("block").applyInArrow(add, kind).orderBy("block").collect())
    return np.frombuffer(b"".join(r["sums"] for r in sums)).copy() if sums else np.zeros(width)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values in groups of equal neighbours: each one's group, and where the groups start."""
    fresh = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return np.cumsum(fresh) - 1, np.flatnonzero(fresh)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; sorting is much faster here than the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[_runs(values)[1]]


def _sum_rows(matrix: np.ndarray, rows: np.ndarray, group: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``matrix[rows]`` within groups: first rows of all groups, then second ones, and so on."""
    sums = matrix[rows[starts]]
    rank = np.arange(len(rows)) - starts[group]
    order = np.argsort(rank, kind="stable")
    edges = np.cumsum(np.bincount(rank))
    for low, high in zip(edges[:-1], edges[1:]):
        own = order[low:high]
        sums[group[own]] += matrix[rows[own]]
    return sums


def learn_latent_space(texts: DataFrame, index: BenchmarkIndex) -> None:
    """Fit term weights and latent directions to all passages, by a distributed randomised SVD.

    The first pass counts in how many passages each term occurs. The second
    multiplies the matrix of weighted passages by random directions and the
    result by its transpose; every task adds up its own passages. The leading
    left singular vectors of that product are the latent directions. The items
    take part with as much weight as all passages, so the space holds every item
    even if no document does.
    """
    terms = len(index.terms)
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def occurrences(batch: list[bytes]) -> np.ndarray:
        own = shared.value
        place, term, bounds = own.hits(batch)
        half, first = own.halves(place, bounds)
        found = np.bincount(_distinct(half // 2 * terms + term) % terms, minlength=terms + 1)
        found[terms] = first[-1] // 2 + 1
        return found

    counts = _sum_arrays(texts, occurrences, terms + 1)
    passages, counts = max(counts[-1], 1), counts[:-1]
    keep = counts <= COMMON_SHARE * passages
    for piece in index.pieces:
        distinct = np.unique(piece)
        keep[distinct[np.argsort(counts[distinct], kind="stable")[:RAREST_TERMS]]] = True
    index.weights = np.where(keep, np.log(1 + passages / (counts + 1)), 0).astype(np.float32)

    rank = min(terms, DIRECTIONS)
    probe = np.random.default_rng(7).standard_normal((terms, rank)).astype(np.float32)
    shared = texts.sparkSession.sparkContext.broadcast((index, probe * index.weights[:, None]))

    def product(batch: list[bytes]) -> np.ndarray:
        own, directions = shared.value
        place, term, bounds = own.hits(batch)
        told = own.weights[term] > 0
        place, term = place[told], term[told]
        total = np.zeros((terms, rank), dtype=np.float32)
        half, _ = own.halves(place, bounds)
        for start in range(0, len(term), 50_000):
            part = term[start:start + 50_000]
            row, starts = _runs(half[start:start + 50_000] // 2)
            seen = _sum_rows(directions, part, row, starts)
            seen /= np.bincount(row, own.weights[part] ** 2)[:, None]
            order = np.argsort(part, kind="stable")
            group, starts = _runs(part[order])
            total[part[order][starts]] += _sum_rows(seen, row[order], group, starts)
        return (total * own.weights[:, None]).ravel()

    sums = _sum_arrays(texts, product, terms * rank).reshape(terms, rank)
    rows = index.rows()
    sums += passages * (rows.T @ (rows @ probe))
    directions = np.linalg.svd(sums, full_matrices=False)[0].astype(np.float32)
    index.weighted = directions * index.weights[:, None]
    latent = rows @ directions
    index.latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    masks: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        masks[term] = masks.get(term, 0) | 1 << i
    full = state = (1 << len(item)) - 1
    for term in words.tolist():
        same = state & masks.get(term, 0)
        state = (state + same | state - same) & full
    return len(item) - state.bit_count()


def share_found(item: np.ndarray, answer: int, words: np.ndarray, places: np.ndarray) -> float:
    """Share of the item's words that a text has in order and close together; 0 if that doesn't prove a leak.

    ``words`` are the terms of some benchmark item in a part of the text, at
    ``places``. The last ``answer`` words of the item are its answer.
    """
    size = len(item)
    if size < EXACT_WORDS:
        whole = np.flatnonzero(words[:len(words) - size + 1] == item[0]) if len(words) >= size else []
        return float(any(places[i + size - 1] - places[i] == size - 1 and (words[i:i + size] == item).all() for i in whole))
    least = min(COPY_SHARE * size, PARAPHRASE_SHARE * size + CHANCE_WORDS)
    if common_subsequence(item, words) < least:
        return 0.0
    best = 0.0
    starts = np.arange(places[0], max(places[-1] - SPREAD * size, places[0]) + size // 8 + 1, size // 8)
    for low, high in zip(*np.searchsorted(places, [starts, starts + SPREAD * size])):
        if high - low >= max(least, best * size):
            found = common_subsequence(item, words[low:high])
            if found >= COPY_SHARE * size or found >= least and common_subsequence(item[size - answer:], words[low:high]) >= ANSWER_SHARE * answer:
                best = max(best, found / size)
    return best


def _followed(some: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places in ``some``, a list of half passages, whose next entry continues the same text."""
    text = np.searchsorted(first, some, side="right") - 1
    return np.flatnonzero((some[1:] == some[:-1] + 1) & (text[1:] == text[:-1]))


def _alike(index: BenchmarkIndex, half: np.ndarray, term: np.ndarray, first: np.ndarray):
    """Yield (first half passage, piece) arrays of passages that are close to a piece in the latent space."""
    row, starts = _runs(half)
    if not len(row):
        return
    some = half[starts]
    sums = _sum_rows(index.weighted, term, row, starts)
    sizes = np.bincount(row, index.weights[term] ** 2)
    following = np.zeros_like(sums)
    next_size = np.zeros_like(sizes)
    joined = _followed(some, first)
    following[joined], next_size[joined] = sums[joined + 1], sizes[joined + 1]
    for vectors, lengths in ((sums, sizes), (sums + following, sizes + next_size)):
        for at in range(0, len(vectors), 8192):
            cosine = vectors[at:at + 8192] @ index.latent.T / np.sqrt(lengths[at:at + 8192, None])
            passage, piece = np.nonzero(cosine >= CANDIDATE_COSINE)
            yield some[at + passage], piece


def _sharing(index: BenchmarkIndex, half: np.ndarray, term: np.ndarray, first: np.ndarray, least: np.ndarray):
    """Yield (first half passage, piece) arrays of passages that hold ``least`` words of a piece, in any order.

    Only the given terms count, all alike, so the rest of the passage can't hide a copy.
    """
    terms = len(index.terms)
    pairs = _distinct(half * terms + term)
    if not len(pairs):
        return
    half, term = np.divmod(pairs, terms)
    row, starts = _runs(half)
    some = half[starts]
    held = _sum_rows(index.held, term, row, starts)
    # A term of both halves of a passage counts once.
    fresh = held.copy()
    again = np.flatnonzero(pairs[np.searchsorted(pairs, pairs - terms)] == pairs - terms)
    if len(again):
        group, starts = _runs(row[again])
        fresh[row[again[starts]]] -= _sum_rows(index.held, term[again], group, starts)
    joined = _followed(some, first)
    held[joined] += fresh[joined + 1]
    passage, piece = np.divmod(np.flatnonzero(held >= least), len(least))
    yield some[passage], piece


def find_items(index: BenchmarkIndex, texts: list[bytes]):
    """Yield (text number, item number, share of the item's words found in order) for every leak."""
    place, term, bounds = index.hits(texts)
    half, first = index.halves(place, bounds)
    told = index.weights[term] > 0
    candidates = chain(_alike(index, half[told], term[told], first),
                       _sharing(index, half[told], term[told], first, index.least_told()),
                       _sharing(index, half, term, first, index.least_copied()))
    best: dict[tuple[int, int], float] = {}
    seen = set()
    for halves, pieces in candidates:
        texts_of = np.searchsorted(first, halves, side="right") - 1
        for at, text, item in zip((halves - first[texts_of]).tolist(), texts_of.tolist(), index.owner[pieces].tolist()):
            words = index.items[item]
            # Neighbouring passages with pieces of one long item are looked at together.
            step = max(len(words) // PASSAGE_WORDS, 1)
            if (text, at // step, item) in seen:
                continue
            seen.add((text, at // step, item))
            start = bounds[text] + at // step * step * (PASSAGE_WORDS // 2)
            end = start + (step + 1) * (PASSAGE_WORDS // 2)
            low, high = np.searchsorted(place, [max(bounds[text], start - len(words)), min(bounds[text + 1], end + len(words))])
            share = share_found(words, index.answers[item], term[low:high], place[low:high])
            if share:
                best[text, item] = max(best.get((text, item), 0), share)
    yield from ((text, item, share) for (text, item), share in best.items())


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the documents that hold benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id, item_id, share`` for
    every document and item found in it, with the share of the item's words that
    the document has in order; documents without a leak have no row. Null and
    empty texts match nothing. An item's last sentence is its answer. Items of
    fewer than ``EXACT_WORDS`` words are found word for word only.

    The benchmark is handled in blocks of whole items that fit into every task;
    the documents are read three times per block and never move.
    """
    items = benchmark.where("text is not null").select("item_id", "text").orderBy("item_id", "text")
    texts = docs.select("doc_id", text_bytes().alias("body"))
    kinds = dict(texts.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, share double"
    found, block, held = spark.createDataFrame([], schema), [], 0

    def search(block: list) -> DataFrame:
        index = _index(block)
        learn_latent_space(texts.select("body"), index)
        shared = spark.sparkContext.broadcast(index)

        def look(batches):
            for batch in batches:
                ids, bodies = batch.column("doc_id"), batch.column("body").to_pylist()
                for start, end in byte_chunks(bodies):
                    leaks = list(find_items(shared.value, bodies[start:end]))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([start + t for t, _, _ in leaks], pa.int64())),
                         pa.array([shared.value.item_ids[i] for _, i, _ in leaks], kind), pa.array([s for _, _, s in leaks], pa.float64())],
                        names=["doc_id", "item_id", "share"])

        kind = items.select("item_id").limit(0).toArrow().schema.field("item_id").type
        return texts.mapInArrow(look, schema)

    for row in items.toLocalIterator():
        pieces = _piece_count(len(_words([row["text"].encode()])[0]))
        if block and held + pieces > PIECES_AT_ONCE:
            found, block, held = found.union(search(block)), [], 0
        if pieces:
            block.append(row)
            held += pieces
    return found.union(search(block)) if block else found
