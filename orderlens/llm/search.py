"""Ranked search for the documents that share the weightiest terms with a text.

Documents become vectors of term scores. Every task arranges its own in balls, a
tree of clusters with a centroid each. A ball has a radius for every term, the
largest distance from the centroid in that term; one radius for all terms would
be so large that no ball could be ruled out. No document of a ball can score
higher than its centroid does plus the radii, so whole balls are skipped once
better documents are known. Documents in the remaining balls are scored exactly,
in integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import Workspace, text_bytes
from orderlens.llm.words import byte_chunks, word_hashes

TOP = 50
#: Distinct terms of queries that are searched for together, and documents of one tree and of its smallest balls.
TERMS_AT_ONCE, TREE_ROWS, LEAF_ROWS = 8192, 2048, 32
#: Score of a term: SCALE * tf / (1000 * tf + LENGTH_FACTOR * m), m growing with the length by LENGTH_SHARE percent.
SCALE, LENGTH_FACTOR, LENGTH_SHARE = 1_000_000_000, 20, 50
#: Bounds are raised by this share, far more than rounding can take away.
_SLACK = 1e-6
_GROUPS = 64
_U64 = np.uint64
# Bytes of characters that separate terms become blanks: all of ASCII but letters and digits.
_MARKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the bounds of each text's terms."""
    return word_hashes([t.translate(_MARKS) for t in texts])


@dataclass
class Queries:
    """Distinct terms of some queries, and for each query the places of its terms."""
    numbers: list[int]
    terms: np.ndarray
    held: list[np.ndarray]

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.terms >> _U64(44)] = True

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of every text, and the distinct ones that queries have: text, term and count."""
        words, bounds = term_hashes(texts)
        at = np.flatnonzero(self.maybe[words >> _U64(44)])
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        right = self.terms[term] == words[at]
        text = np.searchsorted(bounds, at[right], side="right") - 1
        keys = np.sort(text * len(self.terms) + term[right])
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        return np.diff(bounds), *np.divmod(keys[starts], len(self.terms)), np.diff(np.append(starts, len(keys)))


def _blocks(queries: DataFrame):
    """All queries with their numbers, in blocks of about ``TERMS_AT_ONCE`` distinct terms."""
    numbers, held, seen = [], [], set()

    def block() -> Queries:
        terms = np.array(sorted(seen), dtype=_U64)
        return Queries(numbers, terms, [np.searchsorted(terms, h) for h in held])

    for row in queries.toLocalIterator():
        own = np.unique(term_hashes([row["text"].encode()])[0])
        if numbers and len(seen) + len(own) > TERMS_AT_ONCE:
            yield block()
            numbers, held, seen = [], [], set()
        if len(own):
            numbers.append(row["number"]), held.append(own), seen.update(own.tolist())
    if numbers:
        yield block()


def _index(texts: DataFrame, queries: Queries) -> DataFrame:
    """Per document its number of terms, and the terms of queries that it has with their counts."""
    shared, terms = texts.sparkSession.sparkContext.broadcast(queries), pa.list_(pa.int32())

    def count(batches):
        for batch in batches:
            bodies = batch.column("body").to_pylist()
            for start, end in byte_chunks(bodies):
                sizes, text, term, times = shared.value.count(bodies[start:end])
                cuts = pa.array(np.searchsorted(text, np.arange(end - start + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(sizes, pa.int64()),
                     *(pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (term, times))],
                    schema=pa.schema([("doc_id", batch.schema.field("doc_id").type), ("size", pa.int64()), ("terms", terms), ("times", terms)]))

    return texts.mapInArrow(count, f"doc_id {dict(texts.dtypes)['doc_id']}, size long, terms array<int>, times array<int>")


class BallTree:
    """A tree over the rows of a matrix. Node 0 is the root; a leaf has the rows ``order[start:end]``."""

    def __init__(self, rows: np.ndarray, balance: np.ndarray, leaf_rows: int = LEAF_ROWS):
        # Rows are split by a small random projection; balls are measured in full.
        small = rows @ (np.random.default_rng(5).standard_normal((rows.shape[1], 16)).astype(np.float32) * balance[:, None])
        self.order, self.span, self.children = np.arange(len(rows)), [(0, len(rows))], {}
        for node, (start, end) in enumerate(self.span):
            if end - start > leaf_rows:
                own = small[self.order[start:end]]
                one = own[np.argmax(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
                other = own[np.argmax(((own - one) ** 2).sum(axis=1))]
                middle = (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(own @ (other - one), middle)]
                self.children[node] = len(self.span), len(self.span) + 1
                self.span += [(start, start + middle), (start + middle, end)]
        self.centre, self.radius = np.zeros((2, len(self.span), rows.shape[1]))
        for node in reversed(range(len(self.span))):
            start, end = self.span[node]
            if node in self.children:
                pair = list(self.children[node])
                sizes = np.diff([self.span[n] for n in pair])
                self.centre[node] = (self.centre[pair] * sizes).sum(axis=0) / (end - start)
                self.radius[node] = (np.abs(self.centre[pair] - self.centre[node]) + self.radius[pair]).max(axis=0)
            else:
                own = rows[self.order[start:end]].astype(np.float64)
                self.centre[node] = own.mean(axis=0)
                self.radius[node] = np.abs(own - self.centre[node]).max(axis=0)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query without negative weights and each node, no less than the largest inner product with a row."""
        return queries @ (self.centre + self.radius).T * (1 + _SLACK) + _SLACK


class _Search:
    """The best documents of one task for every query. Among equal scores, earlier ones win."""

    def __init__(self, queries: Queries, weights: np.ndarray, top: int):
        self.top, self.held, self.weights = top, queries.held, [weights[h] for h in queries.held]
        self.vectors = np.zeros((len(queries.held), len(weights)))
        for number, own in enumerate(queries.held):
            self.vectors[number, own] = weights[own]
        self.best: list[list] = [[] for _ in queries.held]
        # Weighty terms count more when documents are arranged.
        self.balance = np.sqrt(np.maximum(weights, 1)).astype(np.float32)
        self.scored = 0

    def add(self, first: int, scores: np.ndarray) -> None:
        """Look through documents ``first``, ``first + 1`` and so on, given as rows of term scores."""
        tree = BallTree(scores.astype(np.float32), self.balance)
        bounds = tree.bounds(self.vectors)
        scores = scores[tree.order]
        for number, (own, weights, best, bound) in enumerate(zip(self.held, self.weights, self.best, bounds)):
            queue = [(-bound[0], 0)]
            while queue:
                least = best[0][0] if len(best) == self.top else 1
                worth, node = heappop(queue)
                if -worth < least:
                    break
                if node in tree.children:
                    for child in tree.children[node]:
                        heappush(queue, (-bound[child], child))
                    continue
                start, end = tree.span[node]
                self.scored += end - start
                found = scores[start:end, own].astype(np.int64) @ weights
                for at in np.flatnonzero(found >= least).tolist():
                    entry = int(found[at]), -(first + int(tree.order[start + at]))
                    if len(best) < self.top:
                        heappush(best, entry)
                    elif entry > best[0]:
                        heapreplace(best, entry)


def _best(index: DataFrame, queries: Queries, weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """The best documents of each task for every query."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))
    rows = index.where(F.size("terms") > 0).sortWithinPartitions(F.col("doc_id").asc_nulls_last())

    def look(batches):
        own, weights = shared.value
        search, ids, at = _Search(own, weights, top), {}, 0
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for part in (batch.slice(s, TREE_ROWS) for s in range(0, batch.num_rows, TREE_ROWS)):
                terms, times = part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                m = 100 - LENGTH_SHARE + LENGTH_SHARE * part.column("size").to_numpy() * documents // length
                scores = np.zeros((part.num_rows, len(weights)), dtype=np.int32)
                scores[row, terms.flatten().to_numpy()] = SCALE * times // (1000 * times + LENGTH_FACTOR * m[row])
                search.add(at, scores)
                kept = {-place for best in search.best for _, place in best}
                ids = {p: part.column("doc_id")[p - at] if p >= at else ids[p] for p in kept}
                at += part.num_rows
        if kind is not None:
            found = [(number, ids[-place].as_py(), score) for number, best in zip(own.numbers, search.best) for score, place in best]
            task = TaskContext.get().partitionId() % _GROUPS
            yield pa.RecordBatch.from_arrays(
                [pa.array([task] * len(found), pa.int32()), *(pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), kind, pa.int64())))],
                names=["task", "number", "doc_id", "score"])

    return rows.mapInArrow(look, f"task int, number long, doc_id {dict(index.dtypes)['doc_id']}, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Find the ``top`` documents with the highest scores for every query.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of ASCII letters and
    digits and of all characters beyond ASCII, with A-Z in lower case. A document
    scores for each distinct term of the query that it has: more for rare terms,
    for repeated ones, and in a short text. Returns ``item_id, rank, doc_id,
    score`` for scores above 0; equal scores rank by doc_id, a missing one last.
    Null and empty texts have no terms, so they find nothing and aren't found.
    Each row of ``queries`` is ranked on its own, also if its item_id repeats.

    All documents are read once for each block of queries; only their terms that
    occur in queries are kept. Every task hands on its best documents per query.
    """
    work = Workspace(spark, "search")
    items = work.keep(queries.select("item_id", "text").orderBy("item_id", "text")
                      .withColumn("number", F.monotonically_increasing_id()), "queries")
    texts = docs.select("doc_id", text_bytes().alias("body"))
    found = None
    for block in _blocks(items.where("text is not null").select("number", F.col("text").cast("string").alias("text")).orderBy("number")):
        index = work.keep(_index(texts, block), "index")
        documents, length = (int(x or 0) for x in index.agg(F.count_if(F.col("size") > 0), F.sum("size")).first())
        holders = np.zeros(len(block.terms), dtype=np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], dtype=np.int64)
        best = _best(index, block, weights, documents, max(length, 1), top)
        found = best if found is None else found.union(best)
    if found is None:
        return texts.join(items.limit(0)).selectExpr("item_id", "1 as rank", "doc_id", "0L as score")

    def first(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Tasks meet in groups first, so that a query's best documents of many tasks don't all meet in one.
    return first(first(found, "number", "task"), "number").join(items, "number").select("item_id", "rank", "doc_id", "score")
