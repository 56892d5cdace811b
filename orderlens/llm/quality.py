"""Document quality by histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import text_bytes

#: Labelled documents that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3

#: Byte classes: other, lower case, upper case, digit, blank, line end, sentence mark, other mark, non-ASCII.
_CLASSES = 9
_CLASS = np.zeros(256, dtype=np.uint8)
for _kind, _members in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'\"", b"!#$%&()*+-/<=>?@[\\]^_`{|}~", range(128, 256)], 1):
    _CLASS[list(_members)] = _kind


def text_statistics(text: bytes) -> np.ndarray:
    """Statistics of one whole text: length, byte classes and their neighbours, words, lines, repetition.

    An empty text has all zeros. Shares are relative to the text's own size, so
    that documents of any length compare.
    """
    pairs = _CLASSES * _CLASSES
    out = np.zeros(pairs + _CLASSES + 9, dtype=np.float32)
    if not text:
        return out
    kinds = _CLASS[np.frombuffer(text, dtype=np.uint8)]
    out[pairs:pairs + _CLASSES] = np.bincount(kinds, minlength=_CLASSES) / len(text)
    if len(text) > 1:
        out[:pairs] = np.bincount(kinds[:-1] * np.uint8(_CLASSES) + kinds[1:], minlength=pairs) / (len(text) - 1)
    words, lines = text.split(), text.split(b"\n")
    distinct = set(words)
    out[pairs + _CLASSES:] = (
        np.log1p(len(text)), np.log1p(len(words)), len(distinct) / max(len(words), 1),
        sum(map(len, distinct)) / max(len(distinct), 1), np.log1p(max(map(len, distinct), default=0)),
        np.log1p(len(lines)), len(set(lines)) / len(lines), len(words) / len(lines),
        len(distinct) / np.sqrt(len(words) + 1))
    return out


@dataclass
class BoostedTrees:
    """A fitted ensemble, every tree flattened into arrays indexed by node.

    A tree of depth d is a full binary tree: node i has the children 2i + 1 and
    2i + 2. All rows move down one level at a time with array lookups.
    """
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.value.shape[1] + 1)) - 1 if len(self.value) else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 32,
                      rate: float = 0.15, smoothing: float = 5.0) -> BoostedTrees:
    """Fit trees to 0/1 labels by gradient boosting on binned features.

    Every feature is cut into at most ``bins`` ranges once; a split is then
    found from sums of gradients per node, feature and bin. Without rows, or
    with labels of one kind only, the model is a constant.
    """
    mean = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(mean / (1 - mean)))
    nodes = 2 ** (depth + 1) - 1
    if not len(y) or y.min() == y.max():
        return BoostedTrees(base, *(np.zeros((0, nodes)) for _ in range(3)))
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], side="left") for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    features, thresholds, values, total = [], [], [], np.full(n, base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(nodes, dtype=np.int64), np.full(nodes, np.inf, dtype=np.float32)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            index = ((node - first)[:, None] * (width * bins) + cells).ravel()
            sums = [np.bincount(index, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                    for v in (gradient, weight)]
            (g, h), (g_all, h_all) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing) - g_all ** 2 / (h_all + smoothing)
            gain = gain[:, :, :-1].reshape(count, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(count), best] > 1e-6
            f, b = best // (bins - 1), best % (bins - 1)
            feature[first:first + count] = f
            threshold[first:first + count] = np.where(split, cuts[b, f], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaves = [np.bincount(node, v, nodes) for v in (gradient, weight)]
        value = rate * leaves[0] / (leaves[1] + smoothing)
        total += value[node]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return BoostedTrees(base, np.stack(features), np.stack(thresholds), np.stack(values))


def _measured(batches):
    for batch in batches:
        rows = [text_statistics(t).tobytes() for t in batch.column("body").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "statistics"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit a model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; rows with null in either
    are ignored). At most ``rows`` labels are used, those whose ids have the
    smallest hashes, so the join below broadcasts a bounded table and the driver
    receives statistics of that many documents, never texts.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(rows))
    found = (docs.select(F.col("doc_id").alias("id"), text_bytes().alias("body"))
             .join(F.broadcast(chosen), "id").select("label", "body")
             .mapInArrow(_measured, "label int, statistics binary").toPandas())
    width = len(text_statistics(b""))
    x = np.frombuffer(b"".join(found["statistics"]), dtype=np.float32).reshape(-1, width)
    order = np.lexsort([*x.T[-9:], found["label"].to_numpy()])
    return fit_boosted_trees(x[order], found["label"].to_numpy(dtype=np.float64)[order])


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (0 to 1), from the whole text alone.

    Null counts as an empty text. Scoring moves no rows: the model travels with
    the tasks.
    """
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t) for t in texts.to_pylist()]
        return pa.array(model.score(np.stack(rows)) if rows else [], pa.float64())

    return docs.withColumn("quality_score", F.arrow_udf(score, "double")(text_bytes()))
