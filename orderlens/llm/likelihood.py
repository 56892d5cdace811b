"""Scoring of texts by an n-gram model with deleted interpolation.

The probability of a token after another mixes three estimates: how often the
pair occurred among all that followed the first token, how often the token
occurred at all, and equal shares for all tokens. The mixture depends on how
often the first token was seen; its weights are learned by expectation and
maximisation on counts from which each token was deleted before it was
predicted. All counts are exact and cover every training text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import Workspace, from_planes, text_bytes, to_planes
from orderlens.llm.words import mix64, word_hashes

#: Bytes of text that are counted together, on average.
PACK_BYTES = 8 << 20
_U64 = np.uint64
_END = _U64(0xE0D)
#: Mixtures by the binary logarithm of how often the first token was seen.
_LEVELS = 40
#: Steps per factor of two in which estimates are summarised for learning the mixtures.
_STEPS = 2
_ENTRY = "pack long, kind int, bucket int, keys binary, counts binary"


class _Pack:
    """The tokens of many texts, with their distinct single tokens and pairs in a fixed order."""

    def __init__(self, texts: list[bytes], learn: np.ndarray):
        words, bounds = word_hashes(texts)
        tokens = np.insert(words, bounds[1:], _END)
        self.bounds = bounds + np.arange(len(bounds))
        first = np.concatenate([[_END], tokens[:-1]])
        self.learn = np.repeat(learn, np.diff(self.bounds))
        self.keys, self.at = [], []
        for keys in (tokens, mix64(first * _U64(0x9E3779B97F4A7C15) + tokens)):
            distinct, at = np.unique(keys, return_inverse=True)
            self.keys.append(distinct), self.at.append(at)
        self.end = int(np.searchsorted(self.keys[0], _END))

    def per_token(self, totals: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token: how often it, its pair and the token before it were seen in training."""
        single, pair = (t[at].astype(np.float64) for t, at in zip(totals, self.at))
        return single, pair, np.concatenate([[totals[0][self.end]], single[:-1]])


def _read(group: pa.Table) -> _Pack:
    return _Pack(group.column("body").to_pylist(), np.array(group.column("learn").to_pylist(), dtype=bool))


def _totals(answers: pa.Table) -> list[np.ndarray]:
    """The totals for a pack's distinct tokens and pairs, in their order."""
    rows = sorted(answers.select(["kind", "bucket", "totals"]).to_pylist(), key=lambda r: (r["kind"], r["bucket"]))
    return [np.concatenate([from_planes(r["totals"]) for r in rows if r["kind"] == kind]) for kind in (0, 1)]


def _level(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1).astype(np.int64), _LEVELS - 1)


def learn_mixtures(level: np.ndarray, pair: np.ndarray, single: np.ndarray, equal: float, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates per level, by expectation and maximisation over summarised predictions."""
    weights = np.full((_LEVELS, 3), 1 / 3)
    given = np.stack([pair, single, np.full(len(n), equal)], axis=1)
    for _ in range(rounds):
        parts = weights[level] * given
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(level, parts[:, k], _LEVELS) for k in range(3)], axis=1) + [0, 0.5, 0.5]
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Score every whole text by counts from the texts marked for learning.

    ``docs`` needs ``doc_id``, ``text`` and a boolean ``learn``; other columns are
    ignored. Tokens are runs of characters other than ASCII white space, with A-Z
    in lower case, and one end per text, so a null or empty text has one token.
    Returns per row ``doc_id, learn, n_tokens, n_known, train_tokens,
    base_score, score``: tokens, those of them seen in training, all tokens in
    training, and the log10 probability of the text under single counts plus one
    and under the mixed model. If nothing is marked for learning, all tokens are
    equally unknown.

    Texts are dealt to packs of a few megabytes. A pack asks for the totals of
    its distinct tokens and pairs, which are summed in buckets by key, so neither
    a frequent word nor a long list of rare ones meets in one task.
    """
    work = Workspace(spark, "likelihood")
    texts = docs.select("doc_id", F.coalesce("learn", F.lit(False)).alias("learn"), text_bytes().alias("body"))
    packs = 1 + (texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // PACK_BYTES
    bits = max(1, int(packs - 1).bit_length())
    texts = texts.withColumn("pack", F.pmod(F.xxhash64("doc_id", F.crc32("body")), F.lit(packs)))

    def ask(group: pa.Table) -> pa.Table:
        pack, number = _read(group), group.column("pack")[0].as_py()
        rows = []
        for kind, (keys, at) in enumerate(zip(pack.keys, pack.at)):
            counts = np.bincount(at, pack.learn, len(keys)).astype(np.uint32)
            edges = np.searchsorted(keys >> _U64(64 - bits), np.arange(2 ** bits + 1, dtype=_U64))
            rows += [{"pack": number, "kind": kind, "bucket": b, "keys": to_planes(keys[s:e]), "counts": to_planes(counts[s:e])}
                     for b, (s, e) in enumerate(zip(edges[:-1], edges[1:])) if e > s]
        return pa.Table.from_pylist(rows, pa.schema([
            ("pack", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def answer(group: pa.Table) -> pa.Table:
        keys = [from_planes(x.as_py()) for x in group.column("keys")]
        counts = np.concatenate([from_planes(x.as_py(), np.uint32) for x in group.column("counts")])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, counts, len(distinct))
        parts = np.split(sums[at].astype(_U64), np.cumsum([len(k) for k in keys])[:-1])
        share = np.zeros((2, len(keys)), dtype=np.int64)
        share[:, 0] = sums.sum(), np.count_nonzero(sums)
        return pa.Table.from_arrays(
            [group.column("pack"), group.column("kind"), group.column("bucket"), pa.array([to_planes(p) for p in parts], pa.binary()), *map(pa.array, share)],
            names=["pack", "kind", "bucket", "totals", "tokens", "types"])

    totals = work.keep(
        texts.groupBy("pack").applyInArrow(ask, _ENTRY).groupBy("kind", "bucket").applyInArrow(
            answer, "pack long, kind int, bucket int, totals binary, tokens long, types long"), "totals")
    work.release()
    tokens, types = (int(x or 0) for x in totals.where("kind = 0").agg(F.sum("tokens"), F.sum("types")).first())
    equal, shared = 1 / (types + 1), texts.groupBy("pack").cogroup(totals.select("pack", "kind", "bucket", "totals").groupBy("pack"))

    def summarise(group: pa.Table, answers: pa.Table) -> pa.Table:
        pack = _read(group)
        single, pair, before = (x[pack.learn] for x in pack.per_token(_totals(answers)))
        pair, single = (pair - 1) / np.maximum(before - 1, 1), (single - 1) / max(tokens - 1, 1)
        steps = [np.where(x > 0, 1 + np.rint(-_STEPS * np.log2(np.maximum(x, 1e-18))), 0).astype(np.int64) for x in (pair, single)]
        cells, n = np.unique((_level(before - 1) * 256 + steps[0]) * 256 + steps[1], return_counts=True)
        return pa.table({"cell": cells, "n": n.astype(np.int64)})

    cells = (shared.applyInArrow(summarise, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas())
    cell, n = cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64)
    pair, single = (np.where(x > 0, 2.0 ** (-(x - 1) / _STEPS), 0) for x in (cell // 256 % 256, cell % 256))
    weights = learn_mixtures(cell // 65536, pair, single, equal, n)
    work.release()

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        pack = _read(group)
        single, pair, before = pack.per_token(_totals(answers))
        mixed = weights[_level(before)]
        chance = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * single / max(tokens, 1) + mixed[:, 2] * equal
        starts = pack.bounds[:-1]
        sums = [np.add.reduceat(x, starts) for x in ((single > 0).astype(np.int64), np.log10((single + 1) / (tokens + types + 1)), np.log10(chance))]
        return pa.Table.from_arrays(
            [group.column("doc_id"), group.column("learn"), pa.array(np.diff(pack.bounds)), pa.array(sums[0]),
             pa.array(np.full(len(starts), tokens)), pa.array(sums[1]), pa.array(sums[2])],
            names=["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return shared.applyInArrow(
        score, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
