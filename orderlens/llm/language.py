"""Language identification by prediction by partial matching (PPM) over bytes.

Every language has a tree of byte contexts up to three bytes long with symbol
counts. A text's language is the one whose frozen tree gives it the shortest
code. Since a byte's probability depends on it and the three bytes before it
alone, the trees are laid out as tables of code lengths per run of bytes, which
hold only runs that occur.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import text_bytes
from orderlens.llm.words import byte_chunks

#: Documents per language that a model is fitted on, on average, chosen by a hash of their ids.
TRAINING_DOCS = 3000
ORDER = 3
UNKNOWN = "und"
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 32 else b for b in range(256))


@dataclass
class ContextLevel:
    """Code lengths in one depth of the trees: rows are runs or contexts, columns are languages.

    ``bits`` has the last byte of every run that some language has. For other
    runs, ``escapes`` has what the step to the next shorter context costs.
    """
    runs: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class LanguageModel:
    """``levels[k]`` is for contexts of k bytes."""
    languages: list[str]
    levels: list[ContextLevel]

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), 1 << 20):
            part = text[max(0, start - ORDER):start + (1 << 20)]
            runs = _runs(part if start else b" " * ORDER + part)
            for order in range(ORDER, -1, -1):
                level = self.levels[order]
                row, known = _find(level.runs, runs)
                total += level.bits[row[known]].sum(axis=0, dtype=np.float64)
                runs = runs[~known]
                if not len(runs):
                    break
                row, known = _find(level.contexts, runs >> 8)
                total += level.escapes[row[known]].sum(axis=0, dtype=np.float64)
                runs = _shorter(runs, order)
        return total


def _runs(text: bytes) -> np.ndarray:
    """Every run of four bytes as one number, letters A-Z in lower case."""
    s = np.frombuffer(text.translate(_FOLD), dtype=np.uint8).astype(np.uint32)
    return s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]


def _shorter(runs: np.ndarray, order: int) -> np.ndarray:
    """Runs without the first byte of their context of ``order`` bytes."""
    return runs & np.uint32((1 << 8 * order) - 1)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each value in a sorted table, and whether it is there."""
    row = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return row, table[row] == values


def context_trees(runs: np.ndarray, counts: np.ndarray) -> list[ContextLevel]:
    """Code lengths from ``counts[run, language]`` of distinct runs of four bytes.

    A context that has seen d different bytes in n places keeps d parts of
    n + d for an escape to the context that is one byte shorter, which divides
    them among the bytes not yet seen. The shortest context escapes to equal
    shares of all 256 values.
    """
    tables = [(runs, counts)]
    for order in range(ORDER, 0, -1):
        tables.append(_add_up(_shorter(tables[-1][0], order), tables[-1][1]))
    # The shortest runs are single bytes; all of them are listed, so every byte has a code.
    singles = np.zeros((256, counts.shape[1]))
    singles[tables[-1][0]] = tables[-1][1]
    tables[-1] = np.arange(256, dtype=np.uint32), singles
    levels, below = [], np.full(singles.shape, 1 / 256)
    for order, (own, seen) in enumerate(reversed(tables)):
        if order:
            below = shares[_find(levels[-1].runs, _shorter(own, order))[0]]
        contexts, sums = _add_up(own >> 8, np.hstack([seen, seen > 0, np.where(seen > 0, below, 0)]))
        n, d, taken = np.split(sums, 3, axis=1)
        escapes = np.where(n > 0, d / np.maximum(n + d, 1) / np.maximum(1 - taken, 1e-12), 1)
        at = _find(contexts, own >> 8)[0]
        shares = np.where(seen > 0, seen / np.maximum(n + d, 1)[at], escapes[at] * below)
        levels.append(ContextLevel(own, -np.log2(shares).astype(np.float32), contexts, -np.log2(escapes).astype(np.float32)))
    return levels


def _add_up(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's rows."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(rows[order], starts, axis=0)


def fit_languages(docs: DataFrame, docs_each: int = TRAINING_DOCS) -> LanguageModel:
    """Learn a context tree for every value of ``lang``.

    Uses ``doc_id``, ``text`` and ``lang``; rows with null in any of them are
    ignored. Of each language about ``docs_each`` documents are read, those
    whose ids have the smallest hashes, but whole. Tasks count runs; the driver
    gets their sums, one for every run that occurs in a language.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([], [])
    languages = sorted(totals)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_each / totals[lang]))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select(
        "lang", text_bytes().alias("body"))

    def count_runs(batches):
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("body").to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                for start, end in byte_chunks(own):
                    runs, n = np.unique(np.concatenate([_runs(b" " * ORDER + t) for t in own[start:end]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "run", "n"])

    found = (chosen.mapInArrow(count_runs, "lang string, run long, n long")
             .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    runs, row = np.unique(found["run"].to_numpy(dtype=np.uint32), return_inverse=True)
    if not len(runs):
        return LanguageModel([], [])
    counts = np.zeros((len(runs), len(languages)))
    counts[row, np.searchsorted(languages, found["lang"].to_numpy(dtype=str))] = found["n"]
    return LanguageModel(languages, context_trees(runs, counts))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score``, from the whole text alone.

    The score is the share of the best language's probability in those of all
    learned languages. A text that is null or has no letter gets ``und`` and 0,
    as every text does when nothing was learned. Of equal languages the first in
    the alphabet wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], []
        for text in texts.to_pylist():
            if not known.languages or next(filter(str.isalpha, text or ""), None) is None:
                names.append(UNKNOWN), scores.append(0.0)
                continue
            bits = known.code_lengths(text.encode())
            best = int(bits.argmin())
            names.append(known.languages[best])
            scores.append(float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["pred", "score"])

    found = F.arrow_udf(identify, "pred string, score double")(F.col("text").cast("string"))
    return (docs.withColumn("_language", found)
            .withColumns({"lang_pred": F.col("_language.pred"), "lang_score": F.col("_language.score")}).drop("_language"))
