"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter tells them apart.
Such words share a permuterm key: mark the end of a word, turn it until the
letter in question comes last, and drop that letter. ``baker`` and ``biker``
both turn into ``ker$b``, and ``bker`` is that key as a whole. So near words are
found by sorting turned words, never by comparing all words.
"""

from __future__ import annotations

from collections import Counter
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import Workspace

#: Shorter words are left out: nearly all of them have near words by chance.
LEAST_LETTERS = 7
#: A word needs so many occurrences, and its usual form this many times more.
LEAST_COUNT, USUAL_RATIO = 2, 10
#: Distinct words that a task counts before it passes them on.
_COUNTED_AT_ONCE = 200_000
_END = "$"
# In Latin-1, letters are A-Z, a-z and the characters from À on. A-Z become a-z, all others but letters become blanks.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text in order, as Latin-1: runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Count the words of whole texts: ``word, n``.

    ``docs`` needs ``text``; other columns are ignored. Null and empty texts have
    no words. Every task adds up its own words first, so a frequent word costs
    one row per task.
    """
    def count(batches):
        found = Counter()

        def counted():
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                found.update([w for w in letter_runs(text.as_py()) if len(w) >= least_letters])
                if len(found) > _COUNTED_AT_ONCE:
                    yield counted()
                    found.clear()
        yield counted()

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _turned(words: DataFrame) -> DataFrame:
    """Every word under all of its keys: ``key, word, n, kind``.

    Rows of kind 2 hold the word as a whole, to meet words with one letter more. The
    others lack one letter; kind 0 lacks one that follows an equal letter, so the
    same shorter word comes from dropping the letter before it, which has kind 1.
    """
    def turn(batches):
        for batch in batches:
            keys, kinds, sizes = [], [], []
            for word in batch.column("word").to_pylist():
                size, ring = len(word), f"{word}{_END}{word}"
                keys += [ring[i:i + size] for i in range(1, size + 1)]
                keys += [ring[i:i + size + 1] for i in range(size + 1)]
                kinds += [1, *map(ne, word, word[1:])]
                kinds += [2] * (size + 1)
                sizes.append(2 * size + 1)
            own = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), batch.column("word").take(own), batch.column("n").take(own), pa.array(np.array(kinds, dtype=np.int32))],
                names=["key", "word", "n", "kind"])

    return words.select("word", "n").mapInArrow(turn, "key string, word string, n long, kind int")


def _nth(rows: np.ndarray, group: np.ndarray, groups: int, none: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows in order of their groups: how many each group has, its first and its second one."""
    count = np.bincount(group[rows], minlength=groups)
    start = np.cumsum(count) - count
    padded = np.append(rows, [none, none])
    return count, np.where(count > 0, padded[start], none), np.where(count > 1, padded[np.minimum(start + 1, len(rows))], none)


def _scan(members: pa.Table) -> list[pa.RecordBatch]:
    """What the words of whole groups learn from each other; rows are sorted by key, and the best words come first.

    A member looks at the best of the others, not at every pair.
    """
    key = members.column("key").combine_chunks()
    fresh = np.concatenate([[True], pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)])
    group = np.cumsum(fresh) - 1
    shared = np.flatnonzero(np.bincount(group)[group] > 1)
    members, group = members.take(pa.array(shared)), np.unique(group[shared], return_inverse=True)[1]
    kind, none, groups = members.column("kind").to_numpy(), len(shared), int(group.max(initial=-1)) + 1
    (lacking, best, second), (longer, best_longer, _), (whole, shorter, _) = (
        _nth(np.flatnonzero(chosen), group, groups, none) for chosen in (kind < 2, kind == 1, kind == 2))
    row = np.arange(none)
    other = np.where(best[group] == row, second[group], best[group])
    other = np.where(kind == 1, np.minimum(other, shorter[group]), np.where(kind == 2, best_longer[group], other))
    links = np.where(kind == 2, longer[group], lacking[group] - 1 + np.where(kind == 1, whole[group], 0))
    found = np.flatnonzero(links > 0)
    mine, theirs = members.take(pa.array(found)), members.take(pa.array(other[found]))
    return pa.table([mine.column("word"), pa.array(links[found], pa.int64()), theirs.column("word"), theirs.column("n")],
                    names=["word", "n_near", "best", "best_n"]).combine_chunks().to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words, and the most frequent of them, of every word that has any: ``word, n_near, best``.

    ``best`` is a struct of ``less``, the negative count, and ``word``; the
    smallest such struct wins, so ties go to the first word in code-point order.
    A key has at most one word per letter and one whole word, however large the
    vocabulary is, so the groups that tasks scan are small.
    """
    def scan(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            key = table.column("key")
            # The last group may go on in the next batch.
            open_from = pc.index(key, key[-1]).as_py() if len(key) else 0
            held = table.slice(open_from)
            if open_from:
                yield from _scan(table.slice(0, open_from))
        if held is not None and held.num_rows:
            yield from _scan(held)

    return (_turned(words).repartition("key").sortWithinPartitions("key", F.col("n").desc(), "word")
            .mapInArrow(scan, "word string, n_near long, best string, best_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")))


def spelling_variants(spark: SparkSession, words: DataFrame, ratio: int = USUAL_RATIO) -> DataFrame:
    """Lead every word to its usual form.

    ``words`` needs distinct, non-empty ``word`` without ``$`` and their counts
    ``n``; other columns are ignored, and no words give no rows. Returns ``word,
    form, root, n, n_near, form_n``: the most frequent near word (ties: the first
    in code-point order) if it occurs at least ``ratio`` times as often, else
    null; the last word that forms lead to, which is the word itself if it has no
    form; the word's count; its number of near words; and the form's count.
    """
    if ratio < 2:
        raise ValueError("a usual form must be at least twice as frequent")
    work = Workspace(spark, "spelling")
    words = work.keep(words.select("word", F.col("n").cast("long").alias("n")), "words")
    usual = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    found = work.keep(
        words.join(near_words(words), "word", "left").withColumn("usual", usual).select(
            "word", F.col("usual.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            (-F.col("usual.less")).alias("form_n")), "forms")
    steps = found.where("form is not null").select("word", "form")
    roots = steps.withColumnRenamed("form", "root")
    # Counts grow by the ratio with every step, so the longest way is short.
    most, least = words.agg(F.max("n"), F.min("n")).first()
    while most and least * ratio ** 2 <= most:
        roots = (roots.join(steps.select(F.col("word").alias("root"), "form"), "root", "left")
                 .select("word", F.coalesce("form", "root").alias("root")))
        least *= ratio
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
