"""Spelling variants against a comparison of all words with all."""

from collections import Counter

import numpy as np

from orderlens.llm import spelling


def near(a, b):
    """One letter inserted, deleted or replaced tells them apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(words, ratio):
    form, links = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        links[word], form[word] = len(others), best if best and words[best] >= ratio * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, links[w], words[form[w]] if form[w] else 0) for w, n in words.items())


def check(spark, words, ratio):
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    got = spelling.spelling_variants(spark, table, ratio)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in got.collect()) == grouped(words, ratio)


def test_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 7))): int(4.0 ** rng.integers(0, 8)) for _ in range(400)}
    check(spark, words, 3)


def test_repeated_letters_and_ties(spark):
    check(spark, {"aaaa": 5, "aaa": 50, "aaaaa": 50, "aaab": 500, "zaaab": 5000, "b": 1, "c": 1}, 10)


def test_no_words(spark):
    check(spark, {}, 10)


def test_words_of_texts(spark):
    texts = [None, "", "Señora señora SEÑORA", "colours, colours; favourite-colours", "short 日本colours×", "a" * 50_000, "once_only"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, 6, 1).collect()}
    # Only A-Z turn into lower case, so the capital Ñ stays; × is one of the characters that words may have.
    assert got == dict(Counter(["señora", "señora", "seÑora", "colours", "colours", "colours", "colours×", "favourite", "a" * 50_000]))
    assert {r["word"] for r in spelling.count_words(docs, 6, 2).collect()} == {"señora", "colours"}
