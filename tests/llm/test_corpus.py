"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (byte_bpe, contamination, language, likelihood, minhash, quality, range_coder, sharding,
                           suffixes, token_files, vectors)

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, row string, body string, id long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 90, 200]))) for _ in range(60)]
    for text in texts[:12]:
        own = text.split()
        own[len(own) // 2] = "changed"
        texts.append(" ".join(own))
    shared = " ".join(rng.choices(words, k=40))
    return [*texts, *(f"{t} {shared}" for t in texts[20:30]), texts[3], texts[3], None, "", " \n\t ", "!?", "one", "x" * 70_000 + " end"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beyond doc_id and text have names that the operators use inside."""
    rows = [(i, t, "aa", "r", "b", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").encode().lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def components(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_near_duplicates_equal_all_pairs(spark, docs, texts, empty):
    sets = [shingles(t) for t in texts]
    want = components(len(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    found = {r.doc_id: r for r in minhash.near_duplicates(spark, docs).collect()}
    assert [found[i].component_id for i in range(len(sets))] == want
    assert all(found[i].n_shingles == len(s) and found[i].kept == (want[i] == i) for i, s in enumerate(sets))
    assert minhash.near_duplicates(spark, empty).count() == 0


def test_byte_bpe_equals_merging_and_decodes(docs, texts, empty):
    path = byte_bpe.default_ranks()
    with open(path, "rb") as file:
        vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(file))
    rows = {r.doc_id: r for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()}
    for i, text in enumerate(texts):
        assert rows[i].decoded == (text or "").encode()
        if len(text or "") < 2000:
            assert rows[i].token_ids == [t for p in vocabulary.pieces(text or "") for t in vocabulary.merge(p.encode())]
    growing = byte_bpe.PrefixEncoding(vocabulary, b"inter")
    growing.append(b"national")
    assert growing.ids() == vocabulary.merge(b"international")
    growing.replace(5, 13, b"view")
    assert growing.ids() == vocabulary.merge(b"interview")
    assert byte_bpe.token_digests(empty, path).count() == 0


def test_quality_learns_a_rule_and_scores_any_text(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, " ".join(("zap###" if i % 3 == 0 else "calm") + rng.choice("abc") for _ in range(rng.randint(5, 40)))) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.select("doc_id", F.when(F.col("doc_id") % 50 != 7, F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1)).alias("quality"))
    model = quality.fit_quality(made.where("doc_id < 200"), labels)
    held_out = quality.score_quality(made.where("doc_id >= 200"), model).collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 3 != 0) for r in held_out)
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(docs, model).collect())
    constant = quality.fit_quality(empty, labels)
    assert quality.score_quality(docs, constant).select("quality_score").distinct().count() == 1


def test_range_coder_and_token_files_return_all_ids(spark, docs, texts, empty, scratch_dir):
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 50, 3000), np.zeros(700, dtype=int), np.arange(1), np.arange(0)):
        assert (range_coder.decompress(range_coder.compress(ids, 50)) == ids).all()
    damaged = bytearray(range_coder.compress(np.arange(40), 50))
    damaged[-6] ^= 255
    with pytest.raises(ValueError):
        range_coder.decompress(bytes(damaged))

    from tokenizers import Tokenizer
    path, at = token_files.default_tokenizer(), 0
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, f"{scratch_dir}/tokens")
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    sums = {r.doc_id: r for r in token_files.token_file_checksums(spark, f"{scratch_dir}/tokens").collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (found[i].token_ids, found[i].start, sums[i].start) == (ids, at, at)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        at += len(ids)


def test_word_tokenizer_equals_the_library_on_unusual_characters():
    """Made-up texts around the limits of what is tokenized chunk by chunk."""
    with open(token_files.default_tokenizer(), "rb") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    for text in ["", " ", "a\xa0b\u2003c ", "\u0130x <|endoftext|> y", "\xdcn\xef \u01c5 don't x'll 12a,b...", "\x07bell", "a\x85b", "\u0151 \u0171", "\u6f22\u5b57"]:
        assert tokenizer.encode(text).tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids


def test_word_tokenizer_asks_the_model_once_for_the_new_words_of_many_texts():
    with open(token_files.default_tokenizer(), "rb") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    texts = ["One word, two words.", "", "\u6f22 whole", "  caf\xe9 don't,  one", "two one 12"]
    asked, model = [], tokenizer._model

    class Counted:
        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return model.encode_batch_fast(words, **options)

    tokenizer._model = Counted()
    for _ in range(2):
        assert [ids.tolist() for ids in tokenizer.encode_all(texts)] == [tokenizer.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) == 1


def test_full_blocks_are_one_frame(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "a b c d " * 100_000) for i in range(3)], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, token_files.default_tokenizer(), f"{scratch_dir}/frames")
    tokens = [r.tokens for r in spark.read.parquet(f"{scratch_dir}/frames").collect()]
    assert sum(tokens) == 3 * 400_001 and max(tokens) <= range_coder.FRAME_IDS


def test_range_coder_on_extreme_ids():
    rng = np.random.default_rng(1)
    most = range_coder.MOST_IDS
    rare = np.where(rng.random(300_000) < 1e-4, rng.integers(0, most, 300_000), 7)
    for ids, size in ((rare, most), (rng.integers(0, most, 50_000), most), (np.tile(rng.integers(0, 900, 300), 1000), 900), (np.zeros(5, int), 1)):
        assert (range_coder.decompress(range_coder.compress(ids, size)) == ids).all()


def test_benchmark_copies_are_found_and_others_left(spark, docs, empty):
    rng = random.Random(9)
    items = [" ".join("".join(rng.choices("klmnopqrst", k=6)) for _ in range(25)) + "." for _ in range(6)]
    own = items[1].split()
    own[3], own[9], own[15] = "other", "words", "here"
    planted = [(1000, f"before it {items[0]} after it"), (1001, " ".join(own)), (1002, " ".join(items[2].split()[:8]))]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, "")], "item_id long, text string")
    mixed = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(spark, mixed, benchmark).collect()}
    assert found == {(1000, 0), (1001, 1)}
    assert contamination.contaminated(spark, mixed, benchmark.limit(0)).count() == 0
    assert contamination.contaminated(spark, empty, benchmark).count() == 0


def test_benchmark_copies_that_many_texts_share_are_found(spark):
    """Frequent words of the copied item have little weight, those of the other items around it have much."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    shared, rare = words[:20], words[20:1020]
    items = [" ".join(shared), *(" ".join(rare[i:i + 20]) for i in range(0, 1000, 20))]
    texts = [" ".join([*rng.sample(rare, 20), *shared, *rng.sample(rare, 20)]) for _ in range(300)]
    texts += [" ".join(rng.choices(words[1020:], k=60)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(spark, docs, benchmark).collect()} == {(i, 0) for i in range(300)}


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(20_000)]
    items = [rng.choices(words, k=k) for k in (20, 700, 2500)]
    noise = [rng.choices(words, k=3000) for _ in range(40)]
    changed = [w if i % 10 else "changed" for i, w in enumerate(items[2])]
    texts = [*noise, *(noise[i][:777] + items[i] + noise[i][777:] for i in range(3)), changed, items[2][:1000]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in contamination.contaminated(spark, docs, benchmark).collect()}
    assert found.keys() == {(40, 0), (41, 1), (42, 2), (43, 2)}
    assert found[41, 1] == found[42, 2] == 1 and found[43, 2] >= 0.9


def test_shards_keep_their_law(docs, texts, empty):
    rows = sharding.shard_documents(docs, 5).collect()
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len(rows) == len(texts) and all(r.grown_shard in (r.shard, 5) for r in rows)
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 8, zlib.crc32((texts[r.doc_id] or "").encode())) for r in rows)
    assert sharding.shard_documents(empty).count() == 0


def test_repeated_passages_equal_brute_force(spark, docs, texts, empty):
    strings = [bytes(random.Random(i).choices(b"ab\xff", k=i % 9)) for i in range(30)]
    order = [strings[s][at:] for s, at in zip(*suffixes.suffix_order(strings))]
    assert order == sorted(order) and len(order) == sum(len(s) + 1 for s in strings)
    first: dict[bytes, int] = {}
    found = {r.doc_id: r.repeats for r in suffixes.remove_repeats(spark, docs).collect()}
    for i, text in enumerate((t or "").encode() for t in texts):
        gone = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - 49):
            if first.setdefault(text[at:at + 50], i) < i:
                gone[at:at + 50] = True
        assert found[i].kept == bytes(b for b, g in zip(text, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed) == (len(text), gone.sum())
    assert suffixes.remove_repeats(spark, empty).count() == 0


def test_languages_are_told_apart(spark, docs, empty):
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices("aeioulmn" if i % 2 else "krtszgie", k=4)) for _ in range(12)), "soft" if i % 2 else "hard") for i in range(200)]
    made = spark.createDataFrame([*rows, (900, None, "soft"), (901, "text", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(made.where("doc_id < 100"))
    assert all(r.lang_pred == r.lang for r in language.identify_languages(made.where("doc_id between 100 and 199"), model).collect())
    odd = {r.text: r for r in language.identify_languages(docs, model).collect()}
    assert odd[None].lang_pred == odd["!?"].lang_pred == "und" and odd["one"].lang_pred in ("soft", "hard")
    assert language.identify_languages(docs, language.fit_languages(empty)).select("lang_pred").distinct().count() == 1


def test_languages_that_differ_in_rare_letters_are_told_apart(spark):
    """Two made-up languages share 60 frequent signs and differ in one rare letter."""
    rng = random.Random(6)
    common = "abcdefghijklmnopqrstuvwxyz0123456789!#$%&()*+,-./:;<=>?@[]^_{|}~"
    rows = [(i, "".join(rng.choices(common, k=300)) + " " + "éè"[i % 2] * 3, "ab"[i % 2]) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(made.where("doc_id < 150"))
    # The probabilities of what can follow a text add up to at most its own.
    longer = sum(2.0 ** -model.code_lengths(b"ab" + bytes([x]))[0] for x in range(32, 256) if not 65 <= x <= 90)
    assert longer <= 2.0 ** -model.code_lengths(b"ab")[0] * 1.0001
    found = language.identify_languages(made.where("doc_id >= 150"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 48


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(2)
    made = rng.standard_normal((60, 8))
    made[20:40] = made[:20] + 0.18 * rng.standard_normal((20, 8))
    made[50:] = made[50]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    frame = spark.createDataFrame([*enumerate([v.tolist() for v in made] + odd)], "vec_id long, embedding array<double>")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark, frame).collect()}
    assert [found[i].n_links for i in range(66)] == [*(links.sum(axis=1) - 1), *[0] * 6]
    assert [found[i].component_id for i in range(60)] == components(60, lambda i, j: links[i, j])
    assert vectors.near_duplicate_vectors(spark, frame.limit(0)).count() == 0


def test_likelihood_counts_and_probabilities(spark, docs, texts, empty):
    learn = F.col("doc_id") % 3 != 0
    words = [[*WORD.findall((t or "").encode().lower()), None] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 3 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in likelihood.score_texts(spark, docs.withColumn("learn", learn)).collect()}
    for i, own in enumerate(words):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert likelihood.score_texts(spark, empty.withColumn("learn", learn)).count() == 0
    unlearned = likelihood.score_texts(spark, docs.withColumn("learn", F.lit(False))).collect()
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in unlearned)


def test_pipeline_keeps_unique_texts_without_an_id_of_their_own(spark, scratch_dir):
    rng = random.Random(3)
    a, b, c, d, item = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(5))
    docs = spark.createDataFrame([(1, a), (2, b), (2, c), (2, c), (None, d), (None, a), (None, item), (3, b), (2, item + " end")], "doc_id long, text string")
    once = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in once) == sorted([(1, a), (2, b), (2, c), (0, d), (2, item + " end")])
    folder = f"{scratch_dir}/unclear-ids"
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0, r.text) for r in clean) == sorted([(1, a), (2, b), (2, c), (0, d), (0, a), (3, b)])


def test_tokens_that_end_at_a_prefix_are_found_without_the_text_before():
    tokens = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"cab", b"bcab"]
    vocabulary = byte_bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    data, begun = b"abcabbcabcab", b""
    for end in range(1, len(data) + 1):
        begun, found = vocabulary.follow(begun + data[end - 1:end])
        assert found == sorted(((len(t), i) for i, t in enumerate(tokens) if data[:end].endswith(t)), reverse=True)
