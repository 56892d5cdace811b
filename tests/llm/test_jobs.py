"""What the corpus jobs return for a small folder, compared with other libraries, plain loops and folds computed here."""

import base64
import glob
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import contamination, jobs, range_coder
from orderlens.session import shared_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_documents():
    """Two made-up languages that differ in their letters; every third text is junk of low quality."""
    rng = random.Random(11)
    rows = []
    for i in range(240):
        letters = "aeioulmn" if i % 2 else "krtszgie"
        words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(rng.randint(12, 60))]
        if i % 3 == 0:
            words = [f"{w}###" for w in words]
        rows.append((i, " ".join(words), "soft" if i % 2 else "hard", f"s{i % 4}"))
    passage = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
    rows += [(240, f"{rows[1][1]} {passage}", "soft", "s0"), (241, f"{passage} Été {rows[2][1]}", "hard", "s0"), (242, rows[4][1], "hard", None)]
    return [*rows, (243, None, None, "s1"), (244, "", "soft", None), (245, " ?! ", "soft", "s2")]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(0, rows[7][1])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_tokens_equal_those_of_tiktoken(spark, folder, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(jobs.document_tokens(spark, folder))
    for doc_id, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        assert tuple(found[doc_id]) == (doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                        hashlib.sha256((text or "").encode()).hexdigest())


def test_quality_of_documents_that_were_held_out(spark, folder, rows):
    found = by_id(jobs.document_quality(spark, folder))
    assert len(found) == len(rows)
    for doc_id, row in found.items():
        assert row["held_out"] == (fold(doc_id, 5) == 0)
        assert row["predicted"] == int(row["score"] >= 0.3) and 0 <= row["score"] <= 1
    assert all((found[i]["score"] > 0.5) == (i % 3 != 0) for i in range(240) if fold(i, 5) == 0)


def test_languages_of_documents_that_were_held_out(spark, folder, rows):
    found = by_id(jobs.document_languages(spark, folder))
    assert all(row["held_out"] == (fold(doc_id, 4) == 2) for doc_id, row in found.items())
    assert all(found[i]["lang_pred"] == ("soft" if i % 2 else "hard") for i in range(240) if fold(i, 4) == 2)
    assert {found[i]["lang_pred"] for i in (243, 244, 245)} == {"und"}


def test_likelihood_holds_a_fold_out(spark, folder, rows):
    found = by_id(jobs.document_likelihoods(spark, folder))
    assert all(row["held_out"] == (fold(doc_id, 7) == 2) for doc_id, row in found.items())
    assert {r["train_tokens"] for r in found.values()} == {sum(len((t or "").split()) + 1 for i, t, *_ in rows if fold(i, 7) != 2)}


def test_repeated_passages_equal_a_plain_loop(spark, folder, rows):
    found, first = by_id(jobs.repeated_passages(spark, folder)), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], doc_id) < doc_id:
                gone[at:at + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(gone[i] and not gone[i + 1] for i in range(len(data)))
        assert tuple(found[doc_id]) == (doc_id, len(data), gone.sum(), spans, hashlib.sha256(kept).hexdigest())
    assert found[241]["n_removed"] and found[242]["n_removed"] == found[242]["n_bytes"]


def test_token_files_equal_the_tokenizers_library(spark, folder, rows, scratch_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(jobs.document_token_files(spark, folder, f"{scratch_dir}/tokens")), 0
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_shards_follow_the_published_jump_loop(spark, folder):
    found = by_id(jobs.document_shards(spark, folder))
    keys = spark.createDataFrame([(i,) for i in found], "doc_id long")
    draws = {(r["doc_id"], r["at"]): r["draw"] for r in keys.join(spark.range(25).withColumnRenamed("id", "at")).select(
        "doc_id", "at", F.xxhash64("doc_id", "at").alias("draw")).collect()}
    for doc_id, row in found.items():
        for shards, shard in ((24, row["shard"]), (25, row["grown_shard"])):
            at = following = 0
            while following < shards:
                at = following
                following = int((at + 1) * float(1 << 31) / (((draws[doc_id, at] % (1 << 64)) >> 33) + 1))
            assert at == shard


def test_repetitive_ids_come_back():
    """Both context guesses are nearly always right here, and then a rare id follows."""
    rng = np.random.default_rng(0)
    ids = np.tile(rng.integers(0, 49_408, 7), 60_000)
    at = rng.integers(0, len(ids), 300)
    ids[at] = rng.integers(0, 49_408, len(at))
    block = range_coder.compress(ids, 49_408)
    assert (range_coder.decompress(block) == ids).all() and len(block) < len(ids) / 8
    for size, vocabulary in ((0, 1), (1, 1), (255, 2), (5000, 1 << 22), (range_coder.FRAME_IDS + 77, 300)):
        ids = np.minimum(rng.geometric(0.3, size) - 1, vocabulary - 1)
        assert (range_coder.decompress(range_coder.compress(ids, vocabulary)) == ids).all()
    with pytest.raises(ValueError):
        range_coder.compress(np.array([5]), 5)


def test_contexts_save_more_than_frequencies():
    rng = np.random.default_rng(1)
    follow = rng.integers(0, 1000, (1000, 4))
    ids = [0]
    for pick in rng.integers(0, 4, 200_000).tolist():
        ids.append(int(follow[ids[-1], pick]))
    share = np.bincount(ids) / len(ids)
    by_frequency = -(share[share > 0] * np.log2(share[share > 0])).sum() * len(ids) / 8
    assert len(range_coder.compress(np.array(ids), 1000)) < 0.5 * by_frequency


def test_short_benchmark_items_are_found_word_for_word_only(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(25)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(100)]
    items = [" ".join(rng.choices(words, k=k)) for k in (1, 3, 5, 8, 11) for _ in range(8)]
    texts += [f"{texts[i]}. {item}, {texts[i + 1]}" for i, item in enumerate(items)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(spark, docs, benchmark).collect()}
    plain = [f" {t.replace('.', ' ').replace(',', ' ')} ".replace("  ", " ") for t in texts]
    assert found == {(d, i) for d, text in enumerate(plain) for i, item in enumerate(items) if f" {item} " in text}


def test_pipeline_stages_keep_extra_columns(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "*", F.lit("a").alias("repeats"), F.lit(2).alias("quality_score"), F.col("doc_id").alias("_number"), F.lit(None).cast("string").alias("row"))
    good = corpus_pipeline.keep_good_text(spark, docs, folder)
    once = corpus_pipeline.keep_one_of_each(spark, good, folder)
    cut = corpus_pipeline.drop_repeated_passages(spark, once, folder)
    clean = corpus_pipeline.drop_benchmark_copies(spark, cut, folder)
    for frame in (good, once, cut, clean):
        assert frame.columns == docs.columns
    found = by_id(clean)
    assert all((r["repeats"], r["quality_score"], r["_number"], r["row"]) == ("a", 2, i, None) for i, r in found.items())
    # Junk goes, of two equal texts the first stays, and so does all but the benchmark item.
    assert {i for i in range(240) if i % 3 and i != 7} == {i for i in found if i < 240}
    assert 242 not in found
    first, second = found[240]["text"], found[241]["text"]
    assert first.strip() in rows[240][1] and "Été" in second and len(second) < 60 and found[241]["n_chars"] == len(second)


def test_whole_pipeline_returns_tokens_and_leaves_one_table(spark, folder):
    before = set(glob.glob(f"{shared_dir(spark)}/*/*"))
    got = by_id(corpus_pipeline.run(spark, folder))
    assert 7 not in got and 1 in got and len(got[1]["token_ids"]) > 10
    left = set(glob.glob(f"{shared_dir(spark)}/*/*")) - before
    assert [path.rsplit("-", 1)[1] for path in left] == ["stage3"]
