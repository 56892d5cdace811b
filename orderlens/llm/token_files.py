"""Token ids of a corpus in compressed files, and the way back from the files to documents.

A token file is a Parquet table with one row per block. A block holds whole
documents: their ids in ``doc_ids``, their numbers of tokens in ``lengths``, and
all their token ids in ``payload``, coded by ``range_coder`` on its own. Files
and blocks follow each other in ascending doc_id order.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.range_coder import FRAME_IDS, compress, decompress

END_ID = 1
#: A block has so many tokens at most, unless a single document has more. So it is one frame of the coder.
BLOCK_TOKENS = FRAME_IDS
#: Bytes of texts that are tokenized at a time.
SLICE_BYTES = 1 << 23
#: A worker forgets the words, or the chunks between blanks, whose tokens it knows when they are more than this.
REMEMBERED = 750_000
_BLOCKS = "part int, block int, tokens long, doc_ids array<long>, lengths array<long>, payload binary"


class _Sequences:
    """Numbers for strings, and a sequence of tokens for every number, all in flat arrays."""

    def __init__(self):
        self._numbers = defaultdict(count().__next__)
        self._ends, self._tokens = array("q", [0]), array("i")

    def __len__(self) -> int:
        return len(self._numbers)

    def number(self, strings: list[str]) -> np.ndarray:
        """The numbers of strings; those not met before get the next ones."""
        return np.fromiter(map(self._numbers.__getitem__, strings), dtype=np.int64, count=len(strings))

    def unknown(self) -> list[str]:
        """The strings that have a number but no tokens yet, in the order of their numbers."""
        return list(islice(reversed(self._numbers), len(self._numbers) + 1 - len(self._ends)))[::-1]

    def learn(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Take the tokens of all unknown strings, one after the other."""
        self._ends.frombytes((self._ends[-1] + np.cumsum(lengths, dtype=np.int64)).tobytes())
        self._tokens.frombytes(tokens.astype(np.int32).tobytes())

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens behind some numbers, one after the other, and how many each has."""
        ends, tokens = np.frombuffer(self._ends, dtype=np.int64), np.frombuffer(self._tokens, dtype=np.int32)
        starts = ends[numbers]
        lengths = ends[numbers + 1] - starts
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        at += np.arange(len(at))
        return tokens.take(at), lengths


class WordTokenizer:
    """The ids that the tokenizers library gives texts, with the tokens of known words remembered.

    The tokenizer file lower-cases texts, drops white space, encodes every word on
    its own and marks its last token. So a word has the same tokens wherever it
    stands, and so has a chunk, the words between two white spaces. The chunks of many
    texts are told apart at a time, and the library gets all words that are new.
    Texts with characters beyond the Latin blocks, control characters or the
    beginning of a special token go through the library as a whole.
    """
    _strange = regex.compile(r"[^\t-\r\x20-\x7e\xa0-įı-ɏ]").search
    _LATIN = bytes([*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA0, 0x100)])
    _split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n").findall

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_buffer(content)
        self.size = self.library.get_vocab_size()
        # The same model for words that are split and lower-cased already, with a blank between them.
        self._model = Tokenizer(self.library.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        suffix = self.library.model.end_of_word_suffix
        self._last = np.zeros(self.size, dtype=bool)
        self._last[[number for token, number in self.library.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._chunks, self._words = _Sequences(), _Sequences()

    def _unusual(self, text: str) -> bool:
        try:
            strange = text.encode("latin-1").translate(None, self._LATIN)
        except UnicodeEncodeError:
            strange = self._strange(text)
        return bool(strange) or "<|" in text

    def _learn_words(self) -> None:
        words = self._words.unknown()
        if not words:
            return
        # The model knows words as bytes that are spelled in printable characters, a blank as Ġ.
        spelled = self._bytes.pre_tokenize_str(" ".join(words))[0][0].replace("Ġ", " ")
        ids = np.array(self._model.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, dtype=np.int32)
        lengths = np.diff(np.flatnonzero(self._last[ids]), prepend=-1)
        if len(lengths) != len(words):
            raise ValueError("the tokenizer doesn't mark the last token of every word")
        self._words.learn(ids, lengths)

    def _learn_chunks(self) -> None:
        chunks = self._chunks.unknown()
        if not chunks:
            return
        pieces = self._split("\n".join(chunks))
        breaks = np.array([i for i, piece in enumerate(pieces) if piece == "\n"], dtype=np.int64)
        numbers = self._words.number([piece for piece in pieces if piece != "\n"])
        self._learn_words()
        ids, lengths = self._words.look_up(numbers)
        ends = np.append(breaks - np.arange(len(breaks)), len(numbers))
        self._chunks.learn(ids, np.diff(np.append(0, np.cumsum(lengths))[ends], prepend=0))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        self._chunks, self._words = (_Sequences() if len(known) > REMEMBERED else known for known in (self._chunks, self._words))
        whole = [i for i, text in enumerate(texts) if self._unusual(text)]
        usual = pa.array(texts, pa.large_string())
        if whole:
            unusual = set(whole)
            usual = pa.array(["" if i in unusual else text for i, text in enumerate(texts)], pa.large_string())
        split = pc.utf8_split_whitespace(pc.utf8_lower(usual))
        found = split.flatten().dictionary_encode()
        numbers = self._chunks.number(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        self._learn_chunks()
        ids, lengths = self._chunks.look_up(numbers[found.indices.to_numpy()])
        ends = np.append(0, np.cumsum(lengths))[split.offsets.to_numpy()[1:]]
        encoded = np.split(ids, ends[:-1]) if texts else []
        for i in whole:
            encoded[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, dtype=np.int32)
        return encoded

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def _tokenizer(content: bytes) -> WordTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    return WordTokenizer(content)


def write_token_files(docs: DataFrame, tokenizer_path: str, out: str, end_id: int = END_ID) -> None:
    """Encode whole texts and write them to ``out`` in ascending doc_id order.

    ``docs`` needs ``doc_id`` and ``text``; null counts as an empty text, and a
    missing doc_id comes first. ``end_id`` follows the ids of every document.
    Rows are dealt to tasks by ranges of doc_id; each task codes its own blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches):
        tokenizer, part, block = _tokenizer(shared.value), TaskContext.get().partitionId(), 0
        ids, pieces, held = [], [], 0

        def closed():
            tokens = np.concatenate(pieces)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "tokens": len(tokens), "doc_ids": ids, "lengths": [len(p) for p in pieces],
                "payload": compress(tokens, max(tokenizer.size, end_id + 1))}], schema=_SCHEMA)

        for batch in batches:
            rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            encoded = (found for at in range(0, batch.num_rows, rows)
                       for found in tokenizer.encode_all([text or "" for text in batch.column("text").slice(at, rows).to_pylist()]))
            for name, found in zip(batch.column("doc_id").to_pylist(), encoded):
                if pieces and held + len(found) + 1 > BLOCK_TOKENS:
                    yield closed()
                    ids, pieces, held, block = [], [], 0, block + 1
                ids.append(name), pieces.append(np.append(found, np.int32(end_id)))
                held += len(pieces[-1])
        if pieces:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _BLOCKS).write.parquet(out))


_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from token files: ``doc_id, start, token_ids``.

    ``start`` is the number of ids in all documents before this one. A damaged
    block fails the job.
    """
    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(decompress(row["payload"]), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths), ids], names=["doc_id", "start", "token_ids"])

    return _placed_blocks(spark, path).mapInArrow(decode, "doc_id long, start long, token_ids array<int>")


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """All blocks with ``first``, the number of ids in the blocks before them."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", "tokens")
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("all"))
    before = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    inside = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    firsts = sizes.withColumn("inside", inside).join(before, "part").select(
        "part", "block", (F.col("before") + F.col("inside")).alias("first"))
    return blocks.join(firsts, ["part", "block"])


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """What token files hold, per document: ``doc_id, start, n_tokens, ids_crc32``."""
    def check(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = decompress(row["payload"]).astype("<u4"), np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed_blocks(spark, path).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
