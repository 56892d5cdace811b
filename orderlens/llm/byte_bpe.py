"""Byte-level BPE by dynamic programming over prefixes.

The tokens of a byte string end, at every prefix, with one token that is fixed
by the prefix alone. Storing that last token per prefix gives the whole
encoding by walking back, lets text be appended without encoding anything again,
and limits an edit to the prefixes behind it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose tokens a worker remembers; the memory is emptied when full.
REMEMBERED_PIECES = 300_000
#: Pairs of neighbouring tokens for which a worker remembers whether they stay apart.
REMEMBERED_PAIRS = 300_000
#: Ends of texts for which a worker remembers the tokens that they end with.
REMEMBERED_ENDS = 300_000


def read_ranks(lines) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 token and id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PrefixEncoding:
    """The tokens of a growing byte string: ``last[i]`` is the last token of its first i bytes."""

    def __init__(self, vocabulary: "Vocabulary", data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays valid."""
        data = self.data = self.data + more
        last, fits, follow = self.last, self.vocabulary.fits, self.vocabulary.follow
        begun, _ = follow(data[max(0, len(last) - 1 - self.vocabulary.longest):len(last) - 1])
        for end in range(len(last), len(data) + 1):
            begun, found = follow(begun + data[end - 1:end])
            for length, token in found:
                if length == end or fits(last[end - length], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {data[end - 1]}")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``data[start:end]``, encoding only from ``start`` on."""
        rest = self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(new + rest)

    def ids(self) -> list[int]:
        found, end, last, tokens = [], len(self.data), self.last, self.vocabulary.tokens
        while end:
            found.append(last[end])
            end -= len(tokens[last[end]])
        return found[::-1]


class Vocabulary:
    """Ranks of byte tokens. The lower the rank of a joined token, the earlier it is merged."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.beginnings = {token[:i] for token in ranks for i in range(len(token) + 1)}
        self.follow = lru_cache(maxsize=REMEMBERED_ENDS)(self._follow)
        self.pieces = regex.compile(pattern).findall
        self.fits = lru_cache(maxsize=REMEMBERED_PAIRS)(self._fits)
        self._left_edges = lru_cache(maxsize=None)(lambda token: self._edges(token, 0))
        self._right_edges = lru_cache(maxsize=None)(lambda token: self._edges(token, 1))
        self._known: dict[str, list[int]] = {}
        self.decimals = {rank: str(rank) for rank in self.tokens}

    def _follow(self, seen: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """The longest end of ``seen`` that a token begins with, and all tokens that ``seen`` ends with.

        The tokens come with their lengths, longest first. With the next byte added, the
        returned end is all that must be known of the text to find the next tokens.
        """
        while seen and seen not in self.beginnings:
            seen = seen[1:]
        ends = ((len(seen) - i, self.ranks.get(seen[i:])) for i in range(len(seen)))
        return seen, [(length, token) for length, token in ends if token is not None]

    def merge(self, data: bytes, below: int = 1 << 60) -> list[int]:
        """Tokens by joining the lowest-ranked neighbours, as long as their rank is under ``below``."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _edges(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of a token while it was merged, last first.

        ``side`` is 0 for the left edge and 1 for the right one. Each comes with
        the rank of the merge that ended it; the token itself never ends.
        """
        found, ended = [], float("inf")
        while True:
            found.append((token, ended))
            parts = self.merge(self.tokens[token], token)
            if len(parts) < 2:
                return found
            token, ended = parts[-side], token

    def _fits(self, left: int, right: int) -> bool:
        """True if two tokens stay apart when their bytes are encoded together.

        They don't if two tokens that met at the border at some time had a merge
        that came before the next merge of either. Of equal merges the one
        further left comes first.
        """
        ranks, tokens = self.ranks, self.tokens
        ours, theirs = self._right_edges(left), self._left_edges(right)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ours[i], theirs[j]
            joined = ranks.get(tokens[a] + tokens[b])
            if joined is not None and joined < a_ends and joined <= b_ends:
                return False
            more_a, more_b = i + 1 < len(ours), j + 1 < len(theirs)
            if more_a and (a >= b or not more_b):
                i += 1
            elif more_b:
                j += 1
            else:
                return True

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without special tokens."""
        known, ids = self._known, []
        for piece in self.pieces(text):
            found = known.get(piece)
            if found is None:
                found = PrefixEncoding(self, piece.encode()).ids()
                if len(known) >= REMEMBERED_PIECES:
                    known.clear()
                if len(piece) <= 64:
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    """One vocabulary per worker process, kept between tasks."""
    return Vocabulary(read_ranks(content.splitlines()))


def _shared_ranks(docs: DataFrame, ranks_path: str):
    """The rank file's content (about 1 MB), read on the driver and sent to every executor once."""
    with open(ranks_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of ``docs`` with ``token_ids``, the ids of the whole text (none for null)."""
    shared = _shared_ranks(docs, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        return pa.array([vocabulary.encode(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(F.col("text").cast("string")))


def decode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of ``docs`` with ``decoded``, the bytes that ``token_ids`` stand for."""
    shared = _shared_ranks(docs, ranks_path)

    def decode(ids: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        return pa.array([vocabulary.decode(x or []) for x in ids.to_pylist()], pa.binary())

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")(F.col("token_ids")))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text, decode its ids again, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` per row: digests of
    the decimal ids joined by commas and of the decoded bytes. Null counts as an
    empty text. Both steps run in the task that reads the text, so neither texts
    nor ids move.
    """
    shared = _shared_ranks(docs, ranks_path)
    kind = pa.struct([("n", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])

    def digest(texts: pa.Array) -> pa.Array:
        vocabulary, rows = _vocabulary(shared.value), []
        for text in texts.to_pylist():
            ids = vocabulary.encode(text or "")
            rows.append({"n": len(ids), "ids": hashlib.sha256(",".join(map(vocabulary.decimals.__getitem__, ids)).encode()).hexdigest(),
                         "decoded": hashlib.sha256(vocabulary.decode(ids)).hexdigest()})
        return pa.array(rows, kind)

    found = F.arrow_udf(digest, "n long, ids string, decoded string")(F.col("text").cast("string"))
    return docs.select("doc_id", found.alias("d")).select(
        "doc_id", F.col("d.n").alias("n_tokens"), F.col("d.ids").alias("ids_sha256"), F.col("d.decoded").alias("decoded_sha256"))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
