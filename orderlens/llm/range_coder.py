"""Compression of token ids by an adaptive context-mixing range coder.

Ids are coded in frames, each on its own: all statistics start afresh, and a
checksum covers the ids. The ids of a frame are cut into equal lanes that advance
together, one id per lane and step, so that every step is a few array operations.
The lanes share their statistics, which both sides rebuild from the ids of earlier
steps whenever the number of steps has doubled.

Three predictions divide the range of the next id, in whole units. All ids seen
after the one before it (order 1) get a unit for each time they were. New followers
get a unit for each distinct one so far, and are then coded by the frequencies of all
ids (order 0). The id that most often followed the two ids before it (order 2) gets
as many units on top as such predictions have earned so far.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_U64 = np.uint64
_LOW = _U64(1 << 32)
_HEADER = struct.Struct("<4sIIIII")
_MAGIC = b"TOK4"
LANES = 4096
#: Ids of one frame at most, and the largest vocabulary; with these, a range has less than 2**30 units.
FRAME_IDS, MOST_IDS = 1 << 20, 1 << 22
#: Bits of an id, or of the number after the last id, which stands for none.
_BITS = 23
_ID = (1 << _BITS) - 1
_RUN_ID, _COUNT = (1 << 22) - 1, (1 << 21) - 1
_PAIRS = 1 << 18
_LEVELS = 16
#: Steps whose intervals are found at a time, few enough for the processor's cache.
_STRIP = 16


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return starts, np.diff(starts, append=len(values))


class _Predictor:
    """What both coder and decoder know from the steps before."""

    def __init__(self, lanes: int, size: int):
        self.size, self.known = size, 0
        self.grid = [np.full(lanes, size), np.full(lanes, size)]
        self.counts = np.ones(size, dtype=np.int64)
        self.followers, self.pairs = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.total = np.zeros(size + 1, dtype=np.int64)
        # How often guesses of each level were wrong and right.
        self.earned = np.tile([[3], [1]], (1, _LEVELS))
        self._build()

    def due(self, step: int) -> bool:
        return step >= max(1, 2 * self.known)

    def refresh(self, rows: np.ndarray) -> None:
        """Take the ids of the latest steps, one row each, into the statistics."""
        past = np.concatenate([self.grid, rows])
        before, last, ids = past[:-2].ravel(), past[1:-1].ravel(), rows.ravel()
        slot = self._slot(before, last)
        guess = self.guesses.take(slot)
        self.earned += np.bincount((guess >> _BITS) + _LEVELS * (guess & _ID == ids), minlength=2 * _LEVELS).reshape(2, _LEVELS)
        self.counts += 4 * np.bincount(ids, minlength=self.size)
        self.total += np.bincount(last, minlength=self.size + 1)
        self.followers = np.sort(np.concatenate([self.followers, last << _BITS | ids]))
        self.pairs = np.sort(np.concatenate([self.pairs, slot << _BITS | ids]))
        self.grid, self.known = past[-2:], self.known + len(rows)
        self._build()

    def _build(self) -> None:
        self.below, self.all = np.cumsum(self.counts) - self.counts, _U64(self.counts.sum())
        self.ranked = self.places = None
        start, length = _runs(self.followers)
        self.key = self.followers[start]
        self.runs = start << 43 | length << 22 | self.key & _ID
        # Per context: where its followers begin, how many they are, and the units for new ones.
        distinct = np.bincount(self.key >> _BITS, minlength=self.size + 1)
        self.contexts = np.cumsum(self.total) - self.total << 42 | self.total << 21 | np.maximum(distinct, 1)
        # The most frequent follower of each pair, below a level that says how clear the case is.
        starts, lengths = _runs(self.pairs)
        found = self.pairs[starts]
        slot = found >> _BITS
        groups, sizes = _runs(slot)
        self.guesses = np.full(_PAIRS, self.size, dtype=np.int32)
        if len(groups):
            most = np.maximum.reduceat(lengths << _BITS | found & _ID, groups)
            often = most >> _BITS
            level = 1 + np.minimum(np.frexp(often)[1] - 1, 4) + 5 * np.where(sizes == 1, 2, 2 * often > np.add.reduceat(lengths, groups))
            self.guesses[slot[groups]] = level << _BITS | most & _ID
        rate = self.earned[1] / self.earned.sum(axis=0)
        # Weak guesses are left to the followers; the strongest leave 1/64 to everything else.
        self.odds = np.where(rate > 0.3, 64 * np.minimum(rate / np.maximum(1 - rate, 1 / 64), 63), 0).astype(np.int64)
        self.odds[0] = 0

    def _slot(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (before * 0x9E3779B1 + last * 0x85EBCA6B >> 7) & (_PAIRS - 1)

    def divide(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The guesses and their units, where the followers of ``last`` begin, their units and those of new ones."""
        guess, context = self.guesses.take(self._slot(before, last)), self.contexts.take(last)
        old, new = context >> 21 & _COUNT, context & _COUNT
        return guess & _ID, (old + new) * self.odds.take(guess >> _BITS) >> 6, context >> 42, old, new

    def find_follower(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids at some places among all followers, with the start and length of their runs."""
        if not len(self.runs):
            return np.zeros_like(at), np.zeros_like(at), np.zeros_like(at)
        if self.places is None:
            self.places = np.repeat(np.arange(len(self.runs), dtype=np.int32), self.runs >> 22 & _COUNT)
        run = self.runs.take(self.places.take(at, mode="clip"))
        return run & _RUN_ID, run >> 43, run >> 22 & _COUNT

    def by_frequency(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.below.take(ids), self.counts.take(ids)

    def find_by_frequency(self, place: np.ndarray) -> np.ndarray:
        if self.ranked is None:
            self.ranked = np.repeat(np.arange(self.size, dtype=np.int32), self.counts)
        return self.ranked.take(place).astype(np.int64)

    def intervals(self, past: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and width of the intervals of all ids of some steps, their whole ranges, and which need their frequency too.

        ``past`` has the two steps before them on top.
        """
        before, last, ids = past[:-2].ravel(), past[1:-1].ravel(), past[2:].ravel()
        guess, two, first, old, width = self.divide(before, last)
        start, whole, new = two + old, two + old + width, np.ones(len(ids), dtype=bool)
        if len(self.key):
            # Sorted questions are answered much faster; each carries its place in the low bits.
            asked = np.sort((last << _BITS | ids) << 16 | np.arange(len(ids)))
            key, place = asked >> 16, asked & 0xFFFF
            at = np.searchsorted(self.key, key)
            right = np.flatnonzero(self.key.take(at, mode="clip") == key)
            at, place = at[right], place[right]
            run = self.runs[at]
            width[place] = run >> 22 & _COUNT
            start[place] = two[place] + (run >> 43) - first[place]
            new[place] = False
        sure = np.flatnonzero((guess == ids) & (two > 0))
        start[sure], width[sure], new[sure] = 0, two[sure], False
        return tuple(x.reshape(-1, past.shape[1]) for x in (start.view(_U64), width.view(_U64), whole.view(_U64), new))


class _Writer:
    def __init__(self, lanes: int, steps: int):
        self.low, self.span = np.zeros(lanes, dtype=_U64), np.full(lanes, (1 << 64) - 1, dtype=_U64)
        self.words, self.filled = np.zeros((2 * steps + 2, lanes), dtype=np.uint32), np.zeros(lanes, dtype=np.int64)

    def put(self, start: np.ndarray, width: np.ndarray, whole: np.ndarray, some: np.ndarray | None = None) -> None:
        """Narrow all lanes, or some, down to an interval each."""
        low, span = (self.low, self.span) if some is None else (self.low[some], self.span[some])
        unit = span // whole
        moved = start * unit
        low, span = low + moved, unit * width
        over = np.flatnonzero(low < moved)
        if len(over):  # the sum ran over: carry one into the words written before
            over = over if some is None else some[over]
            place = self.filled[over] - 1
            while len(over):
                self.words[place, over] += np.uint32(1)
                again = self.words[place, over] == 0
                over, place = over[again], place[again] - 1
        short = np.flatnonzero(span < _LOW)
        full, rest = short if some is None else some[short], low[short]
        at = self.filled[full]
        self.words[at, full] = rest >> _U64(32)
        self.filled[full] = at + 1
        low[short] = rest << _U64(32)
        span[short] <<= _U64(32)
        if some is None:
            self.low, self.span = low, span
        else:
            self.low[some], self.span[some] = low, span

    def close(self) -> tuple[np.ndarray, np.ndarray]:
        for part in (self.low >> _U64(32), self.low & (_LOW - _U64(1))):
            self.words[self.filled, np.arange(len(self.low))] = part
            self.filled += 1
        words = self.words[:self.filled.max()].T
        return self.filled, words[np.arange(words.shape[1]) < self.filled[:, None]]


class _Reader:
    def __init__(self, filled: np.ndarray, words: np.ndarray):
        self.words = words
        self.at = np.cumsum(filled) - filled
        self.value = words[self.at].astype(_U64) << _U64(32) | words[self.at + 1]
        self.at += 2
        self.span = np.full(len(filled), (1 << 64) - 1, dtype=_U64)

    def take(self, find, whole: np.ndarray | np.uint64, some: np.ndarray | None = None) -> np.ndarray:
        """The ids of all lanes, or some; ``find`` gives them with their intervals for places in the whole range."""
        value, span = (self.value, self.span) if some is None else (self.value[some], self.span[some])
        unit = span // whole
        ids, start, width = find(np.minimum(value // unit, whole - _U64(1)).view(np.int64))
        value, span = value - start.view(_U64) * unit, unit * width.view(_U64)
        short = np.flatnonzero(span < _LOW)
        full = short if some is None else some[short]
        at = self.at[full]
        value[short] = value[short] << _U64(32) | self.words.take(at, mode="clip")
        span[short] <<= _U64(32)
        self.at[full] = at + 1
        if some is None:
            self.value, self.span = value, span
        else:
            self.value[some], self.span[some] = value, span
        return ids


def _compress_frame(ids: np.ndarray, size: int) -> bytes:
    lanes = max(1, len(ids) // 256)
    if lanes > 64:  # steps that begin at odd addresses take longer
        lanes = min(LANES, -(-lanes // 64) * 64)
    steps = -(-len(ids) // lanes)
    flat = np.zeros(lanes * steps, dtype=np.int64)
    flat[:len(ids)] = ids
    grid = np.full((steps + 2, lanes), size)
    grid[2:] = flat.reshape(lanes, steps).T
    known, writer, step = _Predictor(lanes, size), _Writer(lanes, steps), 0
    while step < steps:
        if step and known.due(step):
            known.refresh(grid[known.known + 2:step + 2])
        end = step + 1
        while end < min(steps, step + _STRIP) and not known.due(end):
            end += 1
        for row, start, width, whole, new in zip(grid[step + 2:end + 2], *known.intervals(grid[step:end + 2])):
            writer.put(start, width, whole)
            new = np.flatnonzero(new)
            if len(new):
                low, count = known.by_frequency(row[new])
                writer.put(low.view(_U64), count.view(_U64), known.all, new)
        step = end
    filled, words = writer.close()
    return (_HEADER.pack(_MAGIC, len(ids), size, lanes, len(words), zlib.crc32(ids.astype("<u4").tobytes()))
            + filled.astype("<u4").tobytes() + words.astype("<u4").tobytes())


def _decompress_frame(count: int, size: int, filled: np.ndarray, words: np.ndarray) -> np.ndarray:
    lanes = len(filled)
    steps = -(-count // lanes)
    known, reader = _Predictor(lanes, size), _Reader(filled, words)
    grid = np.full((steps + 2, lanes), size)

    def by_context(place):
        """Ids that are new after the one before them are left to ``by_frequency``."""
        nonlocal new
        rank = place - two
        ids, start, width = known.find_follower(first + rank)
        start += two - first
        sure, new = np.flatnonzero(rank < 0), np.flatnonzero(rank >= old)
        ids[sure], start[sure], width[sure] = guess[sure], 0, two[sure]
        start[new], width[new] = two[new] + old[new], fresh[new]
        return ids, start, width

    def by_frequency(place):
        ids = known.find_by_frequency(place)
        return ids, *known.by_frequency(ids)

    new = None
    for step in range(steps):
        if step and known.due(step):
            known.refresh(grid[known.known + 2:step + 2])
        last = grid[step + 1]
        guess, two, first, old, fresh = known.divide(grid[step], last)
        ids = reader.take(by_context, (two + old + fresh).view(_U64))
        if len(new):
            ids[new] = reader.take(by_frequency, known.all, new)
        grid[step + 2] = ids
    return grid[2:].T.ravel()[:count]


def compress(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids, each from 0 to below ``vocabulary``, as one block."""
    ids = np.asarray(ids, dtype=np.int64)
    if not 0 < vocabulary <= MOST_IDS:
        raise ValueError(f"the vocabulary must have 1 to {MOST_IDS} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary:
        raise ValueError("an id is not in the vocabulary")
    return b"".join(_compress_frame(ids[at:at + FRAME_IDS], vocabulary) for at in range(0, len(ids), FRAME_IDS))


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    found, at = [np.zeros(0, dtype=np.int64)], 0
    while at < len(block):
        magic, count, size, lanes, length, checksum = _HEADER.unpack_from(block, at)
        if magic != _MAGIC:
            raise ValueError("not a block of token ids")
        at += _HEADER.size
        numbers = np.frombuffer(block, "<u4", lanes + length, at)
        at += 4 * (lanes + length)
        ids = _decompress_frame(count, size, numbers[:lanes].astype(np.int64), numbers[lanes:])
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("the checksum of a block of token ids doesn't match")
        found.append(ids)
    return np.concatenate(found)
