"""Fast whole-text tokenising for Arrow tasks: 64-bit hashes of words and word windows.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ASCII capitals count as their small letters. Texts are
worked through in blocks of bytes cut between words, so memory beyond the hashes
themselves does not grow with the length of a text. Null texts hold no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 18
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32

# A word's hash is a polynomial over random byte values, modulo 2**64, then mixed.
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C1B
_WINDOW_FACTORS = np.random.default_rng(77).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII capitals made small."""
    return _LOWER.astype(np.uint8)[data]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  # one 64-bit hash per word
    bounds: np.ndarray  # text i holds words bounds[i] to bounds[i + 1]
    starts: np.ndarray  # first byte of each word in `data`
    ends: np.ndarray  # byte after each word
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # text i holds bytes offsets[i] to offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text in them; null as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hash_long(data: np.ndarray) -> int:
    """The polynomial hash of one word longer than a block."""
    total, power = 0, 1
    for at in range(0, len(data), _BLOCK):
        part = _BYTE_VALUES[data[at : at + _BLOCK]]
        total += int((part * _POWERS[: len(part)]).sum(dtype=np.uint64)) * power
        power = power * pow(_BASE, len(part), 2**64) % 2**64
    return total % 2**64


def split_words(texts: pa.Array) -> Words:
    """Find and hash every word of every text."""
    data, offsets = text_bytes(texts)
    hashes, starts, ends = [], [], []
    at = 0
    text_starts = np.unique(offsets)
    while at < len(data):
        stop = min(at + _BLOCK, len(data))
        block = data[at:stop]
        inside = ~_SPACES[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = text_starts[np.searchsorted(text_starts, at) : np.searchsorted(text_starts, stop)] - at
        first[cuts] = inside[cuts]
        begin = np.flatnonzero(first)
        closed = np.ones(len(block), bool)
        closed[:-1] = ~inside[1:] | first[1:]
        end = np.flatnonzero(inside & closed) + 1
        whole = stop == len(data) or not inside[-1] or stop in text_starts[np.searchsorted(text_starts, stop) :][:1]
        if not whole:  # the last word runs on: leave it to the next block
            if begin[-1] == 0:
                spaces = np.flatnonzero(_SPACES[data[stop : (limit := text_starts[np.searchsorted(text_starts, at + 1)])]])
                stop = stop + int(spaces[0]) if len(spaces) else int(limit)
                hashes.append(np.array([_hash_long(data[at:stop])], np.uint64))
                starts.append(np.array([at]))
                ends.append(np.array([stop]))
                at = stop
                continue
            stop = at + int(begin[-1])
            begin, end = begin[:-1], end[:-1]
        if len(begin):
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[block] * _POWERS[: len(block)], out=sums[1:])
            hashes.append((sums[end] - sums[begin]) * _INVERSES[begin])
            starts.append(begin + at)
            ends.append(end + at)
        at = stop
    joined = [np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((hashes, np.uint64), (starts, np.int64), (ends, np.int64))]
    return Words(mix(joined[0]), np.searchsorted(joined[1], offsets), joined[1], joined[2], data, offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of `size` neighbouring values; one result per starting place."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _WINDOW_FACTORS[k]
    return mix(total)


def run_hashes(hashes: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash runs of values of any lengths, by content alone."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes)))])
    inverses = _powers(pow(_BASE, -1, 2**64), len(hashes) + 1)
    return mix((sums[stops] - sums[begins]) * inverses[begins] + (stops - begins).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of `size` words inside one text, as (hashes, bounds per text).

    A text of fewer words gives its whole sequence as one shingle; one without
    words gives none.
    """
    counts = words.counts
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    out = np.zeros(bounds[-1], np.uint64)
    long = np.flatnonzero(counts >= size)
    if len(long):
        places = np.arange(per_text[long].sum()) + np.repeat(words.bounds[long] - np.concatenate([[0], np.cumsum(per_text[long])[:-1]]), per_text[long])
        out[np.repeat(counts >= size, per_text)] = window_hashes(words.hashes, size)[places]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        part = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        out[bounds[i]] = window_hashes(part, len(part))[0]
    return out, bounds


def parts(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[pa.Array]:
    """Cut an array of texts so that each part holds about `most_bytes`, or a single longer text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield texts.slice(at, stop - at)
        at = stop
