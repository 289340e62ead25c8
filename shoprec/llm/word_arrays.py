"""Words of many texts as NumPy arrays.

Text operators that look at every word would spend most of their time making
Python strings. Here a batch of texts stays one UTF-8 buffer: a 256-entry table
says which bytes belong to words, and every word gets a 64-bit hash from prefix
sums over the buffer, so that sequences of words are compared as integers.
Matches that decide a result are confirmed on the words themselves where the
operator says so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

#: Words are runs of anything but the ASCII blanks (space, tab, line breaks).
BLANK_SEPARATED = np.ones(256, dtype=bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of digits, letters a-z and all characters outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_rng = np.random.default_rng(20210101)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SEQUENCE_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; a bijection."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of `texts` (null: empty) and the n + 1 offsets of the texts in them."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes from `starts` to `ends`."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, n)[starts])


class Words:
    """The words of a few texts: byte positions, hashes and bounds per text.

    Words `bounds[i]` to `bounds[i + 1]` belong to text i; word w spans the
    bytes `starts[w]` to `ends[w]` of `data`.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = BLANK_SEPARATED, lower: bool = False):
        data, self.offsets = text_buffer(texts)
        self.data = _LOWER[data] if lower else data
        inside = word_bytes[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return stretches(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for the n words from each position on; n - 1 fewer than `hashes`."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out *= _SEQUENCE_BASE
        out += hashes[j : j + count]
    return mix(out)


def shingle_sets(texts: pa.Array, n: int, lower: bool = True) -> list[np.ndarray]:
    """Each text's distinct n-word sequences as sorted hashes; a shorter text is one sequence."""
    words = Words(texts, lower=lower)
    hashes = words.hashes()
    windows = sequences(hashes, n)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(windows[a : b - n + 1]))
        else:
            out.append(sequences(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece take about CHUNK_BYTES or are a single one."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + CHUNK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
