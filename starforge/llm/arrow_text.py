"""Vectorised text helpers for functions that Spark runs on Arrow batches.

Texts are handled as UTF-8 bytes in numpy arrays, one document at a time, so
memory follows the longest document and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64

# Blank characters between words: space and U+0009 to U+000D.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

# Maps the bytes A-Z to a-z and leaves every other byte.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = U64(0x9E3779B97F4A7C15)
_POSITION_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(
    0, 2**63, 64, dtype=np.uint64) * U64(2) + U64(1)
# Keeps the first 0 to 8 bytes of a little-endian 64-bit number.
_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each string of a column without copying; a null counts as empty."""
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    known = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield values[offsets[i]:offsets[i + 1]] if known[i] else values[:0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_bounds(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edge = np.empty(len(in_word) + 1, dtype=bool)
    if len(in_word) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge[0], edge[-1] = in_word[0], in_word[-1]
    np.not_equal(in_word[1:], in_word[:-1], out=edge[1:-1])
    at = np.flatnonzero(edge)
    return at[::2], at[1::2]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each given run of one byte or more, read eight bytes at a time."""
    if len(starts) == 0:
        return np.empty(0, dtype=np.uint64)
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    eights = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    blocks = (lengths + 7) >> 3
    first = np.cumsum(blocks) - blocks
    nth = np.arange(int(blocks.sum())) - np.repeat(first, blocks)
    held = eights[np.repeat(starts, blocks) + 8 * nth]
    held &= _FIRST_BYTES[np.minimum(np.repeat(lengths, blocks) - 8 * nth, 8)]
    terms = mix(held + _BASE * (nth + 1).astype(np.uint64))
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; fewer words make one shingle, none makes none."""
    if len(words) == 0:
        return words
    size, own = min(size, len(words)), U64(min(size, len(words)))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _POSITION_CODES[k]
    return mix(total + own)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    held = np.sort(hashes)
    return held[np.concatenate(([True], held[1:] != held[:-1]))] if len(held) else held


def repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that stand in several of the given sets, in ascending order, and in how many.

    Empties the list, so that its arrays and their joined copy are the most memory held.
    """
    held = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    sets.clear()
    held.sort()
    found, n = np.unique(held[1:][held[1:] == held[:-1]], return_counts=True)
    return found, n + 1


def words_of(data: np.ndarray) -> np.ndarray:
    """Hashes of the blank-separated words, A-Z lower-cased."""
    starts, ends = word_bounds(~BLANK[data])
    return run_hashes(ASCII_LOWER[data], starts, ends)


def content_cuts(data: np.ndarray, mean: int, least: int) -> np.ndarray:
    """Ends of content-defined chunks, the end of the data included.

    A chunk ends where a rolling hash of the last eight bytes is zero in its
    upper bits, once per ``mean`` bytes on average, so equal passages are cut
    at the same places wherever they stand. Cuts closer than ``least`` bytes
    to the one before are skipped.
    """
    n = len(data)
    if n <= least + 8:
        return np.array([n] if n else [], dtype=np.int64)
    raw = np.ascontiguousarray(data)
    found = []
    for shift in range(8):
        rows = (n - shift) // 8
        window = raw[shift:shift + rows * 8].view(np.uint64)
        hit = np.flatnonzero((window * _BASE) >> U64(40) < U64((1 << 24) // mean))
        found.append(hit * 8 + shift + 8)
    cuts, last = [], 0
    for cut in np.sort(np.concatenate(found)).tolist():
        if cut - last >= least and cut < n:
            cuts.append(cut)
            last = cut
    return np.array([*cuts, n], dtype=np.int64)
