"""Words and rolling hashes of whole Arrow text columns, computed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit polynomials over random byte (or
word) codes, finished with a bit mixer; equal text gives equal hashes in
every process. Two different words share a hash with a chance of about one in
2^60, so counts over n distinct items stay exact while n is far below 2^30.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def span_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function that hashes ``codes[start:end]`` for every pair, independent of where the span lies."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=total[1:])
    back = powers(_INVERSE, len(codes) + 1)
    return lambda starts, ends: mix((total[ends] - total[starts]) * back[starts])


@dataclass
class Words:
    """The words of some texts: ``hashes[first[i]:first[i + 1]]`` belong to text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    hasher: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each; a null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at.astype(np.int64) - at[0]


def split_words(texts: pa.Array, lower: bool = False, separator: np.ndarray = _IS_SEPARATOR) -> Words:
    """Find and hash the words of each text. ``lower`` folds A-Z first."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hasher = span_hasher(_CODES[data])
    return Words(data, starts, ends, np.searchsorted(starts, at), hasher(starts, ends), hasher)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words of one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(len(words.hashes)) + size <= last)
    return start, span_hasher(words.hashes)(start, start + size)


def parts(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; one row may be longer."""
    if not batch.num_rows:
        return
    _, at = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
