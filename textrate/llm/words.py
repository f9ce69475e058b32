"""Vectorised hashing of the words of many texts at once, straight from Arrow's string buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: White space of the ASCII range: tab to carriage return, and the space.
SPACES = bytes(range(0x09, 0x0E)) + b" "
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_SLICE = 1 << 20


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes`` of all words; text ``i`` owns those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def kinds(separators: bytes, marks: bytes = b"") -> np.ndarray:
    """Class of each byte: 0 separates words, 2 for ``marks``, 1 for the rest; a change of class starts a word."""
    table = np.ones(256, np.uint8)
    table[list(marks)] = 2
    table[list(separators)] = 0
    return table


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _BASE)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, b, np.uint64)))) for b in (_BASE, inverse))


def text_slices(texts: pa.Array, size: int = _SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, bytes, offsets) for runs of texts of about ``size`` bytes; a longer text comes alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: bool = True) -> Words:
    """64-bit hashes of the words of one slice of texts, in order; ``fold`` lower-cases A to Z first."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    k = kind[data]
    starts = np.empty(len(k), bool)
    starts[0] = True
    np.not_equal(k[1:], k[:-1], out=starts[1:])
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts &= k > 0
    starts = np.flatnonzero(starts)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    power, inverse = _powers(_SLICE * 2 if len(data) <= _SLICE * 2 else 1 << (len(data) - 1).bit_length())
    values = _byte_values(fold)[data]
    values *= power[: len(data)]
    values[k == 0] = 0
    sums = np.add.reduceat(values, starts)
    return Words(mix(sums * inverse[starts]), first)
