"""Vectorised word splitting and hashing of Arrow text columns.

A text column is one UTF-8 byte buffer plus the offset of each text, so words
are found and hashed for thousands of texts at once without a Python object per
word.  Callers cut batches into pieces with ``pieces`` to bound the memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Regular expression of a word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything but ASCII letters and the bytes of non-ASCII characters.
NON_LETTERS = np.ones(256, bool)
NON_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = False

_SPAN = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWER = _powers(_BASE, _SPAN + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _SPAN + 1)


def pieces(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batch holding about ``size`` bytes of text each, one row at least."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets between them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte range of every word, and the n + 1 positions where each text's words begin in that list."""
    inside = ~gaps[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside
    after = last[1:].copy()
    last[:-1] &= ~after
    last[edges - 1] = ~gaps[data[edges - 1]]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; a one-to-one map."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, the same for equal bytes wherever they stand.

    A polynomial over the bytes, taken from running sums: the difference of two
    sums, divided by the power at the range's start.
    """
    found = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, base + _SPAN, "right")))
        if ends[low] - base > _SPAN:
            found[low] = int.from_bytes(hashlib.blake2b(data[base : ends[low]].tobytes(), digest_size=8).digest(), "little")
            low += 1
            continue
        part = data[base : ends[high - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= _POWER[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        start, end = starts[low:high] - base, ends[low:high] - base
        found[low:high] = (sums[end] - sums[start]) * _INVERSE[start]
        low = high
    return mix(found)


def rolling(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every run of ``width`` consecutive words, with the n + 1 positions where each text's runs begin.

    A text of fewer words has no run.
    """
    counts = np.maximum(np.diff(first) - width + 1, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    if not begins[-1]:
        return np.empty(0, np.uint64), begins
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for step in range(width):
        total *= np.uint64(_BASE)
        total += hashes[step : step + len(total)]
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    return mix(total[at]), begins


def spans(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``count`` equal ranges of hash values the sorted hashes are in, and the n + 1 positions where each of those begins.

    Only ranges that hold a hash are listed, so the work does not grow with ``count``.
    """
    numbers, first = np.unique((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), return_index=True)
    return numbers.astype(np.int64), np.append(first, len(hashes))


def distinct(texts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs once each, in order."""
    order = np.lexsort((values, texts))
    texts, values = texts[order], values[order]
    new = np.ones(len(order), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (values[1:] != values[:-1])
    return texts[new], values[new]


def pack(values: np.ndarray) -> bytes:
    """64-bit values as eight planes of bytes, so that a codec drops the planes that are zero."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    """The values that ``pack`` wrote."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's words joined by one space; ``first`` has the n + 1 positions where the texts' words begin."""
    lengths = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.empty(bounds[-1], np.uint8)
    step = max(1, len(joined) >> 22)
    cuts = np.searchsorted(bounds, np.linspace(0, bounds[-1], step + 1)[1:-1]) if step > 1 else []
    for low, high in zip([0, *cuts], [*cuts, len(starts)]):
        if high > low:
            at = np.arange(bounds[low], bounds[high]) + np.repeat(starts[low:high] - bounds[low:high], lengths[low:high])
            joined[bounds[low] : bounds[high]] = data[np.minimum(at, len(data) - 1)]
    joined[bounds[1:] - 1] = 0x20
    keep = np.ones(len(joined), bool)
    texts = np.diff(first) > 0
    keep[bounds[first[1:][texts]] - 1] = False
    offsets = bounds[first] - np.concatenate([[0], np.cumsum(texts)])
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined[keep])])
