"""Simple-8b: unsigned integers packed into 64-bit words, each holding as many of the next ones as fit.

The top four bits of a word, its selector, say how many values the other 60
bits hold and how wide each is.  Values are coded in blocks of ``BLOCK``; a
block begins with a new word, whose position is kept.  So blocks are coded
and decoded side by side, and a reader can begin at any of them.

A value beyond 60 bits takes two words: one with its low 60 bits (selector
``WIDE``) and one with its high bits (selector ``HIGH``), which adds no value
of its own.  Hence every word has a selector, and none depends on the one before.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values in a word and bits of each value, by selector.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
WIDE, WHOLE, HIGH = 0, 14, 15
#: A block and what its last word may reach beyond it.
ROOM = BLOCK + 60
#: Bits of the values below 65,536.
_SHORT = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value takes."""
    if values.max(initial=0) < len(_SHORT):
        return _SHORT[values]
    high = values >> np.uint64(30)
    return (np.frexp(np.where(high, high, values).astype(np.float64))[1] + 30 * (high > 0)).astype(np.uint8)


def _selectors(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Selector of a word that begins at each of the places ``at``: the one that takes in the most values."""
    widest = bits[at]
    found = np.where(widest > 60, WIDE, WHOLE)
    going = np.arange(len(at))
    for selector in range(WHOLE - 1, 0, -1):
        for place in range(COUNTS[selector + 1], COUNTS[selector]):
            widest = np.maximum(widest, bits[at + place])
        fits = widest <= WIDTHS[selector]
        # Where these don't fit, more and narrower ones don't either.
        going, at, widest = going[fits], at[fits], widest[fits]
        if not len(going):
            break
        found[going] = selector
    return found


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``values``, and the position of each block's first word."""
    values = np.asarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    # Zeros follow each block, so a word may reach beyond its end.
    filled = np.zeros((blocks, ROOM), np.uint64)
    full = len(values) // BLOCK
    filled[:full, :BLOCK] = values[: full * BLOCK].reshape(full, BLOCK)
    filled[full:, : len(values) - full * BLOCK] = values[full * BLOCK :]
    filled = filled.reshape(-1)
    bits = _bits(filled)
    # All blocks take their next word at the same time.  The last one ends with its last value.
    at = np.arange(blocks) * ROOM
    ends = at + BLOCK
    ends[-1] = at[-1] + len(values) - (blocks - 1) * BLOCK
    begun = np.full(len(filled), -1, np.int8)
    while len(at):
        selectors = _selectors(bits, at)
        begun[at] = selectors
        at = at + COUNTS[selectors]
        going = at < ends
        at, ends = at[going], ends[going]
    begins = np.flatnonzero(begun >= 0)
    chosen = begun[begins]
    sizes = 1 + (chosen == WIDE)
    positions = np.cumsum(sizes) - sizes
    words = np.empty(int(sizes.sum()), np.uint64)
    for selector in np.unique(chosen):
        own = np.flatnonzero(chosen == selector)
        first, to = begins[own], positions[own]
        word = filled[first]
        if selector == WIDE:
            words[to + 1] = np.uint64(HIGH << 60) | word >> np.uint64(60)
            word &= np.uint64((1 << 60) - 1)
        for place in range(1, COUNTS[selector]):
            word |= filled[first + place] << np.uint64(place * WIDTHS[selector])
        words[to] = word | np.uint64(int(selector) << 60)
    return words, positions[begins % ROOM == 0].astype(np.int32)


def decode(words: np.ndarray, blocks: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values in ``words``; ``blocks`` has the position of each block's first word."""
    selectors = (words >> np.uint64(60)).astype(np.int8)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    # A block's last word may have room left, so places are counted from the block's own begin.
    shift = np.arange(len(blocks)) * ROOM - before[blocks]
    begins = before + np.repeat(shift, np.diff(np.append(blocks, len(words))))
    values = np.zeros(len(blocks) * ROOM, np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        word, first = words[own], begins[own]
        width = int(WIDTHS[selector])
        for place in range(COUNTS[selector]):
            values[first + place] = word >> np.uint64(place * width) & np.uint64((1 << width) - 1)
    high = np.flatnonzero(selectors == HIGH)
    values[begins[high] - 1] |= words[high] << np.uint64(60)
    return values.reshape(-1, ROOM)[:, :BLOCK].reshape(-1)[:count]
