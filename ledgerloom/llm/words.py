"""Words and word runs of UTF-8 text as NumPy arrays.

Hashes are 64-bit and the same in every process. Work and memory grow with the
length of one text, which is never cut.
"""

from __future__ import annotations

import numpy as np

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"


def byte_set(members: bytes) -> np.ndarray:
    """True at each byte value in ``members``."""
    flags = np.zeros(256, bool)
    flags[list(members)] = True
    return flags


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


NOT_SPACE = ~byte_set(SPACES)
#: ASCII letters and digits, and every byte of a character outside ASCII.
LETTERS = byte_set(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, from the power 0 on."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def spans(data: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that ``inside`` allows."""
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(np.diff(flags))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes; equal stretches have equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts])


def word_hashes(text: bytes, inside: np.ndarray = NOT_SPACE) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return span_hashes(data, *spans(data, inside))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words; one for all words of a shorter text."""
    length = min(length, len(words))
    if not length:
        return words
    last = len(words) - length + 1
    total = np.zeros(last, np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + words[k : k + last]
    return mix(total)


def label_repeats(values: np.ndarray) -> np.ndarray:
    """Makes values distinct: the n-th copy of a value gets a hash of the value and n."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return values
    firsts = np.flatnonzero(new)
    copy = np.arange(len(values)) - firsts[np.cumsum(new) - 1]
    out = values.copy()
    again = copy > 0
    out[order[again]] = mix(ranked[again] + copy[again].astype(np.uint64) * np.uint64(BASE))
    return out
