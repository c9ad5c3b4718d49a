"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word say how many values share the other sixty. Numbers are
packed in blocks that can be unpacked alone. A value of 2**60 or more leaves a word
with the escape selector, and follows whole after the block's last packed word.
"""

from __future__ import annotations

import numpy as np

#: Values in a word and bits of each; the selector is the place in this list.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = len(LAYOUTS)
BLOCK = 2**16
TOP = np.uint64(60)


def pack_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words of a block, and its values that are too large to pack."""
    padded = np.concatenate([values.astype(np.uint64), np.zeros(60, np.uint64)])
    layout = np.zeros(len(padded), np.uint8)
    for _, bits in LAYOUTS:
        layout += padded >= np.uint64(1 << bits)
    widest = layout[: len(values)].copy()
    choice = np.where(widest < ESCAPE, ESCAPE - 1, ESCAPE).astype(np.uint8)
    fits = {count: k for k, (count, _) in enumerate(LAYOUTS)}
    for count in range(2, 61):
        np.maximum(widest, layout[count - 1 : count - 1 + len(values)], out=widest)
        if count in fits:
            np.putmask(choice, widest <= fits[count], fits[count])
        elif count > 12 and widest.min(initial=ESCAPE) > 3:
            break
    steps = np.array([*(count for count, _ in LAYOUTS), 1])[choice].tolist()
    starts, at = [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    begin = np.array(starts, np.int64)
    chosen = choice[begin] if len(begin) else choice
    packed = chosen.astype(np.uint64) << TOP
    for k in np.unique(chosen[chosen < ESCAPE]):
        count, bits = LAYOUTS[k]
        which = np.flatnonzero(chosen == k)
        for n in range(count):
            packed[which] |= padded[begin[which] + n] << np.uint64(bits * n)
    return packed, padded[begin[chosen == ESCAPE]]


def unpack_block(packed: np.ndarray, escaped: np.ndarray, length: int) -> np.ndarray:
    chosen = (packed >> TOP).astype(np.int64)
    sizes = np.array([*(count for count, _ in LAYOUTS), 1])[chosen]
    begin = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint64)
    for k in np.unique(chosen[chosen < ESCAPE]):
        count, bits = LAYOUTS[k]
        which = np.flatnonzero(chosen == k)
        for n in range(count):
            out[begin[which] + n] = (packed[which] >> np.uint64(bits * n)) & np.uint64((1 << bits) - 1)
    out[begin[chosen == ESCAPE]] = escaped
    return out[:length]


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words of ``values``, and for each block where its packed words and its escaped values end."""
    words, ends, at = [], [], 0
    for start in range(0, len(values), BLOCK):
        packed, escaped = pack_block(values[start : start + BLOCK])
        words += [packed, escaped]
        ends.append((at + len(packed), at := at + len(packed) + len(escaped)))
    return np.concatenate([*words, np.zeros(0, np.uint64)]), np.array(ends, np.int64).reshape(-1, 2)


def unpack(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    out, at = [np.zeros(0, np.uint64)], 0
    for k, (middle, end) in enumerate(ends.tolist()):
        out.append(unpack_block(words[at:middle], words[middle:end], min(BLOCK, length - k * BLOCK)))
        at = end
    return np.concatenate(out)
