"""Vectorised 64-bit hashes of the words of a column of texts.

A word is a run of characters other than space and the ASCII controls 9 to 13.
Letters A to Z count as lower case. Hashes depend on the word alone, so they
agree between tasks, machines and runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed in one vectorised step; the only limit on working memory.
STEP = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int) -> np.ndarray:
    values = np.full(STEP + 1, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[65:91] = _VALUE[97:123]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def _hash_span(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[raw] * _UP[:len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * _DOWN[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each row's first word.

    The second array has one more entry than there are rows.
    """
    if len(texts) == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    raw, at = text_bytes(texts)
    if len(raw) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = _SPACE[raw]
    apart = np.zeros(len(raw) + 1, dtype=bool)
    apart[at] = True
    apart[1:-1] |= space[:-1] | space[1:]
    apart[-1] = True
    edges = np.flatnonzero(apart)
    word = ~space[edges[:-1]]
    starts, ends = edges[:-1][word], edges[1:][word]
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + STEP, side="right"))
        if j > i:
            out[i:j] = _hash_span(raw[low:ends[j - 1]], starts[i:j] - low, ends[i:j] - low)
        else:  # one word longer than a step
            j, value = i + 1, np.zeros(1, np.uint64)
            for a in range(low, ends[i], STEP):
                part = raw[a:min(a + STEP, ends[i])]
                value = mix(value + _hash_span(part, np.array([0]), np.array([len(part)])))
            out[i] = value[0]
        i = j
    return out, np.searchsorted(starts, at)


def windows(hashes: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``positions`` relative to each start that has room for them."""
    room = len(hashes) - max(positions)
    if room <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(room, len(positions), dtype=np.uint64)
    for k, p in enumerate(positions):
        total += hashes[p:p + room] * _UP[k + 1]
    return mix(total)
