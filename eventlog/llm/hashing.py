"""Vectorised hashes of words and word windows over whole batches of texts.

A word is a run of letters A-Z (lower-cased), a-z, digits and non-ASCII
characters.  Hashes are 64-bit, depend only on the bytes hashed and are the
same on every machine, so they can be compared across tasks and runs.

Every function works on the value buffer of an Arrow string column.  Memory
is a small multiple of the batch's text, also for one very long text: the
wide per-byte arrays exist for 64 KiB at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(_BASE, -1, 1 << 64)
_POWER = _powers(_BASE, _SEGMENT)
_UNPOWER = _powers(_INVERSE, _SEGMENT)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_WORD_VALUE = BYTE_VALUE[_LOWER]
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True
#: For :func:`find_words`: words are whatever stands between ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


@dataclass
class Words:
    """The words of a batch: hashes, byte ranges and the text each belongs to."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text_of, minlength=self.n_texts)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them (null: empty)."""
    texts = pa.array(texts.fill_null("")) if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes in each range; A-Z count as a-z.  Both ends ascend."""
    n = len(data)
    before, after = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    scale, carry = 1, np.uint64(0)
    for low in range(0, n, _SEGMENT):
        high = min(n, low + _SEGMENT)
        values = _WORD_VALUE[data[low:high]] * _POWER[: high - low]
        values *= np.uint64(scale)
        total = np.cumsum(values, dtype=np.uint64)
        total += carry
        a, b = np.searchsorted(starts, (low, high))
        at = starts[a:b] - low
        before[a:b] = total[at] - values[at]
        a, b = np.searchsorted(ends, (low + 1, high + 1))
        after[a:b] = total[ends[a:b] - 1 - low]
        carry = total[-1]
        scale = scale * pow(_BASE, _SEGMENT, 1 << 64) & _MASK
    blocks = _powers(pow(_INVERSE, _SEGMENT, 1 << 64), n // _SEGMENT + 1)
    hashes = (after - before) * _UNPOWER[starts % _SEGMENT] * blocks[starts // _SEGMENT]
    return mix(hashes + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = _IS_WORD) -> Words:
    n = len(data)
    is_word = np.empty(n + 1, dtype=bool)
    is_word[:n] = word_bytes[data]
    is_word[n] = False
    begins = is_word[:n].copy()
    begins[1:] &= ~is_word[: n - 1]
    inner = bounds[(bounds > 0) & (bounds < n)]
    begins[inner] = is_word[inner]
    stops = is_word[:n] & ~is_word[1:]
    stops[inner - 1] = is_word[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    hashes = range_hashes(data, starts, ends)
    text_of = np.searchsorted(bounds, starts, side="right") - 1
    return Words(hashes, starts, ends, text_of, len(bounds) - 1)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words and the text each belongs to.

    A text of fewer words, but not none, has one window: all its words.
    """
    h, text_of = words.hashes, words.text_of
    if not len(h):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(h) >= width:
        whole = text_of[: len(h) - width + 1] == text_of[width - 1 :]
        total = np.zeros(len(h) - width + 1, np.uint64)
        for k in range(width):
            total = total * np.uint64(_BASE) + h[k : len(h) - width + 1 + k]
        total, owner = mix(total[whole]), text_of[: len(h) - width + 1][whole]
    else:
        total, owner = np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(short):
        first = np.searchsorted(text_of, short)
        extra = np.zeros(len(short), np.uint64)
        for k in range(width):
            has = counts[short] > k
            extra[has] = extra[has] * np.uint64(_BASE) + h[first[has] + k]
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        total, owner = np.concatenate([total, mix(extra + counts[short].astype(np.uint64))])[order], owner[order]
    return total, owner


def distinct_sorted(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats of a value within its owner; sorted by owner, then value."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text, or one row."""
    data = batch.column(column)
    sizes = np.diff(text_buffer(data)[1])
    low = 0
    while low < len(sizes):
        high = low + max(1, int(np.searchsorted(np.cumsum(sizes[low:]), max_bytes, side="right")))
        yield batch.slice(low, high - low)
        low = high
