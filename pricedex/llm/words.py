"""Words of whole texts as 64-bit hashes, computed over Arrow buffers without a Python loop per word.

A batch's texts lie one after the other in one buffer. A table of 256 entries says which bytes
belong to words and lower-cases A-Z. Each word's hash is a difference of two prefix sums of a
polynomial over its bytes, so the cost is a few array operations per byte, however long the
texts are. Every byte of a UTF-8 character outside ASCII is 0x80 or more, so byte classes and
character classes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds memory and keeps to the cache.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(20240229).integers(1, 1 << 63, 512, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE = _ODD[:256] * np.uint64(0xD6E8FEB86659FD93)


def word_bytes(separators: bytes) -> np.ndarray:
    """Byte table: 0 for the given separators, else the byte itself with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but white space.
SPACED = word_bytes(b"\x00 \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all characters outside ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_power_tables = [_powers(1 << 12, _BASE), _powers(1 << 12, _INVERSE)]


def _power_pair(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_power_tables[0]) < n:
        _power_tables[:] = [_powers(max(n, SLICE_BYTES * 5 // 4), b) for b in (_BASE, _INVERSE)]
    return _power_tables[0][:n], _power_tables[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offsets of each text (null: empty)."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and len(at) else np.empty(0, np.uint8)
    return raw, at - at[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows holding about ``SLICE_BYTES`` together."""
    if not len(texts):
        return
    raw, at = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + SLICE_BYTES, "right")) - 1)
        yield lo, raw[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi


def word_hashes(raw: np.ndarray, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more at the end)."""
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    low = table[raw]
    inside = low != 0
    full = at[:-1] < at[1:]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[at[:-1][full]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[at[1:][full] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    powers, inverses = _power_pair(len(raw))
    sums = np.cumsum(_BYTE_VALUE[low] * powers)
    first = sums[starts] - _BYTE_VALUE[low[starts]] * powers[starts]
    hashes = mix((sums[ends] - first) * inverses[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, at)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; empty if there are fewer than ``n``."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i:len(words) - n + 1 + i] * _ODD[256 + i % 256]
    return mix(total + np.uint64(n))
