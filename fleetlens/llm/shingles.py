"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_rng = np.random.default_rng(20240501)
#: A random number for each byte; capital letters A-Z share that of their small letters.
_VALUE = _rng.integers(0, 2**64, 256, np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_PLACE = _rng.integers(0, 2**64, WORDS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** i for i < n, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(1 << max(21, (n - 1).bit_length()), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of the texts (NULL: none) in portions of about ``size`` bytes: the number of the first
    text, the bytes, and where each text begins, with the end of the last."""
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1].astype(np.int64) - offsets[at]
        at = to


def word_places(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts in ``data`` starts and ends."""
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    inner = begins[(begins > 0) & (begins < len(data))]
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For portions of the texts: the number of the first one, and the sorted distinct shingles of each.

    A text with fewer words than a shingle has its whole sequence as the only one; without words it has none.
    """
    for at, data, begins in text_bytes(texts):
        a, b = word_places(data, begins)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * _power(_BASE, len(data)), out=total[1:])
        words = mixed((total[b] - total[a]) * _power(pow(_BASE, -1, 2**64), len(data) + 1)[a] + (b - a).astype(np.uint64))
        counts = np.searchsorted(a, begins)
        full = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            full += words[k:k + len(full)] * _PLACE[k]
        full = mixed(full)
        sets = []
        for i, j in zip(counts.tolist(), counts[1:].tolist()):
            if j - i >= WORDS:
                sets.append(np.unique(full[i:j - WORDS + 1]))
            else:
                sets.append(mixed(np.array([(words[i:j] * _PLACE[:j - i]).sum(dtype=np.uint64) + np.uint64(j - i)]))
                            if j > i else np.zeros(0, np.uint64))
        yield at, sets
