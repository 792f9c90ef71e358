"""Hashed word shingles of a text, computed for the whole text at once."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; a longer text is cut between words.
SPAN = 1 << 16
_RNG = np.random.default_rng(2024)
_BYTES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACES = _RNG.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out


_UP, _DOWN = _powers(_BASE, SPAN), _powers(pow(_BASE, -1, 2**64), SPAN)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; no two values become one."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _hash_words(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, np.uint8)
    space = _IS_SPACE[codes]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if len(raw) <= SPAN else (_powers(_BASE, len(raw)), _powers(pow(_BASE, -1, 2**64), len(raw)))
    # The power of a byte's place in the text, undone by that of its word's start.
    return mix(np.add.reduceat(_BYTES[codes] * up[:len(codes)], starts) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word, with A-Z in lower case."""
    raw = text.encode().lower()
    parts, start = [], 0
    while start < len(raw):
        end = len(raw)
        if end - start > SPAN:
            spaces = [at for c in b" \t\n\v\f\r" if (at := raw.rfind(c, start, start + SPAN)) >= 0]
            later = [at for c in b" \t\n\v\f\r" if (at := raw.find(c, start + SPAN)) >= 0]
            end = max(spaces, default=min(later, default=len(raw) - 1)) + 1
        parts.append(_hash_words(raw[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if len(hashes) < words:
        return mix(np.array([np.sum(hashes * _PLACES[:len(hashes)]) + np.uint64(len(hashes))])) if len(hashes) else hashes
    runs = len(hashes) - words + 1
    total = np.full(runs, words, np.uint64)
    for i in range(words):
        total += hashes[i:i + runs] * _PLACES[i]
    return np.unique(mix(total))
