"""Words and word shingles of a text, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers that give each place in a shingle its own weight.
PLACES = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Words remembered by a task before it starts afresh.
MEMORY = 500_000


class WordHashes(dict):
    """Hash of each word, computed once per task for as long as the word is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z lower-cased; null has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``size`` words.

    A text with fewer words is a single shingle; one without words has none.
    """
    w = words(text)
    if not w:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, w), np.uint64, len(w))
    size = min(size, len(h))
    n = len(h) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += h[k:k + n] * PLACES[k]
    return np.unique(mix(total))
