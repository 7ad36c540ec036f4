"""Hashed word shingles of texts, with numpy over many texts at a time.

A word is a run of bytes other than the space and the five ASCII line and tab characters;
A-Z count as a-z.  A shingle is a run of ``k`` words and becomes one 64-bit number.
"""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
# For comparisons that overlook punctuation: everything in ASCII but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FACTOR = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str], gaps: np.ndarray = GAP) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words begin (one more entry at the end)."""
    raw = [t.encode() for t in texts]
    data = LOWER[np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)]
    gap = gaps[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    power = np.cumprod(np.full(len(data), np.uint64(FACTOR)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power)])
    # Dividing by the power at a word's start makes its hash independent of where it stands.
    inverse = np.cumprod(np.full(len(data), np.uint64(pow(FACTOR, -1, 1 << 64))))
    words = mixed((total[end] - total[start]) * inverse[start])
    first = 1 + np.cumsum([0, *(len(r) + 1 for r in raw)])
    return words, np.searchsorted(start, first)


def shingle_sets(texts: list[str], k: int) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted.  A text of fewer than ``k`` words has its whole
    word sequence as its only shingle; a text without words has none."""
    words, first = word_hashes(texts)
    runs = words.copy()
    for i in range(1, min(k, len(runs))):
        runs[: len(runs) - i] = mixed(runs[: len(runs) - i] * np.uint64(3) + words[i:])
    sets = []
    for at, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - at >= k:
            sets.append(np.unique(runs[at : end - k + 1]))
        elif end > at:
            whole = np.array([end - at], np.uint64)
            for word in words[at:end]:
                whole = mixed(whole * np.uint64(5) + word)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
