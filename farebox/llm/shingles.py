"""Word shingles and MinHash sketches of whole texts, computed for many texts at once with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out[:n]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, the words per text, and the words' first and end bytes in the joined texts.

    Words are runs of anything but ASCII white space.  A word's hash is a polynomial in its bytes, taken
    from running sums, so no word becomes a Python object.
    """
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    ink = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ink]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    values = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers(_BASE, len(data)), dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    bounds = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return words, counts, starts, ends


def runs_of_words(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on."""
    n = len(words) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for j in range(width):
        out = out * np.uint64(_BASE) + words[j:j + max(n, 0)]
    return mix(out)


def shingle_sets(texts: list[str], width: int = 5) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    words, counts, _, _ = word_hashes(texts)
    shingles = runs_of_words(words, width)
    out, at = [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(np.unique(shingles[at:at + n - width + 1]))
        else:
            out.append(runs_of_words(words[at:at + n], n) if n else np.zeros(0, np.uint64))
        at += n
    return out


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` MinHash values for every set; sets that are empty get zeros."""
    out = np.zeros((len(sets), size), np.int32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if not full:
        return out
    joined = np.concatenate([sets[i] for i in full])
    low, high = joined.astype(np.uint32), (joined >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
    value = low
    for k in range(size):
        value = value + high  # double hashing: low + k * high, scrambled
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        mixed ^= mixed >> np.uint32(12)
        mixed *= np.uint32(0x297A2D39)
        out[full, k] = np.minimum.reduceat(mixed, starts).view(np.int32)
    return out
