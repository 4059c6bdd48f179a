"""Hashed word shingles of a text, and short signatures that tell how alike two sets are."""

from __future__ import annotations

from functools import cache, lru_cache
from hashlib import blake2b

import numpy as np

#: Slots of a signature; each keeps the least hash of its share of the hash range.
SLOTS = 128
_CHUNK = 4096
_LONG = 200


def words(text: str) -> list[bytes]:
    """The words between ASCII blanks, A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split()


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    size = (_CHUNK + 64) * (_LONG + 1)
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(tokens: list[bytes], size: int) -> np.ndarray:
    """One 64-bit hash for every run of ``size`` words, in order; none if there are fewer.

    All runs are hashed at once from running sums over the joined words. Very
    long words are first replaced by a digest, and long texts taken in chunks.
    """
    up, down = _powers()
    hashes = []
    for at in range(0, len(tokens) - size + 1, _CHUNK):
        part = [w if len(w) <= _LONG else blake2b(w, digest_size=32).digest() for w in tokens[at : at + _CHUNK + size - 1]]
        letters = np.frombuffer(b" ".join(part), np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * up[: len(letters)], out=sums[1:])
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: len(part) - size + 1]
        hashes.append(mix((sums[ends[size - 1 :]] - sums[starts]) * down[starts]))
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


def shingle_set(text: str, size: int = 5) -> np.ndarray:
    """The sorted distinct shingles of a text; a shorter text is one shingle, an empty one none."""
    tokens = words(text)
    return np.unique(ngram_hashes(tokens, min(size, len(tokens)))) if tokens else np.empty(0, np.uint64)


@lru_cache(maxsize=4)
def _probes(block: int) -> np.ndarray:
    """Slots that an empty slot asks one after the other, the same in every process."""
    at = np.arange(block * SLOTS, (block + 1) * SLOTS, dtype=np.uint64)[:, None] * np.uint64(SLOTS)
    return (mix(at + np.arange(SLOTS, dtype=np.uint64) + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a non-empty sorted set.

    The hash range is cut into equal slots, and the least hash in each is kept.
    An empty slot copies from one chosen by a hash of its own number, tried
    until it hits a filled slot, so two sets agree in a slot with a probability
    equal to their similarity however small they are.
    """
    edges = np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - SLOTS.bit_length() + 1)
    first = np.searchsorted(shingles, edges)
    filled = np.append(first[1:], len(shingles)) > first
    source, block = np.arange(SLOTS), 0
    empty = np.flatnonzero(~filled)
    while len(empty):
        hits = filled[_probes(block)[:, empty]]
        found = hits.any(0)
        source[empty[found]] = _probes(block)[hits.argmax(0)[found], empty[found]]
        empty, block = empty[~found], block + 1
    return shingles[first[source]]


def band_keys(slots: np.ndarray, rows: int) -> np.ndarray:
    """A key for each band of ``rows`` slots; sets alike in a whole band share its key."""
    bands = slots[: len(slots) // rows * rows].reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)
