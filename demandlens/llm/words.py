"""Word and shingle hashes of many texts at once, in NumPy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased; other letters keep their case.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (two multiply-and-shift steps)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _letters() -> np.ndarray:
    codes = np.arange(256)
    codes[ord("A"):ord("Z") + 1] += 32
    return mix((codes + 1).astype(np.uint64))


_LETTERS = _letters()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse; tables of one block are kept."""
    if n > BLOCK_BYTES:
        return _make_powers(n)
    if not _powers:
        _powers[0] = _make_powers(BLOCK_BYTES)
    up, down = _powers[0]
    return up[:n], down[:n]


def _make_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        factors = np.full(n, base, dtype=np.uint64)
        factors[:1] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than ``texts``. Long texts are worked
    off in blocks that end at white space, so memory follows the words.
    """
    joined = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = min(at + BLOCK_BYTES, len(joined))
        while end < len(joined):
            gaps = np.flatnonzero(_IS_SPACE[joined[at:end]][::-1])
            if len(gaps):
                end -= int(gaps[0])
                break
            end = min(end + BLOCK_BYTES, len(joined))
        h, s = _hash_block(joined[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    begins = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, begins = hash_words(texts)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    full = max(0, len(words) - size + 1)
    runs = np.zeros(full, dtype=np.uint64)
    for k in range(size):
        runs += words[k:k + full] * factors[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= size:
            s = np.sort(runs[a:b - size + 1])
            keep = np.ones(len(s), dtype=bool)
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            sets.append(s[keep])
        elif b > a:
            short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
