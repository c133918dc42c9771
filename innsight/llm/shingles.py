"""Words and word shingles of texts, as arrays.

Texts arrive as UTF-8 bytes. A-Z are lower-cased; white space is the six ASCII
characters space, tab, line feed, vertical tab, form feed and carriage return.
Everything else belongs to a word.
"""

from __future__ import annotations

import numpy as np

SPACE = 0x20
#: Lower-cases A-Z and turns ASCII white space into spaces.
FOLDED = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b"     ")

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers have inverses modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _run_hashes(text: bytes | None, words: int) -> np.ndarray:
    """The hash of each run of consecutive words; a shorter text is one run."""
    raw = np.frombuffer((text or b"").translate(FOLDED), np.uint8)
    letter = raw != SPACE
    closing = ~letter
    closing[1:] &= letter[:-1]
    closing[:1] = False
    data = raw[letter | closing]
    if not len(data):
        return np.empty(0, np.uint64)
    if data[-1] != SPACE:
        data = np.append(data, np.uint8(SPACE))
    ends = np.flatnonzero(data == SPACE)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(ends))
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[:-1], out=total[1:])
    first, last = starts[: len(ends) - size + 1], ends[size - 1:]
    return mix((total[last + 1] - total[first]) * down[first])


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    return _run_hashes(text, 1)


def shingle_set(text: bytes | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of consecutive words.

    A text with fewer words is one shingle; one without words has none.
    """
    return np.unique(_run_hashes(text, words))
