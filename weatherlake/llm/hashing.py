"""Vectorized 64-bit hashes of the words in many texts at once.

A word is a run of bytes other than ASCII white space.  Each byte is mapped to
a random 64-bit number, the numbers are summed with powers of an odd base, and
one prefix sum over the joined texts gives the hash of every word without a
loop over words.  Equal words hash alike in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers in which every input bit moves every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.arange(256, dtype=U64)
_BYTE_VALUES = mix((_LETTERS + U64(1)) * U64(BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = [np.ones(1, U64), np.ones(1, U64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64, grown when a longer block comes."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, U64(base))
            steps[0] = U64(1)
            _powers[k] = np.cumprod(steps, dtype=U64)
    return _powers[0], _powers[1]


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes, in blocks of about ``limit`` bytes, each with the index of its first text.

    A null text counts as empty.  A text longer than the limit is a block of its own and stays whole.
    """
    block, first, size = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > limit:
            yield first, block
            block, first, size = [], i, 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text (and one past the last) the index of its first word.

    With ``lower``, A-Z hash as a-z; other letters keep their case.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    powers, inverse = _power_tables(len(data) + 1)
    space = SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = edge[0::2], edge[1::2]
    total = np.zeros(len(data) + 1, U64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(U64))
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_starts = np.concatenate(([0], np.cumsum(lengths)))
    return hashes, np.searchsorted(begin, text_starts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes; empty when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.zeros(n, U64)
    for k in range(width):
        out = mix(out + words[k: k + n] * U64(2 * k + 1))
    return out


def text_shingles(words: np.ndarray, starts: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text in a block; a text of fewer words, but not none, has one of them all.

    ``words`` and ``starts`` are what :func:`word_hashes` returns.
    """
    every = shingle_hashes(words, width)
    out = []
    for begin, end in zip(starts.tolist(), starts[1:].tolist()):
        if end - begin >= width:
            found = np.sort(every[begin: end - width + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            out.append(shingle_hashes(words[begin:end], end - begin) + U64(end - begin) if end > begin else words[:0])
    return out
