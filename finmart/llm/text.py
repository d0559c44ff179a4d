"""Texts as blocks of bytes, so that numpy works on many documents at once.

A word is a run of bytes other than space and the control characters 9 to 13.
Those bytes never occur inside a UTF-8 sequence, so words of any language can
be found and hashed without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Characters that separate words, as a Java and Python regular expression for words.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (splitmix64's last steps)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte, and one for each place in a segment (reused beyond a million).
BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACES = 1 << 20
_place_values = np.empty(0, dtype=np.uint64)


def _places(n: int) -> np.ndarray:
    global _place_values
    n = min(_PLACES, n)
    if len(_place_values) < n:
        size = min(_PLACES, max(4096, 1 << (n - 1).bit_length()))
        _place_values = mix64(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    return _place_values


def segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each segment ``data[starts[i]:starts[i + 1]]``, the last one to the end.

    ``values`` gives each byte's value; bytes of value 0 at a segment's end do not count.
    """
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data), dtype=np.int64) - np.repeat(starts, lengths)
    place &= _PLACES - 1
    weighted = values[data[starts[0]:]]
    weighted *= _places(int(lengths.max()))[place]
    return mix64(np.add.reduceat(weighted, starts - starts[0]))


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(starts)``: row i has the text ``data[starts[i]:ends[i]]``.

    A line feed stands before each text and after the last, so no word spans two texts.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text or binary column; null counts as the empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def block_of(texts: list[bytes], first: int = 0) -> Block:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths + 1)
    return Block(first, data, ends - lengths, ends)


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Consecutive whole texts of at most ``limit`` bytes together; a longer text is a block alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield block_of(texts[first:i], first)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield block_of(texts[first:], first)


#: Turns ASCII letters to lower case and everything that is neither a letter, a digit nor beyond ASCII to spaces.
TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def term_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Runs of letters and digits in a text, in lower case, from some ``size`` bytes at a time."""
    spaced, start = text.translate(TERMS), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + size)
        end = len(spaced) if end < 0 else end
        if terms := spaced[start:end].split():
            yield terms
        start = end


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; ``data`` starts and ends with a separator, as a block does."""
    edges = np.flatnonzero(np.diff(IS_SPACE[data])) + 1
    return edges[::2], edges[1::2]
