"""64-bit hashes of words, runs of words and runs of bytes, for many texts at once.

A text's bytes are summed with powers of an odd number, so the hash of any run is the difference of
two sums, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _size_class(n: int) -> int:
    return 1 << max(10, int(n).bit_length())


def mix(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit spread over the word."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`run_hashes` takes the hash of any run of ``values``."""
    sums = np.empty(len(values) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(values * _powers(_ODD, _size_class(len(values)))[:len(values)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the runs from ``starts`` up to ``ends``; equal runs have equal hashes."""
    inverse = _powers(_ODD_INVERSE, _size_class(len(sums) - 1))[:len(sums)]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts``, and where each text starts, with the end last; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def byte_sums(data: np.ndarray) -> np.ndarray:
    return running_sums(_BYTE_VALUES[data])


@dataclass(frozen=True)
class Words:
    """The words of many texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Words are the longest runs of bytes that the 256 flags ``in_word`` accept."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    bounds = np.zeros(len(data) + 2, dtype=bool)  # before a text's first byte
    bounds[offsets + 1] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | bounds[1:]))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | bounds[1:]))
    return Words(run_hashes(byte_sums(data), starts, ends), starts, ends, np.searchsorted(starts, offsets))


def spelling_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Hashes of the words from a random number for each byte at each place of a word.

    Unlike sums with powers of a number, these have no regular strings that always collide.
    """
    if not len(words.starts):
        return np.empty(0, np.uint64)
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[place + np.repeat(words.starts, lengths)]
    drawn = mix(_BYTE_VALUES[letters] ^ ((place + 1).astype(np.uint64) * np.uint64(_ODD)))
    return mix(np.add.reduceat(drawn, first) + lengths.astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z folded to a-z."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold[data]


#: Letters, digits and every character beyond ASCII.
WORD_BYTES = np.array([48 <= b < 58 or 97 <= b < 123 or 65 <= b < 91 or b >= 128 for b in range(256)])
#: Everything but ASCII white space.
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, bool)
    sums = running_sums(words.hashes)
    hashes = run_hashes(sums, slice(0, n - size + 1), slice(size, n + 1))
    return hashes, in_one_text(words.first, n, size)


def in_one_text(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """For each of the windows of ``size`` units, whether one text holds it."""
    ends = np.repeat(first[1:], np.diff(first))
    return ends[:n - size + 1] >= np.arange(size, n + 1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values
