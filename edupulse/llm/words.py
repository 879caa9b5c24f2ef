"""Words of many texts at once, as hashes in flat numpy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters, in lower case;
ASCII punctuation and white space separate words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: All but ASCII white space.
VISIBLE = np.ones(256, bool)
VISIBLE[[32, *range(9, 14)]] = False


class Words(NamedTuple):
    """`hashes`, `start` and `end` (bytes of the lower-cased text) of all words; text i has words first[i] to first[i+1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**n modulo 2**64, kept for the next call."""
    if len(_powers.get(base, ())) <= n:
        steps = np.full(max(n + 1, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][: n + 1]


def words(texts: pa.Array, lower: bool = True, letters: np.ndarray = LETTER) -> Words:
    """All words, which are runs of `letters`. Without `lower`, hashes tell upper from lower case, and places are those in the texts as they are."""
    data, at = text_bytes(pc.utf8_lower(texts) if lower else texts)
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = letters[data]
    edge = letter[1:] != letter[:-1]
    edge[at[1:-1]] |= letter[1:-1][np.minimum(at[1:-1], len(data) - 1)] if len(data) else False
    start = np.flatnonzero(edge[:-1] & letter[1:-1])
    # a word ends where the next byte is no letter or belongs to the next text
    stop = np.zeros(len(data) + 1, bool)
    stop[:] = ~letter[1:]
    stop[at[1:]] = True
    end = np.flatnonzero(stop[1:] & letter[1:-1]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data))[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * _power(_INVERSE, len(data))[start])
    return Words(hashes, start, end, np.searchsorted(start, at))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within each text, and where each text's begin.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    n, count = len(w.hashes), np.diff(w.first)
    rolled = np.zeros(n, np.uint64)
    text = np.repeat(np.arange(len(count)), count)
    left = w.first[text + 1] - np.arange(n) if n else np.zeros(0, np.int64)
    for k in range(size):
        inside = left > k
        rolled[inside] = rolled[inside] * np.uint64(0xD6E8FEB86659FD93) + w.hashes[np.flatnonzero(inside) + k]
    keep = (left >= size) | ((w.first[text] == np.arange(n)) if n else left > 0)
    return mix(rolled[keep]), np.concatenate([[0], np.cumsum(np.where(count >= size, count - size + 1, np.minimum(count, 1)))])


def pieces(batch: pa.RecordBatch, text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `most` bytes of text (one row at least), so that work arrays stay small."""
    column = batch.column(text)
    size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(size, (size[begin - 1] if begin else 0) + most, "right")))
        yield batch.slice(begin, end - begin)
        begin = end
