"""Hashes of all words of an Arrow text column, computed on whole byte arrays.

The bytes of many texts are scanned at once: word borders come from a lookup
table, and a word's hash is a difference of running polynomial sums. No Python
string is made, so hundreds of millions of words take seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes scanned at once; a longer text is scanned alone.
BLOCK = 2 << 20

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ASCII = np.arange(256)
_ALNUM = ((_ASCII >= 48) & (_ASCII < 58)) | ((_ASCII >= 65) & (_ASCII < 91)) | ((_ASCII >= 97) & (_ASCII < 123))
#: Every ASCII character but letters and digits parts words; other letters stay whole.
PUNCTUATION = ~(_ALNUM | (_ASCII >= 128))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: One value per byte, the same for A-Z and a-z.
_LETTER = mix(np.where((_ASCII >= 65) & (_ASCII < 91), _ASCII + 32, _ASCII).astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


@dataclass
class Words:
    """Words of the texts ``first`` to ``last`` (exclusive) of a column.

    ``hashes`` lists them in order; those of text ``first + i`` lie between
    ``bounds[i]`` and ``bounds[i + 1]``. ``stems`` has a row for each wanted stem
    length: the hash of the word's first bytes, or of the word if it is no longer.
    """

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    stems: np.ndarray


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset at which each text begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), at


def words(texts: pa.Array, separators: np.ndarray = WHITE, stems: tuple[int, ...] = ()) -> Iterator[Words]:
    """Word hashes of all texts, A-Z read as a-z, in blocks of whole texts. Null is an empty text."""
    if not len(texts):
        return
    data, at = _buffers(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + BLOCK, side="right")) - 1)
        chunk = data[at[lo] : at[hi]]
        starts_at = at[lo : hi + 1] - at[lo]
        solid = ~separators[chunk]
        edge = np.zeros(len(chunk) + 1, bool)
        edge[starts_at] = True
        begins = solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:-1]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        n = len(chunk)
        powers, inverses = (_POWERS, _INVERSES) if n <= BLOCK else (_powers(_BASE, n), _powers(_INVERSE, n))
        total = np.empty(n + 1, np.uint64)
        total[0] = 0
        np.cumsum(_LETTER[chunk] * powers[:n], out=total[1:])
        until = np.stack([end + 1, *(np.minimum(begin + k, end + 1) for k in stems)])
        hashes = mix((total[until] - total[begin]) * inverses[begin])
        yield Words(lo, hi, hashes[0], np.searchsorted(begin, starts_at), hashes[1:])
        lo = hi


def shingles(block: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their bounds by text.

    A text with fewer words gives one hash of its whole sequence; without words, none.
    """
    h, bounds = block.hashes, block.bounds
    n_words = np.diff(bounds)
    rolled = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled + h[k : k + len(rolled)] + np.uint64(k + 1))
    n_out = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n_out)])
    out = np.empty(out_bounds[-1], np.uint64)
    text = np.repeat(np.arange(len(n_out)), n_out)
    position = np.arange(len(out)) - out_bounds[text] + bounds[text]
    whole = n_words[text] >= width
    out[whole] = rolled[position[whole]]
    for i in np.flatnonzero((n_words > 0) & (n_words < width)):
        value = np.zeros(1, np.uint64)
        for k in range(bounds[i], bounds[i + 1]):
            value = mix(value + h[k : k + 1] + np.uint64(101))
        out[out_bounds[i]] = value[0]
    return out, out_bounds
