"""Words of many texts at once, as arrays of hashes.

Texts come as an Arrow column and stay UTF-8 bytes. A block of texts is one array of
bytes in which the word boundaries, the hash of every word and the hash of every run
of words are found by whole-array operations, never text by text or word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes; a longer text is a block. The arrays
#: of a block take some 40 times its size, and a worker keeps what its largest block took.
BLOCK_BYTES = 1 << 18

#: Bytes that separate words: white space, or all of ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: A byte that begins a code point.
_LEADS = np.arange(256) & 0xC0 != 0x80

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same for A-Z as for a-z.
_FOLDED_BYTE = _BYTE.copy()
_FOLDED_BYTE[65:91] = _BYTE[97:123]
_BASE = int(_random.integers(1, 2**62)) * 8 + 5
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _powers(n: int, known: list = [np.ones(1, np.uint64)]) -> np.ndarray:
    """The first ``n`` powers of the base, kept for the next call."""
    while len(known[0]) < n:
        top = known[0][-1] * np.uint64(_BASE % 2**64)
        known[0] = np.concatenate([known[0], known[0] * top])
    return known[0][:n]


class Words(NamedTuple):
    """The words of a block. ``first`` has one entry per text and one more: the words
    of text i are ``first[i]`` to ``first[i + 1]``. ``chars`` counts code points."""

    rows: slice
    first: np.ndarray
    hashes: np.ndarray
    chars: np.ndarray

    def owner(self) -> np.ndarray:
        """The text of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of ``length`` words from each word on, and whether they all belong
        to the same text. The last ``length - 1`` places are missing."""
        n = max(len(self.hashes) - length + 1, 0)
        total = np.zeros(n, np.uint64)
        for k in range(length):
            total += self.hashes[k : k + n] * _PLACE[k]
        owner = self.owner()
        return mixed(total), owner[:n] == owner[length - 1 : length - 1 + n]


def _one_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def blocks(texts: pa.Array, fold_case: bool, separators: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of an Arrow string column in blocks of neighbouring rows. Null counts
    as empty. With ``fold_case``, A-Z hash like a-z."""
    texts = _one_array(texts).cast(pa.large_string())
    if not len(texts):
        return
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    table = _FOLDED_BYTE if fold_case else _BYTE
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        raw = all_bytes[ends[row] : ends[stop]]
        edges = ends[row : stop + 1] - ends[row]
        inside = ~separators[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        borders = edges[1:-1][edges[1:-1] < len(raw)]
        begins[borders] = inside[borders]  # a word ends with its text
        starts = np.flatnonzero(begins)
        letters = np.flatnonzero(inside)
        if len(starts):
            before = np.searchsorted(letters, starts)
            lengths = np.diff(before, append=len(letters))
            within = np.arange(len(letters)) - np.repeat(before, lengths)
            kept = raw[letters]
            hashes = mixed(np.add.reduceat(table[kept] * _powers(int(lengths.max()))[within], before))
            chars = np.add.reduceat(_LEADS[kept].astype(np.int64), before)
        else:
            hashes, chars = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        yield Words(slice(row, stop), np.searchsorted(starts, edges), hashes, chars)
        row = stop


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum ``values``, one for each word, by text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[words.first[1:]] - sums[words.first[:-1]]
