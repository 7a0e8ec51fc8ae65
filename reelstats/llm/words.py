"""Words of many texts at once, found and hashed with numpy inside Arrow batches.

Spark hands a task its rows as Arrow batches; the bytes of a text column lie there
one after another.  These helpers find the words of many texts in a handful of
array operations and give each a 64-bit hash, without a Python object
per word.  Memory stays bounded: a batch is cut into slices of about
``SLICE_BYTES``, which a processor's cache holds, and only a single text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
#: Odd multipliers of the hashes over bytes and over words, and of the final mix.
BYTE_BASE, WORD_BASE, MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93
#: Masks that keep the first 0 to 8 bytes of a little-endian 64-bit value.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
STICKY = 4


def _table(**classes: object) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for value in classes.values():
        members, number = value
        table[np.frombuffer(bytes(members), np.uint8)] = number
    return table


_DIGITS, _UPPER, _LOWER = range(48, 58), range(65, 91), range(97, 123)
_LETTERS, _HIGH = [*_UPPER, *_LOWER], range(128, 256)
_VISIBLE = [b for b in range(256) if b != 32 and not 9 <= b <= 13]
_PUNCTUATION = [b for b in _VISIBLE if b < 128 and b not in _LETTERS and b not in _DIGITS]

#: Byte classes; a word is a run of bytes of one class, class 0 separates words.
#: SPACED: words end at ASCII white space.  ALNUM: letters, digits and all non-ASCII
#: bytes.  LETTERS: as ALNUM without digits.  MARKS: as ALNUM, and each run of other visible characters is a word too.
SPACED = _table(a=(_VISIBLE, 1))
ALNUM = _table(a=([*_LETTERS, *_DIGITS, *_HIGH], 1))
LETTERS = _table(a=([*_LETTERS, *_HIGH], 1))
MARKS = _table(a=([*_LETTERS, *_DIGITS, *_HIGH], 1), b=(_PUNCTUATION, 2))
#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(MIX)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(MIX)
    return h ^ (h >> np.uint64(32))


class Slice:
    """The words of rows ``lo`` to ``hi`` of a batch.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of row i are
    those numbered ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, lo: int, hi: int, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> None:
        self.lo, self.hi, self.data, self.offsets = lo, hi, data, offsets
        kind = classes[data]
        cut = np.ones(len(data) + 1, bool)
        if len(data):
            a, b = kind[:-1], kind[1:]
            cut[1:-1] = (a != b) & ((a == 0) | (b == 0) | ((a != STICKY) & (b != STICKY)))
            cut[offsets] = True
        self.starts = np.flatnonzero(cut[:-1] & (kind != 0))
        self.ends = np.flatnonzero(cut[1:] & (kind != 0)) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word, from eight of its bytes at a time."""
        data = np.concatenate([LOWER[self.data] if lower else self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        found = left.astype(np.uint64)
        live: slice | np.ndarray = slice(None)
        while len(at):
            h = (found[live] ^ (eight[at] & FIRST_BYTES[np.minimum(left, 8)])) * np.uint64(BYTE_BASE)
            found[live] = h ^ (h >> np.uint64(31))
            longer = np.flatnonzero(left > 8)
            live = longer if isinstance(live, slice) else live[longer]
            at, left = at[longer] + 8, left[longer] - 8
        return mix(found)

    def rows(self) -> np.ndarray:
        """The row, counted within the slice, of each word."""
        return np.repeat(np.arange(self.hi - self.lo), np.diff(self.first))

    def room(self) -> np.ndarray:
        """How many words each word's row has from that word on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring values; the result is ``n - 1`` shorter.

    The hash of a long window is put together from those of its halves.
    """
    count = max(0, len(hashes) - n + 1)
    if n == 1 or not count:
        return hashes[:count]
    half = n // 2
    part = window_hashes(hashes, half)
    right = part[half:half + count] if n % 2 == 0 else window_hashes(hashes, n - half)[half:half + count]
    return mix(part[:count] * np.uint64(WORD_BASE) + right)


def slices(column: pa.Array, classes: np.ndarray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of whole rows; null texts count as empty."""
    array = column.cast(pa.large_binary())
    if array.null_count:
        array = pc.fill_null(array, b"")
    if not len(array):
        return
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(array):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield Slice(lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], classes)
        lo = hi
