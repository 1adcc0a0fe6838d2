"""Words of whole texts as NumPy arrays, for operators that work on Arrow batches.

A word is a run of bytes other than space and the control characters from tab
to carriage return. These bytes never occur inside a multi-byte UTF-8
character, so texts are split on their bytes, without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 256 << 10  # arrays of a slice stay in the processor's cache

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Kinds of bytes; letter and mark differ in bits that no other two kinds differ in.
_OTHER, _LETTER, _MARK = 4, 1, 2
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[list(SPACES)] = 0
_KIND[97:123] = _LETTER
_KIND[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "'"]] = _MARK
_ACCENTED = np.zeros(256, dtype=bool)  # second bytes of such letters in UTF-8
_ACCENTED[0x9F:0xC0] = True
_ACCENTED[0xB7] = False  # the division sign
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Words:
    """Words of some consecutive texts: byte ranges in ``data``, 64-bit hashes, first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray  # len(texts) + 1 offsets into the words

    def __len__(self) -> int:
        return len(self.firsts) - 1

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.firsts))

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words (entry i starts at word i), and whether run i lies in one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        out = np.zeros(n, np.uint64)
        for i in range(k):
            out = out * np.uint64(_BASE) + self.hashes[i:i + n]
        owner = self.owner()
        return mix(out), owner[:n] == owner[k - 1:]


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n."""
    if n > len(_POWERS.get(base, ())):
        out = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; a null text has none. ``lower`` maps A-Z to a-z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offs[0]:offs[-1]] if data is not None else np.empty(0, np.uint8)
    offs = offs - offs[0]
    if lower:
        raw = _LOWER[raw]
    inside = ~_IS_SPACE[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)  # texts begin here
    edge[offs] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
    return Words(raw, starts, ends, _hashes(raw, starts, ends), np.searchsorted(starts, offs))


def _hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of bytes."""
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[raw] * powers(_BASE, len(raw)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(raw))[starts])


def cut_at_marks(words: Words) -> Words:
    """Words of lower-case letters and ASCII punctuation, cut wherever one follows the other.

    Letters are those from a to z and from sharp s to y with diaeresis. Words with an apostrophe, a digit, a
    capital or any other character stay whole.
    """
    kind = _KIND[words.data]
    lead = np.flatnonzero(words.data[:-1] == 0xC3)
    lead = lead[_ACCENTED[words.data[lead + 1]]]
    kind[lead] = kind[lead + 1] = _LETTER
    whole = np.concatenate(([0], np.cumsum(kind == _OTHER)))
    cuts = np.flatnonzero((kind[1:] ^ kind[:-1]) == _LETTER ^ _MARK) + 1
    at = np.searchsorted(words.starts, cuts, side="right") - 1
    cuts = cuts[(whole[words.ends[at]] == whole[words.starts[at]]) & (cuts > words.starts[at])]
    starts, ends = np.sort(np.concatenate((words.starts, cuts))), np.sort(np.concatenate((words.ends, cuts)))
    more = np.searchsorted(cuts, np.append(words.starts, len(words.data)))
    return Words(words.data, starts, ends, _hashes(words.data, starts, ends), words.firsts + more[words.firsts])


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice take a few hundred KB, or are one text."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    start = used = 0
    for i, n in enumerate(size):
        if i > start and used + n > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, used = i, 0
        used += n
    if start < batch.num_rows:
        yield batch.slice(start)
