"""Words of many texts as flat arrays, hashed without a Python object per word.

Hashes are 64-bit polynomials over the bytes of a word, mixed afterwards. They
choose candidates; exact comparison or counting decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes, so arrays stay small.
PIECE_BYTES = 1_000_000

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        values = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        values[0] = 1
        _powers[base] = np.multiply.accumulate(values)
    return _powers[base][:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _runs(values: np.ndarray, base: int, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[first:after] for each pair, by differences of one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    return mix((sums[after] - sums[first]) * _power(_inverse(base), len(values) + 1)[first])


class Words:
    """The words of some texts, split at ASCII white space.

    ``bounds[i]:bounds[i + 1]`` are the indexes of the i-th text's words;
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        word = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        edge = np.ones(len(word) + 1, dtype=bool)  # no word lies on both sides of an edge
        edge[1:-1] = ~word[1:] | ~word[:-1]
        edge[offsets] = True
        self.starts = np.flatnonzero(word & edge[:-1])
        self.ends = np.flatnonzero(word & edge[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        return _runs(self.data.astype(np.uint64) + np.uint64(1), _BYTE_BASE, self.starts, self.ends)

    def texts(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def phrases(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words of one text."""
        n = len(hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        text = self.texts()
        first = np.flatnonzero(text[:n] == text[length - 1 :])
        return first, _runs(hashes, _WORD_BASE, first, first + length)


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The array in slices of about ``size`` bytes of text (at least one text), each with its first index."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(lengths)])
    at = 0
    while at < len(texts):
        after = max(at + 1, int(np.searchsorted(total, total[at] + size, side="right")) - 1)
        yield at, texts.slice(at, after - at)
        at = after
