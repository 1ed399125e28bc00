"""Split texts where tokenizers always do, so that each distinct piece is tokenised once.

A text's tokens are those of its segments in a row, and most segments of a corpus are
words seen before.  Where texts may be cut depends on the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyrow.llm.words import SPACED, byte_sums, text_bytes

# Last and first bytes of white space: ASCII, and the characters of two and three bytes.
_ASCII_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_WIDE_SPACES = [c.encode() for c in "\x85\xa0                　"]


class Segments(NamedTuple):
    """Distinct segments, at ``start`` in the bytes ``raw``; text i has those that ``which`` lists from first[i] to first[i + 1]."""

    raw: np.ndarray
    start: np.ndarray
    size: np.ndarray
    which: np.ndarray
    first: np.ndarray

    @property
    def kinds(self) -> list[bytes]:
        """All distinct segments."""
        return self.some(np.arange(len(self.start)))

    def some(self, at: np.ndarray) -> list[bytes]:
        """The distinct segments with these numbers."""
        data, start = self.raw.tobytes(), self.start[at]
        return [data[a:b] for a, b in zip(start.tolist(), (start + self.size[at]).tolist())]

    def heads(self, words: int) -> np.ndarray:
        """The first bytes of each distinct segment as so many 64-bit integers, filled up with zeros."""
        width = 8 * words
        padded = np.concatenate([self.raw, np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[self.start]
        return np.where(np.arange(width) < self.size[:, None], rows, 0).astype(np.uint8, copy=False).view(np.uint64)


def _is_space(raw: np.ndarray, at: np.ndarray, ahead: bool) -> np.ndarray:
    """Whether the character that begins at (or, if not ``ahead``, ends at) each place is white space."""
    found = _ASCII_SPACE[raw[at]]
    for c in _WIDE_SPACES:
        begin = at if ahead else at - len(c) + 1
        same = raw[np.clip(begin, 0, len(raw) - 1)] == c[0]
        if same.any():
            inside = same & (begin >= 0) & (begin + len(c) <= len(raw))
            for k in range(1, len(c)):
                inside &= raw[np.clip(begin + k, 0, len(raw) - 1)] == c[k]
            found |= inside
    return found


def before_words(raw: np.ndarray) -> np.ndarray:
    """Cuts for all tokenizers in use here: at a single space between two other characters, which begins a token."""
    spaces = np.flatnonzero(raw == 32)
    spaces = spaces[(spaces > 0) & (spaces < len(raw) - 1)]
    return spaces[~_is_space(raw, spaces - 1, False) & ~_is_space(raw, spaces + 1, True)]


# Runs that byte-level tokenizers keep apart: ASCII letters, digits, white space, other signs; 4: not ASCII.
_RUN = np.where(_ASCII_SPACE, 2, 3)
_RUN[48:58], _RUN[65:91], _RUN[97:123], _RUN[128:] = 1, 0, 0, 4


def after_runs(raw: np.ndarray) -> np.ndarray:
    """Cuts for byte-level tokenizers: after letters or digits before any other sign, and after signs before white space.

    Such a tokenizer first splits a text into runs, from left to right, and each of these ends there.
    """
    run = _RUN.astype(np.uint8)[raw]
    left, right = run[:-1], run[1:]
    return np.flatnonzero((left != right) & (right < 4) & ((left < 2) | ((left == 3) & (right == 2)))) + 1


def split_segments(texts: pa.Array, cut: Callable[[np.ndarray], np.ndarray]) -> Segments:
    """The segments of some texts, cut where ``cut`` says; an empty or null text is one empty segment."""
    raw, ends = text_bytes(texts)
    cuts = cut(raw)
    within = np.ones(len(raw) + 1, bool)  # neither where a text begins nor on its last byte
    within[ends], within[ends[1:] - 1] = False, False
    cuts = cuts[within[cuts]]
    first = np.searchsorted(cuts, ends) + np.arange(len(ends))
    edge = np.empty(len(cuts) + len(ends), np.int64)
    edge[first] = ends
    edge[np.delete(np.arange(len(edge)), first)] = cuts
    start, size = edge[:-1], np.diff(edge)
    _, one, which = np.unique(byte_sums(raw, SPACED, start, start + size), return_index=True, return_inverse=True)
    if not _same_bytes(raw, start, size, start[one][which], size[one][which]):  # two segments share a hash
        data, seen = raw.tobytes(), {}
        met = [seen.setdefault(data[a : a + n], i) for i, (a, n) in enumerate(zip(start.tolist(), size.tolist()))]
        one, which = np.unique(np.array(met, np.int64), return_inverse=True)
    return Segments(raw, start[one], size[one], which, first)


def _same_bytes(raw: np.ndarray, start: np.ndarray, size: np.ndarray, other: np.ndarray, other_size: np.ndarray) -> bool:
    """Whether each segment of a seamless row equals the one that begins at ``other``."""
    return np.array_equal(size, other_size) and np.array_equal(raw, raw[np.repeat(other - start, size) + np.arange(len(raw))])


def gather(values: np.ndarray, size: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Lay runs of ``values`` end to end: run k is ``size[k]`` long, and ``which`` says which run comes next."""
    begin, length = (np.cumsum(size) - size)[which], size[which]
    place = np.cumsum(length) - length
    return values[np.repeat(begin - place, length) + np.arange(length.sum())]
