"""Words and word n-grams of Arrow text columns, as numpy arrays of 64-bit hashes.

A whole Arrow batch is split and hashed at once, without a Python loop over its
words.  Hashes depend only on the bytes, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes hashed at a time; a single longer text is hashed in one piece.
CHUNK_BYTES = 4 << 20

_BYTES = np.arange(256)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_SPACES = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_ALNUM = ((_FOLDED >= 48) & (_FOLDED <= 57)) | ((_FOLDED >= 97) & (_FOLDED <= 122)) | (_BYTES >= 128)


class Alphabet(NamedTuple):
    """Which bytes make up words, and the value each byte is hashed as."""

    in_word: np.ndarray
    value: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

#: Words between ASCII white space, as written or with A-Z lower-cased.
SPACED = Alphabet(~_SPACES, _VALUES)
SPACED_FOLDED = Alphabet(~_SPACES, _VALUES[_FOLDED])
#: Runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
ALNUM_FOLDED = Alphabet(_ALNUM, _VALUES[_FOLDED])


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int) -> None:
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self._up = self._down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 2 * len(self._up))
            for name, base in (("_up", self._base), ("_down", self._inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self._up[:n], self._down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD1342543DE82EF95)


class Words(NamedTuple):
    """The words of several texts in a row; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))

    def ngrams(self, n: int) -> np.ndarray:
        """A hash of the n words from each word on; void where fewer are left."""
        size = len(self.hashes)
        if size < n:
            return np.zeros(size, np.uint64)
        up, down = _WORD_POWERS.upto(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.hashes * up, out=sums[1:])
        out = np.zeros(size, np.uint64)
        out[: size - n + 1] = mix((sums[n:] - sums[: size - n + 1]) * down[: size - n + 1] + np.uint64(n))
        return out

    def spans(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """A hash of the ``length`` words from each ``start`` on."""
        up, down = _WORD_POWERS.upto(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * up[:-1], out=sums[1:])
        return mix((sums[start + length] - sums[start]) * down[start] + length.astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of the last; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def byte_sums(raw: np.ndarray, alphabet: Alphabet, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each ``start`` to its ``stop``."""
    up, down = _BYTE_POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(alphabet.value[raw] * up[:-1], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def hash_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Split texts into words and hash them; a null text has none."""
    raw, ends = text_bytes(texts)
    if not len(raw):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = alphabet.in_word[raw]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(raw))]  # words do not run on into the next text
    begins[edge], closes[edge - 1] = inside[edge], inside[edge - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(byte_sums(raw, alphabet, start, stop), np.searchsorted(start, ends))


def chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``most`` bytes of text each."""
    size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Least (or greatest) of the ``width`` values from each index on, to the end at most."""
    pick, out, span = (np.minimum if least else np.maximum), values, 1
    while span < width:
        step = min(span, width - span)
        grown = out.copy()
        pick(out[:-step], out[step:], out=grown[:-step]) if len(out) > step else None
        out, span = grown, span + step
    return out


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first least of the ``width`` values from each index on."""
    at, span = np.arange(len(values)), 1
    while span < width and len(values) > span:
        step = min(span, width - span)
        early, late = at[:-step], at[step:]
        at = np.concatenate([np.where(values[late] < values[early], late, early), at[-step:]])
        span += step
    return at


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark's bigint holds."""
    return x.view(np.int64)


#: Bits of the fixed-size filters below.
FILTER_BITS = 1 << 23


class HashFilter:
    """Tells most hashes that a column lacks; it has one size, however many the column holds.

    It only spares rows a join: every hash of the column passes, a few others too.
    """

    def __init__(self, hashes: DataFrame) -> None:
        name = hashes.columns[0]
        bit = F.pmod(name, F.lit(FILTER_BITS))
        found = np.zeros(FILTER_BITS, bool)
        parts = (hashes.where(F.col(name).isNotNull()).groupBy(F.floor(bit / 4096).cast("int").alias("part"))
                 .agg(F.collect_set((bit % 4096).cast("int")).alias("bits")))
        for row in parts.toLocalIterator():
            found[row["part"] * 4096 + np.array(row["bits"])] = True
        self._bits = hashes.sparkSession.sparkContext.broadcast(np.packbits(found))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes.view(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)
        return (self._bits.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 > 0


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``row_key`` that tells different rows apart.

    Rows repeated as a whole share a key; rows that only share a doc_id do not.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), row_key().alias("row_key"))


def row_key(table: str = "") -> Column:
    """The ``row_key`` of a row, whose columns may need the prefix ``table``."""
    return F.xxhash64(F.col(f"{table}doc_id").cast("string"), F.col(f"{table}text").cast("string"))


def small_batches(docs: DataFrame) -> None:
    """Bound the memory of Python workers: few texts in each Arrow batch."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
