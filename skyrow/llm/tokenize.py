"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyrow.llm.segments import Segments, after_runs, gather, split_segments
from skyrow.llm.words import chunks, mix

#: Segments whose ids a Python worker remembers at most (46 bytes each, for fewer than 65,536 tokens).
#: Workers outlive their tasks, so later jobs share an executor with what these remember.
MEMORY = 1 << 20
#: Length of the segments that are remembered, in units of eight bytes, and the most ids that one of them has.
HEAD, MOST_IDS = 3, 10
#: Text bytes split into segments at a time; the arrays for it take over a hundred bytes for each of them.
SPLIT_BYTES = 1 << 19


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Remembered:
    """What ``work`` makes of segments, for a list of them at a time.

    Segments not met for a while are forgotten, so that about ``memory`` to twice as many are kept.
    """

    def __init__(self, work: Callable[[list[bytes]], list], memory: int) -> None:
        self._work, self._memory, self._known, self._older = work, memory, {}, {}

    def __call__(self, kinds: list[bytes]) -> list:
        if len(self._known) > self._memory:
            self._known, self._older = {}, self._known
        known, older, new = self._known, self._older, []
        for kind in kinds:
            if kind not in known:
                if (found := older.get(kind)) is not None:
                    known[kind] = found
                else:
                    new.append(kind)
        for at in range(0, len(new), 10_000):
            known.update(zip(new[at : at + 10_000], self._work(new[at : at + 10_000])))
        return [known[kind] for kind in kinds]


class RememberedIds:
    """The ids of segments; those of short ones are kept in a table of fixed size.

    A segment has one place there.  Another may take it over, and then the first is encoded again.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], last_id: int, memory: int = MEMORY) -> None:
        self._encode = encode
        self._head, self._size = np.zeros((memory, HEAD), np.uint64), np.zeros(memory, np.uint8)
        self._ids, self._count = np.zeros((memory, MOST_IDS), np.min_scalar_type(last_id)), np.zeros(memory, np.uint8)

    def __call__(self, segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ids laid end to end, the length of each, and which run each distinct segment has."""
        head, place = segments.heads(HEAD), np.zeros(len(segments.size), np.uint64)
        for column in head.T:
            place = mix(place ^ column)
        place = (place % np.uint64(len(self._size))).astype(np.int64)
        known = (self._size[place] == segments.size) & (self._head[place] == head).all(1)
        old, new = np.flatnonzero(known), np.flatnonzero(~known)
        found = self._encode(segments.some(new))
        ids, count = np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found], np.int64)
        old_count, column = self._count[place[old]].astype(np.int64), np.arange(MOST_IDS)
        values = np.concatenate([self._ids[place[old]][column < old_count[:, None]], ids])
        # one segment for each place, among those that fit
        fit = np.flatnonzero((segments.size[new] <= 8 * HEAD) & (count <= MOST_IDS))
        fit = fit[np.unique(place[new[fit]], return_index=True)[1]]
        at, rows = place[new[fit]], np.zeros((len(fit), MOST_IDS), "<u4")
        rows[column < count[fit, None]] = gather(ids, count, fit)
        self._head[at], self._size[at], self._ids[at], self._count[at] = head[new[fit]], segments.size[new[fit]], rows, count[fit]
        run = np.empty(len(known), np.int64)
        run[np.concatenate([old, new])] = np.arange(len(known))
        return values, np.concatenate([old_count, count]), run


# Segments that can be encoded in one text, a line each: no white space at their ends but one space before.
_LINE = re.compile(r" ?\S(?:.*\S)?", re.DOTALL)


class TextEncoder:
    """Encodes texts as a byte-level tokenizer itself would, but each distinct segment only once."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content).encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(b"|".join(special)) if special else None
        # byte-level tokens are written with one character for each byte
        self._width = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(self._tokenizer.get_vocab_size())])
        self._ids = RememberedIds(self._encode, len(self._width))

    def _encode(self, kinds: list[bytes]) -> list[bytes]:
        texts = [kind.decode() for kind in kinds]
        lines = [k for k, text in enumerate(texts) if _LINE.fullmatch(text)]
        found = dict(zip(lines, self._encode_lines([texts[k] for k in lines], [len(kinds[k]) for k in lines])))
        others = [k for k in range(len(kinds)) if k not in found]
        found.update(zip(others, (np.array(e.ids, "<u4").tobytes() for e in self._batch([texts[k] for k in others]))))
        return [found[k] for k in range(len(kinds))]

    def _encode_lines(self, texts: list[str], size: list[int]) -> list[bytes]:
        """Encode many short texts as the lines of fewer long ones, which takes half the time."""
        if not texts:
            return []
        whole = self._batch(["\n".join([*texts[at : at + 50], ""]) for at in range(0, len(texts), 50)])
        ids = np.concatenate([np.array(e.ids, "<u4") for e in whole])
        ends, wanted = np.cumsum(self._width[ids]), np.cumsum(np.array(size) + 1)
        line_break = np.searchsorted(ends, wanted)
        if not np.array_equal(ends[line_break], wanted):
            raise ValueError("the tokenizer joins line breaks with other characters")
        data, stop = ids.tobytes(), (4 * line_break).tolist()
        return [data[a:b] for a, b in zip([0, *[at + 4 for at in stop]], stop)]

    def _batch(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, without special tokens; a null text has none."""
        parts = chunks(pa.record_batch([texts], ["text"]), most=SPLIT_BYTES)
        return [ids for part in parts for ids in self._encode_part(part.column("text"))]

    def _encode_part(self, texts: pa.Array) -> list[np.ndarray]:
        segments = split_segments(texts, self._cuts)
        values, size, run = self._ids(segments)
        which = run[segments.which]
        ids = gather(values, size, which)
        ends = np.concatenate([[0], np.cumsum(size[which])])[segments.first]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _cuts(self, raw: np.ndarray) -> np.ndarray:
        """Where runs end, but not inside a special token that is written out."""
        cuts = after_runs(raw)
        for found in self._special.finditer(raw.tobytes()) if self._special else ():
            cuts = cuts[(cuts <= found.start()) | (cuts >= found.end())]
        return cuts


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    return TextEncoder(path)
