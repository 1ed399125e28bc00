"""Align the tokens of two tokenizers over a corpus.

Both split the same bytes.  Where tokens of both end at one byte, they are linked, and
these places cut the text into the smallest groups of tokens that cover the same bytes.
How often two ids are linked in the whole corpus tells which are each other's match.

Each distinct text is tokenised and aligned once, whatever the number of its copies.
Texts are handled in parts of a few megabytes; a part lists its distinct id pairs once,
so counting them over the corpus and handing the counts back moves little data.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyrow.llm.segments import before_words, gather, split_segments
from skyrow.llm.tokenize import Remembered, tokenizer_path
from skyrow.llm.words import chunks
from skyrow.session import scratch_dir

#: The mark that stands for a space in the pieces of the second tokenizer.
MARK = "▁"
#: Segments whose alignment a Python worker remembers, about twice this many at most; each takes some 500 bytes.
MEMORY = 150_000
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves; the other bytes have characters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PairAligner:
    """Tokenises segments that begin with a space by both tokenizers and aligns them."""

    def __init__(self, first: str, second: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_file(first)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=second)
        byte = byte_level_characters()
        self._a_bytes = {i: bytes(byte.get(c, 0) for c in token) for token, i in self._a.get_vocab(with_added_tokens=False).items()}
        self._b_bytes = []
        for i in range(self._b.vocab_size()):
            piece = self._b.id_to_piece(i)
            one = _BYTE_PIECE.fullmatch(piece) if self._b.is_byte(i) else None
            self._b_bytes.append(bytes([int(one[1], 16)]) if one else piece.replace(MARK, " ").encode())
        self.align = Remembered(self._align, MEMORY)

    def _align(self, kinds: list[bytes]) -> list[tuple[int, int, bytes, bytes] | None]:
        """Of each segment: its tokens by either tokenizer, linked id pairs (64 bits each) and groups; None if bytes are lost."""
        texts = [kind.decode() for kind in kinds]
        firsts = self._a.encode_batch_fast(texts, add_special_tokens=False)
        seconds = self._b.encode([text[1:] for text in texts], num_threads=1)  # it puts the space back
        return [self._match(kind, a.ids, b) for kind, a, b in zip(kinds, firsts, seconds)]

    def _match(self, kind: bytes, a: list[int], b: list[int]) -> tuple[int, int, bytes, bytes] | None:
        a_bytes, b_bytes = [self._a_bytes.get(i, b"") for i in a], [self._b_bytes[i] for i in b]
        if b"".join(a_bytes) != kind or b"".join(b_bytes) != kind:
            return None
        groups, pairs, i, j, a_end, b_end = [], [], 0, 0, 0, 0
        from_a, from_b = 0, 0
        while i < len(a):
            a_end += len(a_bytes[i])
            i += 1
            while b_end < a_end:
                b_end += len(b_bytes[j])
                j += 1
            if a_end == b_end:
                pairs.append(a[i - 1] << 32 | b[j - 1])
                groups.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                from_a, from_b = i, j
        return len(a), len(b), np.array(pairs, "<i8").tobytes(), ";".join(groups).encode()


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> PairAligner:
    """This worker's aligner for two tokenizer files, loaded once."""
    return PairAligner(first, second)


def align_texts(texts: pa.Array, first: str, second: str) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Of each text: how many tokens both tokenizers make of it, how many links these have, and a digest of the groups.

    All linked pairs follow, in the order of the texts.
    """
    nothing, space = (pa.scalar(c, pa.large_string()) for c in ("", " "))
    spaced = pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()).fill_null(""), space)
    segments = split_segments(spaced, before_words)
    found = aligner(first, second).align(segments.kinds)
    lost = np.array([f is None for f in found], bool)
    found = [f or (0, 0, b"", b"") for f in found]
    ends = segments.first
    bad = np.concatenate([[0], np.cumsum(lost[segments.which])])
    usable = (bad[ends[1:]] == bad[ends[:-1]]) & (pc.binary_length(spaced).to_numpy(zero_copy_only=False) > 1)
    size = np.array([len(f[2]) // 8 for f in found], np.int64)
    numbers = np.array([[f[0], f[1]] for f in found], np.int64).reshape(-1, 2)
    sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(np.column_stack([numbers, size])[segments.which], axis=0)])
    counts = (sums[ends[1:]] - sums[ends[:-1]]) * usable[:, None]
    keep = np.repeat(usable, np.diff(ends))
    pairs = gather(np.frombuffer(b"".join(f[2] for f in found), "<i8"), size, segments.which[keep])
    groups, which = [f[3] for f in found], segments.which.tolist()
    digests = [hashlib.sha256(b";".join([groups[k] for k in which[a:b]])).hexdigest() if ok else ""
               for a, b, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), usable)]
    return counts, digests, pairs


_ALIGNED = """part long, keys array<binary>, n_a array<long>, n_b array<long>, n_links array<long>, groups array<string>,
              links binary, pairs array<long>, uses array<long>"""


def write_aligned(texts: DataFrame, first: str, second: str) -> DataFrame:
    """Align distinct texts (``text, copies``) and write what came of it, a row for each part of a few megabytes.

    ``keys`` are digests of the part's texts.  ``pairs`` are its distinct linked ids, ``uses`` how often they are
    linked in all copies, and ``links`` says for each link, in the order of the texts, which of the pairs it is.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in chunks(batch):
                counts, groups, every = align_texts(some.column("text"), first, second)
                pairs, links = np.unique(every, return_inverse=True)
                copies = np.repeat(some.column("copies").to_numpy(), counts[:, 2])
                uses = np.zeros(len(pairs), np.int64)
                np.add.at(uses, links, copies)
                lists = [some.column("key"), *map(pa.array, counts.T), pa.array(groups, pa.string()), pa.array(pairs), pa.array(uses)]
                keys, n_a, n_b, n_links, groups, pairs, uses = (pa.ListArray.from_arrays([0, len(values)], values) for values in lists)
                yield pa.RecordBatch.from_pydict({"part": [part], "keys": keys, "n_a": n_a, "n_b": n_b, "n_links": n_links, "groups": groups,
                                                  "links": [links.astype("<i4").tobytes()], "pairs": pairs, "uses": uses})
                part += 1

    table = scratch_dir(texts.sparkSession, "aligned")
    texts.mapInArrow(align, _ALIGNED).write.option("compression", "zstd").parquet(table)
    return texts.sparkSession.read.parquet(table)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, total, best``: how often two ids are linked in the corpus, and whether the second has no likelier match."""
    totals = (aligned.select(F.explode(F.arrays_zip("pairs", "uses")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
              .agg(F.sum("p.uses").alias("total")))
    # at most as many rows for a second id as the first tokenizer has ids
    same_second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return totals.withColumn("best", F.col("total") == F.max("total").over(same_second))


def text_measures(aligned: DataFrame) -> DataFrame:
    """The measures of each distinct text by its ``key``."""
    listed = aligned.select("part", F.posexplode("pairs").alias("at", "pair")).join(pair_counts(aligned), "pair")
    facts = listed.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("at", "total", "best"))).alias("facts"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                a, b, links = (row[name].values.to_numpy() for name in ("n_a", "n_b", "n_links"))
                known = row["facts"].values
                which, ends = np.frombuffer(row["links"].as_py(), "<i4"), np.concatenate([[0], np.cumsum(links)])
                total, best = (np.zeros(0, np.int64),) * 2 if known is None else (known.field(f).cast(pa.int64()).to_numpy() for f in ("total", "best"))
                sums = [np.diff(np.concatenate([[0], np.cumsum(values[which])])[ends]) for values in (best, total)]
                yield pa.RecordBatch.from_arrays([row["keys"].values, *map(pa.array, (a, b, links, links, *sums)), row["groups"].values],
                                                 names=["key", *_MEASURES, "groups_sha256"])

    return aligned.drop("pairs", "uses").join(facts, "part", "left").mapInArrow(
        measure, f"key binary, {', '.join(f'{name} long' for name in _MEASURES)}, groups_sha256 string")


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per row of ``docs``: how a byte-level tokenizer (``first``) and a sentence-piece model (``second``) split its text.

    Columns: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links``; ``n_best``, links to the likeliest
    match of the second id; ``count_sum``, the corpus-wide counts of the linked pairs added up; and a digest of the
    groups.  Null and empty texts, and those whose bytes a tokenizer doesn't keep, have no tokens: zeros and ''.
    Rows repeated as a whole are all kept and counted; other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", key)
    measures = text_measures(write_aligned(texts, first, second))
    joined = rows.select("doc_id", key).join(measures, "key", "left").drop("key")
    return joined.fillna(0, list(_MEASURES)).fillna("", ["groups_sha256"])


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokenizer split every document, with digests of the groups."""
    return align_tokenizers(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
