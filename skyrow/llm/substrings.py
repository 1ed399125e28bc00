"""Remove long passages that repeat anywhere in a corpus.

The runs of ``RUN`` words are the edges of a De Bruijn graph: each leads from its
first ``RUN - 1`` words to its last.  An edge belongs to the bucket of its minimizer,
the word n-gram in it with the least hash, so equal edges always meet in one bucket.
Neighbouring edges of a text with the same minimizer form a path without branches
and travel as one compacted row, about a dozen edges each.

- A bucket with a single path holds nothing that repeats and is dropped.
- A bucket whose paths all agree is one unbranched path: all its edges repeat.
- In a branching bucket, the source coordinates lead back to the texts, and the
  edges are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.llm.words import SPACED, chunks, hash_words, keyed, leftmost_least, signed, small_batches

#: Words of a passage that must repeat, and words of the n-grams that sort passages into buckets.
RUN, GRAM = 35, 10


def _paths(docs: DataFrame, run: int, gram: int) -> DataFrame:
    """Unbranched paths: bucket, a hash of the words, and where the path lies in its text."""

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = hash_words(part.column("text"), SPACED)
                edges = np.flatnonzero(words.left() >= run)
                if not len(edges):
                    continue
                grams = words.ngrams(gram)
                bucket = leftmost_least(grams, run - gram + 1)[edges]
                cut = np.flatnonzero(np.diff(bucket, prepend=-1))
                start, size = edges[cut], np.diff(cut, append=len(edges))
                owner = words.text_of()[start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(grams[bucket[cut]])), pa.array(signed(words.spans(start, size + run - 1))),
                     part.column("row_key").take(pa.array(owner)),
                     pa.array(start - words.first[owner], pa.int32()), pa.array(size, pa.int32())],
                    names=["bucket", "path", "row_key", "start", "edges"])

    return docs.select("row_key", "text").mapInArrow(compact, "bucket long, path long, row_key long, start int, edges int")


def _edges(paths: DataFrame, docs: DataFrame, run: int) -> DataFrame:
    """The single edges of given paths, read from their source texts."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = hash_words(part.column("text"), SPACED)
                spans = part.column("spans")
                rows = spans.flatten()
                size = rows.field("edges").to_numpy()
                first = rows.field("start").to_numpy() + np.repeat(words.first[:-1], np.diff(spans.offsets.to_numpy()))
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                owner = words.text_of()[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows.field("bucket").to_numpy(), size)), pa.array(signed(words.ngrams(run)[at])),
                     part.column("row_key").take(pa.array(owner)), pa.array(at - words.first[owner], pa.int32())],
                    names=["bucket", "edge", "row_key", "start"])

    where = paths.groupBy("row_key").agg(F.collect_set(F.struct("start", "edges", "bucket")).alias("spans"))
    # all columns, as in the caller's own join, so that Spark shuffles the texts once for both
    return (docs.join(where, "row_key")
            .mapInArrow(expand, "bucket long, edge long, row_key long, start int"))


def repeated_runs(docs: DataFrame, run: int = RUN, gram: int = GRAM) -> DataFrame:
    """Where runs of ``run`` words start that start anywhere else too: ``row_key, start, edges``.

    ``docs`` has ``row_key`` and ``text``; ``edges`` counts the consecutive starts.
    """
    paths = _paths(docs, run, gram)
    buckets = paths.groupBy("bucket").agg(
        F.count("*").alias("n"), (F.min("path") == F.max("path")).alias("unbranched")).where("n > 1").drop("n")
    shared = paths.drop("path").join(buckets, "bucket")
    edges = _edges(shared.where("not unbranched"), docs, run)
    again = edges.groupBy("bucket", "edge").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return (shared.where("unbranched").select("row_key", "start", "edges")
            .unionByName(edges.join(again, ["bucket", "edge"]).select("row_key", "start", F.lit(1).alias("edges"))))


def remove_repeats(docs: DataFrame, run: int = RUN, gram: int = GRAM) -> DataFrame:
    """Texts without the words that repeated runs cover: ``doc_id, n_words, n_removed, kept``.

    Runs are judged on the texts as given, and every copy of a run goes, the first
    one too.  ``kept`` has the other words joined by one space.  A null text has no
    words, repeated rows are copies of each other, and other columns are ignored.
    """
    small_batches(docs)
    rows = keyed(docs)
    spans = repeated_runs(rows, run, gram).groupBy("row_key").agg(
        F.collect_set(F.struct("start", "edges")).alias("spans"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                total, removed, kept = [], [], []
                for text, found in zip(part.column("text"), part.column("spans")):
                    words = (text.as_py() or "").encode().split()
                    total.append(len(words))
                    if found.is_valid:
                        start = found.values.field("start").to_numpy()
                        change = np.bincount(start, minlength=len(words) + 1)
                        change -= np.bincount(start + found.values.field("edges").to_numpy() + run - 1,
                                              minlength=len(words) + 1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(spans, "row_key", "left").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that repeated passages take from each document, and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
