"""Find benchmark passages in training documents by winnowed fingerprints.

Every run of ``WINDOW`` words holds ``WINDOW - GRAM + 1`` word n-grams.  The first
n-gram with the least hash is the run's fingerprint.  Neighbouring runs mostly share it,
so a text has one fingerprint for several runs, and two texts that share a run share its
fingerprint as well.  Fingerprints of documents and benchmark items are joined, and each
match is extended word by word to both sides; it counts if ``WINDOW`` words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.llm.rows import without
from skyrow.llm.words import ALNUM_FOLDED, HashFilter, Words, chunks, hash_words, keyed, leftmost_least, signed, small_batches

#: Words of a passage that must agree, and words of the n-grams that are hashed.
WINDOW, GRAM = 10, 6


class Prints(NamedTuple):
    """Fingerprints of texts: the first word of each, its length in words (``WINDOW`` for a winnowed one) and its hash."""

    start: np.ndarray
    length: np.ndarray
    hashes: np.ndarray

    def take(self, keep: np.ndarray) -> Prints:
        return Prints(*(column[keep] for column in self))


def _winnow(words: Words, window: int, gram: int, short: tuple[int, ...]) -> Prints:
    """The winnowed n-grams of texts, and all their runs of the lengths in ``short``."""
    left, grams = words.left(), words.ngrams(gram)
    chosen = np.unique(leftmost_least(grams, window - gram + 1)[left >= window])
    found = [(chosen, np.full(len(chosen), window), grams[chosen])]
    for length in short:
        at = np.flatnonzero(left >= length)
        found.append((at, np.full(len(at), length), words.ngrams(length)[at]))
    return Prints(*map(np.concatenate, zip(*found)))


def _beside(words: Words, prints: Prints, steps: range) -> pa.ListArray:
    """Hashes of the words that lie ``steps`` words from the start of each fingerprint; null outside its text."""
    owner = words.text_of()[prints.start][:, None]
    at = prints.start[:, None] + np.array(steps)
    outside = (at < words.first[owner]) | (at >= words.first[owner + 1])
    flat = pa.array(signed(words.hashes)[np.where(outside, 0, at).ravel()], mask=outside.ravel()) if at.size else pa.array([], pa.int64())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(steps), pa.int32()), flat)


def _sides(words: Words, prints: Prints, window: int, gram: int) -> list[pa.ListArray]:
    """The words before each fingerprint, nearest first, and those after it, as far as a window reaches."""
    return [_beside(words, prints, range(-1, gram - window - 1, -1)), _beside(words, prints, range(gram, window))]


def item_prints(items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Distinct fingerprints of benchmark items: ``item_id, length, fingerprint, item_before, item_after``.

    An item shorter than ``window`` words is one fingerprint; an item without words has none.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = hash_words(part.column("text"), ALNUM_FOLDED)
                counts, text = words.counts, words.text_of()
                short = tuple(int(n) for n in np.unique(counts[(counts > 0) & (counts < window)]))
                prints = _winnow(words, window, gram, short)
                prints = prints.take((prints.length == window) | (prints.length == counts[text[prints.start]]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(text[prints.start])), pa.array(prints.length, pa.int32()),
                     pa.array(signed(prints.hashes)), *_sides(words, prints, window, gram)],
                    names=["item_id", "length", "fingerprint", "item_before", "item_after"])

    kind = "item_id string, length int, fingerprint long, item_before array<long>, item_after array<long>"
    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(fingerprints, kind).distinct())


def _agreeing(ours: str, theirs: str, most: int) -> Column:
    """How many words two sides share before the first that differs or is missing."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs == 0, most).otherwise(differs - 1).cast("int")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per document: ``doc_id, row_key, n_words, n_hit, item_ids, hits``.

    ``n_hit`` counts the words inside any occurrence of an item's run of ``window``
    words (or of a whole shorter item), ``item_ids`` are those items in string order,
    and ``hits`` the covered runs as (start, length) in words.  A null or empty text
    has no words and no hits; items with a null id count for hits but are not named;
    repeated document rows each get their row; other columns are ignored.
    """
    small_batches(docs)
    passages = item_prints(items, window, gram)
    short = tuple(r[0] for r in passages.where(F.col("length") < window).select("length").distinct().collect())
    wanted = HashFilter(passages.select("fingerprint"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = hash_words(part.column("text"), ALNUM_FOLDED)
                prints = _winnow(words, window, gram, short)
                prints = prints.take(wanted.may_hold(prints.hashes))
                owner, every = words.text_of()[prints.start], np.arange(part.num_rows)
                # a document's own row has length 0, which no item's fingerprint has
                owners, none = np.concatenate([every, owner]), np.zeros(len(every), np.int64)
                key = part.column("row_key").to_numpy(zero_copy_only=False)
                blank = pa.nulls(len(every), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[owners]), pa.array(words.counts[owners]),
                     pa.array(np.concatenate([none, prints.start - words.first[owner]]), pa.int32()),
                     pa.array(np.concatenate([none, prints.length]), pa.int32()),
                     pa.array(np.concatenate([key, signed(prints.hashes)])),
                     *[pa.concat_arrays([blank, side]) for side in _sides(words, prints, window, gram)],
                     part.column("doc_id").take(pa.array(owners))],
                    names=["row_key", "n_words", "start", "length", "fingerprint", "before", "after", "doc_id"])

    rows = keyed(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"row_key long, n_words long, start int, length int, fingerprint long, before array<long>, after array<long>, doc_id {kind}"
    reach = window - gram
    back, ahead = _agreeing("before", "item_before", reach), _agreeing("after", "item_after", reach)
    winnowed = F.col("length") == window
    found = (rows.mapInArrow(candidates, columns)
             .join(passages.withColumn("matched", F.lit(True)), ["fingerprint", "length"], "left")
             .where((F.col("length") == 0) | F.col("matched"))
             .withColumn("back", F.when(winnowed, back).otherwise(0)).withColumn("size", F.when(winnowed, F.col("back") + gram + ahead).otherwise(F.col("length")))
             .where(~winnowed | (F.col("size") >= window))
             .select("row_key", "doc_id", "n_words", "item_id", (F.col("start") - F.col("back")).alias("start"), F.col("size").alias("length")))
    per_doc = found.groupBy("row_key", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(F.col("length") == 0, 1)).alias("copies"),
        F.array_sort(F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length")))).alias("runs"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    merged = F.aggregate(
        "runs", F.expr("named_struct('hit', 0L, 'upto', 0)"),
        lambda seen, run: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), run["start"] + run["length"]
                                      - F.greatest(run["start"], seen["upto"]))).cast("long").alias("hit"),
            F.greatest(seen["upto"], run["start"] + run["length"]).alias("upto")))
    return (per_doc.select("doc_id", "row_key", "n_words", merged["hit"].alias("n_hit"), "item_ids", F.col("runs").alias("hits"), "copies")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copy", "copies"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in each document: words hit, items found and a digest of their ids."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage.

    Rows are judged one by one, also if they share an id or have none; null and empty texts stay.
    """
    return without(docs, find_passages(docs, items).where("n_hit > 0").select("row_key").distinct().checkpoint())
