"""Rank documents by quality with a model learned from preferences between pairs.

Every pair of a good and a poor labelled document says which of the two is preferred.
A Bradley-Terry model gives each document a strength, a weighted sum of its features,
and the chance that one is preferred is the logistic function of the difference of
their strengths.  Features describe a text's form only: which characters it uses, how
its words repeat and how its lines run.  A quantile of the strengths, at the share of
poor documents, parts good from poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.llm.words import SPACED_FOLDED, chunks, hash_words, text_bytes
from skyrow.session import scratch_dir

#: Labelled documents of each class that the model learns from, at most.
SAMPLE = 2000
#: The score at which a document counts as good.
THRESHOLD = 0.3

# Bytes fall into kinds: every ASCII sign is one of its own; letters, digits and the rest are grouped.
_KIND = np.arange(256)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:192], _KIND[192:] = 48, 65, 97, 128, 192
_KINDS, _KIND = np.unique(_KIND, return_inverse=True)
_NEWLINE = 10


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a null text counts as empty.

    The shares of all kinds of bytes, then shares of words that repeat the word before,
    that occurred earlier in the text and that have one or two bytes, then the sizes of the
    text in words, of its words and of its lines.  Shares and sizes are on a log scale.
    """
    raw, ends = text_bytes(texts)
    size = np.diff(ends)
    owner = np.repeat(np.arange(len(texts)), size)
    kinds = np.bincount(owner * len(_KINDS) + _KIND[raw], minlength=len(texts) * len(_KINDS)).reshape(len(texts), -1)
    lines = 1 + kinds[:, np.searchsorted(_KINDS, _NEWLINE)]
    words = hash_words(texts, SPACED_FOLDED)
    n, text_of = words.counts, words.text_of()
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    order = np.lexsort((words.hashes, text_of))
    seen = np.zeros(len(order), bool)
    seen[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    share = lambda part, whole: np.log1p(1000 * part / np.maximum(whole, 1)[(...,) + (None,) * (part.ndim - 1)])
    count = lambda flag: np.bincount(text_of[flag], minlength=len(texts))
    return np.column_stack([share(kinds, size), share(count(same), n), share(np.bincount(text_of[order][seen], minlength=len(texts)), n),
                            np.log1p(n), np.log1p(size / np.maximum(n, 1)), np.log1p(n / lines)])


class Ranking(NamedTuple):
    """A weight for each feature, and the mean and spread that the features are scaled by."""

    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread @ self.weights


def learn(good: np.ndarray, poor: np.ndarray, seed: int = 1, steps: int = 600, pairs: int = 2048) -> Ranking:
    """Fit strengths so that good rows are preferred to poor ones.

    Each step draws pairs of one good and one poor row and follows the gradient of
    their mean log loss, which depends on the difference of their features only.
    Without rows of both kinds there are no preferences, and all strengths are 0.
    """
    both = np.concatenate([good, poor])
    weights = np.zeros(both.shape[1])
    if not len(good) or not len(poor):
        return Ranking(weights, weights, weights + 1)
    mean, spread = both.mean(0), both.std(0) + 1e-9
    good, poor = (good - mean) / spread, (poor - mean) / spread
    rng, slope, square = np.random.default_rng(seed), np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, steps + 1):
        ahead = good[rng.integers(len(good), size=pairs)] - poor[rng.integers(len(poor), size=pairs)]
        gradient = 0.001 * weights - preference(-(ahead @ weights)) @ ahead / pairs
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.05 * (1 - step / (steps + 1)) * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Ranking(weights, mean, spread)


def preference(ahead: np.ndarray) -> np.ndarray:
    """The chance that a document is preferred to another whose strength is less by ``ahead``."""
    return 0.5 * np.tanh(0.5 * ahead) + 0.5


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: a fifth, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def known_quality(labels: DataFrame) -> DataFrame:
    """``doc_id, quality`` of the labelled rows that training may see, each once."""
    return labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Ranking:
    """Learn from up to ``sample`` good and as many poor labelled documents, none held out.

    Spark turns their texts into features; only those reach the driver.
    """
    known = known_quality(labels)
    good, poor = (known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (1, 0))
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(good.unionByName(poor)), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(list(rows))], names=["quality", "features"])

    rows = chosen.mapInArrow(measure, "quality int, features array<double>").collect()
    width = text_features(pa.array([""])).shape[1]
    kinds = [np.array(sorted(r["features"] for r in rows if r["quality"] == q)).reshape(-1, width) for q in (1, 0)]
    return learn(*kinds)


def rank_texts(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id, strength`` for every row; a null or empty text is measured as an empty one.

    Other columns are ignored, and repeated rows have equal strengths.
    """
    model = docs.sparkSession.sparkContext.broadcast(ranking)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                strength = model.value.strengths(text_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(strength)], names=["doc_id", "strength"])

    return rows.mapInArrow(rank, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, strength double")


def parting_strength(ranked: DataFrame, known: DataFrame) -> float:
    """The strength that parts poor from good documents: a quantile over all labelled ones.

    The quantile is taken at the share of poor ones, with a rank off by a ten-thousandth at
    most, and moved halfway to the next strength.  0 without labels of both kinds.
    """
    labelled = ranked.join(known, "doc_id")
    poor = labelled.agg(F.avg((F.col("quality") == 0).cast("int"))).first()[0]
    if not poor or poor == 1:
        return 0.0
    quantile = labelled.agg(F.percentile_approx("strength", F.lit(poor), 10_000)).first()[0]
    above = labelled.where(F.col("strength") > quantile).agg(F.min("strength")).first()[0]
    return quantile if above is None else (quantile + above) / 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every document: 0 to 1, higher for better ones, from THRESHOLD on for good ones.

    The score is the chance of being preferred to a document of a fixed strength, chosen
    so that the parting strength scores THRESHOLD.  Strengths are written to the
    checkpoint folder once, as they are needed for the quantile and for the scores.
    """
    spark, table = docs.sparkSession, scratch_dir(docs.sparkSession, "strengths")
    rank_texts(docs, train_on(docs, labels)).write.parquet(table)
    ranked = spark.read.parquet(table)
    ahead = F.col("strength") - parting_strength(ranked, known_quality(labels))
    odds = F.exp(-ahead) * (1 - THRESHOLD) / THRESHOLD
    return ranked.select("doc_id", (1 / (1 + odds)).alias("score"))


def preference_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score and verdict for every document."""
    scored = score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
