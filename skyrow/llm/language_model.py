"""Score texts by a log-bilinear language model.

Every frequent token has a vector of its own, as context and as target; all rarer ones
are one word, "other".  The vectors of the two tokens before predict a vector.  Its
products with the class vectors give the token's class, and its products with the
vectors of that class's words give the token, each normalised in full.  Classes are
runs of words of like frequency.  Within "other", known tokens share by their
discounted counts, and what the discount frees goes to one unseen token.

Training is by noise-contrastive estimation and sees every training text.  Tasks train
on their own texts from common vectors, whose weighted means start the next part.
What a part changed is written to shared files, from which the tasks build the model.
Counts of the most frequent tokens travel with the tasks; rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.llm.words import SPACED_FOLDED, chunks, hash_words, keyed, signed, small_batches
from skyrow.session import scratch_dir

#: Classes of words, and the most tokens that have vectors and whose counts travel with the tasks.
CLASSES, COMMON = 256, 1 << 18
#: Length of the vectors, parts of the training texts between which tasks share what they learned, and the least number of tokens to train on.
WIDTH, PARTS, LEAST_DRAWS = 16, 3, 1_500_000
#: Tokens trained on at a time, noise words for them, first step size, and squared gradients assumed before the first.
BATCH, NOISE, RATE, CALM = 512, 64, 0.3, 10.0
#: Products of vectors computed at a time when scoring; so many fit a processor's cache.
CELLS = 1 << 15
#: Stands for the end of a text among token hashes.
END = np.int64(-1)


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: a seventh, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text's end included, and where each text begins."""
    words = hash_words(part.column("text"), SPACED_FOLDED)
    return np.insert(signed(words.hashes), words.first[1:], END), words.first + np.arange(len(words.first))


class Vocabulary(NamedTuple):
    """Tokens with vectors, the most frequent first; the word after the last is "other", the next stands before a text."""

    hashes: np.ndarray  # sorted
    words: np.ndarray  # of the sorted hashes
    share: np.ndarray  # of all tokens, by word, "other" included
    first: np.ndarray  # first word of each class, and the number of words

    @classmethod
    def of(cls, tokens: np.ndarray, counts: np.ndarray, other: int) -> Vocabulary:
        order = np.argsort(tokens)
        share = np.append(counts, max(other, 0) + 0.5)
        upto = np.cumsum(np.sqrt(counts))  # lets the classes' sizes grow as their words get rarer
        group = np.minimum(upto / upto[-1] * CLASSES, CLASSES - 1).astype(int) if len(upto) else upto.astype(int)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        return cls(tokens[order], order, share / share.sum(), np.append(first, [len(tokens), len(tokens) + 1]))

    def trigrams(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The two words before each token, and its own."""
        other = len(self.hashes)
        own = np.full(len(tokens), other)
        if other:
            at = np.minimum(np.searchsorted(self.hashes, tokens), other - 1)
            own = np.where(self.hashes[at] == tokens, self.words[at], other)
        place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
        return np.stack([*(np.where(place >= k, np.roll(own, k), other + 1) for k in (2, 1)), own], axis=1)


class Model:
    """The vectors, all rows of one table: of contexts, words and classes, and the two matrices that turn contexts.

    The last column holds the bias of words and classes.
    """

    def __init__(self, vocabulary: Vocabulary, table: np.ndarray | None = None) -> None:
        self.vocabulary = vocabulary
        words, classes = len(vocabulary.share), len(vocabulary.first) - 1
        self.class_of = np.repeat(np.arange(classes), np.diff(vocabulary.first))
        self.class_share = np.add.reduceat(vocabulary.share, vocabulary.first[:-1])
        self.cuts = np.cumsum([words + 1, words, classes])
        if table is None:
            table = np.random.default_rng(1).normal(0, 0.1, (self.cuts[-1] + 2 * WIDTH, WIDTH + 1)).astype(np.float32)
            table[self.cuts[0] : self.cuts[2], -1] = np.log(np.concatenate([vocabulary.share, self.class_share]))
            table[self.cuts[2] :, :-1] += np.tile(np.eye(WIDTH, dtype=np.float32), (2, 1))
        self.table = table
        self.look, self.target, self.group, self.turn = np.split(table, self.cuts)

    def guess(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of the two words before, side by side, and the predicted vectors, with a one for the bias."""
        seen = self.look.take(trigrams[:, :2].ravel(), 0).reshape(-1, 2, WIDTH + 1)[..., :-1].reshape(-1, 2 * WIDTH)
        guess = np.ones((len(seen), WIDTH + 1), np.float32)
        np.matmul(seen, self.turn[:, :-1], out=guess[:, :-1])
        return seen, guess

    def log_chance(self, trigrams: np.ndarray) -> np.ndarray:
        """Decimal log-probability of the last word of each trigram after the two before."""
        step = 1 << 18  # bounds the memory
        return np.concatenate([np.zeros(0), *(self._log_chance(trigrams[i : i + step]) for i in range(0, len(trigrams), step))])

    def _log_chance(self, trigrams: np.ndarray) -> np.ndarray:
        own = trigrams[:, 2]
        group = self.class_of[own]
        # each pair of words before is worked through once, and once for each class that follows it
        _, at, before = np.unique(trigrams[:, 0] * len(self.look) + trigrams[:, 1], return_index=True, return_inverse=True)
        guess = self.guess(trigrams[at])[1]
        pairs, pair = np.unique(group * len(at) + before, return_inverse=True)
        ends, within = np.searchsorted(pairs, np.arange(len(self.class_share) + 1) * len(at)), np.zeros(len(pairs))
        for k, (low, high) in enumerate(zip(self.vocabulary.first, self.vocabulary.first[1:])):
            if ends[k] < ends[k + 1]:
                within[ends[k] : ends[k + 1]] = _log_sums(guess.take(pairs[ends[k] : ends[k + 1]] - k * len(at), 0), self.target[low:high])
        mine = guess.take(before, 0)
        of_class = np.einsum("ij,ij->i", mine, self.group.take(group, 0)) - _log_sums(guess, self.group)[before]
        of_word = np.einsum("ij,ij->i", mine, self.target.take(own, 0)) - within[pair]
        alone = np.diff(self.vocabulary.first)[group] == 1
        return (np.minimum(of_class, 0) + np.where(alone, 0, np.minimum(of_word, 0))) / np.log(10)  # rounding may pass 0

    def train(self, trigrams: np.ndarray, squares: np.ndarray, rng: np.random.Generator) -> None:
        """Learn from each trigram once; ``squares`` sums the squared gradients of each row so far."""
        upto = np.cumsum(self.vocabulary.share)
        word_noise, class_noise = (np.log(NOISE * share) for share in (self.vocabulary.share, self.class_share))
        shuffled = trigrams[rng.permutation(len(trigrams))]
        for i in range(0, len(shuffled), BATCH):
            part = shuffled[i : i + BATCH]
            (seen, guess), own = self.guess(part), part[:, 2]
            noise = np.minimum(np.searchsorted(upto, rng.random(NOISE)), len(upto) - 1)
            to_guess, rows, steps = np.zeros_like(guess), [], []
            for start, vectors, expected, good, bad in (
                    (self.cuts[0], self.target, word_noise, own, noise),
                    (self.cuts[1], self.group, class_noise, self.class_of[own], self.class_of[noise])):
                right, wrong = vectors.take(good, 0), vectors.take(bad, 0)
                miss = _logistic(np.einsum("ij,ij->i", guess, right) - expected[good].astype(np.float32)) - 1
                lowered = wrong.copy()
                lowered[:, -1] -= expected[bad]
                false = _logistic(guess @ lowered.T)
                to_guess += miss[:, None] * right + false @ wrong
                rows += [good + start, bad + start]
                steps += [miss[:, None] * guess, false.T @ guess]
            to_guess[:, -1] = 0
            back = np.zeros((2 * len(part), WIDTH + 1), np.float32)
            back[:, :-1] = (to_guess[:, :-1] @ self.turn[:, :-1].T).reshape(-1, WIDTH)
            rows += [part[:, :2].ravel(), np.arange(self.cuts[2], len(self.table))]
            steps += [back, seen.T @ to_guess]
            row, step = _sum_by_row(np.concatenate(rows), np.concatenate(steps))
            total = squares[row] + np.einsum("ij,ij->i", step, step) / (WIDTH + 1)
            squares[row] = total
            step *= (RATE / np.sqrt(total))[:, None]
            self.table[row] = self.table.take(row, 0) - step


def _sum_by_row(row: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and the sum of each one's steps.  Most rows have one step, which is only copied."""
    order = np.argsort(row)
    ordered = row[order]
    begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    count = np.diff(begin, append=len(row))
    sums, several = step.take(order[begin], 0), count > 1
    if several.any():
        count_of = count[several]
        sums[several] = np.add.reduceat(step.take(order[np.repeat(several, count)], 0), np.cumsum(count_of) - count_of)
    return ordered[begin], sums


def _logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _log_sums(guess: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each guess, the natural logarithm of the summed exponentials of its products with all vectors."""
    turned, weights = (vectors[:, :-1] / np.float32(np.log(2))).T, np.exp(vectors[:, -1])
    guess, out, step = guess[:, :-1], np.zeros(len(guess)), max(1, CELLS // len(vectors))
    longest = np.einsum("ij,ij->i", guess, guess).max() * np.einsum("ij,ij->j", turned, turned).max()
    for i in range(0, len(guess), step):
        score = guess[i : i + step] @ turned
        if longest > 100**2:  # else no product is beyond what _power_of_two takes
            top = score.max(1)
            score = np.maximum(score - top[:, None], -100)
            out[i : i + step] = top
        out[i : i + step] += np.log2(_power_of_two(score) @ weights)
    return out * np.log(2)


def _power_of_two(x: np.ndarray) -> np.ndarray:
    """2**x for 32-bit floats between -120 and 120, to five digits; numpy's own takes twice as long on some processors.

    A large number added to x leaves its whole part in the lowest bits, which become the exponent.
    """
    whole = x + np.float32(3 << 22)
    part = x - (whole - np.float32(3 << 22))
    exponent = whole.view(np.int32)
    exponent <<= 23
    out = part * _POWER[4]
    for c in _POWER[3:0:-1]:
        out += c
        out *= part
    out += _POWER[0]
    bits = out.view(np.int32)
    bits += exponent
    return out


# 2**x for x between -1/2 and 1/2, as a polynomial.
_POWER = np.array([1.00000000, 0.69312105, 0.24022349, 0.05592198, 0.00966637], np.float32)


def token_counts(rows: DataFrame) -> DataFrame:
    """``token, n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                token, n = np.unique(_tokens(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(n)], names=["token", "n"])

    return rows.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=1)
def trained(vocabulary: Broadcast, parts: tuple[str, ...]) -> tuple[Model, np.ndarray]:
    """This worker's copy of the model after some parts of the training, and the squared gradients of each row so far.

    ``parts`` are the folders in which :func:`fit` left what each part changed.
    """
    model = Model(vocabulary.value)
    squares = np.full(len(model.table), CALM, np.float32)
    for folder in parts:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in dataset.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=256):
            for place, values in zip(batch.column("place").to_pylist(), batch.column("rows")):
                values = np.frombuffer(values.as_buffer(), np.float32).reshape(-1, WIDTH + 2)[: len(squares) - place]
                model.table[place : place + len(values)] += values[:, :-1]
                squares[place : place + len(values)] += values[:, -1]
    return model, squares


def fit(rows: DataFrame, shared: Broadcast, total: int) -> tuple[str, ...]:
    """Train on all texts, and return the folders from which :func:`trained` builds the model.

    Small corpora are gone through several times.  Each task returns the rows that it changed, in
    blocks.  A row's mean change over the tasks is weighted by how much each learned about it.
    """
    spark, block, parts = rows.sparkSession, 256, ()
    rounds = min(20, -(-LEAST_DRAWS // max(total, 1)))
    tasks = spark.sparkContext.defaultParallelism
    for part in range(PARTS):

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, (before, squares) = shared.value, trained(shared, parts)
            table = before.table
            own, sums, rng = Model(vocabulary, table.copy()), squares.copy(), np.random.default_rng(part)
            for batch in batches:
                for piece in chunks(batch):
                    trigrams = vocabulary.trigrams(*_tokens(piece))
                    for _ in range(rounds):
                        own.train(trigrams, sums, rng)
            gained, changes = sums - squares, (own.table - table).astype(np.float16)
            cuts = range(0, len(table), block)
            at = [np.flatnonzero(gained[i : i + block]) for i in cuts]
            packed = lambda values: pa.array([values[i : i + block][rows].tobytes() for i, rows in zip(cuts, at)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(cuts, pa.int64()), pa.array([rows.astype(np.uint8).tobytes() for rows in at], pa.binary()), packed(gained), packed(changes)],
                names=["place", "at", "gained", "changes"])

        def merge(group: pa.Table) -> pa.Table:
            weights, total = np.zeros((block, 1)), np.zeros((block, WIDTH + 1))
            for at, gained, changes in sorted(zip(*(group.column(name).to_pylist() for name in ("at", "gained", "changes")))):
                at, weight = np.frombuffer(at, np.uint8), np.frombuffer(gained, np.float32).astype(float)[:, None]
                weights[at] += weight
                total[at] += weight * np.frombuffer(changes, np.float16).reshape(-1, WIDTH + 1)
            merged = np.column_stack([total / np.maximum(weights, 1e-30), weights / group.num_rows]).astype(np.float32)
            return pa.table({"place": group.column("place")[:1], "rows": pa.array([merged.tobytes()], pa.binary())})

        texts = rows.where(F.pmod("row_key", F.lit(PARTS)) == part).select("text").coalesce(tasks)
        learned = texts.mapInArrow(learn, "place long, at binary, gained binary, changes binary")
        folder = scratch_dir(spark, "learned")
        learned.groupBy("place").applyInArrow(merge, "place long, rows binary").write.parquet(folder)
        parts = (*parts, folder)
    return parts


def score_corpus(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document, scored by a model of the rows where ``training`` holds.

    Columns: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Scores are
    decimal log-probabilities of the whole text and its end; ``base_score`` is that of
    single tokens with one added to each count.  A null text is empty.  Repeated rows
    each get their row, and other columns are ignored.
    """
    small_batches(docs)
    spark, table = docs.sparkSession, scratch_dir(docs.sparkSession, "token-counts")
    rows, learned = keyed(docs), keyed(docs.where(training))
    token_counts(learned).write.parquet(table)
    counts = spark.read.parquet(table)
    total, kinds, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    listed = counts.select("token", "n").orderBy(F.desc("n"), "token").limit(COMMON).toArrow()
    top = np.column_stack([listed.column(name).to_numpy() for name in ("token", "n")])
    frequent = top[top[:, 1] > 1]  # tokens seen once show where unseen ones stand
    vocabulary = Vocabulary.of(frequent[:, 0], frequent[:, 1], total - int(frequent[:, 1].sum()))
    known_words = spark.sparkContext.broadcast(vocabulary)
    parts = fit(learned, known_words, total)
    other, other_kinds = max(total - int(frequent[:, 1].sum()), 1), max(kinds - len(frequent), 0)
    discount = min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.9)
    unseen = np.log10(discount * other_kinds / other if other_kinds else 1.0)
    by_token = spark.sparkContext.broadcast(top[np.argsort(top[:, 0])])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, vocabulary, (learned_model, _) = by_token.value, known_words.value, trained(known_words, parts)
        for batch in batches:
            for part in chunks(batch):
                tokens, first = _tokens(part)
                trigrams = vocabulary.trigrams(tokens, first)
                at = np.minimum(np.searchsorted(common[:, 0], tokens), max(len(common) - 1, 0))
                known = common[at, 0] == tokens if len(common) else np.zeros(len(tokens), bool)
                n = np.where(known, common[at, 1], 1) if len(common) else np.ones(len(tokens))
                model = learned_model.log_chance(trigrams) + np.where(known & (trigrams[:, 2] == len(vocabulary.hashes)), np.log10((n - discount) / other), 0)
                base = np.where(known, np.log10((n + 1) / (total + kinds + 1)), 0)
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                sums = [np.bincount(owner, values, part.num_rows) for values in (known, base, model)]
                rare = np.flatnonzero(~known)
                # each text's own row has no token to look up; the others are its rare tokens
                row = np.concatenate([np.arange(part.num_rows), owner[rare]])
                pad = lambda x: pa.array(np.concatenate([x, np.zeros(len(rare), x.dtype)]))
                key = part.column("row_key").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[row]), part.column("doc_id").take(pa.array(row)), pa.array(np.concatenate([key, tokens[rare]])),
                     pa.array(np.repeat([0, 1], [part.num_rows, len(rare)]), pa.int32()),
                     pad(np.diff(first)), pad(sums[0].astype(np.int64)), pad(sums[1]), pad(sums[2])],
                    names=["row_key", "doc_id", "token", "rare", "n_tokens", "known", "base", "model"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    looked_up = rows.mapInArrow(score, f"row_key long, doc_id {kind}, token long, rare int, n_tokens long, known long, base double, "
                                "model double").join(counts, "token", "left")
    n, rare = F.coalesce("n", F.lit(0)), F.col("rare")
    copies = F.count_if(rare == 0)
    summed = looked_up.groupBy("row_key", "doc_id").agg(
        copies.alias("copies"), F.max("n_tokens").alias("n_tokens"),
        (F.sum(F.col("known") + rare * (n > 0).cast("int")) / copies).cast("long").alias("n_known"),
        (F.sum(F.col("base") + rare * F.log10((n + 1) / F.lit(float(total + kinds + 1)))) / copies).alias("base_score"),
        (F.sum(F.col("model") + rare * F.when(n > 0, F.log10((n - discount) / F.lit(float(other)))).otherwise(float(unseen)))
         / copies).alias("score"))
    return (summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of those not held out."""
    scored = score_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
