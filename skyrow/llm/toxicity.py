"""Score texts for toxicity with a small recurrent network, written in numpy.

A text is read in overlapping windows.  Each word enters as a learned vector of its
own plus one of its first characters, which covers unseen forms of known words.  A
gated recurrent unit reads each window in both directions, attention pools its states
into one, and a logistic unit scores that.  The worst window gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.llm.words import ALNUM_FOLDED, Words, chunks, hash_words, keyed, mix, small_batches

#: Words of a window, and words from one window to the next.
WINDOW, STRIDE = 64, 48
#: Labelled documents of each class that the network learns from, at most.
SAMPLE = 1500
WORD_SLOTS, PREFIX_SLOTS, WIDTH, STATES = 1 << 15, 1 << 13, 12, 8
THRESHOLD = 0.7

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word and prefix slots of every window (windows, WINDOW, 2; 0: no word), and the text each is from."""
    words = hash_words(texts, ALNUM_FOLDED)
    prefixes = _prefixes(texts, words)
    slots = np.zeros((len(words.hashes) + 1, 2), np.int32)
    slots[1:, 0] = words.hashes % np.uint64(WORD_SLOTS - 1) + np.uint64(1)
    slots[1:, 1] = prefixes % np.uint64(PREFIX_SLOTS - 1) + np.uint64(1)
    count = np.maximum(1, -(-(words.counts - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(texts)), count)
    begin = words.first[owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    at = begin[:, None] + np.arange(WINDOW)
    return slots[np.where(at < words.first[owner + 1][:, None], at + 1, 0)], owner


def _prefixes(texts: pa.Array, words: Words) -> np.ndarray:
    """A hash of the first four bytes of each word."""
    joined = np.frombuffer("\n".join(t or "" for t in texts.to_pylist()).encode() + b"\n\n\n\n", np.uint8)
    inside = ALNUM_FOLDED.in_word[joined]
    start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    value, open_word = np.zeros(len(start), np.uint64), np.ones(len(start), bool)
    for k in range(4):
        open_word = open_word & inside[start + k]
        value = value * np.uint64(257) + np.where(open_word, ALNUM_FOLDED.value[joined[start + k]], 0).astype(np.uint64)
    return mix(value)


def new_weights(rng: np.random.Generator) -> Weights:
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {"word": small(WORD_SLOTS, WIDTH), "prefix": small(PREFIX_SLOTS, WIDTH), "into": small(2, WIDTH, 3 * STATES),
            "back": small(2, STATES, 3 * STATES), "bias": np.zeros((2, 3 * STATES), np.float32), "look": small(2 * STATES),
            "out": small(2 * STATES), "base": np.zeros(1, np.float32)}


def _read(gates: np.ndarray, back: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent unit over (steps, windows, 3 * STATES) inputs."""
    state, states = np.zeros((gates.shape[1], STATES), np.float32), []
    for step in gates:
        from_state = state @ back
        both = _sigmoid(step[:, : 2 * STATES] + from_state[:, : 2 * STATES])
        update, reset = both[:, :STATES], both[:, STATES:]
        fresh = np.tanh(step[:, 2 * STATES :] + reset * from_state[:, 2 * STATES :])
        if keep is not None:
            keep.append((state, update, reset, fresh, from_state[:, 2 * STATES :]))
        state = state + update * (fresh - state)
        states.append(state)
    return np.stack(states)


def _pool(states: np.ndarray, seen: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Attention over the steps that hold a word, and the pooled state."""
    share = np.exp(np.minimum(states @ w["look"], 30)) * seen
    share = share / np.maximum(share.sum(0), 1e-9)
    return share, np.einsum("tb,tbs->bs", share, states)


def score_windows(slots: np.ndarray, w: Weights) -> np.ndarray:
    """The logit of each window."""
    tables = [(w["word"] @ w["into"][d] + w["bias"][d], w["prefix"] @ w["into"][d]) for d in (0, 1)]
    out = []
    for at in range(0, len(slots), 2048):
        part = slots[at : at + 2048].transpose(1, 0, 2)
        gates = [word[part[..., 0]] + prefix[part[..., 1]] for word, prefix in tables]
        states = np.concatenate([_read(gates[0], w["back"][0]), _read(gates[1][::-1], w["back"][1])[::-1]], axis=2)
        out.append(_pool(states, part[..., 0] > 0, w)[1] @ w["out"] + w["base"])
    return np.concatenate(out)


def worst_scores(texts: pa.Array, w: Weights) -> np.ndarray:
    """The score of each text, 0 to 1: that of its worst window."""
    slots, owner = read_windows(texts)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, score_windows(slots, w))
    return _sigmoid(worst)


def gradients(slots: np.ndarray, labels: np.ndarray, w: Weights) -> Weights:
    """Gradients of the mean log loss over some windows."""
    part, grads = slots.transpose(1, 0, 2), {name: np.zeros_like(value) for name, value in w.items()}
    vectors = w["word"][part[..., 0]] + w["prefix"][part[..., 1]]
    kept: tuple[list, list] = ([], [])
    flip = (slice(None), slice(None, None, -1))
    states = np.concatenate([_read(vectors[flip[d]] @ w["into"][d] + w["bias"][d], w["back"][d], kept[d])[flip[d]] for d in (0, 1)], axis=2)
    share, pooled = _pool(states, part[..., 0] > 0, w)
    error = (_sigmoid(pooled @ w["out"] + w["base"]) - labels) / len(labels)
    grads["base"][0], grads["out"] = error.sum(), pooled.T @ error
    to_pooled = error[:, None] * w["out"]
    to_share = np.einsum("tbs,bs->tb", states, to_pooled)
    to_look = share * (to_share - (share * to_share).sum(0))
    grads["look"] = np.einsum("tb,tbs->s", to_look, states)
    to_states = share[..., None] * to_pooled + to_look[..., None] * w["look"]
    to_vectors = np.zeros_like(vectors)
    for d in (0, 1):
        back, outer = w["back"][d], to_states[flip[d]][..., d * STATES : (d + 1) * STATES]
        to_gates, carry = np.zeros((*vectors.shape[:2], 3 * STATES), np.float32), 0.0
        for t in range(len(part) - 1, -1, -1):
            state, update, reset, fresh, mixed = kept[d][t]
            total = outer[t] + carry
            to_fresh = total * update * (1 - fresh * fresh)
            to_gates[t] = np.concatenate([total * (fresh - state) * update * (1 - update),
                                          to_fresh * mixed * reset * (1 - reset), to_fresh], axis=1)
            through = to_gates[t].copy()
            through[:, 2 * STATES :] *= reset
            grads["back"][d] += state.T @ through
            carry = total * (1 - update) + through @ back.T
        grads["bias"][d] = to_gates.sum((0, 1))
        read = vectors[flip[d]]
        grads["into"][d] = read.reshape(-1, WIDTH).T @ to_gates.reshape(-1, 3 * STATES)
        to_vectors += (to_gates @ w["into"][d].T)[flip[d]]
    for k, name in enumerate(("word", "prefix")):
        np.add.at(grads[name], part[..., k].ravel(), to_vectors.reshape(-1, WIDTH))
    return grads


def train(slots: np.ndarray, owner: np.ndarray, labels: np.ndarray, seed: int = 1, rounds: int = 8) -> Weights:
    """Fit the network to the windows of labelled texts; ``owner`` says in ascending order which text each is from.

    Only some windows of a toxic text are toxic.  So short texts teach first, and each
    further round learns from the window that scores worst in every text.
    """
    rng = np.random.default_rng(seed)
    w = new_weights(rng)
    target, first = labels.astype(np.float32), np.searchsorted(owner, np.arange(len(labels)))
    short = np.bincount(owner, minlength=len(labels)) <= 2
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for number in range(rounds if len(labels) else 0):
        if number < 3 and short.any():
            chosen = np.flatnonzero(short[owner])
        else:
            order = np.lexsort((-score_windows(slots, w), owner))
            chosen = order[first]
        rng.shuffle(chosen)
        for at in range(0, len(chosen), 128):
            some = chosen[at : at + 128]
            step += 1
            for name, g in gradients(slots[some], target[owner[some]], w).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                w[name] -= (0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return w


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: a third, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Weights:
    """Fit the network to up to ``sample`` toxic and as many other labelled documents, none held out.

    Spark turns their texts into windows of slots; only those reach the driver.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct())
    chosen = None
    for toxic in (1, 0):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    some = keyed(docs).join(F.broadcast(chosen), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                slots, owner = read_windows(part.column("text"))
                ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_key"), part.column("toxic"),
                     pa.array([slots[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["row_key", "toxic", "windows"])

    rows = sorted(some.mapInArrow(read, "row_key long, toxic int, windows binary").collect())
    windows = [np.frombuffer(r["windows"], np.int32).reshape(-1, WINDOW, 2) for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in windows])
    return train(np.concatenate([np.zeros((0, WINDOW, 2), np.int32), *windows]), owner, np.array([r["toxic"] for r in rows]))


def score_texts(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, higher for texts that are likelier toxic.

    A null or empty text is scored as one window without words; other columns are ignored.
    """
    small_batches(docs)
    model = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(worst_scores(part.column("text"), model.value))],
                                                 names=["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(docs, train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, weights: Weights) -> DataFrame:
    """The documents, with all their columns, that score below the threshold; each row is judged by its own text."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield part.filter(pa.array(worst_scores(part.column("text"), model.value) < THRESHOLD))

    small_batches(docs)
    return docs.mapInArrow(keep, docs.schema)
