"""Language-model scores, against a plain statement of the unigram score on texts made up for the test."""

import math
import pickle
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from skyrow.llm import language_model
from skyrow.llm.language_model import Model, Vocabulary, language_report, score_corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, learn):
    tokens = [(d, WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]) for d, t in docs]
    counts = Counter(w for d, ws in tokens if learn(d) for w in ws)
    n, v = sum(counts.values()), len(counts)
    return {d: (len(ws), sum(counts[w] > 0 for w in ws), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws)) for d, ws in tokens}


@pytest.mark.parametrize("common", [3, 1 << 18])
def test_base_score_on_the_tables(spark, data_root, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", max(common, 63))
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = expected(docs, lambda d: zlib.crc32(str(d).encode()) % 7 != 2)
    rows = language_report(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3] and math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_are_normalised_and_learn_order():
    vocabulary = Vocabulary.of(np.arange(63) * 7, np.full(63, 50), 50)
    model, rng = Model(vocabulary), np.random.default_rng(2)
    before = rng.integers(1, 3, 20000)
    turns = np.stack([rng.integers(0, 65, 20000), before, 3 - before], axis=1)
    for _ in range(5):
        model.train(turns, np.full(len(model.table), 10, np.float32), rng)
    after = lambda a, b: model.log_chance(np.array([(a, b, c) for c in range(64)]))
    assert all(math.isclose((10 ** after(a, b)).sum(), 1, rel_tol=1e-4) for a in range(65) for b in (0, 1, 2, 63, 64))
    assert all(after(a, 1)[2] > after(a, 1)[1] + 0.5 and after(a, 2)[1] > after(a, 2)[2] + 0.5 for a in range(65))


def test_order_of_rarer_words_counts(spark):
    rng = np.random.default_rng(3)
    line = lambda start: [f"w{(start + k) % 400}" for k in range(60)]
    texts = [line(start) for start in rng.integers(0, 400, 600)]
    tried = [line(start) for start in range(0, 400, 40)]
    mixed = [list(rng.permutation(words)) for words in tried]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts + tried + mixed)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_corpus(docs, F.col("doc_id") < 600).collect()}
    assert all(score[600 + i] > score[610 + i] + 10 for i in range(10))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, None, 0), (None, "zz", 0), (3, "", 0)], "doc_id long, text string, n int")
    rows = sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in score_corpus(docs, F.col("doc_id") < 3).collect())
    assert rows == [("1", 3, 3), ("1", 3, 3), ("2", 1, 1), ("3", 1, 1), ("None", 2, 1)]
    assert all(r.score <= 0 and r.n_known == 0 for r in score_corpus(docs, F.lit(False)).collect())
    assert score_corpus(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("longer", [1, 12])
def test_chances_are_those_of_a_full_softmax_and_contexts_are_worked_through_once(monkeypatch, longer):
    rng, worked = np.random.default_rng(3), []
    vocabulary = language_model.Vocabulary.of(np.arange(400), np.sort(rng.integers(2, 9999, 400))[::-1], 50)
    model = language_model.Model(vocabulary)
    model.table[:, :-1] *= longer
    sums = language_model._log_sums
    monkeypatch.setattr(language_model, "_log_sums", lambda guess, vectors: worked.append(len(guess)) or sums(guess, vectors))
    words = np.arange(401)
    trigrams = np.concatenate([np.column_stack([np.full(401, a), np.full(401, b), words]) for a, b in ((5, 7), (401, 401), (400, 2))])
    found = model.log_chance(trigrams).reshape(3, 401)
    assert np.allclose((10**found).sum(1), 1, atol=1e-4)
    assert max(worked) == 3
    score = lambda guess, vectors: guess @ vectors.astype(float).T
    log_softmax = lambda x: x - x.max() - np.log(np.exp(x - x.max()).sum())
    guess = model.guess(trigrams[:1])[1][0].astype(float)
    plain = log_softmax(score(guess, model.group))[model.class_of]
    for low, high in zip(vocabulary.first, vocabulary.first[1:]):
        plain[low:high] += log_softmax(score(guess, model.target[low:high]))
    assert np.allclose(found[0], plain / np.log(10), atol=1e-3)


def test_vectors_reach_tasks_without_the_driver(spark, monkeypatch):
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(len(pickle.dumps(value))) or broadcast(self, value))
    words = 5000
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(words))) for i in range(6)], "doc_id long, text string")
    assert score_corpus(docs, F.lit(True)).count() == 6
    assert sent and max(sent) < 40 * words  # a word's vectors take 136 bytes


def test_steps_are_summed_by_row_and_single_ones_stay_as_they_are():
    rng = np.random.default_rng(5)
    row, step = np.append(rng.integers(0, 40, 60), np.arange(40, 900)), rng.normal(size=(920, 3))
    want = np.zeros((900, 3))
    np.add.at(want, row, step)
    found, sums = language_model._sum_by_row(row, step)
    assert found.tolist() == sorted(set(row.tolist())) and np.allclose(sums, want[found])
    assert np.array_equal(language_model._sum_by_row(row[-9:], step[-9:])[1], step[-9:])
