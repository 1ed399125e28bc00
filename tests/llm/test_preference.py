"""The pairwise quality ranking: features and gradients by plain loops, and accuracy on labels held out from training."""

import math

import numpy as np
import pyarrow as pa
import pytest

from skyrow.llm.preference import THRESHOLD, learn, preference_report, rank_texts, score_documents, text_features, train_on

# made-up texts: even prose, and lines of repeated or decorated words
GOOD = [f"The river runs past {w} hills, and {w} boats wait there.\nNobody hurries." for w in ("green", "low", "far", "old", "grey", "wide")]
POOR = [f"{w} | {w} | {w} | {w} $$$ {w}!!" for w in ("BUY", "WIN", "NOW", "TOP", "HOT", "YES")]


def plain_features(text: str) -> list[float]:
    data, words = text.encode(), [w for w in text.lower().replace("\n", " ").split(" ") if w]
    share = lambda part, whole: math.log1p(1000 * part / max(whole, 1))
    groups = [(48, 58), (65, 91), (97, 123), (128, 192), (192, 256)]
    again = sum(a == b for a, b in zip(words, words[1:]))
    return ([share(sum(a <= b < z for b in data), len(data)) for a, z in groups]
            + [share(again, len(words)), share(len(words) - len(set(words)), len(words)), math.log1p(len(words)),
               math.log1p(len(data) / max(len(words), 1)), math.log1p(len(words) / (1 + text.count("\n")))])


def test_features_match_a_plain_count():
    texts = [*GOOD, *POOR, "", "a", "é b é\n\nb B", "x" * 5000]
    found = text_features(pa.array([None, *texts])[1:])
    from skyrow.llm import preference

    groups = [int(np.searchsorted(preference._KINDS, k)) for k in (48, 65, 97, 128, 192)]
    for text, row in zip(texts, found):
        assert np.allclose([*row[groups], *row[-5:]], plain_features(text)), text
    assert np.allclose(found, np.concatenate([text_features(pa.array([t])) for t in texts]))
    assert text_features(pa.array([None, ""], pa.string())).shape == (2, found.shape[1])


def test_learning_follows_the_log_loss_of_pairs():
    rng = np.random.default_rng(0)
    good, poor = rng.normal(0.5, 1, (60, 3)), rng.normal(0, 1, (50, 3))
    ranking = learn(good, poor, steps=2000)
    strength = lambda w: np.subtract.outer((good - ranking.mean) / ranking.spread @ w, (poor - ranking.mean) / ranking.spread @ w)
    loss = lambda w: np.logaddexp(0, -strength(w)).mean() + 0.0005 * w @ w
    for k in range(3):  # no single weight can be moved for the better over all pairs
        for by in (-0.1, 0.1):
            assert loss(ranking.weights + by * np.eye(3)[k]) > loss(ranking.weights)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, t, 1) for i, t in enumerate(GOOD + POOR)] + [(99, None, 7), (100, "", 7), (None, GOOD[0], 7), (0, GOOD[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i < len(GOOD)), None) for i in range(12)] + [(3, None, 1), (None, 1, 1), (0, 1, None)],
                                   "doc_id long, quality int, strength int")
    return docs, labels


def test_odd_rows_get_a_score(tables):
    docs, labels = tables
    scored = score_documents(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= THRESHOLD) == (r.doc_id < len(GOOD)) for r in scored if r.doc_id is not None and r.doc_id < 12)
    assert len({r.score for r in scored if r.doc_id in (99, 100)}) == 1


def test_empty_tables_and_missing_labels(tables):
    docs, labels = tables
    assert score_documents(docs.limit(0), labels).count() == 0
    assert all(r.score == pytest.approx(THRESHOLD) for r in score_documents(docs, labels.limit(0)).collect())
    assert {r.strength for r in rank_texts(docs, train_on(docs, labels.where("quality = 1"))).collect()} == {0.0}


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = preference_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    good, poor = [r.predicted for r in rows if r.quality], [r.predicted for r in rows if not r.quality]
    assert len(poor) > 50 and np.mean(good) > 0.98 and np.mean(poor) < 0.05
