"""The toxicity network: gradients against differences, and accuracy on labels held out from training."""

import numpy as np
import pyarrow as pa

from skyrow.llm.toxicity import (drop_toxic, gradients, new_weights, read_windows, score_texts, score_windows, toxicity_report,
                                 train)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) * 3 for k, v in new_weights(rng).items()}
    slots, _ = read_windows(pa.array(["one two three", "four five one " * 9, None]))
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        logit = score_windows(slots, w)
        return np.mean(np.logaddexp(0, logit) - labels * logit)

    found = gradients(slots, labels, w)
    for name in w:
        at = np.unravel_index(np.argmax(np.abs(found[name])), found[name].shape)
        w[name][at] += 1e-3
        up = loss()
        w[name][at] -= 2e-3
        down = loss()
        w[name][at] += 1e-3
        assert np.isclose((up - down) / 2e-3, found[name][at], rtol=0.02, atol=1e-5), name


def test_windows_cover_every_word():
    slots, owner = read_windows(pa.array(["a", None, "b " * 64, "c " * 65, "d " * 1000]))
    assert np.bincount(owner).tolist() == [1, 1, 1, 2, 21]
    assert (slots[..., 0] > 0).sum() >= 1 + 64 + 65 + 1000


def test_odd_texts_get_a_score(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "x", 1), (2, "", 1)], "doc_id long, text string, score int")
    rows = score_texts(docs, new_weights(np.random.default_rng(0))).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score_texts(docs.limit(0), new_weights(np.random.default_rng(0))).count() == 0


def test_rows_are_dropped_by_their_own_text(spark):
    bad = [f"you are a grumph {w} {v}" for w in "abcdefgh" for v in "stuvwxyz"]  # a made-up insult
    texts = [t for pair in zip(bad, [t.replace("grumph", "friend") for t in bad]) for t in pair]
    weights = train(*read_windows(pa.array(texts)), np.array([1, 0] * len(bad)), rounds=40)
    rows = [(1, bad[0], 5), (1, texts[1], 5), (None, bad[1], 5), (None, texts[3], 5), (2, texts[1], 5), (2, texts[1], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic_id int")
    left = drop_toxic(docs, weights)
    assert left.columns == docs.columns
    assert sorted((tuple(r) for r in left.collect()), key=str) == sorted((r for r in rows if "grumph" not in r[1]), key=str)


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = [r.predicted for r in rows if r.toxic], [r.predicted for r in rows if not r.toxic]
    print("recall", np.mean(toxic), "false alarms", np.mean(clean), len(toxic), len(clean))
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.03
