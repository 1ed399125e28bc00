"""Repeated passages, against a plain statement of the rule on texts made up for the test."""

import hashlib
import random
import re
from collections import Counter

import pytest

from skyrow.llm.substrings import remove_repeats, repeat_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, run):
    texts = [(d, WORD.findall(t or "")) for d, t in docs]
    seen = Counter(tuple(w[i:i + run]) for _, w in texts for i in range(len(w) - run + 1))
    out = []
    for d, w in texts:
        gone = {k for i in range(len(w) - run + 1) if seen[tuple(w[i:i + run])] > 1 for k in range(i, i + run)}
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def test_matches_plain_rule_on_small_texts(spark):
    rng = random.Random(3)
    some = lambda n, of: [rng.choice(of) for _ in range(n)]
    rich = [f"w{i}" for i in range(400)]
    shared = some(70, rich)
    docs = []
    for i in range(60):
        a = rng.randrange(60)
        docs.append((i, " ".join(some(rng.randrange(30), rich) + shared[a:a + rng.randrange(40)] + some(9, rich))))
    docs += [(70 + i, "\n ".join(some(80, ["a", "b"]))) for i in range(3)]
    docs += [(80, None), (81, ""), (82, "é  é\tA a"), (83, docs[0][1]), (84, docs[5][1]), (84, docs[5][1]), (None, docs[6][1]),
             (85, "x y z " * 900), (86, "lone " * 12), (87, "lone " * 13)]
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, start int")
    got = sorted((tuple(r) for r in remove_repeats(frame, run=12, gram=4).collect()), key=str)
    assert got == expected(docs, 12)
    assert remove_repeats(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_report_on_the_tables(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {(d, n, g, hashlib.sha256(k.encode()).hexdigest()) for d, n, g, k in expected(rows, 35)}
    assert {tuple(r) for r in repeat_report(spark, f"{data_root}/{folder}").collect()} == want
    assert any(row[2] for row in want)
