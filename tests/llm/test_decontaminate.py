"""Benchmark passages, against a plain statement of the rule on texts made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from skyrow.llm.decontaminate import contamination_report, drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    runs = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            runs.setdefault(tuple(w[i:i + size]), set()).add(item)
    sizes = {len(r) for r in runs}
    out = []
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := runs.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    ids |= found
        out.append((doc, len(w), len(hit), sorted(str(i) for i in ids)))
    return sorted(out, key=str)


def test_matches_plain_rule_on_small_texts(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("ab cd ef Gé 12".split()) for _ in range(n))
    items = [(i, some(rng.choice([3, 9, 10, 11, 25]))) for i in range(6)] + [(7, None), (8, ""), (9, "...")]
    docs = [(i, some(rng.randrange(60)) + "-" + (items[i % 6][1] or "") + "! " + some(9)) for i in range(40)]
    docs += [(50, None), (51, ""), (52, docs[0][1]), (52, docs[0][1]), (None, docs[1][1]), (54, "x " * 5000)]
    frame = spark.createDataFrame([(d, t, "z") for d, t in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in find_passages(frame, bench).collect()]
    assert sorted(got, key=str) == expected(docs, items)
    clean = {r.doc_id for r in drop_contaminated(frame, bench).collect()}
    assert clean == {d for d, _, hit, _ in expected(docs, items) if not hit}


def test_items_without_id_count(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two three")], "item_id string, text string")
    assert sorted((r.doc_id, r.n_hit, r.item_ids) for r in find_passages(docs, items).collect()) == [(1, 2, []), (2, 0, [])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.doc_id, r.n_words, r.n_hit) for r in find_passages(docs, items).collect()] == [(1, 2, 0)]
    assert find_passages(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_report_on_the_tables(spark, data_root, folder):
    read = lambda t, k: [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").select(k, "text").collect()]
    want = {(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0)
            for d, n, h, i in expected(read("documents", "doc_id"), read("benchmark", "item_id"))}
    assert {tuple(r) for r in contamination_report(spark, f"{data_root}/{folder}").collect()} == want
    assert any(row[5] for row in want)
