"""The stages in a row: each works on what the one before kept, and clean documents stay."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark, data_root, workdir):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{workdir}/{i}")
        docs = spark.read.parquet(f"{workdir}/{i}")
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[3] == left[4] and left[4] > 0.6 * left[0]
    assert docs.where("text rlike 'AKIA[A-Z0-9]{14}'").count() == 0


def test_run_packs_every_document_left(spark, data_root):
    pieces = run(spark, f"{data_root}/sf0.001")
    whole = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert whole and all(r[1] == r[2] for r in whole)


@pytest.fixture(scope="module")
def odd(spark, data_root, tmp_path_factory):
    """A folder with labels and a benchmark, and documents made up for the test, with rows that are easy to confuse."""
    folder, given = str(tmp_path_factory.mktemp("odd")), f"{data_root}/sf0.01"
    for name in ("labels", "benchmark"):
        os.symlink(f"{given}/{name}.parquet", f"{folder}/{name}.parquet")
    passage = spark.read.parquet(f"{given}/benchmark.parquet").where("length(text) > 200").orderBy("item_id").first().text
    prose = [" ".join(f"{a}{b}" for b in range(30)) for a in ("north", "south", "east", "west", "up")]
    rows = [(1, prose[0]), (1, prose[0]), (1, prose[1]), (2, prose[0]), (None, prose[0]), (None, prose[2]), (None, prose[2]),
            (3, f"{prose[3]} {passage}"), (3, prose[3]), (4, prose[4]), (5, None), (6, ""), (7, ""), (7, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    names = ("toxic_id", "gone_id", "hit_id", "secrets", "row_key", "component_id", "score", "item_id", "d", "k", "key")
    return folder, table.withColumns({"lang": F.lit("xx"), "n_chars": F.length("text").cast("long"), **{n: F.lit(7) for n in names}}), prose


def test_stages_tell_rows_apart(spark, odd, workdir):
    folder, docs, prose = odd
    left = []
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{workdir}/{name}")
        after = spark.read.parquet(f"{workdir}/{name}")
        assert after.columns == docs.columns
        left.append(sorted(((r.doc_id, r.text) for r in after.collect()), key=str))
        docs = after
    assert left[0] == sorted(((r.doc_id, r.text) for r in odd[1].collect()), key=str)
    assert left[1] == sorted([(1, prose[0]), (1, prose[1]), (None, prose[2]), *[r for r in left[0] if r[0] == 3], (4, prose[4]),
                              (5, None), (6, ""), (7, "")], key=str)
    assert left[2] == [r for r in left[1] if r[0] != 3 or r[1] == prose[3]]
    assert left[3] == left[2]


def test_stages_take_an_empty_table(spark, odd, workdir):
    folder, docs, _ = odd
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
