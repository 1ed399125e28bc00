"""Quality counts, against a plain statement of each count on texts made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from skyrow.llm.quality import cascade_order, first_failure, judge, measures, quality_report, rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    again = {k for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
    failed = len(w) < 10 or 100 * len(again) > 20 * len(w)
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again), failed)


def kept(text):
    """The rules stated one by one; a document stays if none fails."""
    n, chars, symbols, dup_lines, _, failed = expected(text)
    lines = text.split("\n")
    no_letter = sum(not any(c.isalpha() for c in w) for w in WORD.findall(text))
    cut = sum(x.rstrip(" \t\r").endswith(("...", "…")) for x in lines)
    return not (failed or 10 * symbols > chars or (dup_lines > 2 and 100 * dup_lines > 30 * len(lines)) or not 2 * n <= chars <= 25 * n
                or 100 * no_letter > 40 * n or (cut > 2 and 100 * cut > 30 * len(lines)))


def test_verdicts_match_plain_rules(spark, workdir):
    rng = random.Random(4)
    pick = lambda: rng.choice([["alpha", "no", "Überraschung", "x1"], ["12", "7.5", "word", "--"], ["end...", "more…", "so"], ["#tag", "plain", "$5"]])
    texts = ["".join(f"{rng.choice(part)}{i if rng.random() < 0.8 else ''}{rng.choice('  \n')}" for i in range(rng.randrange(8, 60)))
             for part in (pick() for _ in range(120))]
    texts += ["\n".join(f"line {i} goes on and on {'...' if i % 2 else '.'} " for i in range(12)), "12 7 9 1 4 5 8 0 33 71 word again", "a" * 400 + " b" * 3]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: r.kept for r in quality_report(spark, workdir).collect()}
    assert got == {i: kept(t) for i, t in enumerate(texts)}
    assert 10 < sum(got.values()) < len(texts) - 10


def test_later_rules_run_only_where_earlier_ones_pass(spark):
    docs = spark.createDataFrame([("bad",), ("good",)], "text string")
    checks = {"cheap": F.col("text") == "bad", "dear": F.when(F.col("text") == "bad", F.raise_error(F.lit("computed"))).cast("boolean")}
    assert [r[0] for r in docs.select(first_failure(checks, ["cheap", "dear"])).collect()] == ["cheap", None]


def test_order_puts_cheap_rejections_first(spark):
    rows = spark.range(3000).select(F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: i + F.col("id"))).alias("text"))
    slow = F.size(F.array_sort(F.split("text", ""))) > 0
    assert cascade_order(rows, {"slow": slow, "never": F.length("text") < 0, "quick": F.length("text") > 0}) == ["quick", "slow", "never"]


def counts(rows):
    return sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows), key=str)


def test_counts_match_plain_rule(spark, workdir):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "𝄞"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 3000, "# % &", "a b c d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    rows = quality_report(spark, workdir).collect()
    assert counts(rows) == sorted(((i, *expected(t)) for i, t in enumerate(texts)), key=str)
    assert not any(r.kept for r in rows if r.base_failed)


def test_order_never_changes_what_is_kept(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    names = list(rules(measures(F.col("text"))))
    kept = lambda order: {r.doc_id for r in judge(docs, order).where("rejected_by is null").collect()}
    assert kept(names) == kept(names[::-1])
    assert judge(docs.limit(0)).count() == 0


def test_report_counts_and_keeps_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = quality_report(spark, folder).collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert counts(rows) == sorted(((d, *expected(t)) for d, t in texts), key=str)
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    judged = [r for r in rows if r.doc_id in good and not r.base_failed]
    assert sum(r.kept for r in judged) >= 0.97 * len(judged)
