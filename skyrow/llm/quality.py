"""Reject low-quality documents by a cascade of rules, cheapest rejection first.

All rules are built-in column expressions.  Their cost and selectivity are measured on
a random sample, and the rules then run in order of rejections per second.  A rule is
computed only for the documents that passed all rules before it, so most bad documents
never reach the expensive ones.  The order changes only the time taken and which rule
is named, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.session import checkpoint_root

#: Documents, on average, on which the rules are timed, and how often each is timed.
SAMPLE_ROWS, TIMINGS = 1000, 2
SYMBOLS, SPACES = "#*$%&|<>", " \t\n\x0b\f\r"

#: A word without any letter, and the end of a line that breaks off in dots.
NO_LETTER = r"(?<![^ \t-\r])[^ \t-\r\p{L}]++(?![^ \t-\r])"
CUT_OFF = r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def word_chars(text: Column) -> Column:
    return F.length(_without(text, SPACES)).cast("long")


def symbols(text: Column) -> Column:
    return (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, run: int = 5) -> Column:
    """Words inside runs of ``run`` words that occur twice or more in the text.

    Runs are compared by 64-bit hashes.  Sorting them brings equal ones together, so
    the work stays near linear in a text's length.
    """
    hashes = _let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - run), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(run)])))
    placed = lambda h: F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    again = lambda s: F.filter(F.transform(s, lambda x, k: F.when(
        (F.get(s, k - 1)["hash"] == x["hash"]) | (F.get(s, k + 1)["hash"] == x["hash"]), x["at"])), lambda at: at.isNotNull())
    covered = lambda starts: F.aggregate(
        F.array_sort(starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, at: F.struct((seen["n"] + at + run - F.greatest(at, seen["upto"])).alias("n"), (at + run).alias("upto")))["n"]
    found = _let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(_let(placed(h), again))).otherwise(0))
    return F.when(F.size(words) < run, 0).otherwise(found).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The counts that the rules compare, by name."""
    found = words(text)
    return {
        "n_words": F.size(found).cast("long"),
        "word_chars": word_chars(text),
        "n_symbols": symbols(text),
        "n_lines": F.size(F.split(text, "\n")),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": _let(found, lambda w: repeated_words(w)),
        "n_without_letter": F.regexp_count(text, F.lit(NO_LETTER)),
        "n_cut_off": F.regexp_count(text, F.lit(CUT_OFF)),
    }


def rules(of: dict[str, Column]) -> dict[str, Column]:
    """What makes a document fail, by name, from its ``measures``."""
    return {
        "few words": of["n_words"] < 10,
        "repeated passages": 100 * of["n_repeat_words"] > 20 * of["n_words"],
        "symbols": 10 * of["n_symbols"] > of["word_chars"],
        "repeated lines": (of["n_dup_lines"] > 2) & (100 * of["n_dup_lines"] > 30 * of["n_lines"]),
        "word length": ~of["word_chars"].between(2 * of["n_words"], 25 * of["n_words"]),
        "words without letters": 100 * of["n_without_letter"] > 40 * of["n_words"],
        "lines cut off": (of["n_cut_off"] > 2) & (100 * of["n_cut_off"] > 30 * of["n_lines"]),
    }


def sample_of(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` random rows of the whole table."""
    return docs.sample(min(1.0, rows / max(1, docs.count())), seed=1)


def cascade_order(sample: DataFrame, checks: dict[str, Column]) -> list[str]:
    """Names of the ``checks`` by rejections per second on the ``sample``, highest first.

    A first run of each warms it up, the fastest of the next ones counts, and what a run
    takes that checks nothing is taken off.
    """
    checkpoint_root(sample.sparkSession)
    kept = sample.checkpoint()

    def measure(fails: Column) -> tuple[int, float]:
        count, taken = kept.agg(F.count_if(fails)), []
        for _ in range(1 + TIMINGS):
            began = time.perf_counter()
            rejected = count.first()[0]
            taken.append(time.perf_counter() - began)
        return rejected, min(taken[1:])

    idle = measure(F.lit(False))[1]
    gain = {name: (rejected + 0.5) / max(taken - idle, 0.001) for name, (rejected, taken) in ((n, measure(c)) for n, c in checks.items())}
    return sorted(gain, key=gain.get, reverse=True)


def first_failure(checks: dict[str, Column], order: list[str]) -> Column:
    """The first rule that fails, or null; later rules are not computed once one fails."""
    return F.coalesce(*[F.when(checks[name], F.lit(name)) for name in order])


def _whole_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The documents with ``rejected_by``: the first rule of the cascade that fails, or null.

    A null text counts as empty and fails for its few words.  Rows are judged one by
    one; an existing column of that name is replaced.
    """
    checks = rules(measures(_whole_text()))
    return docs.withColumn("rejected_by", first_failure(checks, order or cascade_order(sample_of(docs.select("text")), checks)))


#: The counts that the report lists for every document.
LISTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the cascade keeps it.

    The listed counts are there for every document, so rules on them cost nothing more and
    tend to come first; the others are computed only for documents that are still in.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", _whole_text().alias("text"))
    found = measures(F.col("text"))
    measured = lambda rows: rows.select("*", *[found[name].alias(name) for name in LISTED])
    checks = rules({name: F.col(name) if name in LISTED else value for name, value in found.items()})
    verdict = first_failure(checks, cascade_order(measured(sample_of(docs)), checks))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured(docs).select("doc_id", *LISTED, failed.alias("base_failed"), (verdict.isNull() & ~failed).alias("kept"))
