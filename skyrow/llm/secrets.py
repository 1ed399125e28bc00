"""Find credentials in texts, by known forms and by tests for randomness.

Known forms are assignments to names such as ``password``, access key ids and long hex
strings.  Any other long token is a suspect.  Its encoding is inferred from its
characters, and three tests then ask whether it could be random in that alphabet:
a chi-squared test of uniform use, a runs test and a lag-1 serial correlation.

Ordinary words pass such tests now and then, short ones most of all.  So each token
also gets the probability that plain text looks as random, and a Benjamini-Hochberg
bound per length band, over the whole corpus, limits the share of false findings.
Tokens without digits have bands of their own, as most of them are long words.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms: pattern, the group whose length counts, and the least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
SUSPECT = "[A-Za-z0-9+/_-]{20,}"
#: Accepted share of false findings, and the least probability under randomness.
FALSE_SHARE, LEAST_RANDOM = 0.01, 0.001
#: Chance that two letters of plain text agree, and that a letter is one of A to F.
TEXT_AGREES, TEXT_HEX = 0.065, 0.25
MASK = "[secret]"

_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), lambda x: body(x)), 1)


def _matches(text: Column, pattern: str, group: int, least: int, keep=lambda token: F.lit(True)) -> Column:
    """Start and end, in code points, of the leftmost matches whose group is long enough."""
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    empty = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start: int, end: int>>))")

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        good = (F.length(part["value"]) >= least) & keep(part["match"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            good, F.array_append(seen["found"], F.struct(start.alias("start"), end.alias("end")))).otherwise(seen["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, empty, step)["found"]).otherwise(F.expr("cast(array() as array<struct<start: int, end: int>>)"))


def _tail(z: Column) -> Column:
    """About the chance that a standard normal value exceeds z, for z from 0 up."""
    z = F.greatest(z, F.lit(0.0))
    return F.exp(-0.717 * z - 0.416 * z * z) / 2


def _alphabet(token: Column) -> Column:
    return (F.when(token.rlike("^[0-9a-f]+$"), _DIGITS + "abcdef").when(token.rlike("^[0-9A-F]+$"), _DIGITS + "ABCDEF")
            .when(token.rlike("^[A-Z]+$"), _UPPER).when(token.rlike("^[a-z]+$"), _UPPER.lower()).when(token.rlike("^[A-Za-z]+$"), _UPPER + _UPPER.lower())
            .when(token.rlike("^[A-Z2-7]+$"), _UPPER + "234567").when(token.rlike("^[A-Za-z0-9]+$"), _UPPER + _UPPER.lower() + _DIGITS)
            .otherwise(_UPPER + _UPPER.lower() + _DIGITS + "+/-_"))


def random_chance(token: Column) -> Column:
    """The combined p-value of the three tests that the token is random in its alphabet."""

    def battery(x: Column) -> Column:
        n, size = F.length(x["token"]).cast("double"), F.length(x["alphabet"]).cast("double")
        squares = F.aggregate(F.split(x["alphabet"], ""), F.lit(0.0), lambda total, c: total + F.pow(
            n - F.length(F.replace(x["token"], c, F.lit(""))), F.lit(2.0)))
        uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
        codes = F.transform(F.split(x["token"], ""), lambda c: F.instr(x["alphabet"], c).cast("double") - (size + 1) / 2)

        def order(v: Column) -> Column:
            total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
            follow = F.slice(v, 2, F.size(v) - 1)
            pairs = lambda f: total(F.zip_with(F.slice(v, 1, F.size(v) - 1), follow, f))
            high = total(F.transform(v, lambda a: (a > 0).cast("double")))
            mixed = 2 * high * (n - high)
            runs = 1 + pairs(lambda a, b: ((a > 0) != (b > 0)).cast("double"))
            spread = F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9)))
            serial = pairs(lambda a, b: a * b) / total(F.transform(v, lambda a: a * a)) * F.sqrt(n)
            return F.least(2 * _tail(F.abs(runs - mixed / n - 1) / spread), 2 * _tail(F.abs(serial)))

        return F.least(F.lit(1.0), 3 * F.least(_tail(uniform), _let(codes, order)))

    return _let(F.struct(token.alias("token"), _alphabet(token).alias("alphabet")), battery)


def text_evidence(token: Column) -> Column:
    """How unlikely plain text is to look like the token: minus the decimal logarithm, 0 to 40 in whole steps."""
    n = F.length(token).cast("double")
    letters = F.length(F.regexp_replace(token, "[^A-Za-z]", ""))
    same = F.aggregate(F.split(F.lit(_UPPER + _UPPER.lower() + _DIGITS + "+/-_"), ""), F.lit(0.0), lambda total, c: _let(
        n - F.length(F.replace(token, c, F.lit(""))), lambda k: total + k * (k - 1) / 2))
    fewer = 2 * (F.sqrt(n * (n - 1) / 2 * TEXT_AGREES + 0.375) - F.sqrt(same + 0.375))
    chance = F.when(token.rlike("[0-9]") & token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.pow(F.lit(TEXT_HEX), letters)).otherwise(_tail(fewer))
    return F.when(token.rlike("[A-Za-z]"), F.floor(F.least(
        F.lit(40.0), -F.log10(F.greatest(chance, F.lit(1e-40)))))).otherwise(0).cast("int")


def length_band(token: Column) -> Column:
    """Two bands for each doubling of the length; below zero for tokens without digits."""
    band = F.floor(F.log2(F.length(token).cast("double")) * 2).cast("int")
    return F.when(token.rlike("[0-9]"), band).otherwise(-band)


def evidence_bounds(docs: DataFrame) -> dict[int, int]:
    """The least evidence that counts in each length band, from all suspects of the corpus.

    What reaches the driver is a histogram of at most 41 steps in a few dozen bands.
    """
    suspects = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(SUSPECT), F.lit(0))).alias("token"))
    counts: dict[int, dict[int, int]] = {}
    for band, step, n in suspects.groupBy(length_band(F.col("token")), text_evidence(F.col("token"))).count().collect():
        counts.setdefault(band, {})[step] = n
    bounds = {}
    for band, steps in counts.items():
        total = sum(steps.values())
        good = [s for s in range(1, 41) if total * 10.0 ** -s <= FALSE_SHARE * sum(n for t, n in steps.items() if t >= s)]
        bounds[band] = min(good, default=41)
    return bounds


def secret_spans(docs: DataFrame) -> Column:
    """Where secrets lie in ``text`` of these documents: structs of ``start, rank, end, kind`` in order of place.

    Places count code points and ends are exclusive.  Kinds are ``assign``, ``access``,
    ``hex`` and ``random``; spans of different kinds may overlap.  A null text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bounds = evidence_bounds(docs)
    found = {kind: _matches(text, *form) for kind, form in FORMS.items()}
    table = F.create_map(*[F.lit(x) for pair in (bounds or {0: 41}).items() for x in pair])
    limit = lambda t: F.coalesce(table[length_band(t)], F.lit(41))
    found["random"] = _matches(text, SUSPECT, 0, 20, lambda t: F.when(
        text_evidence(t) >= limit(t), random_chance(t) >= LEAST_RANDOM).otherwise(False))

    def tag(value: Column, rank: int, kind: str) -> Column:
        return F.transform(value, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    spans = [tag(value, rank, kind) for rank, (kind, value) in enumerate(found.items())]
    return F.array_sort(F.concat(*spans))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The documents with their :func:`secret_spans` in ``secrets``, which replaces a column of that name."""
    return docs.withColumn("secrets", secret_spans(docs))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``[secret]``; overlapping ones by one mask.

    Other columns are left as they are, and a null text stays null.
    """
    def step(seen: Column, span: Column) -> Column:
        fresh = span["start"] >= seen["upto"]
        return F.struct(F.greatest(seen["upto"], span["end"]).alias("upto"), F.when(fresh, F.concat(
            seen["text"], F.substring(F.col("text"), seen["upto"] + 1, span["start"] - seen["upto"]), F.lit(MASK)))
            .otherwise(seen["text"]).alias("text"))

    def masked(spans: Column) -> Column:
        return _let(F.aggregate(spans, F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")), step), lambda m: F.concat(
            m["text"], F.substring(F.col("text"), m["upto"] + 1, F.length("text"))))

    return docs.withColumn("text", _let(secret_spans(docs), lambda spans: F.when(F.size(spans) > 0, masked(spans)).otherwise(F.col("text"))))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many credentials of each known form a document holds, and where all findings lie."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    label = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in FORMS],
                        F.sha2(label(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        label(F.col("secrets")).alias("spans"))
