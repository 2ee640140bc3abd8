"""Credentials in texts, by their form and by how random they look, in Spark SQL functions alone.

Three forms are always taken: assignments to a name such as ``token``, access key ids, and
long hexadecimal strings. Beyond these, any long unbroken string of letters and digits is a
candidate. Its encoding (hexadecimal, base 32 or base 64) is inferred from its characters,
and three tests measure how far it is from random symbols of that encoding: chi-squared for
the use of the alphabet, the number of runs above and below the middle symbol, and the
correlation of neighbouring symbols. Each test's null hypothesis is a departure as large as
ordinary words and counters show; longer strings give more evidence against it. A string's
p-value is the largest of the three, and the Benjamini-Hochberg procedure over the
candidates of a text limits the share of ordinary strings among those reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (kind, pattern, group that holds the secret, its least length).
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Departures that count as ordinary: excess of squared symbol frequencies per 32 symbols, share of runs too many or too few, correlation.
EXCESS, RUNS_OFF, CORRELATION = 1.0, 0.7, 0.7
FALSE_DISCOVERIES = 0.05
REPLACEMENT = "[SECRET]"
#: Values in a block of a scan, and code points of a text cut out at a time.
BLOCK, PAGE = 64, 4096


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def scanned(values: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` gives for each value, as an array of the SQL type ``kind``.

    A step takes what the one before carried on and a value, and returns what it carries on
    and its result. Spark copies the whole state of an aggregate at each step, so a state
    holds only the results of one block; what is carried into each block is found first.
    """
    none = F.expr(f"cast(array() as array<{kind}>)")

    def results(block: Column, carried: Column) -> Column:
        def add(state: Column, value: Column) -> Column:
            after, result = step(state["carry"], value)
            return F.struct(after.alias("carry"), F.concat(state["results"], F.array(result)).alias("results"))

        return F.aggregate(block, F.struct(carried.alias("carry"), none.alias("results")), add, lambda state: state["results"])

    def carry_on(state: Column, block: Column) -> Column:
        last = F.aggregate(block, F.element_at(state, -1), lambda carried, value: step(carried, value)[0])
        return F.concat(state, F.array(last))

    blocks = bound(values, lambda all_: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")), lambda i: F.slice(all_, i * BLOCK + 1, BLOCK)))
    carries = bound(blocks, lambda all_: F.struct(all_.alias("blocks"), F.aggregate(all_, F.array(carry), carry_on).alias("carries")))
    return bound(carries, lambda all_: F.flatten(F.transform(all_["blocks"], lambda block, i: results(block, F.get(all_["carries"], i)))))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Structs (start, end, found) of a pattern's leftmost non-overlapping matches, in code points; found is the group's text."""
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    pieces = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), whole.alias("size"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("found"))

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        begin = at + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        return end, F.struct(begin.alias("start"), end.alias("end"), piece["found"].alias("found"))

    kind = "struct<start:int,end:int,found:string>"
    # the last piece is the text after the last match
    found = F.filter(scanned(pieces, F.lit(0), step, kind), lambda m: m["found"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() as array<{kind}>)"))


def normal_cdf(z: Column) -> Column:
    """The standard normal distribution function, by a logistic approximation good to 2e-4."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def ordinary_p(token: Column) -> Column:
    """How likely a string of letters and digits departs from random symbols as little as it does, were it ordinary."""
    hexadecimal, base32 = token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), token.rlike("^[A-Z2-7]+$")
    alphabet = F.when(hexadecimal, "0123456789abcdef").when(base32, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567").otherwise(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    plain = F.when(hexadecimal, F.lower(token)).when(base32, token).otherwise(F.translate(token, "-_", "+/"))
    inferred = F.struct(plain.alias("plain"), alphabet.alias("alphabet"), F.length(token).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"))
    return bound(bound(inferred, departure), normal_cdf)


def departure(token: Column) -> Column:
    """The largest departure from random symbols by any of the three tests, in standard deviations."""
    n, k = token["n"], token["k"]
    symbols = F.regexp_extract_all(token["plain"], F.lit("."), F.lit(0))

    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(token["plain"], c, F.lit(""))), F.lit(2.0)))
    freedom, shift = k - 1, n * EXCESS * k / 32
    uniform = (squares * k / n - n - freedom - shift) / F.sqrt(2 * (freedom + 2 * shift))

    values = F.transform(symbols, lambda c: F.position(c, token["alphabet"]) - (k + 1) / 2)
    zero = F.lit(0.0)
    first = F.struct(zero.alias("last"), zero.alias("runs"), zero.alias("sum"), zero.alias("squares"), zero.alias("products"))
    sums = F.aggregate(values, first, lambda s, x: F.struct(
        x.alias("last"), (s["runs"] + F.when(x * s["last"] > 0, 0.0).otherwise(1.0)).alias("runs"), (s["sum"] + x).alias("sum"),
        (s["squares"] + x * x).alias("squares"), (s["products"] + x * s["last"]).alias("products")))

    def largest(s: Column) -> Column:
        correlation = F.coalesce((s["products"] - s["sum"] * s["sum"] / n) / F.nullif(s["squares"] - s["sum"] * s["sum"] / n, F.lit(0.0)), F.lit(1.0))
        expected = n / 2 + 1
        runs = (F.abs(s["runs"] - expected) - RUNS_OFF * expected) / (F.sqrt(n - 1) / 2)
        return F.greatest(uniform, runs, (F.abs(correlation) - CORRELATION) * F.sqrt(n))

    return bound(sums, largest)


def random_strings(text: Column) -> Column:
    """Structs (start, end) of the strings that look random; at most FALSE_DISCOVERIES of them are expected to be ordinary."""
    mixed = F.filter(matches(text, CANDIDATE), lambda m: m["found"].rlike("[0-9]") & m["found"].rlike("[A-Za-z]"))
    rated = F.transform(mixed, lambda m: F.struct(ordinary_p(m["found"]).alias("p"), m["start"].alias("start"), m["end"].alias("end")))
    # in ascending order of p, everything up to the last p within its share of the limit is reported
    ranked = F.transform(F.array(F.sort_array(rated)), lambda all_: F.slice(all_, F.lit(1), F.aggregate(
        F.transform(all_, lambda m, i: F.when(m["p"] <= FALSE_DISCOVERIES * (i + 1) / F.size(all_), i + 1).otherwise(0)), F.lit(0), lambda most, i: F.greatest(most, i))))
    return F.transform(F.element_at(ranked, 1), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))


def long_enough(found: Column, least: int) -> Column:
    return F.filter(found, lambda m: F.length(m["found"]) >= least)


def of_kind(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(text: Column) -> Column:
    """All secrets of a whole text as structs (start, rank, end, kind) in order; null text has none.

    Starts and ends count code points, ends are exclusive. Spans of different kinds may
    overlap; a random-looking string is reported only where no other kind lies.
    """
    text = F.coalesce(text, F.lit(""))
    forms = [of_kind(long_enough(matches(text, pattern, group), least), kind, rank) for rank, (kind, pattern, group, least) in enumerate(FORMS)]
    return bound(F.sort_array(F.concat(*forms, of_kind(random_strings(text), RANDOM, len(FORMS)))), without_overlaps)


def without_overlaps(spans: Column) -> Column:
    """Spans in order, less the random-looking strings on which another kind lies."""

    def furthest(end: Column, span: Column) -> tuple[Column, Column]:
        return F.when(span["kind"] != RANDOM, F.greatest(end, span["end"])).otherwise(end), end

    # random-looking strings don't overlap one another, so only the next span can begin within one
    clear = bound(F.struct(spans.alias("spans"), scanned(spans, F.lit(0), furthest, "int").alias("before")), lambda all_: F.filter(
        all_["spans"], lambda s, i: (s["kind"] != RANDOM) | (s["start"] >= F.get(all_["before"], i)) & (F.coalesce(F.get(all_["spans"], i + 1)["start"], s["end"]) >= s["end"])))
    return F.when(F.exists(spans, lambda s: s["kind"] == RANDOM), clear).otherwise(spans)


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each stretch covered by spans replaced by REPLACEMENT."""
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))

    def replaced(all_: Column) -> Column:
        def between(begin: Column, end: Column) -> Column:
            first = F.floor(begin / PAGE).cast("int")
            near = F.slice(all_["pages"], first + 1, F.floor(end / PAGE).cast("int") - first + 1)
            return F.substr(F.array_join(near, ""), begin - first * PAGE + 1, end - begin)

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.concat(between(at, span["start"]), F.lit(REPLACEMENT))).otherwise("")

        last = F.array_max(F.transform(all_["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(scanned(all_["spans"], F.lit(0), step, "string"), ""), between(last, all_["length"]))

    return F.when(F.size(spans) > 0, bound(F.struct(pages.alias("pages"), spans.alias("spans"), F.length(text).alias("length")), replaced)).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts by form, a checksum of the spans of known form, and all spans."""
    found = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("found"))
    counts = [count_of(F.col("found"), kind).alias(f"n_{kind}") for kind, *_ in FORMS]
    known = F.filter("found", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
