"""Secret scan: credential patterns plus a randomness test battery for opaque tokens.

Everything is built from Spark SQL expressions. Known patterns (assignments,
access keys, long hex strings) are always reported. Other tokens that mix
letters and digits are reported as ``random`` when both hold:

* the battery finds nothing against randomness: symbol counts fit a uniform
  alphabet (chi-squared), symbols don't cluster (runs test around the middle of
  the alphabet) and neighbours don't depend on each other (serial correlation),
  each for the encoding inferred from the token's characters;
* ordinary writing is an unlikely source. The p-value is the inverse of the
  likelihood ratio of random symbols over ordinary letter frequencies, and
  Benjamini-Hochberg cut-offs, one per length class and taken over all tokens
  of the corpus, keep the share of false discoveries under ``max_false_share``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
OPAQUE = r"[A-Za-z0-9+/_=-]{16,}"
MIN_ASSIGNED = 6

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
URL_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
MIXED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="

# Encodings by the characters a token may hold, narrowest first, with their alphabets in order.
ENCODINGS = [
    ("hex", r"^[0-9a-f]+$", "0123456789abcdef"),
    ("upper_hex", r"^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("lower_base36", r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("upper_base36", r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base64", r"^[A-Za-z0-9+/]+=*$", BASE64),
    ("url_base64", r"^[A-Za-z0-9_-]+=*$", URL_BASE64),
]
EITHER_CASE = [BASE64, URL_BASE64, MIXED]

# Share of each character in ordinary writing, ignoring case; all else counts as the last value.
ORDINARY = [("etaoinshrdlu", 0.065), ("bcfgjkmpqvwxyz", 0.0125)]
ORDINARY_OTHER = 0.003

LENGTH_CLASSES = [24, 40, 80]
PIECE = 64  # numbers that ``running`` joins at a time
SPANS = "array<struct<start:int,end:int,found:string>>"


@dataclass(frozen=True)
class RandomnessRules:
    """Largest |z| that each test of the battery accepts; share of false discoveries."""

    max_z: float = 3.0
    max_false_share: float = 0.01


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each of some whole numbers joined with all before it, by a sum or a maximum.

    An array can only grow by being copied, so pieces of it are worked out apart
    and then moved on by what the pieces before them come to.
    """
    def grow(xs: Column) -> Column:
        return F.aggregate(xs, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / PIECE).cast("int")),
                         lambda i: grow(F.slice(numbers, i * PIECE + 1, PIECE)))
    return _let(pieces, lambda pieces: F.flatten(F.zip_with(
        pieces, F.slice(grow(F.transform(pieces, lambda p: F.element_at(p, -1))), F.lit(1), F.size(pieces)),
        lambda piece, before: F.transform(F.slice(piece, F.lit(2), F.size(piece)), lambda x: join(before, x)))))


def spans(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match: start, end (exclusive) in characters, and what was found."""
    def place(found: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda before, m: F.length(before) + F.length(m))
        return F.zip_with(found, _let(steps, lambda steps: running(steps, lambda a, b: a + b)), lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")))

    return F.when(text.rlike(pattern), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
                  ).otherwise(F.array().cast(SPANS))


def apart(tokens: Column, known: Column) -> Column:
    """The tokens that no known span overlaps. Tokens don't overlap each other; known spans may."""
    def marked(xs: Column, is_token: int) -> Column:
        return F.transform(xs, lambda s: F.struct(
            s["start"].alias("start"), F.lit(is_token).alias("is_token"), s["end"].alias("end"), s["found"].alias("found")))

    def choose(every: Column, reach: Column) -> Column:
        return F.filter(every, lambda s, i: (s["is_token"] == 1)
                        & (F.coalesce(F.get(reach, i - 1), F.lit(0)) <= s["start"])
                        & (F.coalesce(F.get(every, i + 1)["start"], s["end"]) >= s["end"]))

    return _let(F.array_sort(F.concat(marked(tokens, 1), marked(known, 0))), lambda every: _let(
        F.transform(every, lambda s: s["end"]), lambda ends: _let(running(ends, F.greatest), lambda reach: choose(every, reach))))


def _count(text: Column, part: str) -> Column:
    """How often a string that can't overlap itself occurs in ``text``."""
    return (F.length(text) - F.length(F.replace(text, F.lit(part)))) / len(part)


def _battery(span: Column) -> Column:
    """An opaque token with its length class, largest |z| of the three tests and evidence against ordinary writing."""
    found = span["found"]
    alphabet = F.coalesce(*(F.when(found.rlike(pattern), symbols) for _, pattern, symbols in ENCODINGS), F.lit(MIXED))
    token = F.struct(span["start"].alias("start"), span["end"].alias("end"), alphabet.alias("alphabet"),
                     F.when(F.length(alphabet) >= 32, F.rtrim(found, F.lit("="))).otherwise(found).alias("body"))
    return _let(token, _tests)


def _tests(token: Column) -> Column:
    body, alphabet = token["body"], token["alphabet"]
    n, k = F.length(body).cast("double"), F.length(alphabet)

    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

    squares = total(F.transform(F.split(alphabet, ""), lambda c: F.pow(n - F.length(F.replace(body, c, F.lit(""))), 2)))
    free = k - 1
    uniform = (F.pow(F.greatest(squares * k / n - n, F.lit(0.0)) / free, 1 / 3) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))

    def runs_test(seen: Column) -> Column:
        expected = 2 * seen["low"] * seen["high"] / n + 1
        return _let(F.sqrt((expected - 1) * (expected - 2) / (n - 1)), lambda spread: F.when(
            spread > 0, (1 + seen["turns"] - expected) / spread).otherwise(99.0))

    half = F.floor(k / 2).cast("int")
    halves = F.call_function("translate", body, alphabet, F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), k - half)))
    runs = _let(_let(halves, lambda h: F.struct(
        _count(h, "0").alias("low"), _count(h, "1").alias("high"), (_count(h, "01") + _count(h, "10")).alias("turns"))), runs_test)

    def serial_test(sums: Column) -> Column:
        mean = sums["plain"] / n
        return _let(sums["squared"] - n * mean * mean, lambda power: F.when(
            power > 0, ((sums["products"] - n * mean * mean) / power + 1 / n) * F.sqrt(n)).otherwise(99.0))

    values = F.transform(F.split(body, ""), lambda c: F.call_function("instr", alphabet, c) - (k + 1) / 2)
    serial = _let(_let(values, lambda v: F.struct(
        total(v).alias("plain"), total(F.transform(v, lambda a: a * a)).alias("squared"),
        total(F.zip_with(v, F.slice(v, F.lit(2), F.size(v)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))).alias("products"))),
        serial_test)

    common, rare = (n - F.length(F.translate(F.lower(body), letters, "")) for letters, _ in ORDINARY)
    ordinary = sum(count * math.log(share) for count, (_, share) in zip((common, rare), ORDINARY))
    ordinary += (n - common - rare) * math.log(ORDINARY_OTHER)
    either_case = F.when(alphabet.isin(EITHER_CASE), (common + rare) * math.log(2)).otherwise(0.0)
    length_class = sum((F.when(n >= least, 1).otherwise(0) for least in LENGTH_CLASSES), F.lit(0))
    return F.struct(token["start"].alias("start"), token["end"].alias("end"), length_class.alias("length_class"),
                    F.greatest(uniform, F.abs(runs), F.abs(serial)).alias("z"),
                    F.floor(either_case - n * F.log(k) - ordinary).cast("int").alias("evidence"))


def _cutoffs(scanned: DataFrame, max_false_share: float) -> DataFrame:
    """One row, one map: length class to the least evidence (a whole log ratio) that counts as a discovery.

    With m tokens in a class and r of them at evidence e or above, e is enough
    when m * exp(-e) <= share * r. Evidence is clipped, so the map and all that
    leads to it stay within a few hundred rows whatever the corpus.
    """
    each = (scanned.select(F.explode("opaque").alias("t"))
            .groupBy("t.length_class", F.least(F.greatest("t.evidence", F.lit(0)), F.lit(100)).alias("evidence"))
            .agg(F.count("*").alias("n")))
    down = Window.partitionBy("length_class").orderBy(F.desc("evidence"))
    ranked = each.select("length_class", "evidence", F.sum("n").over(down).alias("rank"),
                         F.sum("n").over(Window.partitionBy("length_class")).alias("m"))
    return (ranked.where(F.col("m") * F.exp(-F.col("evidence")) <= max_false_share * F.col("rank"))
            .groupBy("length_class").agg(F.min("evidence").alias("least"))
            .agg(F.map_from_entries(F.collect_list(F.struct("length_class", "least")))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: RandomnessRules | None = None) -> DataFrame:
    """One row per document: ``secrets``, an array of (start, kind, end) ordered by start.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; positions count
    characters, ends are exclusive. Tokens inside a known pattern aren't tested
    again. A null text counts as empty and has no secrets; repeated ids give one
    row each. Other columns of ``docs`` are not read.
    """
    rules = rules or RandomnessRules()
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(spans(text, ASSIGNMENT),
                        lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 2)) >= MIN_ASSIGNED)
    mixed = F.filter(spans(text, OPAQUE), lambda s: s["found"].rlike("[A-Za-z]") & s["found"].rlike("[0-9]"))
    known = docs.select(id_col, assigned.alias("assign"), spans(text, ACCESS_KEY).alias("access"),
                        spans(text, LONG_HEX).alias("hex"), mixed.alias("mixed"))
    outside = apart(F.col("mixed"), F.concat("assign", "access", "hex"))
    scanned = known.select(id_col, "assign", "access", "hex", F.transform(outside, _battery).alias("opaque"))
    least = _cutoffs(scanned, rules.max_false_share).scalar()
    found = F.filter("opaque", lambda t: (t["z"] <= rules.max_z)
                     & (t["evidence"] >= F.coalesce(F.element_at("least", t["length_class"]), F.lit(1 << 30))))

    def as_kind(column: str | Column, order: int, kind: str) -> Column:
        return F.transform(column, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    listed = F.array_sort(F.concat(as_kind("assign", 0, "assign"), as_kind("access", 1, "access"),
                                   as_kind("hex", 2, "hex"), as_kind(found, 3, "random")))
    return (scanned.withColumn("least", least)
            .select(id_col, F.transform(listed, lambda s: F.struct(
                s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("secrets")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known patterns and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count("random"))
