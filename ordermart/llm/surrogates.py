"""Surrogates for personal data: e-mail addresses, phone numbers, IPv4 addresses, payment cards, id numbers and names.

Each entity gets a keyed replacement of its own kind, script, length and format.
The replacement is a keyed permutation of the letters and digits, which only move
within their own alphabet. Under one key the same entity always reads the same,
two entities never become one and none stays as it was, with no table of the
corpus's entities. Names follow a title such as Mrs or Herr, which stays,
or start with a known given name. Given names stay within their gender, and later
mentions in the same text follow. Everything is built from Spark SQL expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}"
IPV4 = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w|-\d)"
         r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\(0\))?(?:[ .-]?\d)?(?:[ .-]?\d{2,4}){2,4}(?!\w|-\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?!\w|-\d)"
         r"|(?<![\w+-])(?<!\d[.,])(?:(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
         r"|0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|0\d{2,4}[ .-]\d{3,4}[ .-]?\d{3,4})(?!\w|[.-]\d)")
# What precedes the national number: a country code, or the 0 or 1 dialled inside the country.
PREFIX = (r"^(?:\+\d{1,3}(?:[ .-]?\(0\)|(?=[ .(-]))|1(?=[ .-])"
          r"|0(?!\d\d[ .-]\d{3}[ .-]\d{4}$|\d\d-\d\d-\d{4}$))")
ID_NUMBER = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?!\w|-\d)"
CARD = r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w|-\d)"
ENTITY = "|".join((EMAIL, IPV4, PHONE, ID_NUMBER, CARD))

# A capitalised word after a given name; those of headings such as "Emma And The Fox" aren't names.
SURNAME = r"(?!(?:And|But|Had|Has|Is|Of|The|Und|Was)(?!\p{L}))\p{Lu}\p{L}+"

# Symbols of one alphabet replace each other, so script, vowels and digits stay what they are.
ALPHABETS = ["0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "àáâãäèéêëìíîïòóôõöùúûü", "çñ",
             "āăąåæēęěįōőøœūůűýÿ", "ćčďđðłńňřśšşťźžżþ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]
SYMBOLS = "".join(ALPHABETS)
STARTS = [SYMBOLS.index(alphabet) + 1 for alphabet in ALPHABETS for _ in alphabet]  # place of each symbol's alphabet
SIZES = [len(alphabet) for alphabet in ALPHABETS for _ in alphabet]
WOMEN = ["Alice", "Anna", "Carmen", "Claire", "Elena", "Emma", "Greta", "Hannah", "Isabel", "Julia", "Laura", "Lucia",
         "Maria", "Marie", "Mary", "Sarah", "Sophie", "Susan"]
MEN = ["Carlos", "Daniel", "David", "Diego", "Felix", "Hans", "Henri", "James", "Jean", "John", "Jorge", "Karl", "Louis",
       "Lukas", "Michael", "Paul", "Pierre", "Thomas"]
# A name starts after a title, or at a known given name before another capitalised word.
NAME = (r"(?=\p{Lu})(?:(?<=(?<!\p{L})(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra)\.? )"
        r"\p{Lu}\p{L}+(?:[ -]\p{Lu}\p{L}+){0,2}"
        rf"|(?<!\p{{L}})(?:{'|'.join(WOMEN + MEN)})(?:[ -]{SURNAME}){{1,2}})")
ROUNDS = 4


def _shift(symbol: Column, by: Column) -> Column:
    """The symbol ``by`` places on in its alphabet, in the same case; others stay."""
    def whole_numbers(xs: list[int]) -> Column:
        return F.split(F.lit(" ".join(map(str, xs))), " ").cast("array<int>")  # worked out once, when Spark plans

    def move(at: Column) -> Column:
        start = F.get(whole_numbers(STARTS), at - 1)
        return F.substr(F.lit(SYMBOLS), start + F.pmod(at - start + by, F.get(whole_numbers(SIZES), at - 1)), F.lit(1))

    low = F.lower(symbol)
    new = F.transform(F.array(F.call_function("instr", F.lit(SYMBOLS), low)), move)[0]
    return F.coalesce(F.when(symbol != low, F.upper(new)).otherwise(new), symbol)


def _shift_octet(octet: Column, by: Column) -> Column:
    """Another octet with as many digits."""
    value = octet.cast("int")
    return (F.when(value < 10, F.pmod(value + by, F.lit(10))).when(value < 100, F.pmod(value - 10 + by, F.lit(90)) + 10)
            .otherwise(F.pmod(value - 100 + by, F.lit(156)) + 100).cast("string"))


def permute(symbols: Column, key: Column, shift: Callable[[Column, Column], Column] = _shift) -> Column:
    """Keyed permutation of an array of symbols that leaves no array as it was.

    Feistel rounds, in which halves take turns to shift by a digest of the other
    half, lead to a hidden array. There every symbol moves on by one, and the same
    rounds lead back. Since the middle step changes every array, so does the whole.
    """
    half = F.floor(F.size(symbols) / 2).cast("int")
    halves = F.struct(F.slice(symbols, F.lit(1), half).alias("a"), F.slice(symbols, half + 1, F.size(symbols)).alias("b"))

    def moved(symbols: Column, other: Column, number: Column, sign: int) -> Column:
        digest = F.sha2(F.concat_ws("/", key, number.cast("string"), F.lower(F.array_join(other, "."))), 512)
        return F.transform(F.array(digest), lambda digest: F.transform(symbols, lambda symbol, i: shift(
            symbol, sign * F.conv(F.substr(digest, i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int"))))[0]

    def there(done: Column, number: Column) -> Column:
        return F.struct(done["b"].alias("a"), moved(done["a"], done["b"], number, 1).alias("b"))

    def back(done: Column, number: Column) -> Column:
        return F.struct(moved(done["b"], done["a"], number, -1).alias("a"), done["a"].alias("b"))

    def on(half: Column) -> Column:
        return F.transform(half, lambda symbol: shift(symbol, F.lit(1)))

    hidden = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, there,
                         lambda done: F.struct(on(done["a"]).alias("a"), on(done["b"]).alias("b")))
    return F.aggregate(F.sequence(F.lit(ROUNDS), F.lit(1)), hidden, back, lambda done: F.concat(done["a"], done["b"]))


def _symbols(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c.rlike(r"[\p{L}\p{N}]"))


def _refill(form: Column, symbols: Column) -> Column:
    """``form`` with its letters and digits replaced in order."""
    return F.aggregate(
        F.split(form, ""), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, c: F.when(c.rlike(r"[\p{L}\p{N}]"), F.struct(
            (done["at"] + 1).alias("at"), F.concat(done["text"], F.get(symbols, done["at"])).alias("text")))
        .otherwise(F.struct(done["at"].alias("at"), F.concat(done["text"], c).alias("text"))),
        lambda done: done["text"])


def _check_digit(digits: Column) -> Column:
    """Luhn check digit of an array of digits."""
    def weigh(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + (F.size(digits) - i) % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    return (10 - F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, b: a + b) % 10) % 10


def _surrogate(found: Column, key: Column) -> Column:
    """Replacement of one match of ENTITY; digits that fail the card check stay."""
    def keep(fixed: Column, rest: Column, after: bool) -> Column:
        new = _refill(rest, permute(_symbols(rest), key))
        return F.concat(new, fixed) if after else F.concat(fixed, new)

    top_level = F.regexp_extract(found, r"\.\p{L}+$", 0)
    address = keep(top_level, F.substr(found, F.lit(1), F.length(found) - F.length(top_level)), after=True)
    prefix = F.regexp_extract(found, PREFIX, 0)
    phone = keep(prefix, F.substr(found, F.length(prefix) + 1), after=False)
    digits = _symbols(found)
    body = F.slice(digits, F.lit(1), F.size(digits) - 1)
    new_body = permute(body, key)
    card = F.when(_check_digit(body) == F.element_at(digits, -1).cast("int"),
                  _refill(found, F.concat(new_body, F.array(_check_digit(new_body).cast("string"))))).otherwise(found)
    return (F.when(F.contains(found, F.lit("@")), address)
            .when(found.rlike(f"^{IPV4}$"), F.array_join(permute(F.split(found, r"\."), key, _shift_octet), "."))
            .when(found.rlike(f"^(?:{PHONE}|{ID_NUMBER})$"), phone).otherwise(card))


def _secret(spark: SparkSession, key: str) -> Column:
    """The key, and each given name to the next of its gender in a keyed order.

    Both are the rows of a small table, since a query plan shows constants but not
    rows: neither ``explain`` nor event logs tell the key.
    """
    def following(names: list[str]) -> Column:
        keyed = F.transform(F.array(*map(F.lit, names)), lambda name: F.struct(
            F.sha2(F.concat_ws("/", "key", name), 256), name.alias("name")))
        order = F.transform(F.array_sort(keyed), lambda pair: pair["name"])
        return F.map_from_arrays(order, F.concat(F.slice(order, 2, len(names)), F.slice(order, 1, 1)))

    given = F.map_concat(following(WOMEN), following(MEN))
    return (spark.sql("SELECT key FROM VALUES (:key) AS secret(key)", args={"key": key})
            .select(F.struct("key", given.alias("given"))).scalar())


def _new_name(name: Column, secret: Column) -> Column:
    """Replacement of one word of a name. A made-up word that is itself a given name moves on, so that no two names meet."""
    def made_up(word: Column) -> Column:
        return F.array_join(permute(F.split(word, ""), secret["key"]), "")

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(8)), made_up(name),
                         lambda word, _: F.when(word.isin(WOMEN + MEN), made_up(word)).otherwise(word))
    return F.coalesce(F.try_element_at(secret["given"], name), walked)


def _replace(text: Column, pattern: Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by ``new`` of it."""
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new)
    between = F.split(text, pattern, -1)
    return F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``; columns, rows and lengths of e-mail addresses and numbers stay.

    ``key`` must stay secret: with it, replacements can be undone. It doesn't show
    in query plans. Letters of scripts without an alphabet here stay. Null and empty
    texts and texts without personal data come back unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"),
                       _secret(docs.sparkSession, key).alias("secret"))
    secret = F.col("secret")
    rows = rows.withColumn("text", F.when(
        F.col("text").rlike(ENTITY), _replace(F.col("text"), F.lit(ENTITY), lambda found: _surrogate(found, secret["key"])))
        .otherwise(F.col("text")))
    names = F.when(F.col("text").rlike(NAME), F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all("text", F.lit(NAME), F.lit(0)), lambda name: F.split(name, "[ -]")))))
    rows = rows.withColumn("names", names)
    mention = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("names", "|"), F.lit(r")(?!\p{L})"))
    text = F.when(F.col("names").isNotNull(), _replace(F.col("text"), mention, lambda name: _new_name(name, secret))
                  ).otherwise(F.col("text"))
    return rows.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def surrogate_key(spark: SparkSession) -> str:
    """The key in ``spark.ordermart.surrogateSecret``, a name whose value Spark's logs hide; else one that nobody keeps."""
    return spark.conf.get("spark.ordermart.surrogateSecret", None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))
