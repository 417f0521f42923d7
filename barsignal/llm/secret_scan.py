"""Finding and masking credentials in texts with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order used among spans that start at the same character.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Strings that could be keys: long, unbroken, with a digit and a letter or with letters of both cases.
LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings by their alphabets, tried in this order.
ENCODINGS = (
    (r"^[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^[0-9A-F]+$", DIGITS + UPPER[:6]),
    (r"^[A-Z2-7]+$", UPPER + DIGITS[2:8]),
    (r"^[A-Z0-9]+$", UPPER + DIGITS),
    (r"^[a-z0-9]+$", LOWER + DIGITS),
    (r"^[A-Za-z]+$", UPPER + LOWER),
    (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    (r"^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
    (r"^", UPPER + LOWER + DIGITS + "+/_-"),
)
#: Classes of characters that words and names use more or less often than keys do.
CLASSES = ("AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "aeiou", "bcdfghjklmnpqrstvwxyz", DIGITS, "+/_-")
#: A string this unlikely to be random is never taken for a key, however few others like it there are.
STRUCTURED = 0.001


def _matches(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    """Spans of all matches, in code points. ``least``: the shortest second group to keep."""
    regex = F.lit(pattern)
    groups = F.regexp_extract_all(text, regex, F.lit(2 if least else 0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                         groups.alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["match"].alias("found"))
        keep = F.length(part["value"]) >= max(1, least)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.rlike(text, regex), walked).otherwise(none)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def normal_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about 0.0002."""
    power = lambda z: F.greatest(F.lit(-700.0), F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z))
    return 1 / (1 + F.exp(_once(z, power)))


def chi_squared_tail(value: Column, freedom: Column) -> Column:
    """Probability that a chi-squared variable exceeds ``value``, by Wilson and Hilferty's cube root."""
    score = lambda spread: (F.cbrt(value / freedom) - (1 - spread)) / F.sqrt(spread)
    return normal_tail(_once(2 / (9 * freedom), score))


def randomness(found: Column) -> Column:
    """Joint p-value of four tests of whether a string is a random draw from its encoding.

    The encoding is the smallest alphabet that holds all characters. The tests are chi-squared for
    equal use of the alphabet and of its classes (capitals, vowels, digits and so on), the number of
    runs above and below its middle, and the correlation of neighbouring characters; Fisher's method
    joins them. Words, names and paths give small values, keys do not.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, characters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.rlike(found, F.lit(pattern)), F.lit(characters)).otherwise(alphabet)

    def tests(known: Column) -> Column:
        n, size = F.length(found).cast("double"), F.length(known).cast("double")
        codes = F.transform(F.split(found, ""), lambda c: F.instr(known, c).cast("double") - (size + 1) / 2)
        following = F.slice(codes, 2, F.length(found))
        squares = F.aggregate(
            F.split(known, ""), F.lit(0.0),
            lambda total, c: total + F.pow(n - F.length(F.replace(found, c, F.lit(""))), 2.0),
        )
        held = lambda string, characters: (F.length(string) - F.length(F.call_function("translate", string, characters, F.lit("")))).cast("double")
        classes = F.filter(F.array(*map(F.lit, CLASSES)), lambda c: held(known, c) > 0)
        expected = lambda c: n * held(known, c) / size
        uneven = F.aggregate(classes, F.lit(0.0), lambda total, c: total + F.pow(held(found, c) - expected(c), 2.0) / expected(c))
        pairs = F.arrays_zip(F.slice(codes, 1, F.length(found) - 1).alias("a"), following.alias("b"))
        changes = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0))
        product = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + p["a"] * p["b"])
        runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = product / ((size * size - 1) / 12 * F.sqrt(n - 1))
        chances = [chi_squared_tail(size / n * squares - n, size - 1), chi_squared_tail(uneven, F.size(classes) - 1), 2 * normal_tail(F.abs(runs)), 2 * normal_tail(F.abs(serial))]
        evidence = F.aggregate(F.array(*chances), F.lit(0.0), lambda total, p: total - F.log(F.greatest(F.lit(1e-300), F.least(F.lit(1.0), p))))
        return _once(evidence, lambda x: F.exp(-x) * (1 + x + x * x / 2 + x * x * x / 6))

    return _once(alphabet, tests)


def _length_class(found: Column) -> Column:
    """Half powers of two, so that strings in a class give evidence of similar strength."""
    return F.least(F.floor(2 * F.log2(F.length(found))), F.lit(40)).cast("int")


def _candidates(text: Column) -> Column:
    def mixed(span: Column) -> Column:
        digit, small, capital = (F.rlike(span["found"], F.lit(c)) for c in ("[0-9]", "[a-z]", "[A-Z]"))
        return digit & (small | capital) | small & capital

    return F.filter(_matches(text, LONG, KINDS.index("random")), mixed)


def structure_thresholds(docs: DataFrame, rate: float = 0.01) -> dict[int, float]:
    """For each length class, the p-value up to which a string counts as structured, not random.

    Benjamini and Hochberg's rule over all candidate strings of ``docs``: of the strings set aside
    as structured, at most the share ``rate`` are expected to be random keys. P-values are counted
    in bins of a tenth of a power of ten, so only a table of bounded size reaches the driver.
    """
    found = docs.select(F.explode(_candidates(F.coalesce("text", F.lit(""))))).select("col.found")
    bins = F.least(F.floor(-10 * F.log10(F.greatest(randomness(F.col("found")), F.lit(1e-30)))), F.lit(299))
    counts = found.groupBy(_length_class(F.col("found")).alias("class"), bins.alias("bin")).count()
    below = Window.partitionBy("class").orderBy(F.desc("bin"))
    edge = F.pow(F.lit(10.0), -F.col("bin") / 10)
    ranked = counts.select("class", edge.alias("edge"), F.sum("count").over(below).alias("rank"),
                           F.sum("count").over(Window.partitionBy("class")).alias("all"))
    passed = ranked.where(F.col("edge") <= rate * F.col("rank") / F.col("all")).groupBy("class").agg(F.max("edge").alias("edge"))
    return {row["class"]: row["edge"] for row in passed.collect()}


def with_secret_spans(docs: DataFrame, thresholds: dict[int, float]) -> DataFrame:
    """Add ``secret_spans``: start, kind (index in ``KINDS``), end and string of every secret in ``text``.

    Assignments of passwords and tokens, cloud access keys and long hexadecimal strings are always
    found. Other long strings are found if neither ``thresholds`` nor ``STRUCTURED`` sets them aside
    and they overlap none of the former. Positions count code points from 0, ends are exclusive, and
    spans are ordered by start, then kind. A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(_matches(text, ASSIGN, 0, 6), _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    limits = F.create_map(*(F.lit(x) for pair in ({-1: STRUCTURED} | thresholds).items() for x in pair))
    # Longer than every name in the table, so these clash with none.
    first, more = (name + "_" * max(map(len, docs.columns)) for name in ("base", "more"))

    def is_key(span: Column) -> Column:
        free = ~F.exists(first, lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
        limit = F.coalesce(F.try_element_at(limits, _length_class(span["found"])), F.lit(0.0))
        return free & (randomness(span["found"]) > F.greatest(limit, F.lit(STRUCTURED)))

    found = docs.drop("secret_spans").withColumn(first, base).withColumn(more, _candidates(text))
    spans = F.array_sort(F.concat(first, F.filter(more, is_key)))
    return found.withColumn("secret_spans", spans).drop(first, more)


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans are replaced once."""

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["out"], between, F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    walked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    return F.when(F.size(spans) > 0, walked).otherwise(text)
