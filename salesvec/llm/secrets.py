"""Find credentials in texts by known formats and by tests for randomness."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvec.llm.spans import found_spans

# Known formats by kind: what to look for, and what a match must pass to stay.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
FORMATS = {
    "assign": (ASSIGN, lambda s: F.length(F.regexp_extract(s, ASSIGN_VALUE, 1)) >= 12),
    "access": (ACCESS, lambda s: F.length(s) >= 18),
    "hex": (HEX, lambda s: F.length(s) >= 16),
}

# Runs of the characters that encodings use, long enough to test.  They may follow a name and "=".
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# The first encoding whose characters cover the whole run is taken.
ENCODINGS = [
    (r"^[0-9]+$", DIGITS),
    (r"^[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^[0-9A-F]+$", DIGITS + UPPER[:6]),
    (r"^[A-Z2-7]+$", UPPER + DIGITS[2:8]),
    (r"^[a-z0-9]+$", LOWER + DIGITS),
    (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
]
BASE64 = UPPER + LOWER + DIGITS + "+/_-"
# Runs of letters in one case are ordinary long words, and long hexadecimal numbers a known format.
WORD = r"^[A-Za-z]?[a-z]+$|^[A-Z]+$"
NOT_TESTED = WORD + "|^[0-9a-f]+$"
# How identifiers and paths pass for random characters.  In the source code of a large library 7 % of those
# with 20 to 23 characters have a randomness of 0.1 or more, 3 % of 0.2, 2 % of 0.3 and 0.5 % of 0.5; of
# those with 24 to 31 characters 1.6 %, 1.0 %, 0.4 % and 0.2 %.  exp(-(A + B * randomness) * length / 20) follows this.
ORDINARY_A, ORDINARY_B = 2.0, 6.8


def _normal_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(1.5976) * z + F.lit(0.070566) * z * z * z, F.lit(700.0))))


def randomness(token: Column) -> Column:
    """How well ``token`` passes for random characters: a combined p value, 0 to 1.

    Three tests look at the token's digits in the encoding it seems to be in:
    a chi-squared test for equal use of the alphabet, the number of runs above
    and below its middle, and the correlation of neighbours.  Fisher's method
    combines their p values.
    """
    is_word = token.rlike(WORD)
    alphabet = F.when(is_word, F.lit(LOWER))
    for form, letters in ENCODINGS:
        alphabet = alphabet.when(token.rlike(form), F.lit(letters))
    alphabet = alphabet.otherwise(F.lit(BASE64))
    plain = F.when(is_word, F.lower(token)).otherwise(token)

    def measured(s: Column) -> Column:
        n, k = F.length(s["t"]).cast("double"), F.length(s["a"]).cast("double")
        squares = F.aggregate(
            F.array_distinct(F.split(s["t"], "")),
            F.lit(0.0),
            lambda sum_, c: sum_ + F.pow(F.length(s["t"]) - F.length(F.replace(s["t"], c, F.lit(""))), F.lit(2.0)),
        )
        values = F.transform(F.split(s["t"], ""), lambda c: (F.instr(s["a"], c) - (k + 1) / 2) / k)
        start = F.struct(*[F.lit(0.0).alias(x) for x in ("last", "high", "runs", "sum", "sq", "lag")])
        walk = F.aggregate(
            values,
            start,
            lambda w, v: F.struct(
                v.alias("last"),
                (w["high"] + (v > 0).cast("double")).alias("high"),
                (w["runs"] + ((w["last"] > 0) != (v > 0)).cast("double")).alias("runs"),
                (w["sum"] + v).alias("sum"),
                (w["sq"] + v * v).alias("sq"),
                (w["lag"] + w["last"] * v).alias("lag"),
            ),
        )
        return F.struct(n.alias("n"), k.alias("k"), squares.alias("squares"), walk.alias("w"), (F.element_at(values, 1) > 0).alias("first"))

    def combined(m: Column) -> Column:
        n, k, w = m["n"], m["k"], m["w"]
        df = k - 1
        chi = k / n * m["squares"] - n
        uniform = _normal_tail((F.cbrt(chi / df) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))
        low = n - w["high"]
        # The walk starts from 0, which counts as low: a high start adds a change, a low one doesn't.
        runs = w["runs"] + 1 - m["first"].cast("double")
        expected = 2 * w["high"] * low / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        even = 2 * _normal_tail(F.abs(runs - expected) / spread)
        variance = F.greatest(w["sq"] - w["sum"] * w["sum"] / n, F.lit(1e-9))
        serial = 2 * _normal_tail(F.abs((w["lag"] - w["sum"] * w["sum"] / n) / variance) * F.sqrt(n))
        half = -sum((F.log(F.greatest(p, F.lit(1e-100))) for p in (uniform, even, serial)), F.lit(0.0))
        return F.exp(-half) * (1 + half + half * half / 2)

    one = F.array(F.struct(plain.alias("t"), alphabet.alias("a")))
    return F.transform(F.transform(one, measured), combined)[0]


def ordinary_chance(token: Column) -> Column:
    """The chance that ordinary text of this length looks as random as ``token``."""
    return F.exp(-(ORDINARY_A + ORDINARY_B * randomness(token)) * F.length(token) / 20)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.transform(F.array(value), use)[0]


def random_spans(text: Column, false_share: float) -> Column:
    """Runs of encoding characters that are too random for ordinary text: ``(start, end, found, chance)``.

    The Benjamini-Hochberg procedure holds the share of ordinary runs among
    the finds of a text to about ``false_share``.  It depends on this text
    alone.  Short runs need a better score than long ones.
    """
    runs = F.filter(found_spans(text, CANDIDATE), lambda s: ~s["found"].rlike(NOT_TESTED))
    tested = F.transform(runs, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), ordinary_chance(s["found"]).alias("chance")))

    def limit(runs: Column) -> Column:
        in_order = F.sort_array(F.transform(runs, lambda r: r["chance"]))
        passing = F.transform(in_order, lambda p, i: F.when(p * F.size(runs) <= false_share * (i + 1), p))
        return F.coalesce(F.array_max(passing), F.lit(-1.0))

    both = _once(tested, lambda runs: F.struct(runs.alias("runs"), limit(runs).alias("limit")))
    return _once(both, lambda x: F.filter(x["runs"], lambda r: r["chance"] <= x["limit"]))


def secret_spans(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, end, kind)`` in code points, end exclusive.

    Kinds ``assign``, ``access`` and ``hex`` are known formats.  Kind
    ``random`` are further runs of encoding characters that look too random for
    ordinary text (see ``random_spans``).  A text has the same spans in any
    table.  Those that overlap a known format are
    not repeated.  Spans sort by start, then kind as listed here.

    All other columns stay.  A null text counts as empty and has no secrets.
    """
    text = F.coalesce("text", F.lit(""))
    order = [*FORMATS, "random"]

    def labelled(spans: Column, kind: str) -> Column:
        rank = F.lit(order.index(kind)).alias("rank")
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank, s["end"].alias("end")))

    def known_kind(kind: str) -> Column:
        pattern, passes = FORMATS[kind]
        return labelled(F.filter(found_spans(text, pattern), lambda s: passes(s["found"])), kind)

    known = F.concat(*map(known_kind, FORMATS))
    random = random_spans(text, false_share)
    return (
        docs.withColumn("secrets", F.struct(known.alias("known"), labelled(random, "random").alias("random")))
        .withColumn(
            "secrets",
            F.array_sort(
                F.concat(
                    F.col("secrets.known"),
                    F.filter(
                        F.col("secrets.random"),
                        lambda r: ~F.exists(F.col("secrets.known"), lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])),
                    ),
                )
            ),
        )
        .withColumn(
            "secrets",
            F.transform(
                "secrets",
                lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, order)), s["rank"] + 1).alias("kind")),
            ),
        )
    )
