"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvec.llm.spans import replaced

ROUNDS = 8

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IPV4 = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
PHONE = r"(?<![0-9A-Za-z+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
ISO_DATE = r"(?<![0-9A-Za-z-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9A-Za-z-])"
DAY_FIRST_DATE = r"(?<![0-9A-Za-z/.])[0-3][0-9]/[01][0-9]/(?:19|20)[0-9]{2}(?![0-9A-Za-z/])"
OTHERS = "|".join([EMAIL, IPV4, ISO_DATE, DAY_FIRST_DATE, PHONE])
# Neighbouring numbers of 13 digits or more in all, up to the next value of another kind.  Cards are looked for inside.
NUMBERS = rf"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?![A-Za-z])(?:[ -](?!{OTHERS})[0-9]++(?![A-Za-z]))*+"
PERSONAL = f"{OTHERS}|{NUMBERS}"

# Most cards have 16 digits and start with 2 to 6, or 15 and start with 34 or 37.  Issuers group them in one way each.
USUAL_CARD = (
    r"^(?:[2-6][0-9]{15}|3[47][0-9]{13}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5})$"
)
# Cards of other lengths: undivided, or in the groups printed on them.
OTHER_CARD = r"^(?:[0-9]+|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4}|[56][0-9]{3}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3})$"
# A place in a row of nine or more numbers of four digits, where at least four are left: a list, not two cards.
IN_LIST = "|".join(
    rf"(?<=(?<![0-9])(?:[0-9]{{4}}[ -]){{{before}}})[0-9]{{4}}(?:[ -][0-9]{{4}}){{{8 - before}}}(?![0-9])" for before in range(6)
)

# Country codes have one, two or three digits; none starts another.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

# Dates from 1900-01-01 on are numbered; 256 x 256 days reach to 2079-06-05.
FIRST_DAY = "1900-01-01"
DAY_ROOT = 256


def _keyed(key: str, *parts: Column) -> Column:
    """A non-negative keyed hash of ``parts``, up to 60 bits."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def _permuted_pair(key: str, label: str, left: Column, right: Column, left_size: int, right_size: int) -> Column:
    """A Feistel permutation of the pairs (below ``left_size``, below ``right_size``)."""

    def mixed(s: Column, turn: Column) -> Column:
        modulus = F.when(turn % 2 == 0, F.lit(left_size)).otherwise(F.lit(right_size)).cast("long")
        step = _keyed(key, F.lit(label), turn.cast("string"), s["b"].cast("string")) % modulus
        return F.struct(s["b"].alias("a"), ((s["a"] + step) % modulus).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed)


def permuted_characters(key: str, label: str, value: Column) -> Column:
    """``value`` permuted among the strings of its format.

    Digits stay digits, letters stay letters of their case, all else stays as
    it is.  A Feistel network over the two halves of the string: each turn
    shifts the characters of one half, each within its own alphabet, by a
    keyed hash of the other half and the place.
    """

    def shifted(part: Column, other: Column, turn: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            step = _keyed(key, F.lit(label), turn.cast("string"), i.cast("string"), other)
            first = F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).otherwise(65)
            size = F.when(c.rlike("[0-9]"), 10).otherwise(26)
            return F.when(c.rlike("[0-9A-Za-z]"), F.char(first + (F.ascii(c) - first + step) % size)).otherwise(c)

        return F.concat_ws("", F.transform(F.split(part, ""), one))

    def mixed(s: Column, turn: Column) -> Column:
        return F.struct(s["b"].alias("a"), shifted(s["a"], s["b"], turn).alias("b"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), half).alias("a"), value.substr(half + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed, lambda s: F.concat(s["a"], s["b"])
    )


def _luhn_sum(digits: Column, doubled_from_right: int) -> Column:
    """The Luhn sum; every second digit doubles, from the given place (0: the last) on."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(
            i % 2 == doubled_from_right, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)
        ).otherwise(c.cast("int")),
    )
    return F.aggregate(places, F.lit(0), lambda a, b: a + b)


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits``, in order."""
    before = lambda i: F.length(F.regexp_replace(shape.substr(F.lit(1), i + 1), "[^0-9]", ""))
    return F.concat_ws(
        "", F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike("[0-9]"), digits.substr(before(i), F.lit(1))).otherwise(c))
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(key: str, value: Column) -> Column:
    digits = _digits(value)
    payload = permuted_characters(key, "card", digits.substr(F.lit(1), F.length(digits) - 1))
    check = (10 - _luhn_sum(payload, 0) % 10) % 10
    return _refilled(value, F.concat(payload, check.cast("string")))


def _cards(key: str, numbers: Column) -> Column:
    """``numbers`` with the cards among them replaced.

    A card is one or more whole numbers in a row, 13 to 19 digits that pass
    the Luhn check, grouped as its issuer does unless it stands alone.  Where
    several overlap, those of the usual lengths go first, then the longest.
    Long lists of four-digit numbers hold none.
    """

    def changed(text: Column, is_card: Callable[[Column], Column], keep: Callable[[Column], Column]) -> Column:
        rows = [
            F.regexp_extract_all(text, F.lit(rf"(?<![0-9])(?!{IN_LIST})(?=([0-9](?:[ -]?[0-9]){{{size - 1}}})(?![0-9]))"), F.lit(1))
            for size in range(19, 12, -1)
        ]
        cards = F.filter(F.concat(*rows), lambda c: is_card(c) & (_luhn_sum(_digits(c), 1) % 10 == 0))
        pattern = lambda found: F.concat(F.lit("(?<![0-9])(?:"), F.array_join(found, "|"), F.lit(")(?![0-9])"))
        replace = lambda found: F.when(
            F.size(found) > 0, replaced(text, pattern(found), lambda c: _card(key, c), keep)
        ).otherwise(keep(text))
        return F.transform(F.array(cards), replace)[0]

    def unusual(text: Column) -> Column:
        return changed(text, lambda c: c.rlike(OTHER_CARD) | (c == numbers), lambda rest: rest)

    return changed(numbers, lambda c: c.rlike(USUAL_CARD), unusual)


def _phone(key: str, value: Column) -> Column:
    digits = _digits(value)
    country = F.regexp_extract(digits, COUNTRY, 0)
    number = digits.substr(F.length(country) + 1, F.length(digits))
    return _refilled(value, F.concat(country, permuted_characters(key, "phone", number)))


def _ipv4(key: str, value: Column) -> Column:
    o = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = _permuted_pair(key, "ipv4", o[0] * 256 + o[1], o[2] * 256 + o[3], 65536, 65536)
    parts = [f(pair[h]) for h in "ab" for f in (lambda x: F.shiftright(x, 8), lambda x: x % 256)]
    return F.concat_ws(".", *[p.cast("string") for p in parts])


def _date(key: str, value: Column, form: str) -> Column:
    day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    pair = _permuted_pair(key, "date", F.floor(number / DAY_ROOT), number % DAY_ROOT, DAY_ROOT, DAY_ROOT)
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (pair["a"] * DAY_ROOT + pair["b"]).cast("int"))
    return F.when(number.between(0, DAY_ROOT * DAY_ROOT - 1), F.date_format(moved, form)).otherwise(value)


def _email(key: str, value: Column) -> Column:
    user, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    top = F.substring_index(domain, ".", -1)
    name = domain.substr(F.lit(1), F.length(domain) - F.length(top) - 1)
    return F.concat(
        permuted_characters(key, "user", user), F.lit("@"), permuted_characters(key, "domain", name), F.lit("."), top
    )


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one match of ``PERSONAL``; values that fail their check stay."""
    return (
        F.when(value.contains("@"), _email(key, value))
        .when(value.rlike(rf"^{IPV4}$"), _ipv4(key, value))
        .when(value.rlike(rf"^{ISO_DATE}$"), _date(key, value, "yyyy-MM-dd"))
        .when(value.rlike(rf"^{DAY_FIRST_DATE}$"), _date(key, value, "dd/MM/yyyy"))
        .when(value.startswith("+"), _phone(key, value))
        .otherwise(_cards(key, value))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced by pseudonyms.

    Covered are e-mail addresses, IPv4 addresses, international phone numbers,
    dates from 1900 to 2079 (``yyyy-mm-dd`` and ``dd/mm/yyyy``) and card
    numbers that pass the Luhn check.  Each is permuted within its format by
    a network keyed with ``key``: the pseudonym is valid where the value was,
    two values never share one, and a value has the same one in every
    document, however it is spaced.  Top-level domains and country codes stay.
    Without the key the values can't be had back.

    Everything else in the text stays as it is, as do all other columns; a
    null text stays null.  Four to eight four-digit numbers in a row may pass
    for a card by chance; longer rows are lists and stay, even if cards
    divided by single blanks make them up.
    """
    text = F.col("text")
    changed = replaced(text, PERSONAL, lambda value: pseudonym(key, value))
    return docs.withColumn("text", F.when(text.rlike("[0-9@]"), changed).otherwise(text))
