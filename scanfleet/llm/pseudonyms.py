"""Pseudonyms that keep the format of personal data.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are
found in a text, validated, and replaced by another value of the same format. The
replacement is a keyed permutation of all valid values (a Feistel network), so equal
values stay linked across documents, different values stay different, and whoever holds
the key can tell which is which. Mail addresses have no bounded format; they get a keyed
name at a reserved domain, equal for equal addresses.

Everything is a Spark expression. A text is scanned once, and only texts in which that
scan finds something are taken apart.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfleet.llm.textblocks import column

ROUNDS = 8
#: Tries to step from a pseudonym that is no valid value to one that is. For dates and
#: social security numbers, fewer than one value in fifty is not valid.
WALKS = 8
_EDGE_BEFORE, _EDGE_AFTER = r"(?<![\p{L}\p{N}_.+-])", r"(?![\p{L}\p{N}_]|[.-]\p{N})"
#: What each kind of value looks like, before it is validated.
SHAPES = {
    "mail": r"[\p{L}\p{N}_.+%-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "phone": r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    "card": r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13}",
    "social": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "address": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}",
}
FIRST_DAY, N_DAYS = "1900-01-01", 73_049  # to 2099-12-31


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Name a value within an expression, so that it is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(number: Column, left: int | Column, right: int | Column, key: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``.

    The number's two parts are added to in turn, each by a keyed function of the other,
    which can be undone step by step whatever the function is.
    """

    def step(parts: Column, i: Column) -> Column:
        a, b = parts["a"], parts["b"]
        even = i % 2 == 0
        return F.struct(
            F.when(even, (a + _keyed(key, i, b) % left) % left).otherwise(a).alias("a"),
            F.when(even, b).otherwise((b + _keyed(key, i, a) % right) % right).alias("b"),
        )

    start = F.struct(F.floor(number / F.lit(right).cast("decimal(20,0)")).cast("long").alias("a"), (number % right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda p: p["a"] * right + p["b"])


def permute_valid(number: Column, left: int, right: int, key: str, valid: Callable[[Column], Column]) -> Column:
    """A keyed permutation of the valid numbers only: invalid results are permuted again."""
    walk = F.sequence(F.lit(1), F.lit(WALKS))
    first = permute(number, left, right, key)
    return F.aggregate(walk, first, lambda n, _: F.when(valid(n), n).otherwise(permute(n, left, right, key)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn_sum(digits: Column) -> Column:
    """The checksum of a number whose last digit is its check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, value), F.lit(0), lambda total, v: total + v)


def _fill(format_: Column, digits: Column) -> Column:
    """Put digits in the places of those of a formatted value."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.rlike("^[0-9]$")
        new = F.when(is_digit, F.substr(digits, state["next"], F.lit(1))).otherwise(char)
        return F.struct(
            F.concat(state["text"], new).alias("text"), (state["next"] + is_digit.cast("int")).alias("next")
        )

    return F.aggregate(F.split(format_, ""), start, put, lambda state: state["text"])


def _mail(value: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16)
    return F.concat(F.lit("user-"), name, F.lit("@example.invalid"))


def _phone(value: Column, key: str) -> Column:
    """All ten digits are permuted; no area or exchange from 200 on, as numbers in use have them, falls below."""

    def new(d: Column) -> Column:
        own = F.right(d, F.lit(10))
        area, exchange, line = (F.substring(own, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
        (low_area, areas), (low_exchange, exchanges) = (
            (F.when(part < 200, 0).otherwise(200), F.when(part < 200, 200).otherwise(800)) for part in (area, exchange)
        )
        number = ((area - low_area) * exchanges + exchange - low_exchange) * 10**4 + line

        def digits(n: Column) -> Column:
            rest = F.floor(n / 10**4)
            parts = ((low_area + F.floor(rest / exchanges), 3), (low_exchange + rest % exchanges, 3), (n % 10**4, 4))
            country = F.substr(d, F.lit(1), F.length(d) - 10)
            return F.concat(country, *(F.lpad(part.cast("string"), size, "0") for part, size in parts))

        return _let(permute(number, areas * 100, exchanges * 100, f"{key}/phone"), digits)

    return _fill(value, _let(_digits(value), new))


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last makes the checksum right again."""

    def new(d: Column) -> Column:
        body = F.substr(d, F.lit(1), F.length(d) - 1).cast("long")
        long_ = F.lpad(permute(body, 10**8, 10**7, f"{key}/card16").cast("string"), 15, "0")
        short = F.lpad(permute(body, 10**7, 10**7, f"{key}/card15").cast("string"), 14, "0")
        made = F.when(F.length(d) == 16, long_).otherwise(short)
        return _let(made, lambda m: F.concat(m, F.pmod(-_luhn_sum(F.concat(m, F.lit("0"))), F.lit(10)).cast("string")))

    return F.when(_luhn_sum(_digits(value)) % 10 == 0, _fill(value, _let(_digits(value), new)))


def _social(value: Column, key: str) -> Column:
    def valid(n: Column) -> Column:
        area, group, serial = F.floor(n / 10**6), F.floor(n / 10**4) % 100, n % 10**4
        return (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)

    number = _digits(value).cast("long")
    made = permute_valid(number, 30_000, 30_000, f"{key}/social", valid)  # areas below 900
    return F.when(valid(number), _fill(value, F.lpad(made.cast("string"), 9, "0")))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)

    def octets(n: Column) -> Column:
        return F.concat_ws(".", *((F.floor(n / 256**i).cast("long") % 256).cast("string") for i in (3, 2, 1, 0)))

    return F.when(F.forall(parts, lambda p: p < 256), _let(permute(number, 2**16, 2**16, f"{key}/address"), octets))


def _date(value: Column, key: str) -> Column:
    """Day and month of slashed dates are told apart where only one order is valid."""

    def new(pattern: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
        made = permute_valid(number, 271, 270, f"{key}/date", lambda n: n < N_DAYS)
        shown = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), made.cast("int")), pattern)
        return F.when((number >= 0) & (number < N_DAYS), shown)

    slashed = F.coalesce(new("MM/dd/yyyy"), new("dd/MM/yyyy"))
    return F.when(value.contains("/"), slashed).otherwise(new("yyyy-MM-dd"))


_MAKERS = {"mail": _mail, "phone": _phone, "card": _card, "social": _social, "address": _address, "date": _date}


def pseudonymize(df: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``df`` with personal data in ``text`` replaced, and the number of replacements in ``count``.

    All rows and columns stay; null and empty texts are unchanged, and a column with the
    name ``count`` is replaced. Values that only look like one of the kinds, such as
    numbers with a wrong checksum or impossible dates, are left as they are.
    """
    any_shape = f"{_EDGE_BEFORE}(?:{'|'.join(SHAPES.values())}){_EDGE_AFTER}"
    value = column(text)
    hidden = "_" * max(map(len, df.columns)) + "found"  # longer than any column's name

    def replacement(found: Column) -> Column:
        def choose(rest: Column, kind: str) -> Column:
            return F.when(found.rlike(f"^(?:{SHAPES[kind]})$"), _MAKERS[kind](found, key)).otherwise(rest)

        return reduce(choose, reversed(SHAPES), F.lit(None).cast("string"))

    found = F.regexp_extract_all(value, F.lit(any_shape), F.lit(0))
    pairs = F.transform(found, lambda f: F.struct(f.alias("old"), replacement(f).alias("new")))
    pieces = F.split(value, any_shape, -1)
    new_text = F.concat_ws(
        "",
        F.flatten(F.zip_with(pieces, F.col(hidden), lambda a, b: F.array(a, F.coalesce(b["new"], b["old"], F.lit(""))))),
    )
    hits = F.when(value.rlike(any_shape), pairs)
    names = [c for c in df.columns if c != count]
    kept = [F.when(F.col(hidden).isNull(), value).otherwise(new_text).alias(c) if c == text else column(c) for c in names]
    changed = F.coalesce(F.size(F.filter(hidden, lambda f: f["new"].isNotNull())), F.lit(0)).cast("long")
    return df.withColumn(hidden, hits).select(*kept, *([changed.alias(count)] if count else []))
