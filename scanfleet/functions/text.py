"""String helpers with the exact white-space and case rules of the scanner service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters:
# TAB, LF, VT, FF, CR, SPACE, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE. Spark's trim() removes only the ASCII space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# The same characters, for trimming caller arguments in Python.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def strip_space(value: str) -> str:
    """Trim a caller argument with the same white-space rule as ``trim_space``."""
    return value.strip(WHITE_SPACE_CHARS)


def trim_space(c: Column) -> Column:
    """Remove Unicode white space at both ends (null stays null)."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def blank_to_null(c: Column) -> Column:
    """'' becomes null, so that coalesce() picks the first non-empty value."""
    return F.nullif(c, F.lit(""))


def first_non_empty(*cols: Column) -> Column:
    """First value that is neither null nor '', else ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols], F.lit(""))


def equals_ignore_case(c: Column, value: str) -> Column:
    """Case-insensitive equality with a literal, without trimming.

    Follows Unicode simple case folding, which maps each character to one character:
    'ſ' matches 's' and 'ς' matches 'σ', while 'ß' does not match 'SS' and a dotless
    'ı' does not match 'i'.
    """
    v = F.lit(value)
    return (F.length(c) == F.length(v)) & (_fold(c) == _fold(v))


def _fold(c: Column) -> Column:
    """Lower case, after letters that lower case leaves apart from their plain form."""
    return F.lower(F.translate(c, "ſςµϐϑϕϖϰϱϵẛ", "sσμβθφπκρεṡ"))
