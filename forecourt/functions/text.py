"""Name formatting and normalization, and strict parsing of raw string fields."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
)

# Spark's casts accept "2025-06" and "2025-06-01 junk" as dates and ignore control characters around
# numbers, so validate the format before casting.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"
_PATTERNS_BY_TYPE = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
}


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> Column:
    text = col(column)
    return when(text.rlike(pattern), text.try_cast(sql_type))


def parse_field(column: str, sql_type: str) -> Column:
    """Parse a CSV field as an integer or date, allowing surrounding spaces; null if invalid."""
    return _cast_if_matches(column, _PATTERNS_BY_TYPE[sql_type], sql_type)


def digits_as_int(column: str) -> Column:
    """Parse a string of only ASCII digits as a 32-bit integer; return null for any other input."""
    return _cast_if_matches(column, _DIGITS_PATTERN, "int")


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Join first and last name with a space, untrimmed. Cleaning guarantees neither is null."""
    return concat(first_name_col, lit(" "), last_name_col)


def _build_accent_map() -> dict[str, str]:
    """Map lowercase Latin letters with diacritics to their ASCII base letters."""
    letters = (chr(code_point) for code_point in range(0xE0, 0x250))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    stroked = {"đ": "d", "ł": "l", "ø": "o"}
    return {
        k: base for k, base in bases.items() if k.islower() and base.isascii()
    } | stroked


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching: lowercase it and strip accents, whitespace and punctuation."""
    accent_map = _build_accent_map()
    unaccented = translate(
        lower(name), "".join(accent_map), "".join(accent_map.values())
    )
    return regexp_replace(
        unaccented, r"[\p{InCombiningDiacriticalMarks}\p{P}\p{Z}\p{C}]", ""
    )
