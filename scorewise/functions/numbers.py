"""Lenient readers for the numeric texts inside credit reports.

Report leaves are strings written by many producers: padded with spaces,
with thousands separators, words such as ``n/a``, exponents or values far
outside any sane range. These helpers turn such texts into numbers with
built-in expressions only, so they stay inside whole-stage codegen.

A text is *readable as a number* when, trimmed of white space, it is a signed
decimal with an optional fraction and an optional exponent. A text is
*readable as a whole count* when it is a signed decimal without exponent; the
count is its value truncated toward zero and must fit 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal, optional fraction, optional exponent ("577", "-1.5", "6.47e2").
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Signed decimal without exponent ("003", "-1.7").
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# White space trimmed from both ends: space, tab, line feed, vertical tab,
# form feed, carriage return (the characters of Java's \s).
_WHITE_SPACE = " \t\n\u000b\f\r"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.btrim(_as_column(text), F.lit(_WHITE_SPACE))


def is_number_text(text: Column | str) -> Column:
    """True when the trimmed text is a signed decimal with optional exponent.

    Null text gives null, which filters treat as false.
    """
    return F.when(_as_column(text).isNotNull(), to_double(text).isNotNull())


# Characters a number text may hold once trimmed, with and without exponent.
_NUMBER_CHARACTERS = "0123456789+-.eE"
_DECIMAL_CHARACTERS = "0123456789+-."


def to_double(text: Column | str) -> Column:
    """Read a text as a double, or null when it is not a number.

    Texts made only of digits, signs, points and exponent letters go to
    ``try_cast``, whose decimal grammar on those characters is exactly
    ``NUMBER_PATTERN``; everything else Java's parser would accept (``NaN``,
    ``Infinity``, ``1d``, hex floats) holds some other character and is
    rejected first. No regular expression runs per value.
    """
    t = trimmed(text)
    only_number_characters = F.translate(t, _NUMBER_CHARACTERS, "") == ""
    return F.when(only_number_characters, t.try_cast("double"))


def to_int_truncated(text: Column | str) -> Column:
    """Read a decimal text without exponent as an int truncated toward zero.

    ``"007"`` gives 7, ``"1.7"`` gives 1, ``"-1.7"`` gives -1, and anything
    with an exponent, any word or a value beyond 32 bits gives null. The
    text must be a number (``try_cast`` to double) made of digits, signs and
    points only, which is ``DECIMAL_PATTERN``. The integer part is then cut
    from the text itself, so long fractions cannot round it across a limit
    the way a trip through double would.
    """
    t = trimmed(text)
    decimal = (F.translate(t, _DECIMAL_CHARACTERS, "") == "") & t.try_cast("double").isNotNull()
    whole = F.substring_index(t, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(decimal, whole.try_cast("int"))
