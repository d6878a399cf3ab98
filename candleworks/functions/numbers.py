"""Parsing of broker numbers, which have thousands separators and a sign that only marks the day's price direction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.functions.text import WHITESPACE_PATTERN, empty_as_null

_INTEGER = r"\A[+-]?\d{1,18}\z"
_DIGITS = r"(?:\d++\.?+\d*+|\.\d++)"

# Group 1 captures the number. It includes the sign only in scientific notation.
_NUMBER = (
    rf"\A{WHITESPACE_PATTERN}(?:[+-](?![+-]|{_DIGITS}[eE]))?"
    rf"({_DIGITS}|[+-]?{_DIGITS}[eE][+-]?\d++|(?i:nan|inf|infinity)){WHITESPACE_PATTERN}\z"
)


def broker_integer(text: ColumnOrName) -> Column:
    """Parse the broker's usual integer format, such as '-1,234', dropping the sign. Other formats return null."""
    digits = F.replace(text, F.lit(","))
    return F.when(digits.rlike(_INTEGER), F.abs(digits.cast("bigint")).cast("double"))


def broker_number(text: ColumnOrName) -> Column:
    """Parse '-1,234' as 1234 but '-2e2' as -200. Accept 'nan' and 'inf'; return null for input like '2d' or '--7'."""
    number = F.regexp_extract(F.replace(text, F.lit(",")), _NUMBER, 1)
    return empty_as_null(number).try_cast("double")


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(number) < float("inf")
