"""Column expressions for cleaning strings and building identifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName

# Characters with the Unicode White_Space property, and a regex matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def stripped_or_null(text: ColumnOrName) -> Column:
    return empty_as_null(strip(text))


def composite_id(*parts: ColumnOrName) -> Column:
    """Strip each part, remove the separators '|/_' and join with '_'. Return null if any part ends up empty."""
    cleaned = [empty_as_null(F.translate(strip(part), "|/_", "")) for part in parts]
    return F.concat(cleaned[0], *(F.concat(F.lit("_"), part) for part in cleaned[1:]))


def safe_file_name(text: ColumnOrName) -> Column:
    """Replace reserved path characters with '_'."""
    return F.translate(text, "/\\:|", "____")


def partition_name(day: ColumnOrName) -> Column:
    """Format a date as the partition name used in reports: p_YYYY_MM_DD."""
    return F.concat(F.lit("p_"), F.translate(day, "-", "_"))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in order, or null if there are none."""
    return empty_as_null(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        )
    )


def first_matching_name(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or `default` if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(default)
    )
