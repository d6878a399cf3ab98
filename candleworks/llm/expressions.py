"""Column expressions for words, random sampling and spans. All of them run inside the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_as_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark reads them without validation, but Python cannot decode them."""
    return F.make_valid_utf8(text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A to Z. `lower` is faster, but is only correct for all-ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(null_as_empty(text), F.lit(NON_WHITESPACE_PATTERN)).cast(
        "long"
    )


def deterministic_uniform(*values: ColumnOrName) -> Column:
    """Hash the values to a uniform number in the open interval (0, 1), so task retries give the same result."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(2**52)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once. Referencing it directly in a lambda would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a zero-based, half-open span [start, end)."""
    return F.struct(start.alias("start"), end.alias("end"))


def union_of_spans(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Aggregate a group's spans with `merge_spans`, ignoring nulls."""
    return merge_spans(F.collect_list(start), F.collect_list(end))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their starts and ends, into sorted disjoint spans.

    With starts and ends sorted separately, a new span begins exactly where a start is greater than the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(F.get(starts, i + 1) > pos, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return evaluate_once(
        F.struct(
            F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
        ),
        merge_sorted,
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after the sorted, disjoint spans of a sequence. Gaps may be empty."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )
