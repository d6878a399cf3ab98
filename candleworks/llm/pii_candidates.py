"""Find candidate PII spans in text, for the `pii` module to classify.

Base spans are emails, IP addresses, card numbers and international phone numbers in standard formats that pass
validation for their kind. They are matched leftmost-first, do not overlap within a kind, and are always accepted. The
other matchers are deliberately permissive. Every pattern runs in linear time on any input.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from candleworks.functions import ColumnOrName
from candleworks.llm.expressions import sanitize_utf8

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32

_CANDIDATES = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("base", pa.bool_()),
            ("valid", pa.bool_()),
            ("value", pa.string()),
            ("before", pa.string()),
        ]
    )
)


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        14 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


@dataclass(frozen=True)
class _PatternMatcher:
    """A regex matcher whose span is group 1, if present, or the full match. Texts are prefiltered with `hint`.

    A match cannot start right after a character in the `run` character class, unless the previous match ended there.
    This avoids retrying the pattern from every position in a long run of those characters.
    """

    kind: str
    hint: str
    pattern: str
    run: str = ""
    check: Callable[[str], bool] | None = None
    base: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run})(?:{self.pattern})")
            if self.run
            else match_regex
        )
        match = search_regex.search(text)
        while match:
            yield match.span(match.lastindex or 0)
            match = match_regex.match(text, match.end()) or search_regex.search(
                text, match.end()
            )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?)"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"
_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_PHONE = r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}\b"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
_LONG_CODE = r"(?a:(?=[\w-]*[0-9]|[A-Z]{20})[\w-]{20,}+)"
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key) ?[=:] ?["']?"""

_MATCHERS = (
    _PatternMatcher(
        "email",
        "@",
        _EMAIL_LOCAL_CHAR + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_LOCAL_CHAR,
        base=True,
    ),
    _PatternMatcher(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        _is_ip,
        base=True,
    ),
    _PatternMatcher(
        "card",
        "(?:[0-9][ -]?){14}",
        "[0-9](?:[ -]?[0-9]){13,}+",
        check=_is_card,
        base=True,
    ),
    _PatternMatcher(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda v: 10 <= len(_digits(v)) <= 15,
        base=True,
    ),
    _PatternMatcher(
        "email",
        f"{_AT}|{_DOT}",
        rf"{_EMAIL_LOCAL_CHAR}++(?:{_AT}| at | AT )[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++",
        _EMAIL_LOCAL_CHAR,
    ),
    _PatternMatcher("phone", _PHONE, _PHONE, r"[\w.-]"),
    _PatternMatcher(
        "national_id", "[0-9]-[0-9]{2}-[0-9]", r"[0-9]{3}-[0-9]{2}-[0-9]{4}\b", r"[\w-]"
    ),
    _PatternMatcher(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b",
        r"\w",
        _is_iban,
    ),
    _PatternMatcher(
        "secret", _SECRET_ASSIGNMENT, _SECRET_ASSIGNMENT + r"""([^\s"']{6,})"""
    ),
    _PatternMatcher(
        "secret", r"[0-9][\w-]{10}|[\w-]{10}[0-9]|[A-Z]{20}", _LONG_CODE, r"[\w-]"
    ),
    _PatternMatcher("birth_date", _DATE, _DATE, r"[\w.-]"),
    _PatternMatcher(
        "address",
        f"[0-9] {_NAME} {_NAME}",
        rf"[0-9]{{1,5}}(?: {_NAME}){{2,4}}\b",
        r"[\w.-]",
    ),
    # Consume only the first word, so that "Ask Ada Lovelace" yields both overlapping word pairs.
    _PatternMatcher(
        "name", f"{_NAME} {_NAME}", rf"(?=({_NAME} {_NAME})\b){_NAME}", r"\w"
    ),
)


def find_candidates(text: ColumnOrName) -> Column:
    """Return an array of candidate spans, sorted by start offset and then kind.

    Each has `kind`, `start`, `end`, `base`, `valid`, `value` and the preceding context in `before`. Offsets are in
    code points, and `end` is exclusive. `valid` is the result of the kind's validator, or null if it has none.
    """
    return F.arrow_udf(_find_in_batch, from_arrow_type(_CANDIDATES))(
        sanitize_utf8(text)
    )


def _find_in_batch(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    hint_matches = np.column_stack(
        [pc.match_substring_regex(texts, matcher.hint) for matcher in _MATCHERS]
    )
    candidates: list[list[tuple]] = [[]] * len(texts)
    for row in np.flatnonzero(hint_matches.any(axis=1)):
        candidates[row] = _find_in_text(
            texts[row].as_py(),
            [_MATCHERS[i] for i in np.flatnonzero(hint_matches[row])],
        )
    return pa.array(candidates, _CANDIDATES)


def _find_in_text(text: str, matchers: list[_PatternMatcher]) -> list[tuple]:
    candidates, base_mask = [], bytearray(len(text))
    for matcher in matchers:
        for start, end in matcher.spans(text):
            value = text[start:end]
            prefix = text[max(start - CONTEXT_CHARS, 0) : start]
            is_valid = matcher.check(value) if matcher.check else None
            is_base = matcher.base and is_valid is not False
            candidates.append(
                (matcher.kind, start, end, is_base, is_valid, value, prefix)
            )
            if is_base:
                base_mask[start:end] = b"\1" * (end - start)
    filtered_candidates = (
        span for span in candidates if span[3] or 1 not in base_mask[span[1] : span[2]]
    )
    return sorted(filtered_candidates, key=lambda span: span[1])
