"""Labelling functions for PII candidates. Each votes 1 (PII), -1 (not PII) or 0 (abstain).

Individual functions may be noisy: their accuracies are estimated from their agreement with each other.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

# Standard format of each PII kind.
_STRICT_PATTERNS = {
    "email": r"^[\w.+-]+@[\w.-]+\.[A-Za-z]{2,}$|(?i)[\[(]at[\])]| at .* dot ",
    "ip": r"^[1-9][0-9]{0,2}(\.[0-9]{1,3}){3}$",
    "card": r"^[0-9]{4}([ -]?[0-9]{4}){3}$",
    "phone": r"^\+|^(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}$",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "secret": r"^((AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|sk[-_]|xox[abp]-|AIza)",
}

# Context keywords that precede each PII kind, and keywords that precede non-personal numbers or codes.
_CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|host|client|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|national id|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "password|passwd|secret|token|(api_?)?key|bearer",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "address": "address|lives?|resides?|ship|deliver|adresse|dirección",
    "name": "mr|mrs|ms|dr|prof|herr|frau|mme|sra?|name|dear|signed|regards",
}
_IMPERSONAL_CUES = "build|checksum|commit|hash|invoice|isbn|md5|order|release|serial|sha[0-9]*|sku|version"

# Common given names, surnames, street words and function words of English, German, French and Spanish.
_GIVEN_NAMES = (
    "alice ana andreas andrew anna anne antonio barbara bob carlos carmen charles claire daniel david elena elizabeth "
    "emily emma francisco george hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan "
    "julia karen klaus laura linda lisa lucas luis manuel maria maría marie mark mary matthew michael michel monika "
    "nancy nicolas olivia patricia paul pedro peter petra philippe pierre richard robert sabine sarah sophie stefan "
    "susan thomas ursula william wolfgang"
).split()
_SURNAMES = (
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález hoffmann "
    "jackson johnson jones laurent lee leroy lópez martin martínez meyer miller moore moreau müller pérez petit "
    "rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson"
).split()
_STREET_WORDS = "ave avenue blvd boulevard calle court drive lane place rd road rue st straße street way weg".split()
_FUNCTION_WORDS = (
    "a an and as at by das de der des die ein el en et for from in is it la las le les los of on that the this to un "
    "und with"
).split()


def _vote(positive: Column, negative: Column | bool = False) -> Column:
    return F.when(positive, 1).when(F.lit(negative), -1).otherwise(0)


def _matches_for_kind(
    candidate: Column, text: Column, patterns: Mapping[str, str]
) -> Column:
    matches = (
        F.when(candidate["kind"] == kind, text.rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*matches, F.lit(False))


def _words(candidate: Column) -> Column:
    return F.split(F.lower(candidate["value"]), " ")


def _has_context_cue(candidate: Column) -> Column:
    cue_patterns = {
        kind: rf"(?U)\b({cues})\b\W*(\w+\W+){{0,2}}$" for kind, cues in _CUES.items()
    }
    return _matches_for_kind(candidate, F.lower(candidate["before"]), cue_patterns)


def strict_form(candidate: Column) -> Column:
    matches_format = _matches_for_kind(candidate, candidate["value"], _STRICT_PATTERNS)
    return _vote(matches_format & F.coalesce(candidate["valid"], F.lit(True)))


def checksum(candidate: Column) -> Column:
    return _vote(candidate["valid"], ~candidate["valid"])


def placeholder(candidate: Column) -> Column:
    """Vote against placeholder values: the same word twice, or only zeros, Xs and non-word characters."""
    return -_vote(candidate["value"].rlike(r"^(\S++) \1$|^[0xX*\W]+$"))


def given_name(candidate: Column) -> Column:
    is_name = candidate["kind"] == "name"
    return _vote(
        is_name & _words(candidate)[0].isin(_GIVEN_NAMES),
        is_name & ~_has_context_cue(candidate),
    )


def surname(candidate: Column) -> Column:
    is_name = candidate["kind"] == "name"
    words = _words(candidate)
    has_function_word = F.exists(words, lambda word: word.isin(_FUNCTION_WORDS))
    return _vote(is_name & F.get(words, 1).isin(_SURNAMES), is_name & has_function_word)


def street(candidate: Column) -> Column:
    is_address = candidate["kind"] == "address"
    return _vote(
        is_address & F.exists(_words(candidate), lambda word: word.isin(_STREET_WORDS)),
        is_address,
    )


def announced(candidate: Column) -> Column:
    """Vote for candidates preceded by a context cue.

    Most dates and long codes are not PII, so a missing cue counts against them unless they match a strict format.
    """
    needs_cue = candidate["kind"].isin("birth_date", "secret") & (
        strict_form(candidate) == 0
    )
    return _vote(_has_context_cue(candidate), needs_cue)


def impersonal_context(candidate: Column) -> Column:
    return -_vote(
        F.lower(candidate["before"]).rlike(rf"\b({_IMPERSONAL_CUES})\b\W*(\w+\W+)?$")
    )


LABELERS: tuple[Labeler, ...] = (
    strict_form,
    checksum,
    placeholder,
    given_name,
    surname,
    street,
    announced,
    impersonal_context,
)
