"""All names, addresses, numbers and credentials in these tests are fictitious."""

import hashlib
import random
import re

import numpy as np
import pytest

from candleworks.llm.pii import (
    estimate_reliabilities,
    fit_span_model,
    redact_personal_data,
)
from candleworks.llm.pii_candidates import find_candidates
from candleworks.llm.queries import personal_data
from candleworks.llm.tables import DOCUMENTS
from tests.llm.corpora import corpus, preserves_clashing_columns, with_clashing_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTIONS = {
    "𝒳 mail a.b@example.com or 192.0.2.7": "𝒳 mail [EMAIL] or [IP]",
    "pay 4111 1111 1111 1111, call +1 (202) 555-0143.": "pay [CARD], call [PHONE].",
    "ring (202) 555-0178 or phone: 030 1234 5678": "ring [PHONE] or phone: [PHONE]",
    "write to kim [at] example [dot] org today": "write to [EMAIL] today",
    "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.": "SSN [NATIONAL_ID], IBAN [IBAN].",
    'password=not-real-1 and token = "0123456789abcdef01234567"': 'password=[SECRET] and token = "[SECRET]"',
    "Ask Jane Doe or Dr. Quill Marrow": "Ask [NAME] or Dr. [NAME]",
    "lives at 12 Larch Hill Road, born 1980-02-29": "lives at [ADDRESS], born [BIRTH_DATE]",
}
NON_PII_TEXTS = [
    "The Board met on 2026-06-19 in New York at 9.30",
    "order 4111 1111 1111 1112 of version 300.1.2.3",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "look at example.com for 3 Blind Mice",
    "",
    None,
]


def reference_base_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            passes_luhn = (
                sum(
                    sum(divmod(digit * (1 + i % 2), 10))
                    for i, digit in enumerate(reversed(digits))
                )
                % 10
                == 0
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = "a|_|@|@b.c|.|1.|0.25|256|007| |-|+4|(0)|é|𝒳|4111111111111111".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(5000)]
    rows = (
        corpus(spark, enumerate(texts))
        .withColumn("found", find_candidates("text"))
        .collect()
    )
    for row in rows:
        assert [
            (span.kind, span.start, span.end) for span in row.found if span.base
        ] == reference_base_spans(row.text)
    assert {span.kind for row in rows for span in row.found if span.base} == set(
        REFERENCE_PATTERNS
    )


def test_sample_corpus_matches_reference_patterns(spark, data_dir):
    rows = (
        personal_data(spark, data_dir)
        .join(DOCUMENTS.load(spark, data_dir), "doc_id")
        .collect()
    )
    additional_kinds = set()
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            ",".join(base_spans).count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        additional_kinds |= {
            span.split(":")[0]
            for span in row.spans.split(",")
            if span and span not in base_spans
        }
    assert additional_kinds == {"secret"}


def test_estimates_reliabilities_from_vote_agreement_without_labels():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.55])
    labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(rng.random((30_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((30_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts)[0] == pytest.approx(
        reliabilities, abs=0.02
    )


def test_redacts_pii_and_preserves_other_text(spark):
    rows = [(None, text) for text in [*REDACTIONS, *NON_PII_TEXTS]] * 2
    redacted_rows = redact_personal_data(
        with_clashing_columns(corpus(spark, rows))
    ).collect()
    assert [row.text for row in redacted_rows] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ] * 2
    assert preserves_clashing_columns(redacted_rows)


def test_overlapping_additional_spans_are_merged_and_fully_redacted(spark):
    cases = {
        "Dear Mary Jane Smith, write to a@example.com": "Dear [NAME], write to [EMAIL]",
        "ask Anna Maria Laura Weber or John Doe": "ask [NAME] or [NAME]",
    }
    redacted_rows = redact_personal_data(
        corpus(spark, enumerate([*cases, *REDACTIONS, *NON_PII_TEXTS]))
    ).collect()
    assert [row.text for row in redacted_rows[: len(cases)]] == list(cases.values())


def test_model_fitted_on_empty_table_detects_pii_after_long_runs(spark):
    model = fit_span_model(corpus(spark, []), find_candidates("text"))
    pii_suffix = " x@y.z [at] ; 1.2.3.4 ; +41111111111114"
    texts = [unit * 300_000 + pii_suffix for unit in ("a", "7", "0.", "Ab", "a@", "_")]
    spans_df = corpus(spark, enumerate(texts)).select(
        model.accepted(find_candidates("text")).alias("spans")
    )
    last_kinds = spans_df.selectExpr("slice(spans.kind, -4, 4)").collect()
    assert last_kinds == [(["email", "ip", "phone", "card"],)] * len(texts)
    assert redact_personal_data(corpus(spark, [])).collect() == []
