"""PII detection using weak supervision, without labelled examples (Dawid and Skene, 1979; Ratner et al., 2016).

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-maximisation estimates
each labeler's reliability from their agreement, along with the probability that each candidate is PII. A logistic
classifier is trained on these soft labels. Votes and features have low cardinality, so Spark aggregates all candidates
into a count table whose size is independent of the corpus, and both fits are exact.

For a given model, spans depend only on the text, so duplicate rows get the same spans and other columns, null or not,
have no effect. A null or empty text has no spans. Texts are never truncated, and malformed bytes become U+FFFD. Base
spans are always kept, with ties on start ordered by `BASE_KINDS`; overlapping non-base spans are merged and take the
first span's kind. An empty table yields no rows, and a model that accepts only base spans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.llm.expressions import evaluate_once, sanitize_utf8
from candleworks.llm.fitting import fit_logistic, sigmoid
from candleworks.llm.pii_candidates import find_candidates
from candleworks.llm.pii_labelers import LABELERS, Labeler
from candleworks.operators.columns import with_computed

# Prior on labeler reliability, expressed as pseudo-counts: 17 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 17, 20


@dataclass(frozen=True)
class SpanModel:
    """A fitted span classifier: the labelers, their estimated reliabilities, and the vote and feature weights."""

    labelers: Sequence[Labeler]
    reliabilities: list[float]
    vote_weights: list[float]
    trait_weights: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate from `find_candidates` is PII."""
        score = sum(
            weight * fn(candidate)
            for fn, weight in zip(self.labelers, self.vote_weights, strict=True)
        )
        feature_names = F.lit(list(self.trait_weights)).cast("array<string>")
        weights = F.map_from_arrays(
            feature_names,
            F.lit(list(self.trait_weights.values())).cast("array<double>"),
        )
        logit = F.aggregate(
            _candidate_features(candidate),
            score,
            lambda acc, name: acc + F.zeroifnull(weights[name]),
        )
        return 1 / (1 + F.exp(-logit))

    def accepted(self, candidates: ColumnOrName, threshold: float = 0.7) -> Column:
        """Return `kind`, `start`, `end` and `base` for all base candidates and any others that meet the threshold."""
        accepted_spans = F.filter(
            candidates,
            lambda span: span["base"] | (self.probability(span) >= threshold),
        )
        return evaluate_once(accepted_spans, _merge_overlapping_spans)


def fit_span_model(
    df: DataFrame, candidates: ColumnOrName, labelers: Sequence[Labeler] = LABELERS
) -> SpanModel:
    """Fit a `SpanModel` on a column produced by `find_candidates`."""
    span = F.col("found")
    patterns = sorted(
        df.select(F.explode(candidates).alias("found"))
        .select(
            F.array(*(fn(span) for fn in labelers)).alias("votes"),
            _candidate_features(span).alias("traits"),
        )
        .groupBy("votes", "traits")
        .count()
        .collect()
    )
    patterns = [pattern for pattern in patterns if any(pattern.votes)]
    votes = np.array([pattern.votes for pattern in patterns], float).reshape(
        len(patterns), len(labelers)
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)
    reliabilities, posteriors = estimate_reliabilities(votes, counts)

    feature_names = sorted({name for pattern in patterns for name in pattern.traits})
    features = np.array(
        [[name in pattern.traits for name in feature_names] for pattern in patterns],
        float,
    )
    # Scaling the features down penalises their weights more, so they matter only when the votes are inconclusive.
    design_matrix = np.hstack(
        [votes, 0.1 * features.reshape(len(patterns), len(feature_names))]
    )
    vote_coefs, feature_coefs = np.split(
        fit_logistic(design_matrix, posteriors, counts, ridge=0.01), [len(labelers)]
    )
    feature_weights = dict(
        zip(feature_names, (0.1 * feature_coefs).tolist(), strict=True)
    )
    return SpanModel(
        labelers, reliabilities.tolist(), vote_coefs.tolist(), feature_weights
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, n_iter: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to estimate each labeler's accuracy when it votes and each vote pattern's probability of being PII."""
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(n_iter):
        posteriors = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = (expected_correct + PRIOR_RIGHT) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
    return reliabilities, posteriors


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping non-base spans.

    They never overlap a base span, so sorting the end offsets keeps each one within its own overlap group.
    """

    def merge_spans(sorted_ends: Column) -> Column:
        def starts_group(span: Column, i: Column) -> Column:
            return span["base"] | F.coalesce(
                span["start"] >= F.get(sorted_ends, i - 1), F.lit(True)
            )

        def build_merged_span(first_span: Column, end: Column) -> Column:
            end = F.when(first_span["base"], first_span["end"]).otherwise(end)
            return first_span.dropFields("valid", "value", "before").withField(
                "end", end
            )

        group_ends = F.filter(
            sorted_ends, lambda _, i: starts_group(F.get(spans, i + 1), i + 1)
        )
        return F.zip_with(F.filter(spans, starts_group), group_ends, build_merged_span)

    return evaluate_once(F.sort_array(spans["end"]), merge_spans)


def _candidate_features(candidate: Column) -> Column:
    """Build the non-vote features: the kind, alone and crossed with the length bucket and the preceding context."""
    kind = candidate["kind"]
    prefix = candidate["before"]
    bucket = F.least(F.floor(F.log2(candidate["end"] - candidate["start"])), F.lit(6))
    ctx = F.when(prefix.rlike(r"""[:=] ?["']?$"""), "field").when(
        prefix.rlike(r"(^|[.!?\n]) ?$"), "sentence"
    )
    return F.array(
        kind,
        F.concat_ws(" ", kind, bucket.cast("string")),
        F.concat_ws(" ", kind, ctx.otherwise("prose")),
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, e.g. `[EMAIL]`. Null texts stay null.

    If no model is given, one is first fitted on the same documents.
    """
    candidates = find_candidates("text")
    spans = (model or fit_span_model(documents, candidates)).accepted(candidates)
    spans_df = with_computed(
        documents.select(F.struct(documents["*"]).alias("row"), "text"), spans=spans
    )
    redacted = F.arrow_udf(_redact_batch, "string")(sanitize_utf8("text"), "spans")
    return spans_df.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())


def _redact(text: str | None, spans: list[dict]) -> str | None:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]]) if spans else text
