"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition computes partial sums of
the normal equations, so training uses every example and collects only one fixed-size matrix. Isotonic regression on
the leave-one-out scores then maps a ridge score to the probability of label 1.

Scores depend only on the text, so duplicate texts score the same regardless of other columns. Null text is treated as
empty, and empty text is scored like any other. Long texts are not truncated. Rows with a null label are excluded from
training. With no training examples (e.g. an empty table), every text scores 0.5.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.llm.packed import (
    PackedTexts,
    SubstringHasher,
    changes,
    mix_bits,
    text_chunks,
)
from candleworks.scratch import materialize

EXAMPLES_PER_TASK = 20_000
CALIBRATION_BINS = 256
NUM_STATISTICS = 16

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)


def text_statistics(text: ColumnOrName) -> Column:
    """Compute the classifier's inputs: text, word and line lengths, character distribution and repetition ratios."""

    @F.arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [_statistics(PackedTexts.of(chunk)) for chunk in text_chunks(texts)]
        )
        return pa.FixedSizeListArray.from_arrays(values.ravel(), NUM_STATISTICS).cast(
            pa.list_(pa.float32())
        )

    return compute_statistics(text)


def _statistics(texts: PackedTexts) -> np.ndarray:
    num_texts = len(texts)
    sizes = np.diff(texts.offsets)
    hasher = SubstringHasher(texts.data)

    def mean_per_text(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, num_texts) / np.maximum(
            np.bincount(text_idx, minlength=num_texts), 1
        )

    def duplicate_ratio(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            text_idx << 40 | (hashes >> np.uint64(24)).astype(np.int64)
        )
        return mean_per_text(text_idx, ~changes(sorted_keys))

    starts, ends = texts.runs(texts.data > ord(" "))
    text_idx = texts.owners(starts)
    word_hashes = hasher(starts, ends)
    word_lengths = ends - starts
    line_starts, line_ends = texts.runs(texts.data != ord("\n"))
    bigram_mask = text_idx[1:] == text_idx[:-1]
    trigram_mask = text_idx[2:] == text_idx[:-2]
    trigram_hashes = mix_bits(
        mix_bits(mix_bits(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    histogram = np.bincount(
        np.repeat(np.arange(num_texts) * 256, sizes) + texts.data,
        minlength=256 * num_texts,
    )
    byte_freqs = histogram.reshape(num_texts, 256) / np.maximum(sizes, 1)[:, None]
    columns = [
        np.log1p(sizes),
        np.log1p(mean_per_text(text_idx, word_lengths)),
        mean_per_text(text_idx, word_lengths <= 3),
        np.log1p(mean_per_text(texts.owners(line_starts), line_ends - line_starts)),
        -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
        byte_freqs[:, ord("a") : ord("z") + 1].sum(axis=1)
        + byte_freqs[:, 128:].sum(axis=1),
        *(
            np.sqrt(byte_freqs[:, list(byte_class)].sum(axis=1))
            for byte_class in _BYTE_CLASSES
        ),
        mean_per_text(
            text_idx[1:][bigram_mask],
            (word_hashes[1:] == word_hashes[:-1])[bigram_mask],
        ),
        duplicate_ratio(text_idx, word_hashes),
        duplicate_ratio(text_idx[2:][trigram_mask], trigram_hashes[trigram_mask]),
        duplicate_ratio(texts.owners(line_starts), hasher(line_starts, line_ends)),
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, components: int, bandwidth: float, seed: int
    ) -> "FourierMap":
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(stddevs), components)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, components))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = (
            statistics.flatten()
            .to_numpy()
            .reshape(len(statistics), len(self.frequencies))
        )
        return np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to mean-centred labels, and the (score, probability) knots of the isotonic curve."""

    fourier: FourierMap
    weights: np.ndarray
    base_rate: float
    curve: np.ndarray

    def score(self, statistics: ColumnOrName) -> Column:
        """Return the calibrated probability of label 1 for a `text_statistics` column."""

        @F.arrow_udf("double")
        def score_quality(batch: pa.Array) -> pa.Array:
            raw_scores = self.base_rate + self.fourier(batch) @ self.weights
            # Blend in a small fraction of the raw score to preserve ranking where the curve is flat.
            return pa.array(
                (
                    0.999 * np.interp(raw_scores, *self.curve.T)
                    + 0.001 * raw_scores.clip(0, 1)
                ).round(9)
            )

        return score_quality(statistics)


def fit_quality_model(
    examples: DataFrame,
    statistics: ColumnOrName,
    label: str = "quality",
    components: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on rows with `text_statistics` and a `label` of 0 or 1. `bandwidth` is in standard deviations."""
    labelled = examples.filter(examples[label].isNotNull()).select(
        statistics, examples[label].cast("double")
    )
    labelled = materialize(labelled.toDF("statistics", "label"))
    # The lower bound stops a near-constant statistic from dominating after standardisation.
    stddevs = [
        F.greatest(F.stddev_pop(F.col("statistics")[i]), F.lit(0.05))
        for i in range(NUM_STATISTICS)
    ]
    num_examples, base_rate, stddevs = labelled.agg(
        F.count("*"), F.avg("label"), F.array(*stddevs)
    ).first()
    fourier = FourierMap.draw(np.round(stddevs, 4), components, bandwidth, seed)
    if not num_examples:
        return QualityModel(fourier, np.zeros(components), 0.5, np.array([[0.5, 0.5]]))

    labelled = labelled.coalesce(num_examples // EXAMPLES_PER_TASK + 1)
    gram, moments = _normal_equations(labelled, fourier, base_rate)
    inverse = ridge_inverse(gram, ridge)
    weights = inverse @ moments

    @F.arrow_udf("double")
    def score_leave_one_out(batch: pa.Array, labels: pa.Array) -> pa.Array:
        features = fourier(batch)
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        return pa.array(
            (base_rate + features @ weights - leverage * labels.to_numpy())
            / (1 - leverage)
        )

    clipped_score = F.least(
        F.greatest(score_leave_one_out("statistics", "label"), F.lit(0.0)), F.lit(1.0)
    )
    binned = labelled.select(
        (F.round(clipped_score * CALIBRATION_BINS) / CALIBRATION_BINS).alias("score"),
        "label",
    )
    bins = binned.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
    return QualityModel(fourier, weights, base_rate, isotonic_curve(sorted(bins)))


def _normal_equations(
    labelled: DataFrame, fourier: FourierMap, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix X^T X and the vector X^T y for Fourier features X and centred labels y."""
    dim = len(fourier.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim))
        for batch in batches:
            augmented = np.column_stack(
                [fourier(batch["statistics"]), batch["label"].to_numpy() - base_rate]
            )
            sums += augmented.T @ augmented
        upper_triangle = sums[np.triu_indices(dim)]
        yield pa.record_batch(
            {"cell": np.arange(len(upper_triangle)), "value": upper_triangle}
        )

    cells = (
        labelled.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    total = np.zeros((dim, dim))
    total[np.triu_indices(dim)] = cells.toArrow().sort_by("cell").column(1).to_numpy()
    total += np.triu(total, 1).T
    return total[:-1, :-1], total[:-1, -1]


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert `gram + ridge * I` by eigendecomposition.

    `np.linalg.inv` deadlocks in OpenBLAS 0.3.30 once the process has forked, as it does to start a Spark session.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + ridge) @ eigenvectors.T


def isotonic_curve(bins: list[tuple[float, float, int]]) -> np.ndarray:
    """Fit an isotonic curve to ascending (score, positives, count) bins with the pool adjacent violators algorithm.

    Returns the (score, probability) endpoints of each constant segment.
    """
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, count in bins:
        min_score = score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((min_score, score, positives, count))
    return np.array(
        [
            (knot, positives / count)
            for *bounds, positives, count in pools
            for knot in sorted(set(bounds))
        ]
    )
