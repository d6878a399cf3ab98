import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from candleworks.llm.quality import (
    FourierMap,
    fit_quality_model,
    isotonic_curve,
    text_statistics,
)
from candleworks.llm.queries import quality_scores
from candleworks.llm.tables import LABELS
from tests.llm.corpora import (
    corpus,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)


def junk(num_words, seed):
    """Generate low-quality text: uppercase with exclamation marks, pipe-separated, or a repeated phrase."""
    text = prose(num_words, seed)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{prose(3, seed)} " * (num_words // 3),
    ][seed % 3]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(prose(20 + 9 * i, i), 1) for i in range(200)] + [
        (junk(20 + 20 * i, i), 0) for i in range(90)
    ]
    rows += [(None, 0), ("", 0), (" ", 0), (junk(50, 1), None)]
    return with_clashing_columns(
        spark.createDataFrame(rows, "text string, quality int")
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = FourierMap.draw(scales, components=20_000, bandwidth=2.0, seed=0)(
        pa.array(points.tolist())
    )
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_pools_violators_and_ties():
    bins = [(0.0, 0, 4), (0.1, 0, 1), (0.3, 3, 4), (0.5, 1, 4), (0.9, 5, 5)]
    assert isotonic_curve(bins).tolist() == [
        [0.0, 0.0],
        [0.1, 0.0],
        [0.3, 0.5],
        [0.5, 0.5],
        [0.9, 1.0],
    ]


def test_distributed_normal_equations_match_direct_ridge_solution(
    examples, monkeypatch
):
    monkeypatch.setattr("candleworks.llm.quality.EXAMPLES_PER_TASK", 100)
    model = fit_quality_model(
        examples, text_statistics("text"), components=32, ridge=0.5
    )
    table = (
        examples.dropna(subset="quality")
        .select(text_statistics("text"), "quality")
        .toArrow()
    )
    features = model.fourier(table.column(0).combine_chunks())
    labels = table.column(1).to_numpy()
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(32), features.T @ (labels - labels.mean())
    )
    assert model.weights == pytest.approx(expected)


def test_scores_unseen_and_edge_case_texts(spark, examples):
    score_col = fit_quality_model(examples, text_statistics("text")).score(
        text_statistics("text")
    )
    rows = [(None, prose(300, -1))] * 2 + [(i, junk(300, 1000 + i)) for i in range(3)]
    rows += [(3, None), (4, ""), (5, prose(100_000, 1))]
    scored_rows = (
        with_clashing_columns(corpus(spark, rows))
        .withColumn("chance", score_col)
        .collect()
    )
    scores = [row.chance for row in scored_rows]
    assert (
        scores[0] == scores[1] > 0.9
        and max(scores[2:7]) < 0.3
        and scores[5] == scores[6]
        and 0 <= scores[7] <= 1
    )
    assert (
        preserves_clashing_columns(scored_rows)
        and corpus(spark, []).select(score_col).collect() == []
    )


def test_score_defaults_to_one_half_without_training_examples(spark, examples):
    model = fit_quality_model(examples.limit(0), text_statistics("text"))
    assert corpus(spark, [(1, "any")]).select(
        model.score(text_statistics("text"))
    ).first() == (0.5,)


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    pdf = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(LABELS.load(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert (pdf.predicted == pdf.quality).mean() > 0.93 > pdf.quality.mean()
    assert pdf.score.between(0, 1).all() and pdf.score.mean() == pytest.approx(
        pdf.quality.mean(), abs=0.04
    )


def test_ridge_inverse_succeeds_after_fork():
    script = """
import subprocess
import numpy as np
from candleworks.llm.quality import ridge_inverse

subprocess.run(["true"], preexec_fn=lambda: None)
gram = np.ones((256, 256))
assert np.allclose(ridge_inverse(gram, 0.3) @ (gram + 0.3 * np.eye(256)), np.eye(256))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )
