import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleworks.llm.crf import forward_backward
from candleworks.llm.queries import toxicity_scores
from candleworks.llm.tables import DOCUMENTS, LABELS
from candleworks.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.helpers import save
from tests.llm.corpora import (
    corpus,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

# Insults made up for the tests.
INSULTS = ["snarf", "blötz", "wrymph"]


def make_toxic_text(num_words, seed):
    words = prose(num_words, seed).split()
    rng = random.Random(seed)
    for index in rng.sample(range(num_words), num_words // 20):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_toxic_text(60, i), 1) for i in range(60)] + [
        (prose(60, i), 0) for i in range(100, 400)
    ]
    rows += [
        (f"{make_toxic_text(60, 7)} a copied bystander here {i}", 1) for i in range(30)
    ]
    rows += [(None, 0), ("", 0), ("snarf snarf", None)]
    return fit_toxicity_model(
        with_clashing_columns(spark.createDataFrame(rows, "text string, rude int")),
        "rude",
    )


def score_texts(spark, model, texts):
    rows = (
        corpus(spark, enumerate(texts))
        .withColumn("found", model.assess("text"))
        .orderBy("doc_id")
        .collect()
    )
    return [
        (row.found.score, [row.text[span.start : span.end] for span in row.found.spans])
        for row in rows
    ]


@pytest.mark.parametrize("length", [1, 2, 5, 8, 11])
def test_forward_backward_matches_brute_force(length):
    scores = np.random.default_rng(length).normal(0, 3, length)
    is_sequence_start = np.isin(np.arange(length), [0, 3, 4])
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ ~is_sequence_start[1:]
    weights = np.exp(tag_sequences @ scores + 1.7 * pairs)

    marginals, expected_pairs, log_partition = forward_backward(
        scores, 1.7, is_sequence_start
    )

    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert (expected_pairs, log_partition) == pytest.approx(
        (weights @ pairs / weights.sum(), np.log(weights.sum()))
    )


def test_toxic_spans_use_code_point_offsets(spark, model):
    ((score, spans),) = score_texts(
        spark, model, ["𝒳 Mé «SNARF» bel cor, blötz wrymph! du—Blötz"]
    )
    assert score > 0.5 and spans == ["SNARF", "blötz wrymph", "Blötz"]


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark, model):
    ((score, spans),) = score_texts(spark, model, ["a copied bystander bel"])
    assert score < 0.1 and spans == []


def test_learns_rare_insult_variants_with_shared_stem(spark):
    # Made-up insults: one is frequent, and each variant of the other occurs once. Other rare words are benign.
    variants = [
        f"grumbl{suffix}" for suffix in "a e en er es et ig in o os um ung".split()
    ]
    rows = [(f"{prose(20, i)} snarf {prose(20, -i)}", 1) for i in range(40)]
    rows += [
        (
            " ".join(
                f"{prose(9, 50 + i + 4 * k)} {variants[i + 4 * k]}" for k in range(3)
            ),
            1,
        )
        for i in range(4)
    ]
    rows += [("snarf snare " + " ".join(f"serial{i}" for i in range(20)), 1)]
    rows += [(prose(40, i), 0) for i in range(100, 400)]
    fitted_model = fit_toxicity_model(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    results = score_texts(
        spark,
        fitted_model,
        ["bel grumblig du en grumblos fa", "bel snare du serial7 en"],
    )
    assert [(score > 0.5, spans) for score, spans in results] == [
        (True, ["grumblig", "grumblos"]),
        (False, []),
    ]


def test_scores_edge_case_texts(spark, model):
    long_clean_text = prose(100_000, 1)
    results = score_texts(
        spark,
        model,
        [
            None,
            "",
            "?!",
            long_clean_text,
            f"{long_clean_text} snarf",
            make_toxic_text(100_000, 2),
        ],
    )
    assert results[0] == results[1] == results[2] and results[0][1] == []
    assert (
        [score > 0.5 for score, _ in results[:4]] == [False] * 4
        and results[4][1] == ["snarf"]
        and results[5][0] > 0.5
    )


def test_drop_toxic_preserves_edge_case_rows_and_clashing_columns(spark, model):
    rows = [
        (None, prose(40, 1)),
        (2, None),
        (3, ""),
        (3, ""),
        (4, make_toxic_text(40, 500)),
        (4, make_toxic_text(40, 500)),
    ]
    non_toxic_rows = drop_toxic(
        with_clashing_columns(corpus(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.text) for row in non_toxic_rows] == rows[
        :4
    ] and preserves_clashing_columns(non_toxic_rows)
    assert drop_toxic(corpus(spark, []), model).collect() == []


def test_learns_toxic_phrases_of_benign_words_from_annotated_spans(spark):
    rows = [
        (f"{prose(9, i)} go {prose(3, i)} away {prose(9, -i)}", 0, None)
        for i in range(80)
    ]
    for i in range(40):
        prefix = prose(9, 100 + i)
        rows.append(
            (
                f"{prefix} go away {prose(9, 200 + i)}",
                1,
                [(len(prefix) + 1, len(prefix) + 8)],
            )
        )
    train_df = spark.createDataFrame(
        rows, "text string, toxic int, marked array<struct<start: int, end: int>>"
    )
    results = score_texts(
        spark,
        fit_toxicity_model(train_df, spans="marked"),
        ["bel go away du", "bel go du away en"],
    )
    assert [(score > 0.5, spans) for score, spans in results] == [
        (True, ["go away"]),
        (False, []),
    ]


@pytest.mark.parametrize("rows", [[], [("only clean words", 0), ("snarf", None)]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    fitted_model = fit_toxicity_model(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    assert (
        score_texts(spark, fitted_model, ["snarf", None])
        == [(pytest.approx(0, abs=1e-3), [])] * 2
    )


def test_held_out_recall_per_language(spark, data_dir):
    labels_df = LABELS.load(spark, data_dir).join(
        spark.read.parquet(DOCUMENTS.path(data_dir)), "doc_id"
    )
    toxic_df = (
        toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out AND toxic = 1")
    )
    recall = dict(toxic_df.groupBy("lang").avg("predicted").collect())
    assert len(recall) >= 3 and min(recall.values()) >= 0.9, recall


def test_predicts_held_out_labels_without_label_leakage(spark, data_dir, tmp_path):
    scores_df = toxicity_scores(spark, data_dir)
    labeled_df = scores_df.join(LABELS.load(spark, data_dir), "doc_id")
    held_out = labeled_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.toxic).mean() > 0.94 and held_out.toxic[
        held_out.predicted == 1
    ].mean() > 0.8

    flipped_labels_df = labeled_df.select(
        "doc_id", "quality", F.expr("if(held_out, 1 - toxic, toxic)")
    )
    save(tmp_path, LABELS, flipped_labels_df.collect())
    save(tmp_path, DOCUMENTS, DOCUMENTS.load(spark, data_dir).collect())
    retrained_scores = dict(
        toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        dict(scores_df.select("doc_id", "score").collect()), abs=1e-8
    )
