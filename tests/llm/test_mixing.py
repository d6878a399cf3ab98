import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candleworks.llm.expressions import deterministic_uniform
from candleworks.llm.mixing import (
    MixConfig,
    allocate_copies,
    assign_cyclic_weights,
    mix_sources,
)
from candleworks.llm.queries import source_mix
from candleworks.session import changed_settings
from tests.helpers import create_df, get_query_plan
from tests.llm.corpora import preserves_clashing_columns, prose, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_pareto_sample(rows, target):
    """Return the copy count for each document in one source, using a full sort by Pareto rank."""
    total_size = sum(row.size for row in rows)
    base_copies, remainder = divmod(target, total_size)
    scale = remainder / sum(math.log1p(row.size) * row.size for row in rows)

    def pareto_rank(row):
        inclusion_prob = min(scale * math.log1p(row.size), 1)
        return (
            row.draw / (1 - row.draw) * (1 - inclusion_prob) / inclusion_prob
            if inclusion_prob
            else math.inf
        )

    copies, cumulative_size = {}, 0
    for row in sorted(rows, key=pareto_rank):
        copies[row.doc_id] = base_copies + (
            pareto_rank(row) < math.inf and cumulative_size + row.size / 2 < remainder
        )
        cumulative_size += row.size
    return copies


@pytest.mark.parametrize("bins", [256, 16])
def test_allocate_copies_matches_full_sort_and_redistributes_excess(
    spark, monkeypatch, bins
):
    monkeypatch.setattr("candleworks.llm.mixing.RANK_BINS", bins)
    rng = random.Random(1)
    rows = [(i, "hot", rng.choice([0, 1, 5, 60, 900])) for i in range(20_000)]
    other_sources = ["tiny"] + ["small"] * 500 + [None] * 900 + ["unwanted"]
    rows += [(i, source, 1000) for i, source in enumerate(other_sources, start=20_000)]
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("hot", 2), ("tiny", 4), ("small", 1), (None, 1), ("absent", 9)],
    )
    documents_df = create_df(spark, "doc_id bigint, source string, tokens bigint", rows)

    allocated_df = allocate_copies(
        documents_df, weights_df, MixConfig(size_column="tokens", seed=5)
    )
    results = allocated_df.withColumn(
        "draw", deterministic_uniform(F.lit(5), "doc_id", "size")
    ).collect()

    remaining = sum(size for *_, size in rows) - 2000 - 1_000_000
    targets = {
        "tiny": 2000,
        "small": 1_000_000,
        "hot": remaining * 2 / 3,
        None: remaining / 3,
        "unwanted": 0,
    }
    assert {row.source: row.target for row in results} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in results if row.source == source]
        assert {
            row.doc_id: row.copies for row in source_rows
        } == reference_pareto_sample(source_rows, target)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 500


def test_sample_corpus_meets_targets_without_python_udfs_or_shuffle(spark, data_dir):
    mixed_df = source_mix(spark, data_dir)
    assert "Python" not in get_query_plan(
        mixed_df
    ) and "hashpartitioning" not in get_query_plan(mixed_df)
    pdf = mixed_df.toPandas()
    sources = pdf.groupby(["source_size", "target"], as_index=False).agg(
        taken=("taken", "sum"), most=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.most / 2).all() and (
        pdf.taken <= 2 * pdf["size"]
    ).all()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    documents_df = create_df(
        spark,
        "source string",
        [(name,) for name in ["s10", None, "é", "s2", "S3", "s2", ""]],
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = dict(assign_cyclic_weights(documents_df, (3, 1, 2)).collect())
    assert weights == {"": 3, "S3": 1, "s10": 2, "s2": 3, "é": 1, None: 2}


def test_mix_preserves_edge_case_rows_and_samples_ties_together(spark):
    rows = [(1, "a", None), (2, "a", ""), (3, None, prose(60_000, 1))]
    rows += [(None, "a", prose(10_000, 2))] * 2 + [(4, "a", prose(10_000, 3))] * 2
    documents_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("a", 1), (None, 1)])
    config = MixConfig(volume=1.2)

    mixed_df = mix_sources(documents_df, weights_df, config)
    sampled_rows = mixed_df.collect()
    copies = Counter(row.doc_id for row in sampled_rows)
    assert (copies[1], copies[2], copies[3]) == (1, 1, 1) and sorted(
        [copies[None], copies[4]]
    ) == [2, 4]
    assert mixed_df.columns == documents_df.columns and preserves_clashing_columns(
        sampled_rows
    )
    assert (
        dict(
            allocate_copies(documents_df, weights_df, config)
            .groupBy("doc_id")
            .sum("copies")
            .collect()
        )
        == copies
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    assert (
        mix_sources(documents_df, assign_cyclic_weights(documents_df, (1,))).collect()
        == []
    )
