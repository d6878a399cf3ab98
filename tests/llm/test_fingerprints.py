import pytest
from pyspark.sql import functions as F

from candleworks.llm.fingerprints import (
    lempel_ziv_phrases,
    minhash_similarity,
    minhash_signature,
)
from tests.llm.corpora import (
    preserves_clashing_columns,
    malformed_text,
    prose,
    with_clashing_columns,
)


def compare_pairs(spark, pairs, **kwargs):
    pairs_df = with_clashing_columns(
        spark.createDataFrame(pairs, "one string, other string").coalesce(2)
    )
    similarity = minhash_similarity(
        minhash_signature("one", **kwargs), minhash_signature("other", **kwargs)
    )
    rows = pairs_df.withColumn("near", similarity).collect()
    assert preserves_clashing_columns(rows)
    return [row.near for row in rows]


def test_lempel_ziv_phrases_are_shortest_unseen_prefixes():
    assert lempel_ziv_phrases("aababcab𝒳ab") == {"a", "ab", "abc", "ab𝒳"}


def test_minhash_estimates_jaccard_similarity_of_phrase_sets(spark):
    text, other_text = prose(3000, 1), prose(3000, 2)
    pairs = [
        (text, text[:prefix_len] + other_text[prefix_len:])
        for prefix_len in range(0, len(text), 4000)
    ]
    phrase_sets = [list(map(lempel_ziv_phrases, pair)) for pair in pairs]
    estimates = compare_pairs(spark, pairs, places=1024)
    assert estimates == pytest.approx(
        [len(a & b) / len(a | b) for a, b in phrase_sets], abs=0.05
    )
    assert estimates == sorted(estimates)


def test_similarity_handles_edge_cases(spark):
    long_text = prose(100_000, 1)
    pairs = [
        (None, ""),
        (None, "a"),
        ("same", "same"),
        ("same", "same"),
        (long_text, long_text + long_text.upper()),
    ]
    assert compare_pairs(spark, pairs) == [1, 0, 1, 1, pytest.approx(0.5, abs=0.15)]
    assert compare_pairs(spark, []) == []


def test_invalid_utf8_is_treated_as_replacement_characters(spark):
    similarity = minhash_similarity(
        minhash_signature(malformed_text()),
        minhash_signature(F.lit("caf� for a@example.com �")),
    )
    assert spark.range(1).select(similarity).first()[0] == 1
