import duckdb
import pytest

from candleworks.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    index_benchmark,
)
from candleworks.llm.queries import benchmark_contamination
from candleworks.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpora import (
    corpus,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, "One two three four five"),
    (2, "two, three, four"),
    (2, "Été 42"),
    (None, "solo"),
    (3, None),
    (4, "?!"),
]
LONG_TEXT = prose(100_000, seed=1)
ROWS = [
    (1, "zero ONE-two\nthree_four; six"),
    (2, "one two, but three four"),
    (3, "été 42 is not Été 42"),
    (4, None),
    (5, ""),
    (6, LONG_TEXT + " three four five"),
    (7, "« solo solo! »"),
    (7, "« solo solo! »"),
    (7, "same id, other text"),
    (None, "one two three one two three"),
    (None, "clean"),
]


def build_benchmark_index(spark, items=BENCHMARK_ITEMS, **kwargs):
    return index_benchmark(
        spark.createDataFrame(items, "item_id bigint, text string"),
        window_words=3,
        **kwargs,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_finds_expected_spans_and_item_ids(spark, broadcast_bytes):
    result = find_contamination(
        corpus(spark, ROWS),
        build_benchmark_index(spark, broadcast_bytes=broadcast_bytes),
    ).collect()
    assert sorted(
        (row.doc_id or 0, row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in result
    ) == [
        (0, 1, [], []),
        (0, 6, [(0, 6)], [1]),
        (1, 6, [(1, 5)], [1, 2]),
        (2, 5, [], []),
        (3, 6, [(4, 6)], [2]),
        (4, 0, [], []),
        (5, 0, [], []),
        (6, 100_003, [(100_000, 100_003)], [1]),
        (7, 4, [], []),
        (7, 4, [(1, 3)], []),
    ]


def test_drops_only_contaminated_documents(spark):
    result = drop_contaminated(
        with_clashing_columns(corpus(spark, ROWS)), build_benchmark_index(spark)
    ).collect()
    assert sorted((row.doc_id or 0, row.text) for row in result) == [
        (0, "clean"),
        ROWS[1],
        ROWS[3],
        ROWS[4],
        ROWS[8],
    ]
    assert preserves_clashing_columns(result)


def test_span_removal_preserves_rows_and_remaining_text(spark):
    result = remove_contaminated_spans(
        with_clashing_columns(corpus(spark, ROWS)), build_benchmark_index(spark)
    ).collect()
    assert sorted((row.doc_id or 0, row.text) for row in result) == [
        (0, ""),
        (0, "clean"),
        (1, "zero six"),
        ROWS[1],
        (3, "été 42 is not "),
        (4, None),
        (5, ""),
        (6, LONG_TEXT + " "),
        ROWS[8],
        (7, "« »"),
        (7, "« »"),
    ]
    assert preserves_clashing_columns(result)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(corpus(spark, []), build_benchmark_index(spark)).collect()
        == []
    )
    assert drop_contaminated(
        corpus(spark, ROWS), build_benchmark_index(spark, [])
    ).count() == len(ROWS)


def test_query_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = sorted(conn.sql(BENCHMARK_CONTAMINATION_SQL).fetchall())
    assert any(row[-1] for row in expected)
    assert sorted(benchmark_contamination(spark, data_dir).collect()) == expected
