import pytest
from pyspark.sql import functions as F

from candleworks.llm import queries
from candleworks.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tests.helpers import save
from tests.llm.corpora import malformed_text

QUERIES = [
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.source_mix,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.personal_data,
    queries.page_texts,
    queries.quality_scores,
    queries.shard_assignment,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_nulls_for_id_only_row(spark, tmp_path, query):
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES):
        save(tmp_path, table, [(7, *[None] * (len(table.columns) - 1))])
    (row,) = query(spark, str(tmp_path)).drop("url").collect()
    assert row[0] == 7 and None not in tuple(row)


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_invalid_utf8(spark, tmp_path, query):
    input_df = spark.range(1).withColumns(
        {"text": malformed_text(), "html": malformed_text()}
    )
    input_df = input_df.withColumns(
        {
            "doc_id": F.col("id"),
            "page_id": F.col("id"),
            "quality": F.lit(1),
            "toxic": F.lit(1),
        }
    )
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES):
        input_df.write.parquet(table.path(str(tmp_path)))
    (result,) = query(spark, str(tmp_path)).drop("url").collect()
    assert result[0] == 0 and None not in tuple(result)
