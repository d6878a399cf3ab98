from collections import Counter

import pytest

import corpus_pipeline
from candleworks.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.helpers import save
from tests.llm.corpora import preserves_clashing_columns, prose, with_clashing_columns

PASSAGE = prose(15, seed=-1)
LONG = prose(60_000, seed=-2)
CLEAN_DOCS = {i: prose(80, 1000 + i) for i in range(150)} | {
    150: LONG,
    151: None,
    None: prose(80, -3),
}
# "snarf" is an insult made up for the test.
TOXIC_DOCS = {
    i: " snarf ".join(prose(20, 10 * i + part) for part in range(4))
    for i in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1].replace("a", "A"), 301: LONG + " more", 302: ""}
CONTAMINATED_DOCS = {400: f"{prose(50, -4)} {PASSAGE}. {prose(50, -5)}"}


@pytest.fixture
def folder(tmp_path):
    texts = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
    ]
    save(
        tmp_path,
        DOCUMENTS,
        [(i, text, None, ["a", "b", None][(i or 0) % 3], None) for i, text in texts],
    )
    save(
        tmp_path,
        LABELS,
        [(i, None, int(i in TOXIC_DOCS)) for i in range(230)]
        + [(230, None, None), (None, 1, 1)],
    )
    save(tmp_path, BENCHMARK, [(1, PASSAGE), (None, None)])
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    documents_df = with_clashing_columns(DOCUMENTS.load(spark, folder))
    input_columns = documents_df.columns
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == input_columns
        stage(spark, documents_df, folder).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )

    assert id_counts["toxicity"] == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 2]
    )
    assert id_counts["simhash_near_dedup"] == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS])
    assert id_counts["decontamination"] == Counter(list(CLEAN_DOCS))
    assert set(id_counts["mixing"]) == set(CLEAN_DOCS) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["sharding"] == id_counts["mixing"]
    rows = documents_df.collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(
        rows
    ) and preserves_clashing_columns(rows)
    assert all(row.text == CLEAN_DOCS[row.doc_id] for row in rows)


def test_empty_tables_return_no_rows(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        save(tmp_path, table, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result_df.isEmpty()
    )
