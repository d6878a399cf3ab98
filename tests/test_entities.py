"""Tests for dimension loads and the entity change log. The accounts and malformed documents are synthetic."""

import json

from candleworks.plans.entities import dimensions, edits, files
from candleworks.sources.stored import StoredTable
from candleworks.sources.tables import CHANGES
from tests.helpers import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    save,
    get_reference_sql,
    stopped_before_publishing,
    read_stored_rows,
)
from tests.rows import change


def test_later_invalid_documents_are_quarantined_without_overwriting_valid_record(
    spark, tmp_path
):
    account = {
        "id": "a",
        "number": "007",
        "source": "broker",
        "name": " main ",
        "opened_datetime": "2026-06-19",
    }
    documents = [
        account,
        account | {"number": 7},
        account | {"closed_datetime": "soon"},
        [account],
    ]
    changes_path = save(
        tmp_path,
        CHANGES,
        [change(index, "account", "a", doc) for index, doc in enumerate(documents)],
    )
    outputs = {"dimension": f"{tmp_path}/accounts", "quarantine": f"{tmp_path}/bad"}
    dimensions.load_dimension(spark, kind="account", changes=changes_path, **outputs)
    assert read_stored_rows(spark, outputs["dimension"]) == [
        ("a", "007", "broker", " main ", "", None, at("00:00"), None)
    ]
    reasons = read_stored_rows(spark, outputs["quarantine"], "change_id", "reason")
    assert reasons == [
        (1, "missing_number"),
        (2, "bad_closed_datetime"),
        (3, "not_an_object"),
    ]


def test_load_group_dimensions_writes_table_per_kind_and_membership_table(
    spark, tmp_path
):
    group = {
        "id": "g",
        "name": "chips",
        "source": "desk",
        "details": {"members": ["A", "B", "A", None, 1]},
    }
    change_log = [
        change(1, "sector", "g", group),
        change(2, "theme", "g", group),
        change(3, "theme", "g", None, "delete"),
        change(4, "index", "g", group | {"name": None}),
    ]
    changes_path = save(tmp_path, CHANGES, change_log)
    dimensions.load_group_dimensions(
        spark,
        changes=changes_path,
        dimensions=str(tmp_path),
        quarantine=f"{tmp_path}/bad",
    )
    ((details, member_count),) = read_stored_rows(
        spark, tmp_path / "sector", "details", "member_count"
    )
    assert (json.loads(details), member_count) == (group["details"], 2)
    assert (
        read_stored_rows(spark, tmp_path / "theme")
        == read_stored_rows(spark, tmp_path / "index")
        == []
    )
    assert read_stored_rows(spark, tmp_path / "members") == [
        ("sector", "g", "A"),
        ("sector", "g", "B"),
    ]
    assert read_stored_rows(spark, tmp_path / "bad", "change_id", "reason") == [
        (4, "missing_name")
    ]


def test_interrupted_and_replayed_change_batches_match_reference_sql(
    spark, odd_dir, tmp_path
):
    change_log = collect_sorted_rows(CHANGES.load(spark, odd_dir))
    first_batch_path = save(tmp_path / "first", CHANGES, change_log[:370])
    second_batch_path = save(tmp_path / "second", CHANGES, change_log[370:])
    outputs = {"entities": f"{tmp_path}/entities", "skipped": f"{tmp_path}/skipped"}
    edits.apply_changes(spark, changes=first_batch_path, **outputs)
    with stopped_before_publishing(outputs["entities"]):
        edits.apply_changes(spark, changes=second_batch_path, **outputs)
    assert edits.apply_changes(spark, changes=second_batch_path, **outputs)[
        "changes"
    ] == len(change_log[370:])
    assert (
        edits.apply_changes(spark, changes=second_batch_path, **outputs)["changes"] == 0
    )

    assert_matches_sql(
        StoredTable(spark, outputs["entities"]).read(),
        odd_dir,
        get_reference_sql("entity_changes_apply"),
    )
    invalid_changes_sql = f"SELECT change_id FROM ({get_reference_sql('entity_change_outcomes')}) WHERE outcome = 'invalid'"
    assert_matches_sql(
        StoredTable(spark, outputs["skipped"]).read().select("change_id"),
        odd_dir,
        invalid_changes_sql,
    )


def test_out_of_order_change_is_skipped(spark, tmp_path):
    outputs = {"entities": f"{tmp_path}/entities", "skipped": f"{tmp_path}/skipped"}
    change_log = [
        change(2, "theme", "t", {"name": "later"}),
        change(1, "theme", "t", {"name": "earlier"}),
    ]
    for num_changes in (1, 2):
        edits.apply_changes(
            spark,
            changes=save(
                tmp_path / str(num_changes), CHANGES, change_log[:num_changes]
            ),
            **outputs,
        )
    assert read_stored_rows(spark, outputs["entities"], "name") == [("later",)]
    assert read_stored_rows(spark, outputs["skipped"], "change_id", "fault") == [
        (1, "out_of_order")
    ]


def test_import_entity_files_loads_by_kind_and_is_idempotent(spark, tmp_path):
    account = {
        "id": "a",
        "number": "007",
        "source": "s",
        "name": "첫째",
        "created_datetime": "2026-06-18T23:30:00Z",
    }
    unknown_fields = {"z": 1, "_a": 2, "details": {}}
    documents = {
        "account/9.json": json.dumps(account | {"name": "old"}),
        "account/new copy 10.json": json.dumps(
            account | unknown_fields, indent=2, ensure_ascii=False
        ),
        "account/11.json": json.dumps(account | {"closed_datetime": "soon"}),
        "asset/12.json": json.dumps(account),
        "theme/13.json": json.dumps(account),
        "theme/14.json": "{} {}",
    }
    for name, text in documents.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_text(text, encoding="utf-8")
    paths = {name: f"{tmp_path}/{name}" for name in ["files", "tables", "quarantine"]}
    for _ in range(2):
        assert collect_sorted_rows(files.import_entity_files(spark, **paths)) == [
            (9, "account", "superseded", "a", "", at("18 00:00").date()),
            (10, "account", "loaded", "a", "_a,details,z", at("18 00:00").date()),
            (11, "account", "bad_time", None, None, None),
            (12, "asset", "missing_field", None, None, None),
            (13, "theme", "loaded", "a", "created_datetime,number", None),
            (14, "theme", "not_object", None, None, None),
        ]
    assert read_stored_rows(
        spark, tmp_path / "tables/account", "name", "created_datetime"
    ) == [("첫째", at("08:30"))]
    assert read_stored_rows(spark, paths["quarantine"], "file_id") == [
        (11,),
        (12,),
        (14,),
    ]
