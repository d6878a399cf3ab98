"""Tests for the asset master refresh and its SCD Type 2 history."""

import pytest

from candleworks.errors import EmptyInputError
from candleworks.plans.master.listing import refresh_master
from candleworks.plans.master.periods import update_master_history
from candleworks.sources.tables import RESPONSES, UNIVERSE
from tests.helpers import at, save, read_stored_rows
from tests.rows import asset_list


def test_refresh_uses_latest_snapshot_and_preserves_master_on_empty_input(
    spark, tmp_path
):
    responses = [
        asset_list(1, "18 08:10", {"code": "gone", "name": "delisted"}),
        asset_list(
            2,
            "08:10",
            {
                "code": "",
                "stk_cd": " 007 ",
                "name": "fund",
                "kind": "b",
                "marketName": "etf",
            },
            5,
        ),
        asset_list(
            3,
            "08:10",
            {"code": "007", "name": "second"},
            {"code": " ", "stk_cd": "008", "name": "blank"},
        ),
        asset_list(
            4, "08:10", {"code": "009", "stk_nm": "bond", "kind": "b"}, {"code": "010"}
        ),
    ]
    paths = {
        "universe": save(tmp_path, UNIVERSE, [("007\t",), ("007",), (None,)]),
        "master": f"{tmp_path}/master",
    }
    report = refresh_master(
        spark, responses=save(tmp_path, RESPONSES, responses), **paths
    )
    assert report == {"slot": at("08:10"), "prepared": 2, "skipped": 2, "targets": 1}

    with pytest.raises(EmptyInputError):
        refresh_master(
            spark,
            responses=save(tmp_path / "next", RESPONSES, [asset_list(5, "22 08:10")]),
            **paths,
        )
    stored_rows = read_stored_rows(
        spark, paths["master"], "asset_code", "asset_type", "asset_name", "is_target"
    )
    assert stored_rows == [("007", "ETF", "fund", 1), ("009", "BOND", "bond", 0)]


@pytest.mark.parametrize(
    "loads", [[4], [1, 2, 3, 4, 4]], ids=["at once", "list by list"]
)
def test_validity_period_closes_when_asset_is_renamed_or_delisted(
    spark, tmp_path, loads
):
    snapshots = [{"A": "old", "B": "b"}, {"A": "old"}, {}, {"A": "new", "B": "b"}]
    responses = [
        asset_list(
            day,
            f"{day} 08:10",
            *({"code": code, "name": name} for code, name in snapshot.items()),
        )
        for day, snapshot in enumerate(snapshots, start=1)
    ]
    for batch_id, snapshot_count in enumerate(loads):
        responses_path = save(
            tmp_path / str(batch_id), RESPONSES, responses[:snapshot_count]
        )
        update_master_history(
            spark, responses=responses_path, master_history=f"{tmp_path}/periods"
        )
    assert read_stored_rows(
        spark,
        tmp_path / "periods",
        "asset_code",
        "valid_from",
        "valid_to",
        "asset_name",
    ) == [
        ("A", at("1 08:10"), at("3 08:10"), "old"),
        ("A", at("4 08:10"), None, "new"),
        ("B", at("1 08:10"), at("2 08:10"), "b"),
        ("B", at("4 08:10"), None, "b"),
    ]


def test_late_pages_and_out_of_order_snapshots_match_full_load(spark, tmp_path):
    pages = [
        (1, "A", "a"),
        (1, "B", "b"),
        (3, "A", "a"),
        (3, "B", "b"),
        (2, "A", "renamed"),
    ]
    responses = [
        asset_list(n, f"{day} 08:10", {"code": code, "name": name})
        for n, (day, code, name) in enumerate(pages)
    ]
    for batch_id, batch in enumerate([responses[:3], responses[3:4], responses[4:]]):
        responses_path = save(tmp_path / str(batch_id), RESPONSES, batch)
        update_master_history(
            spark, responses=responses_path, master_history=f"{tmp_path}/periods"
        )
    assert read_stored_rows(
        spark,
        tmp_path / "periods",
        "asset_code",
        "valid_from",
        "valid_to",
        "asset_name",
    ) == [
        ("A", at("1 08:10"), at("2 08:10"), "a"),
        ("A", at("2 08:10"), at("3 08:10"), "renamed"),
        ("A", at("3 08:10"), None, "a"),
        ("B", at("1 08:10"), at("2 08:10"), "b"),
        ("B", at("3 08:10"), None, "b"),
    ]
