"""Input row factories with defaults, so tests specify only the relevant fields. All broker responses are synthetic."""

import json
from datetime import timedelta

from tests.helpers import at


def minute(time: str, price: object, volume: object = "1") -> dict:
    return {"cntr_tm": f"{at(time):%Y%m%d%H%M%S}", "cur_prc": price, "trde_qty": volume}


def make_response(
    response_id: int,
    slot: str,
    code: str | None,
    body: str | None,
    endpoint: str = "minute_chart",
) -> tuple:
    return (
        response_id,
        endpoint,
        at(slot),
        code,
        at(slot) + timedelta(seconds=response_id),
        body,
    )


def make_chart_response(
    response_id: int, slot: str, code: str, *elements: object
) -> tuple:
    return make_response(
        response_id,
        slot,
        code,
        json.dumps({"return_code": 0, "stk_min_pole_chart_qry": elements}),
    )


def asset_list(response_id: int, slot: str, *entries: object) -> tuple:
    return make_response(
        response_id, slot, None, json.dumps({"list": entries}), "asset_list"
    )


def target(code: str, is_target: int = 1) -> tuple:
    return code, "STOCK", f"name of {code}", 1, is_target, at("08:10"), at("08:10")


def run(run_id: int, slot: str, master_updated: str | None = "08:10") -> tuple:
    logical_time = at(slot) - timedelta(hours=9, minutes=5)
    return (
        run_id,
        "scheduled",
        logical_time,
        at(slot),
        master_updated and at(master_updated),
    )


def session(day: int, open_time: str = "09:00:00") -> tuple:
    return at(f"{day} 00:00").date(), open_time


def bar(
    code: str | None, time: str, close: float | None, volume: int | None = 1
) -> tuple:
    market_time = at(time)
    return (
        "STOCK",
        code,
        market_time,
        close,
        close,
        close,
        close,
        volume,
        market_time.date(),
        market_time.hour,
        market_time,
    )


def staged(
    stage_id: int, code: str, time: str, close: float, volume: int | None = 1
) -> tuple:
    return stage_id, *bar(code, time, close, volume)[:8], at("16:00")


def quote(quote_id: int, code: str, time: str, received_at: str, close: float) -> tuple:
    return quote_id, code, at(time), at(received_at), close, close, close, close, 1


def band(band_id: int, code: str, time: str, lower: float, upper: float) -> tuple:
    return band_id, "STOCK", code, at(time), lower, upper


def make_signal_event(
    event_id: int,
    signal_id: int,
    event_kind: str,
    time: str,
    quantity: int,
    price: float = 10.0,
    code: str = "A",
    account: int = 1,
) -> tuple:
    """Build a signal event row. A negative quantity denotes a sell."""
    side = "BUY" if quantity > 0 else "SELL"
    return (
        event_id,
        signal_id,
        event_kind,
        account,
        "STOCK",
        code,
        side,
        at(time),
        abs(quantity),
        price,
    )


def change(
    change_id: int,
    entity_kind: str,
    entity_id: str,
    doc: object,
    change_kind: str = "upsert",
) -> tuple:
    return change_id, entity_kind, entity_id, change_kind, at("10:00"), json.dumps(doc)
