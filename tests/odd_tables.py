"""Small input tables with ties, duplicates, nulls and outlier timestamps. All rows, even bad JSON, are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from candleworks.plans.collector.charts import FIELD_KEYS
from candleworks.sources import tables
from tests.helpers import at, save

CODES = ["0001", "0002", "00A3", "00a3", "0005", "0006", "한글", "😀"]
ASSETS = [("STOCK", code) for code in CODES] + [("ETF", "0001"), ("BOND", "0009")]
NUMBER_TEXTS = [
    "-1,234",
    "+7",
    " 12 ",
    "　5 ",
    "-.5",
    "5.",
    "-2e2",
    "1E1",
    "2.25",
    70,
    -70,
    1.5,
    -1.5,
]
INVALID_NUMBERS = [
    None,
    "",
    "+",
    "--7",
    "2d",
    "1_0",
    "nan",
    "-Infinity",
    "1e999",
    True,
    [1],
    {"a": 1},
]
TIME_TEXTS = [
    "2026-06-01",
    "2026-03-08 02:30:00",
    "2026-06-01T23:30:00.25Z",
    "2026-06-01T01:00:00-03:30",
    "2026-06-01T01:00:00+09:00",
    "",
    None,
]
INVALID_TIMES = [
    "2026-02-30",
    "yesterday",
    "2026-06-01T25:00:00",
    " 2026-06-01",
    20260601,
]


def _minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def _make_after_close_responses(responses: list[tuple]) -> list[tuple]:
    """Build responses for a 15:35 run by reusing the bodies from the 15:25 and 15:30 runs."""
    closing_responses = [
        row for row in responses if row[2] in (at("15:25"), at("15:30"))
    ]
    return [
        (row[0] + 10_000, row[1], at("15:35"), *row[3:]) for row in closing_responses
    ]


class EdgeCaseTables(random.Random):
    def write(self, data_dir: Path) -> str:
        builders = {
            tables.SESSIONS: self.sessions,
            tables.RUNS: self.runs,
            tables.MASTER: self.master,
            tables.UNIVERSE: self.universe,
            tables.RESPONSES: self.responses,
            tables.QUOTES: self.quotes,
            tables.STAGING: self.staging,
            tables.BANDS: self.bands,
            tables.EVENTS: self.events,
            tables.CHANGES: self.changes,
        }
        for source, build in builders.items():
            rows = self.shuffled(build())
            save(
                data_dir,
                source,
                (
                    rows + _make_after_close_responses(rows)
                    if source is tables.RESPONSES
                    else rows
                ),
            )
        lake_rows = self.lake()
        save(data_dir, tables.LAKE, self.shuffled(lake_rows))
        save(data_dir, tables.HISTORY, self.shuffled(self.history(lake_rows)))
        save(
            data_dir,
            tables.RECENT,
            [
                (*row[:2], row[2] + timedelta(days=14), *row[3:])
                for row in lake_rows[::3]
            ],
        )
        save(data_dir, tables.BALANCES, self.shuffled(self.balances()))
        return str(data_dir)

    def shuffled(self, rows: list) -> list:
        return self.sample(rows, len(rows))

    def usually(self, value, *alternatives):
        return value if self.random() < 0.9 else self.choice(alternatives or [None])

    def numbered(self, rows: list[tuple], step: int = 1) -> list[tuple]:
        return [
            ((index - 5) * step, *row) for index, row in enumerate(self.shuffled(rows))
        ]

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def values(self, *edge_case_prices: float) -> tuple:
        prices = (
            self.usually(100.0, 99.0, 101.0, 0.0, -1.0, None, *edge_case_prices)
            for _ in range(4)
        )
        return *prices, self.usually(10, 0, -3, 2**53 + 1, None)

    def sessions(self) -> list[tuple]:
        days = [date(2026, 6, day) for day in (10, 11, 12, 15, 16, 18, 19, 22)] + [
            date(2024, 12, 30),
            date(2026, 3, 8),
        ]
        return [
            (day, "10:00:00" if day.day in (12, 18) else "09:00:00") for day in days
        ]

    def runs(self) -> list[tuple]:
        times = [
            "08:05",
            "08:10",
            "08:30",
            "08:55",
            "09:00",
            "15:05",
            "15:10",
            "15:17",
            "15:20",
            "15:25",
            "15:30",
        ]
        slots = [at(f"{day} {time}") for day in (19, 20) for time in times] * 2 + [
            datetime(2024, 12, 30, 10)
        ]
        rows = []
        for slot in slots:
            logical_time = (
                slot - _minutes(9 * 60 + 5) + timedelta(seconds=self.choice([0, 59]))
            )
            updated_at = self.usually(at("00:00"), None, at("18 23:59:59"))
            rows.append(
                (
                    "scheduled",
                    self.usually(logical_time),
                    self.usually(max(slot, at("18 10:02"))),
                    updated_at,
                )
            )
        return self.numbered(rows)

    def master(self) -> list[tuple]:
        rows = [
            (
                code,
                self.usually("STOCK", None, " ", " STOCK\t"),
                f'"{code}", 이름',
                1,
                1,
            )
            for code in CODES[:6]
        ]
        rows += [
            (" 0001", "ETF", "padded", 1, 1),
            ("0002　", None, " twin ", 1, 1),
            (" ", "STOCK", "blank", 1, 1),
        ]
        rows += [("0009", "BOND", "halted", 0, 1), ("한글", "STOCK", "unflagged", 1, 0)]
        return [(*row, None, self.usually(at("08:10"))) for row in rows]

    def universe(self) -> list[tuple]:
        return [
            (code,)
            for code in ["0001", "0001 ", "00a3", "0009", "한글", "7777", "", " ", None]
        ]

    def chart_element(self, slot: datetime):
        time = (
            slot
            + _minutes(self.randint(-38, 2))
            + timedelta(seconds=self.choice([0, 0, 30, 59]))
        )
        time_str = f"{time:%Y%m%d%H%M%S}"
        element = {
            "cntr_tm": self.usually(
                time_str,
                None,
                "2026",
                "20260631120000",
                f" {time_str}99",
                int(time_str),
            )
        }
        for keys in FIELD_KEYS.values():
            for key in self.sample(keys, self.choice([1, 1, 2])):
                element[key] = self.usually(
                    f"-{self.randint(1, 3)}", *NUMBER_TEXTS, *INVALID_NUMBERS
                )
        return element

    def body(self, payload: dict) -> str | None:
        text = json.dumps(
            payload
            | self.usually(
                {"return_code": 0}, {}, {"return_code": "0"}, {"return_code": 5}
            )
        )
        return self.usually(
            text,
            None,
            "",
            text[:-9],
            f"[{text}]",
            f"{text} x",
            f" {text}\n",
            "null",
            "<html>",
        )

    def listed_asset(self) -> dict:
        return {
            self.choice(["code", "stk_cd"]): self.usually(
                self.choice(CODES), "", " ", None, " 0001 "
            ),
            self.choice(["name", "stk_nm"]): self.usually("name", "other", "", None),
            "kind": self.usually("A", "b", " B", None),
            "marketName": self.usually("main", "an etf", None),
        }

    def responses(self) -> list[tuple]:
        rows = []
        for slot in map(
            at,
            [
                "15:05",
                "15:10",
                "15:17",
                "15:20",
                "15:25",
                "15:30",
                "20 00:10",
                "22 09:00",
                "22 10:00",
            ],
        ):
            for code in self.choices([*CODES, None], k=12):
                elements = [
                    self.chart_element(slot) for _ in range(self.choice([0, 3, 12, 25]))
                ]
                elements += self.usually(
                    [], [None], [7, json.dumps(self.chart_element(slot)), []], [{}]
                )
                primary_value = self.usually(elements, [], None, "text", {"a": 1})
                payload = {
                    "stk_min_pole_chart_qry": primary_value,
                    "output": self.shuffled(elements),
                }
                rows.append(
                    (
                        "minute_chart",
                        slot,
                        code,
                        slot + _minutes(self.choice([1, 1, 2.5, 40])),
                        payload,
                    )
                )
        for slot in (at(f"{day} 08:10") for day in range(22, 27) for _ in range(2)):
            rows.append(
                (
                    "asset_list",
                    slot,
                    None,
                    slot,
                    {"list": [*(self.listed_asset() for _ in range(6)), "x"]},
                )
            )
        return self.numbered([(*row, self.body(payload)) for *row, payload in rows])

    def quotes(self) -> list[tuple]:
        rows = []
        for _ in range(900):
            start = self.choice(
                [at("15:15"), at("15:15"), at("23:50"), datetime(2026, 3, 8, 1, 55)]
            )
            quote_time = (
                start
                + _minutes(self.randrange(18))
                + timedelta(seconds=self.choice([0, 59.999999]))
            )
            received_at = quote_time + _minutes(
                self.choice([0, 0, 1, 30, 33, 200, -90])
            )
            code = self.usually(self.choice(CODES[:4]), None, " 0001")
            rows.append(
                (
                    code,
                    self.usually(quote_time),
                    received_at,
                    *self.values(math.nan, math.inf),
                )
            )
        return self.redelivered(self.numbered(rows))

    def recent_key(self) -> tuple:
        return *self.choice(ASSETS[:3] + ASSETS[-2:]), at("15:15") + _minutes(
            self.choice([0, 5, 10, 15, 16, -1440])
        )

    def staging(self) -> list[tuple]:
        keys = [self.recent_key() for _ in range(50)] + [
            (*ASSETS[0], at(time)) for time in ("1 09:00", "22 09:00")
        ]
        return self.numbered([(*key, *self.values(), at("15:30")) for key in keys])

    def lake(self) -> list[tuple]:
        starts = {
            at("11 13:00"): 31,
            at("11 23:30"): 12,
            at("12 09:30"): 30,
            at("15 14:00"): 19,
            at("15 14:00:30"): 3,
        }
        times = [
            start + _minutes(5 * step)
            for start, num_steps in starts.items()
            for step in range(num_steps)
        ]
        market_factor = {time: self.gauss(0, 1) for time in times}
        rows = []
        for index, asset in enumerate(ASSETS[:-1]):
            for time in (time for time in times if self.random() < 0.93):
                close = (
                    100.0
                    if index == 4
                    else round(
                        100 + market_factor[time] * (index % 3) + self.gauss(0, 0.5), 1
                    )
                )
                close = (
                    close
                    if self.random() < 0.98
                    else self.choice([0.0, -5.0, close * 1.2])
                )
                open_price, high, low, _, volume = self.values()
                partition_date = (
                    time.date() if self.random() < 0.98 else date(2026, 6, 10)
                )
                rows.append(
                    (
                        *asset,
                        time,
                        open_price,
                        high,
                        low,
                        close,
                        volume,
                        partition_date,
                        time.hour,
                        self.usually(time),
                    )
                )
        return rows

    def history(self, lake_rows: list[tuple]) -> list[tuple]:
        rows = [
            row
            for row in lake_rows
            if row[8].day == 12 and row[6] > 0 and (row[7] or 0) >= 0
        ]
        rows += [
            self.usually(row, (*row[:7], 1, *row[8:]))
            for row in lake_rows
            if row[8].day == 15 and self.random() < 0.9
        ]
        for _ in range(40):
            asset_type, code, time = self.recent_key()
            partition_date = self.usually(time.date(), date(2026, 6, 16))
            key = asset_type, self.usually(code), self.usually(time, None, at("13:55"))
            rows += [
                (
                    *key,
                    *self.values(math.nan),
                    partition_date,
                    time.hour,
                    self.usually(time),
                )
            ] * self.usually(1, 2)
        return rows

    def bands(self) -> list[tuple]:
        times = [
            at(time)
            for time in (
                "11 13:30",
                "11 23:59",
                "12 10:00",
                "15 14:30",
                "14:00",
                "15:20",
            )
        ]
        bounds = [
            (99.5, 100.5),
            (100.0, 100.0),
            (101.0, 103.0),
            (97.0, 99.0),
            (102.0, 98.0),
            (None, 101.0),
        ]
        return self.numbered(
            [
                (*self.choice(ASSETS), self.choice(times), *self.choice(bounds))
                for _ in range(70)
            ]
        )

    def events(self) -> list[tuple]:
        rows = []
        for signal_index in range(150):
            position_key = self.choice([1, 1, 2, 3]), *self.choice(ASSETS[:3] + ASSETS)
            sent_at = at(
                self.choice(
                    ["11 13:00", "11 14:55", "11 23:55", "13 10:00", "15 14:20"]
                )
            )
            side = self.choice(["BUY", "SELL"])
            for kind in [
                "signal",
                *self.choices(
                    ["fill"] * 6 + ["signal", "cancel", "reject"], k=self.randrange(4)
                ),
            ]:
                event_time = sent_at + _minutes(self.choice([0, 0, 0.01, 5, 6, 65]))
                amounts = self.usually(self.randint(1, 4), None, 0, -1), self.usually(
                    self.randint(98, 102), None, 0
                )
                signal_id = self.usually(signal_index, -1)
                event_side = self.usually(side, "buy", None)
                rows.append(
                    (signal_id, kind, *position_key, event_side, event_time, *amounts)
                )
        return self.redelivered(self.numbered(rows))

    def balances(self) -> list[tuple]:
        times = [at(time) for time in ("1 09:00", "11 13:00", "11 14:55", "13 10:05")]
        amounts = [None, 0, -900, 400, 2000, 5_000_000]
        rows = [
            (
                self.choice([1, 2, 4]),
                "deposit",
                self.choice(times),
                self.choice(amounts),
            )
            for _ in range(16)
        ]
        return self.redelivered(self.numbered(rows))

    def document(self, entity_id: str) -> str | None:
        asset_type, code = self.choice(ASSETS)
        details = {
            "members": [*self.choices(CODES, k=6), None, 1],
            "note": "메모",
            "size": -2.5,
            "on": True,
            "no": None,
        }
        fields = {
            "id": entity_id,
            "source": self.usually("a_b", "/|", " a|b "),
            "name": self.choice(["one", "o/ne", "tw:o\\"]),
            "description": self.choice(["", "text"]),
            "number": "007",
            "ticker": self.usually(code, f" {code}"),
            "type": asset_type,
            "created_datetime": self.usually(self.choice(TIME_TEXTS), *INVALID_TIMES),
            "details": self.usually(
                details,
                json.dumps(details),
                f" {json.dumps(details)}",
                "{no",
                {"a": {"b": 1}},
            ),
        }
        sampled_fields = {
            key: value for key, value in fields.items() if self.random() < 0.97
        }
        text = json.dumps(
            sampled_fields
            | self.usually({}, {"name": None}, {"description": 5}, {"source": ["x"]})
        )
        return self.usually(text, None, "", "{}", "[1]", text[:-1], '{"name": "one"}')

    def changes(self) -> list[tuple]:
        rows = []
        for _ in range(400):
            entity_kind = self.choice(["account", "asset", "sector", "index", "theme"])
            entity_id = self.choice("abcAB")
            change_kind = self.usually(
                self.choice(["create", "upsert", "upsert", "update", "delete"]), "merge"
            )
            doc = None if change_kind == "delete" else self.document(entity_id)
            rows.append(
                (entity_kind, self.usually(entity_id), change_kind, at("10:00"), doc)
            )
        return self.numbered(rows, step=3000)
