"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, time, timedelta, timezone
from pathlib import Path

from candlemill.schemas import HISTORY_COLUMNS, PRICE_FIELDS, PRICE_COLUMNS
from candlemill.sources.tables import SCHEMAS, table_path
from tests.building import (
    add_parquet_file,
    timestamp_at,
    make_price_fields,
    make_message,
    weekdays,
)

NAN, INF = float("nan"), float("inf")

# The last two symbols sort differently in code point order and UTF-16 order.
SYMBOLS = ["AAA", "AAA ", " AAA", "aaa", "", 'Q"U,O\\TE', "\uff21", "\U0001f4c8"]

FAULTS = [
    *[{name: None} for name in PRICE_FIELDS.names],
    *[
        {name: value}
        for name in PRICE_COLUMNS
        for value in (NAN, INF, -INF, 1e11, -1e11, 0.0, -0.0, -2.5)
    ],
    *[{"volume": volume} for volume in (0, -1, 2**40)],
    *[
        {"date": text}
        for text in (
            "2024",
            "2024-02-30",
            "05/07/2024",
            "2024-03-05x",
            "\t2024-03-05",
            "",
            "0000-01-01",
        )
    ],
    *[
        {"date": text}
        for text in (
            " 2024-3-5 ",
            "2024-03-05T99",
            "2024-03-05 noon",
            "2024-03-09",
            "2031-01-06",
        )
    ],
    *[
        {"processed_at": text}
        for text in ("", "2024-02-30T00:00:00+00:00", "2024-03-05T21:14:07.1+00:00")
    ],
]
CELLS = [
    "",
    None,
    " ",
    "--",
    "1,5",
    "1.5d",
    "0x10",
    "1_000",
    " 7 ",
    "+.5",
    "5.",
    "1E3",
    "nan",
    "-NaN",
    "-inf",
    "1e30",
]
ERRORS = [
    "bad_symbol",
    "bad_symbol ",
    "bad_number:open",
    "bad_number:",
    "missing_field:a:\nb",
    "timed\nout",
    "",
    None,
]


def write_input_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all seven input tables. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        add_parquet_file(Path(table_path(data_dir, name)), schema, tables.get(name, []))
    return str(data_dir)


def _generate_bars(rng: random.Random) -> list[dict]:
    """Generate two years of daily bars with half-cent ticks, gaps, stock splits and periods of flat prices."""
    days = weekdays(480)
    market_returns = [rng.gauss(0, 0.015) for _ in days]
    bars = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        close = 20.0 * (symbol_index + 1)
        for day_index, day in enumerate(days[: 480 - 55 * symbol_index]):
            open_price = close / (2 if day_index == 70 + symbol_index else 1)
            if not 100 <= day_index < 100 + 12 * symbol_index:
                close = (
                    round(
                        open_price
                        * (1 + market_returns[day_index] + rng.gauss(0, 0.02))
                        * 200
                    )
                    / 200
                )
            high = max(open_price, close) + 0.005 * rng.randrange(9)
            low = min(open_price, close) - 0.005 * rng.randrange(9)
            if rng.random() > 0.04 and not (symbol_index == 1 and day.month == 5):
                prices = {"open": open_price, "high": high, "low": low, "close": close}
                bars.append(
                    make_price_fields(
                        symbol=symbol,
                        date=str(day),
                        volume=int(rng.lognormvariate(8, 0.7)),
                        **prices,
                    )
                )
    return bars


def _generate_bronze_rows(bars: list[dict], rng: random.Random) -> list[dict]:
    huge_bar = make_price_fields(
        symbol="HUGE", high=9.9e10, low=-9.9e10, close=9.87654321005e10
    )
    extreme_bars = [
        huge_bar | {"date": f"2024-01-0{day}", "volume": 2**63 - day}
        for day in (2, 3, 4)
    ]
    extreme_bars += [
        make_price_fields(symbol="SLIP", high=9.0, low=11.0, open=1.0),
        make_price_fields(symbol="SLIP", date="2024-01-03", close=110.0),
    ]
    revisions = [
        bars[0] | {"close": rng.choice([20.0, 20.0, 21.0])} for _ in range(200)
    ]
    faulty_bars = [rng.choice(bars) | fault for fault in FAULTS]
    rows = []
    offsets = [-70_000, 0, 2**16 - 400, 2**36 - 400]
    for payload in [
        *bars,
        *extreme_bars,
        make_price_fields(symbol="TINY", close=0.004),
        *revisions,
        *faulty_bars,
        *rng.sample(bars, 150),
    ]:
        partition = rng.randrange(4)
        offsets[partition] += rng.choices([1, 2, 2**17, 2**40], [400, 8, 1, 1])[0]
        sent_at = _evening_timestamp(payload["date"]) + timedelta(
            days=rng.choice([0, 0, 0, 0, 2, 40])
        )
        rows.append(
            payload
            | {
                "kafka_timestamp": sent_at,
                "msg_partition": partition,
                "msg_offset": offsets[partition],
            }
        )
    rows += rng.sample(rows, 40) + rows[-1:] * 30
    rng.shuffle(rows)
    return rows


def _evening_timestamp(day: str | None) -> datetime:
    try:
        return datetime.combine(datetime.fromisoformat(day), time(21), timezone.utc)
    except (TypeError, ValueError):
        return timestamp_at()


def _generate_price_messages(
    bars: list[dict], bronze_rows: list[dict], rng: random.Random
) -> list[dict]:
    valid_json = json.dumps(make_price_fields())
    resent_bars = rng.choices(bars[::40], k=150)
    schema_mismatches = [
        {"open": "10"},
        {"close": "NaN"},
        {"volume": 5.0},
        {"symbol": 700},
        {"Close": 1},
    ]
    values = [
        *[
            bar | {"close": round(bar["close"] * rng.choice([1, 1, 0.9, 1.1]), 4)}
            for bar in resent_bars
        ],
        *[rng.choice(bars) | fault for fault in FAULTS],
        *[make_price_fields(**overrides) for overrides in schema_mismatches],
        *[
            make_price_fields(symbol="NEW", extra=extra)
            for extra in ([1], {"close": 0}, True, None, "s", '"', 1e30)
        ],
        *[
            None,
            "",
            "null",
            "[1]",
            f"[{valid_json}]",
            valid_json[:-9],
            valid_json + valid_json,
            valid_json + " x",
            f" {valid_json}\n",
            "{}",
        ],
        valid_json.encode().replace(b"AAA", b"\xff"),
    ]
    timestamps = [
        timestamp_at(
            minutes=30 * rng.randrange(400), milliseconds=rng.choice([0, 0, 1])
        )
        for _ in values
    ]
    messages = [
        make_message(2**50 + i, value, timestamps[i], rng.randrange(3))
        for i, value in enumerate(values)
    ]
    bronze_row = next(row for row in bronze_rows if row["symbol"] == "TINY")
    tied_payload = make_price_fields(symbol="TINY", close=7.0)
    return [
        *messages,
        make_message(
            bronze_row["msg_offset"],
            tied_payload,
            bronze_row["kafka_timestamp"],
            bronze_row["msg_partition"],
        ),
    ]


def _generate_raw_history_rows(bars: list[dict], rng: random.Random) -> list[dict]:
    rows = [
        {name: str(bar[name]) for name in HISTORY_COLUMNS}
        for bar in rng.choices(bars[::40], k=120)
    ]
    corrupted_rows = [
        rng.choice(rows) | {name: cell} for name in HISTORY_COLUMNS for cell in CELLS
    ]
    volume_edge_cases = [
        rows[0] | {"volume": cell}
        for cell in ("0.9", "-0.9", "9223372036854775807", "9.2e18")
    ]
    return [
        *rows,
        *corrupted_rows,
        *volume_edge_cases,
        rows[1] | {"symbol": "TWO\nLINES"},
        {name: name for name in HISTORY_COLUMNS},
    ]


def _generate_dead_letters(bars: list[dict], rng: random.Random) -> list[dict]:
    dead_letters = [
        row | {"error": rng.choice(ERRORS), "timestamp": "then"}
        for row in _generate_raw_history_rows(bars, rng)
    ]
    malformed_payloads = [{"symbol": "AAA"}, {}, None, "[]", '{"symbol"', b"\xc3("]
    values = [
        *dead_letters,
        *bars[::400],
        make_price_fields(open=NAN, close=-INF),
        *malformed_payloads,
    ]
    return [
        make_message(2 * i, value, timestamp_at(minutes=30 * rng.randrange(400)))
        for i, value in enumerate(values)
    ]


def _generate_csv_contents() -> list[str | None]:
    header = ",".join(HISTORY_COLUMNS)
    line = "2024-01-02,1,2,0.5,1.5,10.9,AAA"
    lines = [
        line,
        line,
        "",
        " ",
        ",,,,,,",
        line + ",",
        line[:-4],
        '2024-01-02,1,2,0.5,1.5,10,"A,""B"""',
        line + '"x',
    ]
    return [
        *[None, "", "\n\r\n", header, header + "\n", header, ""],
        "\n".join(
            [
                header,
                *lines,
                '2024-01-02,1,2,0.5,1.5,10,"open',
                '"2024-01-02"x,"",2,1,1,1," "',
                header,
            ]
        ),
        "\r\n".join(["", header, *lines, ""]),
        "symbol,volume,close,low,high,open,close,note\nAAA,1,2,3,4,5,bad,hello",
        f"{header.title()}\n{line}",
        f"{header.replace('low', 'lo')}\n{line},surplus",
        f'"date",{header[5:]},error,file_id,source\n{line},mine,99,elsewhere\n{line.replace("1.5", "x")},mine,99,',
    ]
