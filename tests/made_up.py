"""Small test datasets. All user agents, addresses and malformed files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from devicebook.schema import ATTRIBUTES, FLAGS, LOOKUP_COLUMNS

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us")
_PARSER_TEXT_FIELDS = (
    "browser_family",
    "browser_version",
    "os_family",
    "os_version",
    "brand",
    "model",
)
_PARSER_FLAG_FIELDS = ("is_mobile", "is_tablet", "is_pc", "is_touch_capable", "is_bot")
_COLUMNS = {
    "page_hits": {
        **dict.fromkeys(("hit_id", "visitor_id", "account_id"), _ID),
        "user_agent": _TEXT,
        **dict.fromkeys(("event_ts", "received_at"), _TIME),
        "partition_date": pa.date32(),
        **dict.fromkeys(("ip_address", "page_path", "referrer_host"), _TEXT),
    },
    "tracked_actions": {
        **dict.fromkeys(("action_id", "visitor_id", "account_id"), _ID),
        "action_name": _TEXT,
        "context": pa.struct(dict.fromkeys(("agent", "ip", "library"), _TEXT)),
        **dict.fromkeys(("occurred_at", "received_at"), _TIME),
        "revenue": pa.decimal128(12, 2),
    },
    "agent_lookup": {
        **dict.fromkeys(LOOKUP_COLUMNS, _TEXT),
        **dict.fromkeys(FLAGS, _FLAG),
        "last_seen_timestamp": _TIME,
    },
    "agent_rules": {
        "rule_id": _ID,
        "kind": _TEXT,
        "priority": pa.int32(),
        "pattern": _TEXT,
        "label": _TEXT,
    },
    "parser_records": {
        **dict.fromkeys(("user_agent", *_PARSER_TEXT_FIELDS), _TEXT),
        **dict.fromkeys(_PARSER_FLAG_FIELDS, _FLAG),
    },
    "staged_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "uploaded_at": _TIME,
        "content": _TEXT,
    },
    "agent_reviews": {
        "review_id": _ID,
        "user_agent": _TEXT,
        "reviewed_at": _TIME,
        "bot_label": _FLAG,
        "category_label": _TEXT,
    },
    "run_triggers": {"message_id": _ID, "published_at": _TIME},
}

# Daylight saving time starts on the second day in the test session's time zone.
START = datetime(2025, 3, 8)
TICK = timedelta(microseconds=1)

RULES = [
    dict(zip(_COLUMNS["agent_rules"], rule))
    for rule in [
        (1, "browser", 20, r"Wren/([0-9.]+)", "Wren"),
        (2, "browser", 10, r"Lark/([0-9_]+)?", 'Lark\'s "own" \\ ${browser}'),
        (3, "browser", 20, r"Wren/(2)", "Shadowed Wren"),
        (4, "browser", 30, r"^Seekbot", " "),
        (5, "browser", 40, r"Never/(\d+)", "Never"),
        (6, "os", 10, r"Fen OS ([0-9_]+)", "Fen"),
        (7, "os", 20, r"Moor(?: (\d+))?", "Moor"),
        (8, "device", 10, r"; (Slab_\d+)", "Slabs"),
        (9, "device", 20, r"Moor \d+; ([^;)]*)", None),
        (10, "mobile", 10, r"Phone", None),
        (11, "tablet", 10, r"Slab", None),
        (12, "pc", 10, r"Moor", None),
        (13, "touch", 10, r"Phone|Slab", None),
        (14, "bot", 10, r"[Bb]ot/", None),
        (15, "bot", 20, r"Seek", None),
        (16, "engine", 10, r"Wren", "Has no effect"),
    ]
]

BLANK_AGENTS = [None, "", " \t", "\u00a0", "\u3000\n"]
EDGE_CASE_AGENTS = [
    "Unknown",
    "None",
    "null",
    "-",
    '""',
    '"Wren/1.0 (Moor 7)"',
    " wren/1.0  (moor 7) ",
    "Wren/1.0+(Moor+7)",
    'say "hi", \\ there\r\nWren/3\n',
    "Lark/ (never closed Wren/1 Wren/2",
    "ÉCLAIR/1 \uffee",
    "éclair/1 \U0001f600",
    "Seekbot/2 (Phone; Fen OS 17_10)",
    "Seekbot/3",
    "Wren/4 " + "long/1 (x) " * 400,
]
TYPICAL_AGENTS = [
    f"{browser} ({platform})"
    for browser in (
        "Wren/1.0",
        "Wren/2.5",
        "Lark/9_1",
        "Finch/3 Kit/1",
        "Crake/7 Kit/1",
        "Finch/3 Crake/8",
    )
    for platform in ("Moor 7", "Moor 8; Box", "Phone; Fen OS 17_9", "Fen OS 16; Slab_3")
]

HEADER = ",".join(LOOKUP_COLUMNS)


def csv_record(
    agent: str = "Wren/1",
    flag: str = "True",
    time: str = "2025-01-09 23:35:51.661000+00:00",
) -> str:
    return f"{agent},Wren,17.10,Moor,-7,,None,{flag},False,Desktop,{time}"


STAGED_CONTENTS = [
    None,
    None,
    "",
    "\n\r\n",
    HEADER,
    f"{HEADER}\n",
    f"{HEADER}\n{csv_record()}\n",
    f"{HEADER}\n{csv_record()}\n",
    f"\n{HEADER}\r\n\r\n{csv_record()}\r\n{csv_record()}",
    *[
        f"{HEADER}\n{csv_record(agent)}\n"
        for agent in (
            '"a,""b""\r\n\nc"',
            '""',
            '""""',
            " padded\r ",
            '"open',
            'in"side',
            '"closed"x',
            ' "late"',
            "a,b",
        )
    ],
    *[
        f"{HEADER}\n{csv_record()}\n{csv_record(flag=flag)}\n"
        for flag in ("", '"False"', "true", " True", "1")
    ],
    *[
        f"{HEADER}\n{csv_record(time=time)}"
        for time in (
            "",
            "2024-02-29 00:00:00+00:00",
            "2025-03-09 02:30:00+00:00",
            "2025-02-29 00:00:00+00:00",
            "2025-01-01 24:00:00+00:00",
            "2025-01-01 10:00:00.5+00:00",
            "2025-01-01 10:00:00+01:00",
            '"2025-01-01 10:00:00+00:00\n"',
        )
    ],
    f'{HEADER}\n""\n{csv_record(flag="maybe")}',
    f"a,b\n{csv_record()}\n",
    'n,,"x""y",f\n1,-2.50,3.,007\n,4,.5,"1\n"\n',
    "\n".join(
        [HEADER, *[csv_record(f'"agent, number {number}"') for number in range(3_000)]]
    ),
]


def hit(
    hit_id: int, agent: str | None, time: datetime | None, **overrides: object
) -> dict:
    """Build a page hit row. By default it has no arrival delay and is partitioned by its event date."""
    received_at = time or START
    row = {
        "hit_id": hit_id,
        "user_agent": agent,
        "event_ts": time,
        "received_at": received_at,
    }
    return {**row, "partition_date": received_at.date(), **overrides}


def entry(agent: str | None, time: datetime | None, **attributes: object) -> dict:
    return {"user_agent": agent, "last_seen_timestamp": time, **attributes}


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_COLUMNS[table_name])), path)


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for table_name in _COLUMNS:
        write_parquet_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, hot keys and timestamps on or adjacent to boundaries."""
    rng = random.Random(seed)
    agents = BLANK_AGENTS + EDGE_CASE_AGENTS + TYPICAL_AGENTS
    return {
        "page_hits": _generate_hits(rng, agents),
        "tracked_actions": _generate_actions(rng, [*agents, "Shop app/1"]),
        "agent_lookup": _generate_lookup(rng, [*agents, "Retired/1", "Retired/2"]),
        "agent_rules": RULES,
        "parser_records": [
            {
                "user_agent": rng.choice([*agents, "Elsewhere/1"]),
                **{
                    name: rng.choice(
                        [None, "", "\u2003", " padded ", "None", "nan", "Wren"]
                    )
                    for name in _PARSER_TEXT_FIELDS
                },
                **{
                    name: rng.choice([None, False, False, True])
                    for name in _PARSER_FLAG_FIELDS
                },
            }
            for _ in range(80)
        ],
        "staged_files": [
            {
                "file_id": 100 - i,
                "file_name": "batch.csv",
                "uploaded_at": START,
                "content": content,
            }
            for i, content in enumerate(STAGED_CONTENTS)
        ],
        "agent_reviews": [
            {
                "review_id": review_id,
                "user_agent": rng.choice(agents[1::2]),
                "reviewed_at": datetime(2025, 3, rng.choice([20, 22, 22, 24])),
                "bot_label": rng.choice([None, False, True]),
                "category_label": rng.choice(
                    [None, "Mobile", "Desktop", "Bot", "mobile"]
                ),
            }
            for review_id in range(40)
        ],
        "run_triggers": [
            {"message_id": hours, "published_at": START + timedelta(hours=hours)}
            for hours in (30, -5, 1, 1, 3, 200)
        ],
    }


def _random_timestamp(rng: random.Random, days: int) -> datetime:
    return (
        START
        + timedelta(minutes=30 * rng.randrange(48 * days))
        + rng.choice([-1, 0, 0, 1]) * TICK
    )


def _skewed_choice(rng: random.Random, hot_value: object, other_values: list) -> object:
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _with_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Add exact duplicates, plus retries that reuse an ID with a different payload and a later arrival time."""
    retries = [
        {
            **rng.choice(rows),
            id_column: row[id_column],
            "received_at": row["received_at"] + timedelta(hours=13),
        }
        for row in rng.sample(rows, 30)
    ]
    rows = rows + retries + rng.sample(rows, 20) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _generate_hits(rng: random.Random, agents: list) -> list[dict]:
    hour, day = timedelta(hours=1), timedelta(days=1)
    clock_skews = [0 * day] * 12 + [
        hour,
        hour + TICK,
        -day,
        -day - TICK,
        -30 * day,
        -30 * day - TICK,
        -20_156 * day,
    ]
    rows = []
    for i in range(900):
        received_at = _random_timestamp(rng, rng.choice([2, 10]))
        rows.append(
            hit(
                i,
                _skewed_choice(
                    rng,
                    TYPICAL_AGENTS[0],
                    [*agents, f"Rare/{i}", f"Rare/{i} a b c d e f g h i j k l"],
                ),
                None if rng.random() < 0.05 else received_at + rng.choice(clock_skews),
                received_at=received_at,
                partition_date=rng.choice(
                    [received_at.date()] * 8 + [None, (received_at - 3 * day).date()]
                ),
                visitor_id=_skewed_choice(rng, 1, [None, *range(2, 60)]),
                account_id=rng.randrange(40) if rng.random() < 0.06 else None,
                ip_address=rng.choice([None, "192.0.2.1", "2001:db8::1"]),
                page_path=rng.choice([None, "", "/", "/a", "/A", "/product/1"]),
                referrer_host=rng.choice([None, "shop.example"]),
            )
        )
    # Bursts across a 15-minute boundary: 30 hits in just under a minute, and 30 spanning exactly a minute.
    for visitor_id, last_offset in (
        (70, timedelta(seconds=60) - TICK),
        (71, timedelta(seconds=60)),
    ):
        for offset in [timedelta(seconds=2 * (step // 2 * 2)) for step in range(29)] + [
            last_offset
        ]:
            rows.append(
                hit(
                    len(rows),
                    "Hasty/1",
                    START + timedelta(seconds=870) + offset,
                    visitor_id=visitor_id,
                )
            )
    for i in range(12):
        agent = f"Mask/{i}" if i else TYPICAL_AGENTS[0]
        rows.append(
            hit(
                len(rows),
                agent,
                START + timedelta(hours=26, minutes=5 * i),
                ip_address="192.0.2.9",
            )
        )
    rows.append(hit(len(rows), "Timeless/1", None, partition_date=None))
    return _with_duplicates(rng, rows, "hit_id")


def _generate_actions(rng: random.Random, agents: list) -> list[dict]:
    action_names = [
        "product_viewed",
        "cart_added",
        "checkout_started",
        "order_completed",
    ] * 3 + ["Cart_Added", None]
    rows = []
    for action_id in range(600):
        timestamp = rng.choice(
            [
                _random_timestamp(rng, 10),
                START + timedelta(days=rng.choice([0, 7])) + rng.randrange(2) * TICK,
            ]
        )
        rows.append(
            {
                "action_id": action_id,
                "visitor_id": _skewed_choice(
                    rng, 1, [None, *range(2, 50), *range(80, 84)]
                ),
                "account_id": rng.randrange(30, 60) if rng.random() < 0.05 else None,
                "action_name": rng.choice(action_names),
                "context": _skewed_choice(
                    rng, None, [{"agent": agent} for agent in agents]
                ),
                "occurred_at": None if rng.random() < 0.05 else timestamp,
                "received_at": timestamp,
                "revenue": rng.choice([None, Decimal("12.30"), Decimal("-5.00")]),
            }
        )
    return _with_duplicates(rng, rows, "action_id")


def _generate_lookup(rng: random.Random, agents: list) -> list[dict]:
    versions = [
        "13",
        "13.0",
        "17.9",
        "17.10",
        "007.1.2",
        "1.2.3.4",
        "1234567890",
        "9\n",
        "9.x",
    ]
    choices = {
        "device_browser": ["Wren", "Wren", "Lark", "wren"],
        "device_browser_version": versions,
        "device_os": ["Moor", "Fen"],
        "device_os_version": versions,
        "device_brand": ["Slabs", "Slabs", "Boxes", "Unknown"],
        "device_model": [*"ABCDEFGH", "Unknown"],
        "device_is_touch_capable": [False, True],
        "is_bot": [False, False, True],
        "device_category": ["Mobile", "Tablet", "Desktop", "Bot", "Unknown", "mobile"],
    }
    timestamps = [
        None,
        datetime(2024, 5, 1),
        datetime(2025, 2, 1),
        START + timedelta(days=4, hours=5),
    ]
    known_agents = [agent for i, agent in enumerate(agents) if i % 5 != 3] + [
        "Rare/0 a b c d e f g h i j k l"
    ]
    rows = []
    for agent in (
        known_agents + rng.choices(known_agents, k=30) + [TYPICAL_AGENTS[0]] * 25
    ):
        missing_values = {
            name: [None] if name in FLAGS else [None, " "] for name in ATTRIBUTES
        }
        attributes = {
            name: rng.choice(
                choices[name] if rng.random() < 0.85 else missing_values[name]
            )
            for name in ATTRIBUTES
        }
        rows.append(entry(agent, rng.choice(timestamps), **attributes))
    return rows + rng.sample(rows, 8)
