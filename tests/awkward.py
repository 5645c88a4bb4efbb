"""Generate small edge-case test tables. All values, including malformed ones, are synthetic.

Values are sampled from short lists so that nulls, ties, duplicates and boundaries often co-occur.
"""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickmill import schemas

NAN, INFINITY = float("nan"), float("inf")
FILES_PER_TABLE = 3

# The full-width letter sorts before the emoji in UTF-8 byte order, but after it in UTF-16.
SESSION_IDS = [None, "", " ", "A", "a", "ｚ", "😀", *(f"s{n:02}" for n in range(45))]
USER_IDS = [
    "",
    " 7",
    "07",
    "7.0",
    "guest",
    "fake_id_1_2024-02-26",
    *map(str, range(1, 25)),
]
SEQUENCE_NUMBERS = [
    None,
    -(2**31),
    -1,
    0,
    65535,
    65536,
    200_000,
    2**31 - 1,
    *[1, 2, 3, 4, 5, 6] * 4,
]
SOURCES = [None, "", "organic", "Email ", *schemas.TRAFFIC_SOURCES * 4]
TYPES = [
    None,
    "",
    "Cart",
    "cart ",
    "a/b=c",
    "007",
    "é%20",
    "x" * 300,
    *schemas.EVENT_TYPES * 6,
]
URIS = [
    None,
    "",
    "?",
    "/",
    "/cart",
    "/purchase",
    "/purchase?x=1",
    "/product/01",
    "/product/1/",
]
URIS += ["/product/1", "/product/1?a?b", "/product/2", "/product/-3", "/product/999"]
LOCATIONS = [None, "", "Ål", "ål", "A, B"]
POSTAL_CODES = [None, "007", "7"]
STATUSES = [None, "cancelled", "Cancelled ", *schemas.ORDER_STATUSES * 2]
AMOUNTS = [None, NAN, INFINITY, -INFINITY, 0.0, -2.5, 0.1, 19.99, 250.0, 7.25, 64.0]

BATCH_DATES = [
    date(2024, 1, 15),
    date(2024, 1, 22),
    date(2024, 2, 18),
    date(2024, 2, 19),
]
DAY_WITHOUT_ANONYMOUS = date(2024, 1, 23)
DAY_WITHOUT_USERS = date(2024, 1, 31)
DAY_WITHOUT_VALID_ROWS = date(2024, 2, 25)

BASE_DATES = [
    "1969-12-31",
    "2022-12-25",
    "2023-12-19",
    "2024-01-22",
    "2024-01-29",
    "2024-02-12",
]
BASE_DATES += ["2024-02-26"]
OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, -1e-6, 0.5, 59, 60, 60.000001, 3600, -7200)
]


def write_edge_case_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all tables to ``output_dir``. If ``empty`` is set, write only their schemas."""
    rng = Random(seed)
    tables = {
        "web_events": _generate_events(rng),
        "store_users": _generate_users(rng),
        "store_products": _generate_products(rng),
        "store_orders": _to_arrow_table(
            [_generate_order(rng, n) for n in range(1, 150)], schemas.ORDER
        ),
        "store_order_items": _generate_order_items(rng),
        "order_updates": _changes(rng),
        "landing_lines": _generate_landing_lines(rng),
        "export_lines": _generate_export_lines(rng),
    }
    for name, table in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        rows_per_file = 0 if empty else len(table) // FILES_PER_TABLE + 1
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


def _to_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _random_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.15:
        return None
    midnight = datetime.fromisoformat(rng.choice(BASE_DATES)).replace(
        tzinfo=timezone.utc
    )
    return midnight + rng.choice(OFFSETS)


def _generate_event(rng: Random) -> dict:
    choice = rng.choice
    session_index = rng.randrange(len(SESSION_IDS))
    anonymous_rate = [0.5, 0.0, 1.0, 1.0][session_index % 4]
    default_user_id = USER_IDS[session_index % len(USER_IDS)]
    return {
        "id": choice([None, -1, 2**63 - 1, *[rng.randrange(700)] * 30]),
        "user_id": (
            None
            if rng.random() < anonymous_rate
            else choice([default_user_id] * 7 + ["1"])
        ),
        "sequence_number": choice(SEQUENCE_NUMBERS),
        "session_id": SESSION_IDS[session_index],
        "created_at": _random_timestamp(rng),
        "ip_address": choice(
            [None, "gateway", f"home{session_index // 2}", f"home{session_index // 2}"]
        ),
        "city": choice(LOCATIONS),
        "state": choice(LOCATIONS[:3]),
        "postal_code": choice(POSTAL_CODES),
        "browser": choice([None, "", "One", "Two"]),
        "traffic_source": choice(SOURCES),
        "uri": choice(URIS),
        "event_type": choice(TYPES),
        "batch_date": choice(BATCH_DATES),
    }


def _generate_events(rng: Random) -> pa.Table:
    def generate_rows(count: int, **overrides) -> list[dict]:
        return [_generate_event(rng) | overrides for _ in range(count)]

    rows = generate_rows(700) + generate_rows(
        60, batch_date=DAY_WITHOUT_USERS, user_id=None
    )
    rows += generate_rows(
        10, batch_date=DAY_WITHOUT_VALID_ROWS, user_id=None, event_type="error"
    )
    for event_type in [*TYPES[:9], "__HIVE_DEFAULT_PARTITION__"]:
        rows += (
            generate_rows(
                1, batch_date=DAY_WITHOUT_ANONYMOUS, user_id="2", event_type=event_type
            )
            * 2
        )
    rows += generate_rows(
        1, id=5, user_id=None, session_id="s07", event_type="cart"
    ) * (len(rows) // 2)
    rng.shuffle(rows)
    return _to_arrow_table(rows, schemas.DELIVERED_EVENT_SCHEMA)


def _generate_users(rng: Random) -> pa.Table:
    choice = rng.choice
    emails = [
        None,
        "",
        "  ",
        "a@b.example",
        " A@B.example ",
        "Ж@b.example",
        "ж@b.example",
    ]
    points = [None, "", "POINT(180 -90)", "POINT(180.0005 -90)", "POINT(180.002 -90)"]
    points += [
        "POINT(-90 180)",
        "POINT(1.8e2 -90)",
        "POINT(180  -90)",
        "POINT(180 -90)\n",
    ]
    rows = [
        {
            "id": n,
            "email": choice([choice(emails), f"user{n}@b.example"]),
            "age": choice([None, 0, 1, 35, 120, 121]),
            "gender": choice([None, "f", "F", "M"]),
            "state": choice(LOCATIONS[:3]),
            "postal_code": choice(POSTAL_CODES),
            "city": choice(LOCATIONS),
            "country": choice(LOCATIONS),
            "latitude": choice([None, NAN, 90.5, *[-90.0] * 9]),
            "longitude": choice([None, -INFINITY, *[180.0] * 9]),
            "traffic_source": choice(SOURCES),
            "created_at": _random_timestamp(rng),
            "user_geom": choice(points),
        }
        for n in [*range(1, 20), *range(100, 150)]
    ]
    table = pa.Table.from_pylist(rows)
    return table.set_column(2, "age", table["age"].cast(pa.int32()))


def _generate_products(rng: Random) -> pa.Table:
    texts = [None, "", " ", "Suli", "Coats"]
    return pa.Table.from_pylist(
        [
            {
                "id": n,
                "cost": rng.choice(AMOUNTS),
                **{name: rng.choice(texts) for name in ("category", "name", "brand")},
                "retail_price": rng.choice(AMOUNTS),
                **{name: rng.choice(texts) for name in ("department", "sku")},
                "distribution_center_id": rng.choice([None, 1, 2]),
            }
            for n in range(-3, 15)
        ]
    )


def _generate_order(rng: Random, order_id: int | None) -> dict:
    return {
        "order_id": order_id,
        "user_id": rng.choice(
            [None, 999, 1, 1, 1, rng.randrange(25), rng.randrange(25)]
        ),
        "status": rng.choice(STATUSES),
        "gender": rng.choice([None, "f", "F", "M"]),
        **{f"{stage}_at": _random_timestamp(rng) for stage in schemas.ORDER_STAGES},
        "num_of_item": rng.choice([None, -1, 0, 1, 1, 2, 2, 1000, 1001]),
    }


def _generate_order_items(rng: Random) -> pa.Table:
    rows = [
        _generate_order(rng, rng.choice([None, 1, 1, *[rng.randrange(170)] * 4]))
        | {
            "id": n,
            "product_id": rng.choice([None, 999, 1, 1, rng.randrange(-3, 10)]),
            "sale_price": rng.choice(AMOUNTS),
        }
        for n in range(400)
    ]
    return _to_arrow_table(rows, schemas.ORDER_ITEM_SCHEMA)


def _changes(rng: Random) -> pa.Table:
    base_time = datetime(2024, 2, 26, tzinfo=timezone.utc)
    rows = [
        _generate_order(rng, rng.choice([1, rng.randrange(120, 180)]))
        | {"change_id": n, "changed_at": base_time + rng.choice(OFFSETS)}
        for n in range(150)
    ]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return _to_arrow_table(rows, schemas.ORDER_CHANGE_SCHEMA)


INTEGER_STRINGS = ["", '""', "007", "-5", " 5", "5.0", "two", "3000000000", "9" * 20]
TIMESTAMP_STRINGS = [
    "",
    "2024",
    "10:15:00",
    "29/02/2024 10:15",
    "2023-02-29 10:15:00 UTC",
]
TIMESTAMP_STRINGS += [
    "2024-02-29 10:15:00 UTC",
    "2024-02-29T10:15:00Z",
    "2024-02-29T23:59:59Z",
] * 4


def _generate_csv_line(rng: Random, values: list) -> str:
    fields = [
        "" if v is None else f'"{v}"' if "," in str(v) else str(v) for v in values
    ]
    field_count = rng.choice([1, 4, len(fields) + 2, *[len(fields)] * 20])
    return ",".join([*fields, "surplus", ""][:field_count])


def _to_line_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_landing_lines(rng: Random) -> pa.Table:
    header = ",".join(schemas.EVENT_COLUMNS)

    def generate_lines(count: int, **overrides) -> list[str]:
        lines = []
        for _ in range(count):
            event = (
                _generate_event(rng)
                | {"created_at": rng.choice(TIMESTAMP_STRINGS)}
                | overrides
            )
            for name in ("id", "sequence_number"):
                event[name] = rng.choice(
                    [rng.choice(INTEGER_STRINGS), *[event[name]] * 4]
                )
            lines.append(
                _generate_csv_line(rng, [event[name] for name in schemas.EVENT_COLUMNS])
            )
        return lines

    known_user_line = f"1,2,1,s,,,,,,,Email,/,{'x' * 300}"
    files = {
        "2024-02-26/events_header_only.csv": [header],
        "2024-02-27/events_.csv": [header.upper(), known_user_line, known_user_line],
        "2024-02-29/events_0.csv": [
            header,
            *generate_lines(120),
            "",
            header,
            *generate_lines(1) * 3,
        ],
        "2024-02-29/events_a b+c%20é.csv": [f"{header},consent", *generate_lines(40)],
        "2024-02-29/events_a~piece1.csv": [
            "",
            *generate_lines(60),
            "  ",
            *generate_lines(1),
        ],
        "2024-02-28/events_a~piece1.csv": [*[" "] * 55, header, *generate_lines(3)],
        "2024-02-29/events_late.csv": [
            header.removesuffix(",event_type"),
            *generate_lines(40),
        ],
        "2024-02-29/Events_0.csv": [header, *generate_lines(2)],
        "2024-02-29/events_0.csv.tmp": [header, *generate_lines(2)],
        "2024-02-29/old/events_0.csv": [header, *generate_lines(2)],
        "2024-02-29/events_folder.csv/events_0.csv": [header, *generate_lines(2)],
        "2024-03-01/events_late.csv": [
            f'"id"{header[2:]}',
            *generate_lines(30, user_id=None),
        ],
        "2024-03-02/other_0.csv": [header, *generate_lines(2)],
        "yesterday/events_0.csv": [header, *generate_lines(2)],
    }
    rows = _to_line_records(
        {f"events_input/{path}": lines for path, lines in files.items()}
    )
    for row in rows:
        batch_date = row["path"].split("/")[1].replace("yesterday", "2024-02-26")
        deadline = datetime.fromisoformat(f"{batch_date}T00:13:00+00:00") + timedelta(
            days=1
        )
        is_late = "late" in row["path"] and row["line_no"] == 2
        row["landed_at"] = deadline + timedelta(microseconds=is_late)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows)


def _generate_export_lines(rng: Random) -> pa.Table:
    choice = rng.choice

    def generate_item_line() -> str:
        ids = [choice([choice(INTEGER_STRINGS), 1, 2]) for _ in range(5)]
        price = choice(["", "free", "$5", "NaN", "5f", "-2.50", "0.1", "7"])
        return _generate_csv_line(
            rng, [*ids, choice(STATUSES), *rng.choices(TIMESTAMP_STRINGS, k=4), price]
        )

    users_header = "id,postal.code,city,flag,nothing"
    files = {
        "users/a.csv": [users_header, '1,007,"A, B",true,', "", '2,12,,false,""'],
        "users/b.csv": [users_header, "3,12d", "3,12d", "  "],
        "orders/a.csv": [
            "id,huge,delivered_at,mixed,shipped_at,returned_at",
            f"007,{'9' * 20},2024-02-29T10:15:00Z,2024",
            "3000000000,1,2024-02-29 10:15:00 UTC,2024-02-29T10:15:00Z",
        ],
        "products/a.csv": ["id,cost,brand", "1,2,Acme", "2,"],
        "products/b.csv": ["id,cost,brand", "3,-2.5"],
        "products/c.csv": ["id,cost,brand"],
        "order_items/_b.csv": ["", generate_item_line(), " "],
        "order_items/a.csv": [
            "any,header",
            *(generate_item_line() for _ in range(80)),
            "",
        ],
    }
    return pa.Table.from_pylist(
        _to_line_records({f"tables/{path}": lines for path, lines in files.items()})
    )
