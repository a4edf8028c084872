"""A small synthetic test archive in which nearly every value is an edge case."""

import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schemas import (
    CUSTOMERS,
    EVENTS,
    MONEY,
    ORDERS,
    PRODUCTS,
    STAGED_ORDER_SCHEMA,
)
from tillhouse.segmentation.features import FEATURES

EDGE_CASE_STRINGS = [
    *[
        " ",
        "card",
        " Card ",
        "CARD",
        "İÉ",
        "a,b",
        ",",
        "#hash",
        "null",
        "NULL",
        "\\N",
        "007",
        "tab\t",
        "x" * 5000,
    ],
    *[
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        ' "a",b ',
        "back\\slash",
        "ends\\",
        '\\"',
        "'single'",
    ],
    *["two\nlines", "\n", "ends\n", "cr\rhere", "\r", "ends\r", "crlf\r\nhere", '"\n"'],
    *["é", "é", "\U0001f600", "～", " ", " ", "﻿mark", "nul\x00byte", "\x00"],
]
_TEXTS = [None, None, "", *EDGE_CASE_STRINGS]
_DAYS = [
    *["2026-03-01"] * 12,
    *[
        "2026-02-28",
        "2026-3-2",
        " 2026-03-04\t",
        "2026-03-01 10:00",
        "2026-03-09T00",
        "2025",
        "2026-02",
        "2026-04-30",
    ],
    *[None, "", "2026-02-30", "01/03/2026", "20260301", "2026-03-01x"],
]
_QUANTITIES = [
    *["1", "2", "3"] * 4,
    "2.0",
    "2.7",
    " 4 ",
    "1e1",
    "+5",
    "0.5",
    "0",
    "-1",
    None,
    "",
    "two",
    "3000000000",
]
_AMOUNTS = [
    *["9.99", "20", "149.5"] * 4,
    "0.00005",
    "1.00495",
    ".5",
    "7.",
    "1e2",
    "0",
    "-3",
    None,
    "",
    "NaN",
    "1,299",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 4),
}


def write_edge_case_archive(output_dir: Path) -> str:
    """Write tables with nulls, duplicates, extreme ids and skew: each id column has a hot key in a third of the rows."""
    rng = random.Random(7)
    choice = rng.choice

    def random_id(count: int, nullable: bool = True) -> int | None:
        candidates = [
            *range(-1, count),
            2**63 - 1,
            -(2**63),
            *[None] * (2 if nullable else 0),
        ]
        return 1 if rng.random() < 1 / 3 else choice(candidates)

    def random_amount() -> Decimal | None:
        typical_amount = Decimal(rng.randrange(10**6)) / 10**4
        return choice(
            [None, Decimal(0), Decimal("-2.5"), Decimal("0.005"), *[typical_amount] * 8]
        )

    def random_date() -> date:
        return date(2026, 3, 20) - timedelta(days=rng.randrange(460))

    def write_table(name: str, columns: dict[str, str], rows: list[tuple]) -> None:
        schema = pa.schema(
            {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        )
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def write_feed(
        feed, file_dates: list[date], rows_per_day: int, make_row, extra_rows=()
    ) -> None:
        rows = [
            (*make_row(), file_date)
            for file_date in file_dates
            for _ in range(rows_per_day)
        ]
        write_table(
            f"raw_{feed.name}",
            {**feed.columns, "file_date": "date"},
            [*rows, *rows[::9], *extra_rows],
        )

    def make_order_row() -> tuple:
        ids = random_id(150), random_id(30), random_id(20)
        return (
            *ids,
            choice(_DAYS),
            choice(_QUANTITIES),
            choice(_AMOUNTS),
            choice([*_AMOUNTS, "10%", " "]),
            choice(_TEXTS),
        )

    def make_customer_row() -> tuple:
        return (
            random_id(40),
            choice(_TEXTS),
            choice([None, -4, 0, 25, 40, 61, 140]),
            choice(_TEXTS),
            choice([None, random_date()]),
        )

    def make_product_row() -> tuple:
        categories = [None, "", "Home", "home", "Home ", 'a,\n"b"']
        price = choice([None, Decimal(5)])
        cost = choice([Decimal(2), random_amount()])
        return (
            random_id(18),
            choice(_TEXTS),
            choice(categories),
            choice(categories),
            price,
            cost,
        )

    def make_event_row() -> tuple:
        timestamps = [
            None,
            datetime(2026, 3, 8, 2, 30),
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            datetime(1, 1, 1),
        ]
        return (
            random_id(120),
            random_id(30),
            random_id(20),
            choice(_TEXTS),
            choice(timestamps),
            choice(_TEXTS),
        )

    def make_fact_history_row(key: tuple) -> tuple:
        amounts = random_amount(), random_amount(), random_amount(), random_amount()
        loaded_at = datetime(2026, 2, 28, 23, 59)
        return (
            *key,
            random_id(20, False),
            random_date(),
            choice([None, 1, 2, 9]),
            *amounts,
            choice(_TEXTS),
            loaded_at,
        )

    march_dates = [date(2026, 3, day) for day in (1, 2, 4, 8, 15)]
    null_order_id_row = (
        None,
        1,
        1,
        "2026-03-05",
        "1",
        "1",
        None,
        None,
        date(2026, 3, 5),
    )
    null_customer_id_row = (
        5,
        None,
        1,
        "2026-03-06",
        "1",
        "1",
        None,
        None,
        date(2026, 3, 6),
    )
    write_feed(
        ORDERS,
        march_dates,
        160,
        make_order_row,
        [null_order_id_row, null_customer_id_row],
    )
    snapshot_dates = [
        date(2025, 6, 1),
        date(2026, 2, 27),
        date(2026, 3, 4),
        date(2026, 3, 15),
        date(2026, 3, 20),
    ]
    write_feed(
        CUSTOMERS,
        snapshot_dates,
        90,
        make_customer_row,
        [(None, "nobody", None, None, None, date(2026, 3, 9))],
    )
    write_feed(
        PRODUCTS,
        snapshot_dates,
        40,
        make_product_row,
        [(*[None] * 6, date(2025, 9, 1))],
    )
    write_feed(EVENTS, march_dates, 60, make_event_row)
    keys = sorted({(random_id(90, False), random_id(30, False)) for _ in range(700)})
    write_table(
        "fact_history",
        STAGED_ORDER_SCHEMA,
        [make_fact_history_row(key) for key in keys],
    )

    model_columns = [
        "feature_mean",
        "feature_scale",
        "center_0",
        "center_1",
        "center_2",
    ]
    model_rows = [
        (
            name,
            position,
            rng.uniform(0, 60),
            rng.uniform(40, 300),
            *(rng.uniform(-1, 1) for _ in range(3)),
        )
        for position, name in enumerate(FEATURES, start=1)
    ]
    model_schema = {
        "feature": "string",
        "feature_pos": "int",
        **dict.fromkeys(model_columns, "double"),
    }
    write_table("segment_model", model_schema, model_rows[::-1])
    columns = {
        "line_id": "bigint",
        **dict.fromkeys(["feed", "file_name", "line"], "string"),
    }
    write_table(
        "feed_lines",
        columns,
        [(line_id, *line) for line_id, line in enumerate(_generate_raw_csv_lines(rng))][
            ::-1
        ],
    )
    return str(output_dir)


def _generate_raw_csv_lines(rng: random.Random) -> Iterator[tuple[str, str, str]]:
    """Yield (feed, file name, line) for CSV files with varied headers. About half of the data lines are malformed."""
    values_by_column = {
        "order_id": [
            *(f"ORD-{number}" for number in range(40)),
            "ord-1",
            " ORD-1",
            "001",
            "1",
            "",
        ],
        "event_id": [*(f"e{number}" for number in range(60)), "E1", ""],
        "product_id": ["SKU-1", "SKU-1", '"SKU-2"', "sku-1", "07", "7", ""],
        "customer_id": [
            "1",
            "2",
            " 3 ",
            "+4",
            "5.0",
            "guest",
            "99999999999999999999",
            "",
        ],
        "order_date": ["2026-03-01", "2026-3-2", '"2026-03-03"', "never"],
        **dict.fromkeys(
            ["quantity", "price", "discount", "cost"],
            ["1", "2", "2.5", '"12,50"', "0", ""],
        ),
    }
    default_values = [
        "card",
        " a ",
        "é",
        '""',
        '"a,b"',
        r'"a\"b\\"',
        r'"a\b"',
        r"a\b",
        '5" voucher',
        ' "x"',
        "#",
        "",
        "\\N",
    ]

    def generate_file(
        feed: str,
        name: str,
        columns: list[str],
        num_lines: int = 40,
        preamble: Sequence[str] = (),
        bom: str = "",
    ):
        header = ",".join(columns)
        yield from ((feed, name, line) for line in (*preamble, bom + header))
        for _ in range(num_lines):
            fields = [
                rng.choice(values_by_column.get(column.strip('"'), default_values))
                for column in columns
            ]
            truncated = fields[: rng.randrange(len(fields))]
            malformed = [
                truncated,
                [*truncated, '"open, quote'],
                [*fields, "", "surplus"],
                [" \t"],
                [header],
                [*fields, "a\rb"],
            ]
            yield feed, name, ",".join(
                rng.choice([fields] * 6 + malformed)
            ) + rng.choice(["", "\r"])

    order_columns, product_columns, event_columns = (
        list(feed.columns) for feed in (ORDERS, PRODUCTS, EVENTS)
    )
    yield from generate_file(
        "orders", "orders_2026-03-01.csv", order_columns, bom="\N{BYTE ORDER MARK}"
    )
    yield from generate_file(
        "orders",
        "orders_2026-03-02.csv",
        order_columns[::-1],
        preamble=["\N{BYTE ORDER MARK}", " \r"],
    )
    quoted_columns = [f'"{name}"' for name in order_columns]
    yield from generate_file(
        "orders",
        "orders_2026-03-03.csv",
        ["", "Price", *quoted_columns, "price", "a.`b"],
    )
    yield from generate_file(
        "orders", "orders_2026-03-04.csv", ["Order_id", *order_columns[1:]]
    )
    yield from generate_file(
        "orders", "orders_2026-03-05.csv", order_columns, num_lines=0
    )
    yield from generate_file("orders", "orders_2026-03-06.csv", [], num_lines=0)
    yield from generate_file(
        "orders", "orders_2026-03-07.csv", [], num_lines=0, preamble=[" "]
    )
    for name in (
        "orders_2026-03-19.csv",
        "orders_2026-02-30.csv",
        "orders_2026-03-01.csv.bak",
    ):
        yield from generate_file("orders", name, order_columns)
    for day in ("01", "15", "16"):
        yield from generate_file(
            "products",
            f"products_2026-03-{day}.csv",
            [*product_columns, "blurb"],
            num_lines=12,
        )
    yield from generate_file(
        "customers", "customers_2026-03-02.csv", list(CUSTOMERS.columns)
    )
    yield from generate_file("events", "events_2026-03-01.csv", event_columns)
    yield from generate_file(
        "events", "events_2026-03-02.csv", ["device", "event_id", "Zone", ""]
    )
    yield from generate_file(
        "events", "late +50% clicks.csv", [*event_columns[::-1], '"open']
    )
    yield from generate_file("events", "without_ids.csv", event_columns[1:])
    yield from generate_file("returns", "returns_2026-03-01.csv", order_columns)
