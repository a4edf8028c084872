"""Typing delivered text. The malformed values are made up for the tests."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, august, order_lines, session_settings
from tillhouse.functions.parsing import parse_as, parse_day, parse_money, parse_quantity
from tillhouse.operators.orders import parse_orders
from tillhouse.session import create_small_df

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "two",
    "NaN",
    "Infinity",
    "1,299.00",
    "10%",
    "1 0",
    "1e",
    ".",
    "1d",
    "٣",
    "\x015",
]

DATE_CASES = {
    "2026-03-01": date(2026, 3, 1),
    "2026-3-1": date(2026, 3, 1),
    " \t2026-03-01\n": date(2026, 3, 1),
    "2026-03-01 25:61 or so": date(2026, 3, 1),
    "2026-03-01T10:00:00+09:00": date(2026, 3, 1),
    "2026-03": date(2026, 3, 1),
    "2026": date(2026, 1, 1),
    "2024-02-29": date(2024, 2, 29),
    "1582-10-10": date(1582, 10, 10),
    "0001-01-01": date(1, 1, 1),
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "2026-02-29",
            "2026-13-01",
            "01/03/2026",
            "20260301",
            "2026-03-01x",
        ]
    ),
    **dict.fromkeys(
        [
            "2026-03 10:00",
            "26-03-01",
            "12026-03-01",
            "+2026-03-01",
            "0000-01-01",
            "today",
            "٢٠٢٦",
        ]
    ),
}
QUANTITY_CASES = {
    **{
        "2": 2,
        " +2 ": 2,
        "2.7": 2,
        "-2.7": -2,
        "0.5": 0,
        "2.": 2,
        "1e2": 100,
        "15e-1": 1,
        "1e-999999999": 0,
    },
    **{
        "0." + "9" * 50: 0,
        "0" * 50 + "7": 7,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
    },
    **dict.fromkeys([*INVALID_NUMBERS, "2147483648", "1e10", "1e999999999", "9" * 60]),
}
AMOUNT_CASES = {
    **{
        "9.99": "9.99",
        " -.5 ": "-0.5",
        "1E2": "100",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049": "0",
    },
    **{
        "99999999999999.9999": "99999999999999.9999",
        "0e999999999": "0",
        "1." + "0" * 60: "1",
    },
    **dict.fromkeys([*INVALID_NUMBERS, "99999999999999.99995", "1e14", "1e999999999"]),
}


def run_parser(spark, parser, inputs) -> dict:
    return dict(
        create_small_df(spark, zip(inputs), "text string")
        .select("text", parser(F.col("text")))
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_values_become_null(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert run_parser(spark, parse_day, DATE_CASES) == DATE_CASES
        assert run_parser(spark, parse_quantity, QUANTITY_CASES) == QUANTITY_CASES
        assert run_parser(spark, parse_money, AMOUNT_CASES) == {
            text: x and Decimal(x) for text, x in AMOUNT_CASES.items()
        }


def test_numeric_parsers_match_python_decimal_on_random_input(spark):
    rng = random.Random(1)
    inputs = {
        "".join(rng.choices("0011559999..e+- ", k=rng.randint(1, 11)))
        for _ in range(20_000)
    }

    def to_decimal(text: str) -> Decimal | None:
        if (
            re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
            and -(10**20) < Decimal(text) < 10**20
        ):
            return Decimal(text)
        return None

    def to_amount(text: str) -> Decimal | None:
        rounded = to_decimal(text) and to_decimal(text).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40)
        )
        return rounded if rounded is not None and abs(rounded) < 10**14 else None

    def to_quantity(text: str) -> int | None:
        return (
            int(to_decimal(text))
            if to_decimal(text) is not None and -(2**31) - 1 < to_decimal(text) < 2**31
            else None
        )

    assert run_parser(spark, parse_money, inputs) == {
        text: to_amount(text) for text in inputs
    }
    assert run_parser(spark, parse_quantity, inputs) == {
        text: to_quantity(text) for text in inputs
    }


def test_id_parsing_accepts_integer_valued_floats(spark):
    id_cases = {
        "17": 17,
        "17.0": 17,
        "17.5": None,
        "x": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert run_parser(spark, lambda col: parse_as(col, "bigint"), id_cases) == id_cases


def test_amounts_are_derived_from_parsed_values(spark):
    cases = [
        ("2", "100", "10"),
        ("2.7", "100", None),
        ("1", "100", "150"),
        ("1", "100", "10%"),
        (None, "100", "5"),
        ("2000000000", "90000000000000", "0"),
        ("1", "90000000000000", "-90000000000000"),
    ]
    raw_df = order_lines(
        spark,
        [(august(1), n, 1, 1, "2026", *fields, None) for n, fields in enumerate(cases)],
    )
    assert_rows_equal(
        parse_orders(raw_df).select(
            "order_id", "discount", "gross_amount", "net_amount"
        ),
        [
            (0, 10, 200, 190),
            (1, 0, 200, 200),
            (2, 150, 100, -50),
            (3, None, 100, None),
            (4, 5, None, None),
            (5, 0, None, None),
            (6, -9 * 10**13, 9 * 10**13, None),
        ],
    )
