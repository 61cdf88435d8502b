"""Typing of delivered text. The damaged values are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cupel.functions import parsing
from tests.support import create_df

CASES = {
    "int": (
        parsing.INT,
        {" 42 ": 42, "0042": 42, "+42": 42, "-7": -7, "2147483647": 2**31 - 1},
        ["2147483648", "abc", "4x", "1.0", "1e2", "1,000", ""],
    ),
    "bigint": (parsing.BIGINT, {str(2**53 + 1): 2**53 + 1}, [str(2**63), "-"]),
    "double": (
        parsing.DOUBLE,
        {"00601": 601.0, " 2.5 ": 2.5, ".5": 0.5, "5.": 5.0, "-1E3": -1000.0},
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", "$1", ""],
    ),
    "money": (
        parsing.MONEY,
        {"$-1,077.50": -1077.5, "-$3": -3.0},
        ["$900%", "N/A", "$"],
    ),
    "percent": (parsing.MONEY_OR_PERCENT, {"$24,295%": 24295.0, "7%": 7.0}, ["%"]),
    "decimal": (
        parsing.DECIMAL_MONEY,
        {"$1,000.105": Decimal("1000.11")},
        ["1e30", "N/A"],
    ),
    "flag": (
        parsing.BOOLEAN,
        {
            "YES": True,
            " y ": True,
            "t": True,
            "1": True,
            "No": False,
            "0": False,
            "FALSE": False,
        },
        ["maybe", "2", ""],
    ),
    "timestamp": (
        parsing.TIMESTAMP,
        {
            "2024-10-01 08:30:00": datetime(2024, 10, 1, 8, 30),
            "2024-10-01T08:30:01.25": datetime(2024, 10, 1, 8, 30, 1, 250000),
            " 2024-10-01 ": datetime(2024, 10, 1),
        },
        [
            "2024-02-30",
            "2024-10-01 25:00:00",
            "01.10.2024 08:00",
            "2024",
            "2024-10",
            "now",
            "",
        ],
    ),
    "month": (
        parsing.month_start,
        dict.fromkeys(["02/2024", "2/2024", "02/24"], date(2024, 2, 1)),
        [
            "2024",
            "13/2024",
            "0/2024",
            "2/024",
            " 2/24",
            "2/24\n",
            "1/2/2024",
            "n/a",
            "",
        ],
    ),
    "text": (parsing.TEXT, {" kept as it is\n": " kept as it is\n", "": ""}, []),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", CASES)
def test_parses_valid_strings_and_returns_null_for_invalid(
    spark, configure, kind, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    parse, valid_cases, invalid_inputs = CASES[kind]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    raw_df = create_df(spark, "text string", *zip(expected))
    assert dict(raw_df.select("text", parse("text")).collect()) == expected
