"""Tests for money, date and CSV parsing. The unusual inputs are synthetic edge cases."""

import csv
import io
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import entries
from ledgerloom.functions.csv_text import split_fields, split_records
from ledgerloom.functions.dates import (
    is_unreadable_date,
    parse_any_date,
    parse_statement_date,
    utc_day,
)
from ledgerloom.functions.money import is_unreadable_money, parse_money
from ledgerloom.functions.text import safe_name
from ledgerloom.session import changed_settings
from tests.support import (
    assert_expression_results,
    make_ledger_entry,
    evaluate,
    make_input_df,
    collect_sorted_rows,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_money(spark, ansi):
    valid = {
        "-$1,234.50": "-1234.50",
        "−$ 5": "-5",
        "\t+$3.\r\n": "3",
        ".5": "0.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 60: "1.00",
        "710E-2": "7.10",
        "5e-3": "0.01",
        "0e50": "0",
        "1e-999999999": "0",
        "0" * 50 + "7": "7",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        None,
        "",
        " ",
        "$",
        "-",
        ".",
        "e5",
        "1e",
        "nan",
        "Infinity",
        "(5.00)",
        "5.00 CR",
    ]
    invalid += [
        "1_000",
        "1.2.3",
        "--5",
        "5-",
        "1\t2",
        "5d",
        "0x10",
        "٥",
        "5\xa0",
        "\x005",
    ]
    invalid += ["1e16", "9999999999999999.995", "1e999999999", "1e99999999999"]
    invalid += ["1e2147483647", "12e2147483646", "-1e2147483647"]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(spark, parse_money, expected)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("00159..,$ -−+eE\t", max_size=7), min_size=200, max_size=200))
def test_parse_money_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        cleaned = re.sub("[$, ]", "", text.replace("−", "-")).strip()
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned)
        if is_number and abs(Decimal(cleaned)) < 1e16:
            return Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    assert evaluate(spark, parse_money, texts) == [
        parse_with_decimal(text) for text in texts
    ]


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parse_statement_date_is_strict(spark, policy):
    valid = {
        "Jul 2, 2023": date(2023, 7, 2),
        "JUL 02, 2023": date(2023, 7, 2),
        "feb 29, 2024": date(2024, 2, 29),
        "Dec 31, 9999": date(9999, 12, 31),
    }
    invalid = [None, "", "July 2, 2023", "2023-07-02", "Feb 29, 2023", "Jul 0, 2023"]
    invalid += [
        " Jul 2, 2023",
        "Jul 2, 2023\n",
        "Jul  2, 2023",
        "Jul 002, 2023",
        "Jux 2, 2023",
    ]
    invalid += [
        "Jul 2, 23",
        "Jul 2, 12023",
        "Jul 2, 0000",
        "ſep 2, 2023",
        "Jul ٢, 2023",
    ]
    with changed_settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_expression_results(
            spark, parse_statement_date, valid | dict.fromkeys(invalid)
        )


def test_unreadable_checks_match_null_parse_results(spark):
    days = [f" {day}, " for day in [*range(33), "00", "07", "٢"]]
    dates = product(
        ["Feb", "Apr", "DEC", "Jux"], days, ["2023", "2024", "0000", "2024\n"]
    )
    digits = ["", ",", "0", "1,234", "1,,", "٥", "9" * 15, "9" * 17]
    amounts = product(
        ["", "-", "−$", "$", "$-", "--"], digits, ["", ".99", ".995", ".00 CR"]
    )
    for is_unreadable, parse, combinations in [
        (is_unreadable_date, parse_statement_date, dates),
        (is_unreadable_money, parse_money, amounts),
    ]:
        texts = [*map("".join, combinations), None]
        assert evaluate(spark, is_unreadable, texts) == [
            parsed is None for parsed in evaluate(spark, parse, texts)
        ]


def test_parse_any_date_detects_format(spark):
    formats = {
        " May 2, 2023 ": "short",
        "2023-05-02": "iso",
        "02 MAY 2023": "day_first",
        "5/02/2023": "slash",
    }
    expected = {
        text: {"date": date(2023, 5, 2), "form": fmt} for text, fmt in formats.items()
    }
    expected["SEPTEMBER 2, 2023"] = {"date": date(2023, 9, 2), "form": "long"}
    expected["Sept 2, 2023"] = {"date": None, "form": "long"}
    expected |= dict.fromkeys([None, "2023-5-2", "\tMay 2, 2023", "May 2"])
    assert_expression_results(spark, parse_any_date, expected)


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, tzinfo=UTC),
        datetime(2024, 3, 1, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, utc_day, timestamps) == [
            timestamp.date() for timestamp in timestamps
        ]


def test_safe_name_replaces_each_code_point_once(spark):
    assert_expression_results(
        spark,
        safe_name,
        {"Nest egg 🥚": "Nest_egg__", "É/2": "__2", "": "", None: None},
    )


def test_signed_amounts(spark):
    cases = [
        ("withdraw", 5, -5),
        ("withdraw", -5, -5),
        ("deposits", -7, 7),
        ("credit", 9, -9),
        ("credit", -9, 0),
        ("deposit", 3, 0),
        (None, 3, 0),
    ]
    ledger_df = make_input_df(
        spark,
        "ledger_history",
        [
            make_ledger_entry("2023-01-01", amount, txn_type)
            for txn_type, amount, _ in cases
        ],
    )
    signed_rows = collect_sorted_rows(
        ledger_df.select("entry_id", entries.signed_amount())
    )
    assert [amount for _, amount in signed_rows] == [expected for *_, expected in cases]


def split_file(text):
    return F.transform(split_records(text), split_fields)


def test_csv_edge_cases(spark):
    long_field = 'a""b,\n' * 50_000
    expected = {
        "\ufeffa,b\r\n\r\n1,\r\n,\n": [["a", "b"], ["1", ""], ["", ""]],
        '\ufeff\n"a\r\n\r\nb",c\\\n""': [["a\r\n\r\nb", "c\\"], [""]],
        '5" pipe,x\n y ,a\rb': [['5" pipe', "x"], [" y ", "a\rb"]],
        "a\n\ufeffb": [["a"], ["\ufeffb"]],
        f'"{long_field}",z': [[long_field.replace('""', '"'), "z"]],
        "\ufeff": [],
    }
    assert_expression_results(spark, split_file, expected)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a ,"\\\r\né🎁', max_size=4), min_size=1, max_size=3),
        min_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_text_round_trip(spark, records, quoting):
    text = io.StringIO()
    csv.writer(text, quoting=quoting).writerows(records)
    assert evaluate(spark, split_file, [text.getvalue()]) == [records]
