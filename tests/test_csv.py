"""Tests for reading CSV exports and writing CSV results. The malformed lines are synthetic."""

import random
from datetime import date

from tests.support import assert_same_rows

DAY = date(2024, 2, 29)

VALID_LINES = {
    "1,2024-02-29,9.5,Tea,True,Web": (1, DAY, 9.5, "Tea", True, "Web"),
    ',2024-02-29,"",,fALSE,""': (None, DAY, None, None, False, None),
    '"-01","2024-02-29","-3","a, ""b""","TRUE"," x "': (
        -1,
        DAY,
        -3.0,
        'a, "b"',
        True,
        " x ",
    ),
    '2,2024-02-29,000.50,"""",False,\\é\t': (2, DAY, 0.5, '"', False, "\\é\t"),
    '3,2024-02-29,0,"'
    + 'x""' * 20_000
    + '",False,': (3, DAY, 0.0, 'x"' * 20_000, False, None),
}

INVALID_LINES = {
    "1,2024-02-29,9.5,Tea,True": ("field_count", None),
    "1,2024-02-29,9.5,Tea,True,Web,": ("field_count", None),
    '1,2024-02-29,9.5,"Tea,True,Web': ("field_count", None),
    '1,2024-02-29,9.5,"Te"a,True,Web': ("field_count", None),
    '1,2024-02-29,9.5,Te"a,True,Web': ("field_count", None),
    " ": ("field_count", None),
    "9223372036854775808,2024-02-29,1,Tea,True,Web": ("bad_value", "customer_id"),
    " 1,2024-02-29,x,Tea,True,Web": ("bad_value", "customer_id"),
    "1.0,2024-02-29,1,Tea,True,Web": ("bad_value", "customer_id"),
    "1,2023-02-29,1,Tea,True,Web": ("bad_value", "order_date"),
    "1,2024-2-9,1,Tea,True,Web": ("bad_value", "order_date"),
    "1,0000-01-01,1,Tea,True,Web": ("bad_value", "order_date"),
    "1,2024-02-29,1e3,Tea,True,Web": ("bad_value", "order_value"),
    "1,2024-02-29,NaN,Tea,True,Web": ("bad_value", "order_value"),
    "1,2024-02-29,.5,Tea,True,Web": ("bad_value", "order_value"),
    "1,2024-02-29,5.,Tea,True,Web": ("bad_value", "order_value"),
    f"1,2024-02-29,{'9' * 400},Tea,True,Web": ("bad_value", "order_value"),
    "1,,1,Tea,yes,Web": ("bad_value", "is_return"),
    "1,,1,Tea,,Web": ("missing_required", "order_date"),
    '1,2024-02-29,1,Tea,"",Web': ("missing_required", "is_return"),
}


def make_lines_df(spark, lines):
    rows = [(line, line) for line in lines]
    return spark.createDataFrame(rows, "original string, line_text string")


def test_csv_round_trip_preserves_strings_and_numbers(spark, output):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " ",
        "None",
        "null",
        '""',
        "\\",
        "#first",
        "a\r\nb",
        "x" * 50_000,
    ]
    texts += [
        "".join(rng.choices('a ,"\\\n\r\t#é', k=rng.randint(1, 6))) for _ in range(3000)
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -1e22]
    df = spark.createDataFrame(
        [(text, index, rng.choice(numbers), text) for index, text in enumerate(texts)],
        "first string, row int, number double, last string",
    )
    output.write_csv("table", df.limit(5))
    assert_same_rows(output.write_csv("table", df).toArrow(), df.toArrow())
