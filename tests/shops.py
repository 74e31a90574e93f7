"""Builders for small test datasets. All customers, orders and malformed lines are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, TABLES

NAN = float("nan")
WALK_IN_CUSTOMER_ID = 7

_REGIONS = [
    "Hill End",
    "hill END",
    " o'dale-on-sea\t",
    "\xa0ÉVORA",
    "",
    "  ",
    " nan ",
    None,
]
_SOURCES = ["Post", "post", " Radio ", 'Fair, "spring"', "two\nlines", "", "None", None]
_CATEGORIES = [
    "Tea",
    "TEA",
    "Jam",
    "Éclairs",
    'Plates 9"',
    "Nuts, salted",
    "None",
    None,
]
_CHANNELS = [
    "Web",
    "web",
    " WEB ",
    "Mobile App",
    "mobile app\t",
    "Store",
    "b2b.`fax`",
    "NAN",
    None,
]
_ORDER_VALUES = [
    0.0,
    0.1,
    0.2,
    0.3,
    9.99,
    10.0,
    12.5,
    -12.5,
    20.0,
    35.25,
    5000.0,
    NAN,
    None,
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(TABLES[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_shop_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table_name in TABLES:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def customer(customer_id: int, **changes) -> tuple:
    defaults = (
        customer_id,
        date(2024, 1, 1),
        "Hill End",
        "Post",
        40.0,
        True,
        False,
        1,
        4.0,
    )
    return tuple(
        (dict(zip(CUSTOMER_COLUMNS, defaults, strict=True)) | changes).values()
    )


def make_order(
    customer_id: int | None, order_value: float | None = 10.0, **changes
) -> tuple:
    defaults = (customer_id, date(2025, 1, 10), order_value, "Tea", False, "Web")
    return tuple((dict(zip(ORDER_COLUMNS, defaults, strict=True)) | changes).values())


def add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def february_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 2, day, hour, tzinfo=UTC)


def csv_line(values: tuple) -> str:
    buffer = io.StringIO()
    fields = ("" if value is None or value != value else str(value) for value in values)
    csv.writer(buffer, lineterminator="").writerow(
        field.replace("\n", " ") for field in fields
    )
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with ties, missing values, conflicting records and dirty strings.

    Orders are skewed: one customer accounts for about a third of them.
    """
    rng = random.Random(5)
    ids = [-3, 0, *range(1, 70), 2**62, 2**62 + 1]
    new_ids = list(range(100, 112))

    def make_random_customer(
        customer_id: int, start_date: date, num_days: int
    ) -> tuple:
        return (
            customer_id,
            start_date + timedelta(rng.randrange(num_days)),
            rng.choice(_REGIONS),
            rng.choice(_SOURCES),
            rng.choice(
                [18.0, 33.5, 41.0, 52.0, 67.0, 124.0, 29.0, 45.0, 0.0, -1.0, NAN, None]
            ),
            rng.random() < 0.5,
            rng.random() < 0.5,
            rng.choice([0, 0, 1, 3, None]),
            rng.choice([1.0, 3.5, 4.2, 5.0, NAN, None]),
        )

    def make_random_order(
        customer_ids: list[int], start_date: date, num_days: int
    ) -> tuple:
        return (
            (
                WALK_IN_CUSTOMER_ID
                if rng.random() < 1 / 3
                else rng.choice([*customer_ids, 999, None])
            ),
            start_date + timedelta(rng.randrange(num_days)),
            rng.choice(_ORDER_VALUES),
            rng.choice(_CATEGORIES),
            rng.random() < 0.2,
            rng.choice(_CHANNELS),
        )

    post_snapshot_customer = customer(
        80, region="long " * 400, signup_date=date(2025, 2, 9)
    )
    customers = [customer(WALK_IN_CUSTOMER_ID), post_snapshot_customer]
    customers += [
        make_random_customer(key, date(2023, 6, 1), 620) for key in ids + ids[:15]
    ]
    customers += customers[:6]
    orders = [make_random_order(ids[15:], date(2024, 1, 1), 400) for _ in range(420)]
    orders += orders[:25] + orders[:5]
    orders += [
        make_order(80, NAN),
        make_order(80, None),
        make_order(80, product_category=None),
    ]
    orders += [make_order(999, channel="Orphans Only")]

    changes = [
        make_random_customer(key, date(2023, 6, 1), 600) for key in ids[10:30] * 2
    ]
    changes += [make_random_customer(key, date(2025, 1, 31), 4) for key in new_ids * 2]
    feed_orders = [
        make_random_order(ids[5:] + new_ids * 4, date(2025, 1, 25), 37)
        for _ in range(220)
    ]
    feed_orders += (
        feed_orders[:20]
        + orders[:10]
        + [make_order(WALK_IN_CUSTOMER_ID, order_date=date(2023, 3, 1))]
    )
    rng.shuffle(feed_orders)

    customer_lines = [",".join(CUSTOMER_COLUMNS), *map(csv_line, customers), ""]
    customer_lines += [
        "5,2024-02-30,a,b,1,True,True,1,1",
        "6,2024-01-01,a,b,1,,True,1,1",
        "1,2",
    ]
    order_lines = [
        ",".join(ORDER_COLUMNS),
        *map(csv_line, orders),
        "",
        ",".join(ORDER_COLUMNS),
    ]
    order_lines += [
        '1,2024-01-01,5,"open,False,Web',
        "x,,5,Tea,False,Web",
        "1,,5,Tea,,Web",
        " ",
    ]
    file_names = ["a b+c%20.csv", "shöp/2.csv", "007"]

    labels = [
        (key, rng.choice([0, 2, 5]), rng.choice([0, 1, None])) for key in ids[4:-2]
    ]
    return {
        "customer_master": add_row_ids(customers)[::-1],
        "transaction_log": orders,
        "customer_feed": add_row_ids(
            [(february_timestamp(rng.randint(1, 3)), *row) for row in changes]
        ),
        "transaction_feed": add_row_ids(
            [
                (february_timestamp(rng.randint(1, 28), rng.choice([0, 23])), *row)
                for row in feed_orders
            ]
        ),
        "customer_csv": add_row_ids(
            [("customers.csv", line) for line in customer_lines]
        ),
        "transaction_csv": add_row_ids(
            [(rng.choice(file_names), line) for line in order_lines]
        ),
        "segment_labels": [*labels, (80, 9, 1), (5555, 3, 0)],
        "segment_actions": [
            ("High-Value Loyal", "**Thank them.** Then | leave them be."),
            ("At-Risk / Lapsing", None),
            ("new / low engagement", "Wrong case"),
            ("Emerging Customers", "No **full** stop"),
        ],
    }
