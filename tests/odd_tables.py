"""Synthetic retail tables that violate every assumption the sources do not guarantee."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.operators.enrich import MEASURES
from tests.panels import friday

NUM_WEEKS = 120
LARGE_STORE_ID = 2**40
STORE_IDS = (-3, 1, 2, 10, LARGE_STORE_ID, 77)
EDGE_CASE_AMOUNTS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -12.5, 0.01)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

SALES_COLUMNS = (
    "store int64, dept int64, date date32, weekly_sales double, isholiday bool"
)
FEED_COLUMNS = (
    f"message_id int64, sent_at timestamp[us], {SALES_COLUMNS}, retracted bool"
)

# Synthetic CSV files, deliberately malformed.
SALES_FILES = (
    "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,1,2020-01-03,10.5,TRUE\n\n1,1,2020-01-10,NA,maybe\n",
    f'{BYTE_ORDER_MARK}"Date", DEPT ,Weekly_Sales,Note,store\r\n2020-01-03,2,-4,"a, ""b""",1\r\n'
    '2020-02-30,2,1,,1\r\n2020-01-10,2,"1,204.50",,1\r\n2020-01-17,2.0,1,,1\r\n'
    '2020-01-24,2,1,5" nails,1\r\n2020-01-31,2,1,,99999999999999999999\r\n2020-1-3,2,1,,1\r\n'
    '  \r\n2020-02-07,2,1e3,,1\r\n2020-02-14,2,1,,1,9\r\n" 2020-02-21 ",2,"",,-007',
    "",
    "Store;Dept;Date;Weekly_Sales\n1;1;2020-01-03;1\n",
    "Store,Dept,Date,Weekly_Sales, date\n1,1,2020-01-03,1,2020-01-03\n",
    '"Store,Dept,Date,Weekly_Sales\n1,1,2020-01-03,1\n',
    "\nStore,Dept,Date,Weekly_Sales\n1,1,2020-01-03,1\n",
    "Store,,Dept,Date,Weekly_Sales,\n1,,1,2020-01-03,1,\n",
    "store,dept,date,weekly_sales\n1,1,2020-01-03,11\n1,1,2020-01-03,12\n"
    "store,dept,date,weekly_sales",
)


def write_csv_deliveries(directory: Path, *contents: str, first_id: int = 1) -> str:
    """Write CSV files named with sequential delivery IDs."""
    directory.mkdir(parents=True, exist_ok=True)
    for file_id, content in enumerate(contents, start=first_id):
        (directory / f"{file_id}_weekly export.csv").write_bytes(content.encode())
    return str(directory)


def write_table(path: Path, columns: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file; ``columns`` pairs names with Arrow type names."""
    fields = (column.split() for column in columns.split(", "))
    schema = pa.schema((name, pa.type_for_alias(dtype)) for name, dtype in fields)
    records = [dict(zip(schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sales_history(
    data_dir: Path,
    series: Mapping[tuple[int, int], Sequence],
    holidays: Sequence[int] = (),
) -> str:
    """Write each series to ``dept_sales`` on consecutive Fridays; ``...`` skips a week."""
    rows = [
        (*key, friday(week), value, week in holidays)
        for key, values in series.items()
        for week, value in enumerate(values)
        if value is not ...
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    write_table(
        data_dir / "dept_sales.parquet", f"row_id int64, {SALES_COLUMNS}", rows_with_ids
    )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all source tables to ``data_dir``, populated with edge-case data."""
    rng = random.Random(11)
    measure_columns = ", ".join(f"{name} double" for name in MEASURES)
    tables = {
        "dept_sales": (f"row_id int64, {SALES_COLUMNS}", _generate_sales(rng)),
        "stores": (
            "store int64, store_name string, store_type string, floor_area int64, region string",
            [
                (-3, 'Quay, "Old" 支店', "A", 10, "Élan"),
                (1, None, "A", None, "élan"),
                (2, "Hill", None, 30, None),
                (10, "Hill", "a", 40, None),
                (LARGE_STORE_ID, " Vale ", "B", 50, "Élan"),
                (99, "Unopened", "A", 60, "North"),
            ],
        ),
        "store_weeks": (
            f"store int64, date date32, {measure_columns}, isholiday bool",
            _generate_store_weeks(rng),
        ),
        "sales_feed": (FEED_COLUMNS, generate_feed_messages(rng)),
        "sales_plans": (
            "plan_id int64, planner string, issued_on date32, store int64, dept int64, "
            "date date32, planned_sales double",
            _generate_plans(rng),
        ),
        "forecast_requests": (
            "store int64, dept int64, date date32",
            [_random_key(rng, range(NUM_WEEKS - 2, NUM_WEEKS + 4)) for _ in range(200)],
        ),
        "csv_files": (
            "file_id int64, kind string, content string",
            [(0, "stores", "Store\n1\n")]
            + [
                (file_id, "sales", text)
                for file_id, text in enumerate(SALES_FILES, start=1)
            ],
        ),
        "supplier": ("s_suppkey int64, s_nationkey int32", [(1, 5), (2, 5), (3, None)]),
        "part": (
            "p_partkey int64, p_type string",
            [(1, "Tin"), (2, "tin "), (3, None)],
        ),
        "lineitem": (
            "l_suppkey int64, l_partkey int64, l_shipdate timestamp[us], "
            "l_extendedprice double, l_discount double",
            _generate_order_lines(rng),
        ),
    }
    for name, (columns, rows) in tables.items():
        write_table(data_dir / f"{name}.parquet", columns, rows)


def _random_amount(
    rng: random.Random, mean: float, odd_share: float = 0.12
) -> float | None:
    if rng.random() < odd_share:
        return rng.choice(EDGE_CASE_AMOUNTS)
    return round(mean * rng.uniform(0.8, 1.2), 2)


def _random_flag(rng: random.Random) -> bool | None:
    return rng.choice([True, False, False, False, None])


def _random_key(rng: random.Random, weeks: Sequence[int]) -> tuple:
    key = (
        rng.choice([*STORE_IDS, 99, 500]),
        rng.randint(1, 9),
        friday(rng.choice(weeks)),
    )
    return tuple(None if rng.random() < 0.03 else part for part in key)


def _generate_sales(rng: random.Random) -> list[tuple]:
    rows = []
    for store in STORE_IDS:
        for dept in (1, 2, 3):
            for week in range(NUM_WEEKS):
                seasonal_mean = 100 * dept * (2 + math.sin(math.tau * week / 52 + dept))
                amount = _random_amount(
                    rng, seasonal_mean * (20 if rng.random() < 0.02 else 1)
                )
                date_offset = dt.timedelta(
                    days=dept - 1 if store == 2 and week < 20 else 0
                )
                if rng.random() > 0.08:
                    rows.append((store, dept, friday(week) + date_offset, amount))
    rows += [(1, 4, friday(week), 0.1) for week in range(NUM_WEEKS)]
    rows += [(1, 5, friday(week), None) for week in range(NUM_WEEKS - 30, NUM_WEEKS)]
    rows += [
        (1, 6, friday(week), 7.0 + week) for week in range(NUM_WEEKS - 4, NUM_WEEKS)
    ]
    rows += [(2, 4, friday(week), 0.0) for week in range(NUM_WEEKS)]
    rows += [
        (10, 7, friday(week), _random_amount(rng, 50))
        for week in (*range(9), *range(60, 70))
    ]
    rows += [(10, 8, friday(3), 5.0), (88, 1, friday(3), None)]
    rows += [
        (1, 1, friday(5) + dt.timedelta(days=shift), 9.0 + shift)
        for shift in (-4, 1, 2)
    ]
    rows += [
        (*row[:3], rng.choice([row[3], None, 1.0])) for row in rng.choices(rows, k=150)
    ]
    rows += [
        (None, 1, friday(200), 3.0),
        (1, None, friday(201), -3.0),
        (1, 1, None, 0.0),
    ] * 2
    rows_with_ids = [
        (row_id, *row, _random_flag(rng)) for row_id, row in enumerate(rows, start=-5)
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_store_weeks(rng: random.Random) -> list[tuple]:
    rows = [
        (
            store,
            friday(week),
            _random_amount(rng, 15),
            1.5 if store == 1 else _random_amount(rng, 1.5),
            *(_random_amount(rng, 100, odd_share=0.95) for _ in range(5)),
            _random_amount(rng, 110) if week < NUM_WEEKS - 10 and store != 2 else None,
            _random_amount(rng, 6),
            _random_flag(rng),
        )
        for store in (-3, 1, 2, LARGE_STORE_ID, 55)
        for week in range(2, NUM_WEEKS + 3)
        if rng.random() > 0.1
    ]
    return rows + rng.choices(rows, k=40)


def generate_feed_messages(rng: random.Random, count: int = 500) -> list[tuple]:
    """Generate out-of-order updates, inserts and retractions with timestamp ties and duplicates."""
    weeks = [3, 56, 70, *range(NUM_WEEKS - 1, NUM_WEEKS + 6)]
    base_sent_at = dt.datetime.combine(friday(NUM_WEEKS), dt.time(23, 30))
    rows = [
        (
            message_id,
            base_sent_at + dt.timedelta(days=rng.choice([0, 7, 8, 30])),
            *_random_key(rng, weeks),
            _random_amount(rng, 300),
            _random_flag(rng),
            rng.random() < 0.2,
        )
        for message_id in range(count)
    ]
    rows += rng.choices(rows, k=count // 10)
    return rng.sample(rows, len(rows))


def _generate_plans(rng: random.Random) -> list[tuple]:
    rows = [
        (
            plan_id,
            rng.choice(["buyers", "Buyers", "équipe"]),
            friday(NUM_WEEKS - 6)
            + dt.timedelta(days=rng.choice([-400, 0, 1, 13, 21, 60])),
            *_random_key(rng, range(NUM_WEEKS - 4, NUM_WEEKS + 1)),
            _random_amount(rng, 300),
        )
        for plan_id in range(600)
    ]
    return [*rows, (600, "dreamers", friday(0), 1, 1, friday(NUM_WEEKS + 50), 1.0)]


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    start = dt.datetime(2020, 12, 24, 23, 59)
    return [
        (
            rng.choice([1, 2, 3, 4, None]),
            rng.choice([1, 2, 3, 4, None]),
            rng.choice(
                [None, *(start + dt.timedelta(days=days) for days in range(60))]
            ),
            _random_amount(rng, 100, odd_share=0.5),
            rng.choice([0.0, 0.1, 1.0, None, math.nan]),
        )
        for _ in range(300)
    ]
