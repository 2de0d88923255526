"""Preparation of the event tables and their sequences on a small delivery made up here, odd rows included."""

from __future__ import annotations

import math

import pytest
from gridsleuth.plans.prepare import prepare_source
from gridsleuth.session import new_run_dir
from gridsleuth.sources import tables as T

ROWS = {
    T.CONTRACTS: [
        (1, "SUPPLY1", "1/1/2024 00:00:00", "31/12/2024 12:30:15", "b", "3,5"),
        (2, "SUPPLY1", "2/1/2024 00:00:00", "31/12/2024 12:30:15", "", ""),
        (3, "SUPPLY2", "1/3/2022 06:00:00", "1/1/2024 00:00:00", "B", None),
        (4, "SUPPLY2", "1/2/2022 06:00:00", "1/1/2024 00:00:00", None, "6"),
        (5, "SUPPLYx", "1/1/2024 00:00:00", "1/1/2024 00:00:00", "c", "9"),
        (6, "SUPPLY1", "31/2/2024 00:00:00", "1/1/2024 00:00:00", "c", "9"),
        (7, "SUPPLY3", "1/1/2023 00:00:00", "1/1/2024 00:00:00", "b", ""),
    ],
    T.WORKS: [
        (1, "SUPPLY1", "5/2/2024 08:00:00", "MAN", "s2"),
        (2, "SUPPLY1", "6/2/2024 08:00:00", "man", None),
        (3, "SUPPLY2", "7/2/2023 08:00:00", "MAN", "s1"),
        (4, "SUPPLY2", "7/2/2023 08:00:00", "MAN", "s2"),
        (5, "SUPPLY2", None, "MAN", "s1"),
        (6, "SUPPLY2", "8/2/2024 08:00:00", "", "s1"),
        (7, "SUPPLY", "8/2/2024 08:00:00", "MAN", "s1"),
        (8, "SUPPLY2", "31/2/2024 08:00:00", "MAN", "s1"),
    ],
    T.OUTAGES: [
        (1, "SUPPLY1", "1/3/2024 10:00", "2/1/2024 11:00", "B", "10"),
        (2, "SUPPLY1", "29/2/2024 23:00", "1/3/2023", "", "30.0"),
        (3, "SUPPLY2", "30/2/2024 01:00", "1/3/2024", "A", "5"),
        (4, "SUPPLYz", "1/2/2024 01:00", "1/3/2024", "A", "5"),
        (5, "SUPPLY2", "1/1/2024", "1/1/2025", "A", None),
    ],
    T.ALARMS: [
        (1, "SUPPLY1", "1/1/2024 00:00:00", "b,a,b"),
        (2, "SUPPLY1", "1/1/2022 00:00:00", "a, b,"),
        (3, "SUPPLY2", "1/13/2024 00:00:00", "z"),
    ],
    T.CLASSES: [(1, "SUPPLY1", "Regolare"), (2, "SUPPLY2", "Frode")],
}


@pytest.fixture(scope="module")
def delivery(spark) -> str:
    folder = new_run_dir(spark, "delivery-test")
    for table, rows in ROWS.items():
        names = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in T.COLUMNS[table])
        spark.createDataFrame(rows, names).write.parquet(T.table_path(folder, table))
    return folder


def circle(x: float, period: float) -> tuple[float, float]:
    return math.sin(2 * math.pi * x / period), math.cos(2 * math.pi * x / period)


def prepared(spark, delivery, table, quarantined):
    out = new_run_dir(spark, "prepare-test")
    rows = {r["line_no"]: r for r in prepare_source(spark, delivery, table, out).collect()}
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == quarantined
    return rows


def on_circle(row, name, x, period):
    assert (row[f"{name}_sin"], row[f"{name}_cos"]) == pytest.approx(circle(x, period))


def values(rows, column):
    return [rows[k][column] for k in sorted(rows)]


def test_contracts(spark, delivery):
    rows = prepared(spark, delivery, T.CONTRACTS, [5, 6])
    assert values(rows, "supply_key") == [1, 1, 2, 2, 3]
    assert values(rows, "supply_status") == [2, 0, 1, -1, 2]
    assert values(rows, "available_power") == pytest.approx([-1, -1, 1, 1, None])
    assert values(rows, "begin_date_ref_year") == pytest.approx([x / math.sqrt(0.8) for x in (1, 1, -1, -1, 0)])
    assert values(rows, "end_date_ref_year") == [0.0] * 5
    for part, x, period in [("day", 30, 31), ("month", 11, 12), ("dayofweek", 1, 7), ("hour", 12, 24), ("minute", 30, 60),
                            ("second", 15, 60), ("minutes_day", 750.25, 1440)]:
        on_circle(rows[1], f"end_date_ref_{part}", x, period)


def test_work_orders(spark, delivery):
    rows = prepared(spark, delivery, T.WORKS, [7, 8])
    assert values(rows, "woa_activity_type") == [0, 1, 0, 0]
    assert values(rows, "woa_activity_subtype") == [1, 1, 0, 1]
    assert values(rows, "woe_dt_execution_year") == [1.0, 1.0, -1.0, -1.0]
    on_circle(rows[2], "woe_dt_execution_day", 5, 31)
    on_circle(rows[2], "woe_dt_execution_minutes_day", 480, 1440)


def test_interruptions(spark, delivery):
    rows = prepared(spark, delivery, T.OUTAGES, [3, 4])
    assert values(rows, "tipologia_interruzione") == [2, 0, 1]
    assert values(rows, "durata_netta") == [-1.0, 1.0, None]
    assert values(rows, "start_date_year") == [0.0] * 3
    assert values(rows, "end_date_year") == pytest.approx([0, -math.sqrt(1.5), math.sqrt(1.5)])
    for part, x, period in [("day", 28, 31), ("month", 1, 12), ("dayofweek", 3, 7)]:
        on_circle(rows[2], f"start_date_{part}", x, period)


def test_status_words(spark, delivery):
    rows = prepared(spark, delivery, T.ALARMS, [3])
    assert values(rows, "word_flags") == [[0, 0, 1, 1], [1, 1, 1, 0]]      # "", " b", "a", "b"
    assert values(rows, "meas_ts_year") == [1.0, -1.0]
