"""Parsing rules for days, values, file names and counts, on odd inputs made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fleetwatch.functions.keys import split_side
from fleetwatch.functions.parsing import aircraft_from_path, file_name, is_accepted_file, parse_day, parse_value, truncate_to_int

DAYS = [
    ("2024-01-02 08:00:00", dt.date(2024, 1, 2)),
    ("2024-01-02", dt.date(2024, 1, 2)),
    ("2024-02-29 23:59:59", dt.date(2024, 2, 29)),
    ("2024-02-30 08:00:00", None),
    ("2023-02-29", None),
    ("10/01/2024", None),
    ("2024-1-02", None),
    ("2024-01-02T08:00:00", None),
    ("2024-01-02\n", None),
    (" 2024-01-02", None),
    ("", None),
    (None, None),
]

VALUES = [
    ("1", 1.0),
    ("1.5", 1.5),
    ("-0.25", -0.25),
    ("+3.", 3.0),
    (".5", 0.5),
    ("1,5", None),
    ("1e5", None),
    ("NaN", None),
    ("Infinity", None),
    (" 1.5", None),
    ("1.5\n", None),
    ("", None),
    (" ", None),
    ("--", None),
    ("#VALUE!", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DAYS)
def test_parse_day(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_day("d")).first()[0] == expected


@pytest.mark.parametrize("text,expected", VALUES)
def test_parse_value(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_value("v")).first()[0] == expected


def test_paths(spark):
    df = spark.createDataFrame(
        [
            ("sensors/landing/2024-01-01/fdr-00000000000001-QH-TST.csv",),
            ("sensors/landing/2024-01-01/fdr-00000000000001-QH-TST_r1.csv",),
            ("sensors/landing/2024-01-01/fdr-00000000000001-QH-TST.CSV",),
            ("sensors/landing/2024-01-01/fdr-00000000000001-QH-TST.csv.tmp",),
        ],
        "p string",
    )
    got = df.select(aircraft_from_path("p"), file_name("p"), is_accepted_file("p")).collect()
    assert [tuple(r) for r in got] == [
        ("QH-TST", "fdr-00000000000001-QH-TST.csv", True),
        ("TST_r1", "fdr-00000000000001-QH-TST_r1.csv", True),
        ("QH-TST", "fdr-00000000000001-QH-TST.CSV", False),
        ("ST.csv", "fdr-00000000000001-QH-TST.csv.tmp", False),
    ]


def test_counts_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.9"),), (Decimal("1.5"),), (Decimal("-1.5"),), (None,)], "c decimal(10,1)"
    )
    assert [r[0] for r in df.select(truncate_to_int("c")).collect()] == [2, 1, -1, None]


def test_split_side_is_the_md5_rule(spark):
    import hashlib

    keys = [("QA-AAA", dt.date(2024, 1, d)) for d in range(1, 29)] + [("QH-TST", dt.date(2024, 6, 14))]
    df = spark.createDataFrame(keys, "aircraftid string, timeid date")
    got = [r[0] for r in df.select(split_side()).collect()]
    want = [
        "train" if hashlib.md5(f"{a}|{d.isoformat()}|42".encode()).hexdigest()[:4] < "b333" else "validation"
        for a, d in keys
    ]
    assert got == want
