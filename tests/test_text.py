import datetime as dt

import pytest

from riffle.functions.text import (
    month_label,
    parse_sample_date,
    parse_value,
    strip_qualifiers,
    water_year,
)

VALUES = [
    (">2419.6", "2419.6", 2419.6),
    ("<1", "1", 1.0),
    ("< 1", " 1", 1.0),
    ("<>5", "5", 5.0),
    ("1>2", "12", 12.0),
    (">>5", ">5", None),
    ("1e3", "1e3", 1000.0),
    (">=5", "=5", None),
    ("1,000", "1,000", None),
    ("1,203.5", "1,203.5", None),
    ("ND", "ND", None),
    ("TNTC", "TNTC", None),
    ("", "", None),
    ("1f", "1f", None),
    ("0x1A", "0x1A", None),
    ("Inf", "Inf", None),
    ("NaN", "NaN", None),
    ("1e999", "1e999", None),
    (" 45.2", " 45.2", 45.2),
    ("1.07E+02", "1.07E+02", 107.0),
    ("0", "0", 0.0),
    (".5", ".5", 0.5),
    ("-3", "-3", -3.0),
    (None, None, None),
]

DATES = [
    ("2023-01-05", dt.date(2023, 1, 5)),
    ("2023-01-05T23:30:00-08:00", dt.date(2023, 1, 5)),
    ("2019-07-02T18:05:00-07:00", dt.date(2019, 7, 2)),
    ("2023/01/05", dt.date(2023, 1, 5)),
    ("2023-1-5", dt.date(2023, 1, 5)),
    ("2023-02-30", None),
    ("2023", None),
    ("01-05-2023", None),
    ("2023-01/05", None),
    ("2023-01-051", None),
    ("", None),
    (None, None),
]


def test_strip_and_parse_values(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in VALUES], "t string")
    got = df.select(strip_qualifiers("t").alias("s"), parse_value(strip_qualifiers("t")).alias("v")).collect()
    for (text, stripped, value), row in zip(VALUES, got):
        assert row.s == stripped, text
        assert row.v == value, text


def test_parse_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = df.select(parse_sample_date("t").alias("d")).collect()
    for (text, expected), row in zip(DATES, got):
        assert row.d == expected, text


@pytest.mark.parametrize(
    "day, label, wy",
    [
        (dt.date(2019, 7, 2), "07/01/19", 2019),
        (dt.date(2022, 10, 1), "10/01/22", 2023),
        (dt.date(2023, 9, 30), "09/01/23", 2023),
        (dt.date(2022, 12, 31), "12/01/22", 2023),
    ],
)
def test_calendar_labels(spark, day, label, wy):
    row = spark.createDataFrame([(day,)], "d date").select(
        month_label("d").alias("m"), water_year("d").alias("w")
    ).first()
    assert row.m == label
    assert row.w == wy
