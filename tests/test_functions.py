"""Tests for the date, money and text column functions."""

from datetime import date, datetime
from pyspark.sql.functions import struct

from tallyhouse.functions.dates import (
    date_key,
    parse_dotted_date,
    time_bucket_start,
    in_date_range,
)
from tallyhouse.functions.text import folded, format_key, rtrimmed_length


def evaluate(spark, schema, rows, column):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_parse_dotted_date_accepts_only_valid_dates_in_exact_format(spark):
    # These dates are malformed on purpose.
    invalid_dates = [
        "29.02.2025",
        "1.02.2025",
        "01.02.25",
        " 01.02.2025",
        "01.02.2025\n",
        "٠١.٠٢.٢٠٢٥",
    ]
    invalid_dates += ["01.02.0000", "2025-02-01", "7750412", "", None]
    parsed_dates = evaluate(
        spark, "x string", zip(["29.02.2024", *invalid_dates]), parse_dotted_date("x")
    )
    assert parsed_dates == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_day_includes_last_microsecond_regardless_of_time_zone(shuffling_spark):
    # The session time zone skips the first hour of this day (DST gap).
    day = date(2025, 9, 7)
    times = [
        "2025-09-06 23:59:59.999999",
        "2025-09-07 00:40",
        "2025-09-07 23:59:59.999999",
    ]
    rows = [(datetime.fromisoformat(time),) for time in [*times, "2025-09-08"]]
    column = struct(
        date_key("x"), in_date_range("x", day, day), time_bucket_start("x", 30)
    )
    assert evaluate(shuffling_spark, "x timestamp_ntz", rows, column) == [
        (20250906, False, datetime(2025, 9, 6, 23, 30)),
        (20250907, True, datetime(2025, 9, 7, 0, 30)),
        (20250907, True, datetime(2025, 9, 7, 23, 30)),
        (20250908, False, datetime(2025, 9, 8)),
    ]


def test_text_normalization_ignores_only_case_and_trailing_spaces(spark):
    column = struct(folded("x"), rtrimmed_length("x"))
    texts = ["ZOË  ", " Иван", "a\t", "🙂 "]
    assert evaluate(spark, "x string", zip(texts), column) == [
        ("zoë", 3),
        (" иван", 5),
        ("a\t", 2),
        ("🙂", 1),
    ]


def test_format_key_omits_null_columns(spark):
    rows = [(1, 2**40, 3), (1, 2, None)]
    keys = evaluate(spark, "a long, b long, c long", rows, format_key("a", "b", "c"))
    assert keys == ["1:1099511627776:3", "1:2"]
