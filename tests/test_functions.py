"""Tests that compare column expressions with expected values from plain Python."""

from datetime import date, datetime, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from martwright.functions import text, times
from martwright.functions.rules import first_matching_label
from tests.support import at, make_df

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
dates = st.dates(date(1900, 1, 1), date(2100, 1, 1))


def evaluate(spark, ddl, rows, expression):
    return [row[0] for row in make_df(spark, ddl, rows).select(expression).collect()]


@few_examples
@given(st.lists(st.none() | st.integers(-(2**63), 2**63 - 1), min_size=30))
@example([-1, 0, 9, 59, 60, 599, 6001, 2**63 - 1])
def test_format_duration(spark, minutes):
    actual = evaluate(spark, "n bigint", zip(minutes), times.format_duration(col("n")))
    assert actual == [
        None if n is None or n < 0 else f"{n // 60:02}:{n % 60:02}" for n in minutes
    ]


@few_examples
@given(st.lists(st.tuples(dates, st.integers(0, 30)), min_size=40))
def test_weekdays_between(spark, spans):
    rows = [(start, start + timedelta(days)) for start, days in spans]
    actual = evaluate(
        spark, "a date, b date", rows, times.weekdays_between(col("a"), col("b"))
    )
    assert actual == [
        sum((start + timedelta(n)).weekday() < 5 for n in range(days + 1))
        for start, days in spans
    ]


def test_timestamp_ntz_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = at("2022-03-13 02:30:00.000001")
    elapsed = times.seconds_between(
        times.timestamp_ntz_lit(at("2022-03-13")), col("t")
    ).cast("double")
    assert evaluate(spark, "t timestamp_ntz", [(dst_gap_time,)], elapsed) == [
        9000.000001
    ]


def test_time_bucket_is_exact_at_boundaries(spark):
    width = timedelta(days=8)
    microsecond = timedelta(microseconds=1)
    boundaries = [datetime(1970, 1, 1) + width * n for n in (-3, 0, 2400)]
    rows = [
        (timestamp,)
        for boundary in boundaries
        for timestamp in (boundary - microsecond, boundary)
    ]
    buckets = evaluate(
        spark, "t timestamp_ntz", rows, times.time_bucket(col("t"), width)
    )
    assert buckets == [-4, -3, -1, 0, 2399, 2400]


def test_text_comparisons_ignore_only_case_and_trailing_spaces(spark):
    rows = list(zip(["Éa", "éA  ", " éa", "ea", "éa\t", "", None]))
    expected = [True, True, False, False, False, False, None]
    assert evaluate(spark, "t string", rows, text.is_one_of("t", ["ÉA "])) == expected
    assert evaluate(spark, "t string", rows, text.like_any("t", ["É_"])) == expected
    assert evaluate(spark, "t string", rows, text.is_blank("t")) == [False] * 5 + [
        True,
        None,
    ]


def test_first_matching_label_respects_order_and_uses_default_for_null(spark):
    label = first_matching_label(
        {"large": col("n") > 5, "positive": col("n") > 0}, "other"
    )
    assert evaluate(spark, "n int", zip([9, 1, None]), label) == [
        "large",
        "positive",
        "other",
    ]
