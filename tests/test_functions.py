"""Tests for column expressions, covering rounding ties and boundary values."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, explode, lit, sequence

from studiolake.functions import clock, rates, rules
from tests.comparing import collect_rows
from tests.datasets import at, day


def make_timestamp_df(spark, *timestamps):
    values = pa.array([ts and at(ts) for ts in timestamps], pa.timestamp("us", "UTC"))
    return spark.createDataFrame(pa.table({"at": values}))


def test_rounding_modes_match_reference_for_small_ratios(spark):
    k, n = col("k"), col("id")
    ratios_df = spark.range(1, 401).withColumn("k", explode(sequence(lit(0), n)))
    result_df = ratios_df.select(
        k,
        n,
        rates.round_scaled(k / n),
        rates.round_binary(k / n),
        rates.divide_half_up(k, n, 2),
    )
    for numerator, denominator, scaled, binary, half_up in collect_rows(result_df):
        assert scaled == np.rint(numerator / denominator * 100) / 100
        assert binary == round(numerator / denominator, 2)
        assert (
            half_up
            == math.floor(Fraction(100 * numerator, denominator) + Fraction(1, 2)) / 100
        )


def test_divide_half_up_is_exact_beyond_double_precision(spark):
    just_below_tie = rates.divide_half_up(lit(10**18 - 1), lit(8 * 10**18), 2)
    assert collect_rows(spark.range(1).select(just_below_tie)) == [(0.12,)]


def test_division_by_zero_returns_zero_for_share_and_null_for_quotient(spark):
    zero = col("id")
    result_df = spark.range(1).select(
        rates.share(zero, zero), rates.divide_half_up(zero, zero, 2)
    )
    assert collect_rows(result_df) == [(0.0, None)]


def test_format_interval(spark):
    expected = {
        0: "00:00:00",
        -307: "-00:05:07",
        1_414_800: "393:00:00",
        3599: "00:59:59",
        None: None,
    }
    df = spark.createDataFrame(pa.table({"seconds": list(expected)}))
    assert (
        dict(collect_rows(df.select("*", clock.format_interval(col("seconds")))))
        == expected
    )


def test_date_and_hour_use_utc_including_before_epoch(spark):
    df = make_timestamp_df(
        spark, "2024-03-10 00:30", "1969-12-31 23:59:59.999999", None
    )
    assert collect_rows(df.select(clock.utc_date("at"), clock.hour_of_day("at"))) == [
        (day("2024-03-10"), 0),
        (day("1969-12-31"), 23),
        (None, None),
    ]


def test_add_hours_uses_elapsed_time_across_dst_transition(spark):
    shifted_df = make_timestamp_df(spark, "2024-03-10 12:00").select(
        clock.add_hours("at", -24)
    )
    assert collect_rows(shifted_df) == [(at("2024-03-09 12:00"),)]


def test_time_slots_include_start_and_exclude_end(spark):
    expected = {
        "05:59:59.999999": ("off_hours", "closed"),
        "06:00": ("morning", "morning"),
        "12:00": ("afternoon", "afternoon"),
        "16:29:59": ("afternoon", "afternoon"),
        "16:30": ("evening", "evening"),
        "19:00": ("evening", "closed"),
        "21:00": ("off_hours", "closed"),
        None: ("off_hours", "closed"),
    }
    df = make_timestamp_df(spark, *[time and f"2024-06-01 {time}" for time in expected])
    slots_df = df.select(
        rules.UTILIZATION_SLOTS.of("at"), rules.ATTENDANCE_SLOTS.of("at")
    )
    assert collect_rows(slots_df) == list(expected.values())
