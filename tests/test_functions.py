from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import DST_GAP_TIME
from tests.support import at
from tillhouse.functions.money import to_money
from tillhouse.functions.parsing import parse
from tillhouse.functions.text import normal_form, stored_length
from tillhouse.functions.times import (
    campaign_start,
    epoch_micros,
    to_epoch_seconds,
    from_epoch_seconds,
    hour_start,
)
from tillhouse.operators.frames import create_dataframe
from tillhouse.schema import TIMESTAMP


def apply_to_values(spark, data_type, values, transform):
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(transform(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "bigint",
            {"-0": 0, "007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "+1", " 1", "1\n", "1.0", "١", "-"],
        ),
        (
            "double",
            {"-1.50": -1.5, "3": 3.0},
            ["1.", ".5", "1e3", "NaN", "Infinity", "1,5"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-3-01", "2024-03", "0000-01-01"],
        ),
        (
            TIMESTAMP,
            {
                "2024-03-10 02:30:00": DST_GAP_TIME,
                "2024-01-01 00:00:00.5": at("2024-01-01 00:00:00.500"),
            },
            [
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:00.1234567",
                "2024-01-01 00:00:00Z",
            ],
        ),
        ("string", {" a ": " a "}, []),
    ],
)
def test_parse_accepts_only_strict_formats(spark, kind, good, bad):
    parsed = apply_to_values(
        spark, "string", [*good, *bad, "", None], lambda text: parse(text, kind)
    )
    assert parsed == [*good.values(), *[None] * (len(bad) + 2)]


def test_to_money_rounds_half_away_from_zero_and_nulls_unrepresentable_values(spark):
    amounts = [
        1.005,
        -0.125,
        2.675,
        9999999999.994,
        9999999999.995,
        float("nan"),
        float("-inf"),
    ]
    expected = [
        *map(Decimal, ["1.01", "-0.13", "2.68", "9999999999.99"]),
        None,
        None,
        None,
    ]
    assert apply_to_values(spark, "double", amounts, to_money) == expected


def test_length_counts_code_points_without_trailing_spaces(spark):
    assert apply_to_values(
        spark, "string", [" a  ", "😀😀", "a\t", "a\u00a0"], stored_length
    ) == [2, 2, 2, 2]


def test_normal_form_changes_only_spaces_and_ascii_letters(spark):
    assert apply_to_values(spark, "string", [" ab-1 ", "éß\t"], normal_form) == [
        "AB-1",
        "éß\t",
    ]


def test_epoch_arithmetic_preserves_fractional_seconds_and_ignores_dst(spark):
    timestamps = [
        datetime.min,
        at("1969-12-31 23:59:59.999999"),
        DST_GAP_TIME,
        datetime.max,
    ]
    micros = [(ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps]
    assert apply_to_values(spark, TIMESTAMP, timestamps, epoch_micros) == micros
    assert (
        apply_to_values(
            spark,
            TIMESTAMP,
            timestamps,
            lambda ts: from_epoch_seconds(to_epoch_seconds(ts)),
        )
        == timestamps
    )
    assert apply_to_values(spark, TIMESTAMP, [DST_GAP_TIME], hour_start) == [
        at("2024-03-10 02:00")
    ]


def test_campaign_start_is_expiry_minus_duration(spark):
    expiry = at("2022-01-01 00:00:00.25")
    durations = [0, 70 * 86400, 2**63 - 1, -(2**63)]
    campaigns_df = create_dataframe(
        spark,
        f"expiredate {TIMESTAMP}, expiretime bigint",
        [(expiry, duration) for duration in durations],
    )
    start_times = campaigns_df.select(campaign_start()).toArrow().column(0).to_pylist()
    assert start_times == [expiry, at("2021-10-23 00:00:00.25"), None, None]
