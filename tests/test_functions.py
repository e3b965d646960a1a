import datetime
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cabstand.functions import csv_text, money, wallclock
from cabstand.functions.basics import percentage
from cabstand.operators.frames import create_local_df
from tests.builders import rows, parse_timestamp


def test_sums_are_exact_for_cents_fractions_and_large_amounts(spark):
    rng = random.Random(1)
    amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(12), rng.randrange(9))
        for _ in range(2000)
    ]
    expected = sum(
        Decimal(repr(x)).quantize(Decimal("1e-6"), ROUND_HALF_UP) for x in amounts
    )
    invalid_amounts = [math.nan, math.inf, -math.inf, None]
    df = create_local_df(
        spark, [(x,) for x in amounts + invalid_amounts], "amount double"
    )
    assert df.repartition(7).agg(money.exact_sum("amount")).first()[0] == expected


def test_sum_without_finite_amounts_is_null(spark):
    df = create_local_df(spark, [(math.nan,), (None,)], "amount double")
    assert df.agg(money.exact_sum("amount")).first()[0] is None


def test_half_cents_round_away_from_zero(spark):
    payments = [(2.675, 1.0), (-1.005, 0.0)]
    df = create_local_df(spark, payments, "total_amount double, tip_amount double")
    assert rows(df.select(money.trip_cost())) == [
        (Decimal("1.68"),),
        (Decimal("-1.01"),),
    ]


def test_percentage_is_exact(spark):
    assert spark.range(1).select(percentage(F.lit(23), F.lit(160))).first()[0] == 14.38


def test_wallclock_functions_ignore_daylight_saving(spark):
    timestamps = [
        (
            parse_timestamp("2024-03-10 01:59:59.9"),
            parse_timestamp("2024-03-10 02:30:00.1"),
        )
    ]
    df = create_local_df(spark, timestamps, "early timestamp_ntz, late timestamp_ntz")
    result = df.select(
        wallclock.micros_between("early", "late"),
        wallclock.micros_between("late", "early"),
        wallclock.truncate_to_hour("late"),
    )
    assert rows(result) == [
        (1_800_200_000, -1_800_200_000, parse_timestamp("2024-03-10 02:00"))
    ]


@pytest.mark.parametrize("year", [0, 4, 1900, 2000, 2021, 2024, 2100, 2400])
def test_time_pattern_matches_only_valid_dates(year):
    for month in range(14):
        for day in range(33):
            try:
                is_valid = bool(datetime.date(year, month, day))
            except ValueError:
                is_valid = False
            text = f"{year:04}-{month:02}-{day:02} 23:59:59"
            assert bool(re.fullmatch(csv_text.TIME_PATTERN, text)) == is_valid, text
