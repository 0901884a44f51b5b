import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.functions import steps
from tallystar.functions.decimals import fraction_sort_key, percent, divide_and_round
from tallystar.functions.signals import SignalThresholds
from tallystar.plans.modelling import scored_transactions
from tests import tables
from tests.compare import assert_rows, records


def round_half_up(value: Fraction, places: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**places)


@pytest.mark.parametrize("places", [2, 4, 6])
def test_division_rounds_half_up_without_double_rounding(spark, places):
    rng, tie = random.Random(places), 2 * 10**places
    cents = [
        (1, tie),
        (-1, tie),
        (1, -tie),
        (10**15, 10**15 * tie + 1),
        (10**18 - 1, 1),
        (0, 7),
    ]
    for _ in range(300):
        cents.append(
            (rng.randint(-(10**18), 10**18), rng.randint(1, 10 ** rng.randint(1, 18)))
        )
    money_type = pa.decimal128(28, 2)
    a, b = (
        pa.array([Decimal(c).scaleb(-2) for c in column], money_type)
        for column in zip(*cents)
    )
    df = spark.createDataFrame(pa.table({"a": a, "b": b}))
    for row in records(
        df.withColumn("q", divide_and_round("a", "b", DecimalType(32, places)))
    ):
        assert Fraction(row["q"]) == round_half_up(
            Fraction(row["a"]) / Fraction(row["b"]), places
        )


def test_percent_returns_null_on_zero_denominator_or_overflow(spark):
    df = spark.range(1).select(
        percent(F.lit(1), F.lit(0)), percent(F.lit(10), F.lit(1))
    )
    assert tuple(df.first()) == (None, None)


def test_fraction_sort_key_orders_values_beyond_double_precision(spark):
    n = 10**12
    assert (n - 1) / n == n / (n + 1)
    smaller, larger, equal = (
        fraction_sort_key(F.lit(a), F.lit(b))
        for a, b in [(n - 1, n), (n, n + 1), (2 * n - 2, 2 * n)]
    )
    assert tuple(spark.range(1).select(smaller < larger, smaller == equal).first()) == (
        True,
        True,
    )


def test_step_conversions_handle_pre_epoch_steps_and_dst_transitions(spark):
    day = steps.step_date("id")
    hour = steps.step_hour("id")
    df = spark.range(-50, 9000, 7).select(
        "id",
        steps.hour_start_timestamp(day, hour).alias("start"),
        steps.date_key(day, hour).alias("key"),
        steps.to_step(day, hour).alias("back"),
    )
    for step, ts, key, round_trip in (row.values() for row in records(df)):
        assert (ts, key, round_trip) == (
            tables.step_to_datetime(step),
            tables.date_key(step),
            step,
        )


def test_scorecard_thresholds_are_configurable(spark, source):
    ledger = [
        tables.ledger_entry(1, step=8, amount=50),
        tables.ledger_entry(2, step=9, amount=50),
    ]
    folder = tables.write_tables(source, ledger=ledger)
    custom_thresholds = SignalThresholds(high_value=Decimal(50), off_hours_end=8)
    columns = "transaction_key signal_count scorecard_flag"
    assert_rows(
        scored_transactions(spark, folder), columns, [(1, 0, False), (2, 0, False)]
    )
    scored_df = scored_transactions(
        spark, folder, thresholds=custom_thresholds, min_signals=2
    )
    assert_rows(scored_df, columns, [(1, 2, True), (2, 1, False)])
