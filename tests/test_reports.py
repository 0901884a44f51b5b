"""Report tests against a warehouse built from a ledger small enough to verify by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallystar.functions.accounts import ActivityBandThresholds
from tallystar.operators.reports import compare_models
from tallystar.plans import reports
from tallystar.plans.loading import warehouse_build
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_rows
from tests.tables import day

# Columns: step, type, amount, sender and recipient IDs and balances, expected risk signal bitmask.
LEDGER = """
     11 PAYMENT   10.00  C1 500 490    M1   0   0   0
     12 PAYMENT   10.01  C2 100 89.99  M1   0   0   0
      3 TRANSFER 200.00  C3 200 0      C4   0   0  15
     15 CASH_OUT 200.00  C4 300 100    C2  50 250   1
     35 PAYMENT   30.00  C1 490 460    M1   0   0   0
     59 PAYMENT   40.00  C1 460 420    M2   0   0   0
     83 PAYMENT   50.00  C1 420 370    M2   0   0   0
    131 PAYMENT   60.00  C1 370 310    M1   0   0   0
    155 PAYMENT   70.00  C1 310 240    M2   0   0   0
    179 PAYMENT   80.00  C1 240 160    M1   0   0   0
    203 PAYMENT   90.00  C1 160 70     M2   0   0   0
     38 CASH_OUT  30.00  C5  30 0      C4 100 130   4
     62 TRANSFER  45.00  C2 250 205    C4 130 175   0
     97 CASH_IN    5.00  C3   0 5      C4 175 170   2
"""
LINES = dict(enumerate(map(str.split, LEDGER.strip().splitlines()), start=1))
FIELDS = "type_code amount orig_id orig_before orig_after dest_id dest_before dest_after".split()
FRAUDS, FLAGGED = {3, 12, 13}, {3}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> str:
    ledger = [
        tables.ledger_entry(
            key, int(step), is_fraud=key in FRAUDS, is_flagged_fraud=key in FLAGGED
        )
        | dict(zip(FIELDS, fields))
        for key, (step, *fields) in LINES.items()
    ]
    folder = tmp_path_factory.mktemp("by_hand")
    source = tables.write_tables(folder / "source", ledger=ledger)
    warehouse_build(
        spark, source, str(folder / "star"), bands=ActivityBandThresholds(3, 6)
    )
    return str(folder / "star")


def test_facts_have_expected_risk_signal_keys(spark, star):
    expected = [(key, int(line[-1])) for key, line in LINES.items()]
    facts = Warehouse(spark, star)["fact_transaction"]
    assert_rows(facts, "transaction_key risk_signal_key", expected)


def test_mean_and_median_round_half_up(spark, star):
    daily = Warehouse(spark, star)["fact_daily_financial_activity"]
    first_day_payments = daily.where(
        "activity_date_key = 2024010100 AND transaction_type_key = 4"
    )
    assert_rows(
        first_day_payments, "avg_amount median_amount", [(D("10.01"), D("10.01"))]
    )


def test_scorecard(spark, star):
    assert reports.fraud_scorecard(spark, star).collect() == [
        ("baseline_control", 1, 3, D("33.33"), D("100.00")),
        ("four_signal_scorecard", 2, 3, D("66.67"), D("50.00")),
    ]


def test_fact_with_unmatched_risk_signal_is_excluded_from_both_models(spark, star):
    warehouse = Warehouse(spark, star)
    signals = warehouse["dim_risk_signal"].where(F.col("risk_signal_key") != 15)
    assert compare_models(warehouse["fact_transaction"], signals).collect() == [
        ("baseline_control", 0, 2, D("0.00"), None),
        ("four_signal_scorecard", 1, 2, D("50.00"), D("33.33")),
    ]


@pytest.mark.parametrize("from_summary", [False, True])
def test_top_value_days_includes_ties_at_rank_limit(spark, star, from_summary):
    rows = reports.top_value_days(spark, star, from_summary=from_summary).collect()
    assert [row.amount_rank for row in rows] == [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    assert rows[0] == (day(1), "Cash Out", 1, 200, 1)
    assert rows[-1] == (day(2), "Payment", 1, 30, 10)


@pytest.mark.parametrize("from_summary", [False, True])
def test_moving_average_skips_days_without_revenue(spark, star, from_summary):
    rows = reports.merchant_revenue_trend(
        spark, star, from_summary=from_summary
    ).collect()
    averages = "20.01 25.005 30.003333 35.0025 40.002 45.001667 50.001429 60".split()
    assert [row.calendar_date for row in rows] == [
        day(n) for n in (1, 2, 3, 4, 6, 7, 8, 9)
    ]
    assert [row.revenue_7day_moving_avg for row in rows] == list(map(D, averages))


def test_band_exposure_counts_senders_only(spark, star):
    assert reports.band_fraud_exposure(spark, star).collect() == [
        ("LOW", 2, 2, D("66.6667")),
        ("MEDIUM", 2, 1, D("33.3333")),
        ("HIGH", 1, 0, D("0.0000")),
    ]


def test_tied_merchants_share_rank_and_previous_rank_ignores_top_n_limit(spark, source):
    accounts = [tables.version(key, f"M{key}") for key in (1, 2, 3, 4)]
    january = {1: 9, 2: 9, 3: 5}
    february = {2: 1, 3: 7, 4: 7}
    facts = [
        tables.fact(key, step, amount, dest_account_key=key)
        for step, revenue_by_merchant in ((1, january), (800, february))
        for key, amount in revenue_by_merchant.items()
    ]
    folder = tables.write_tables(
        source,
        dim_date=tables.dim_date_rows(1, 816),
        dim_account=accounts,
        fact_transaction=facts,
    )
    assert_rows(
        reports.top_merchants_by_month(spark, folder, top=1),
        "merchant_id revenue_rank previous_rank",
        [("M1", 1, None), ("M2", 1, None), ("M3", 1, 3), ("M4", 1, None)],
    )
