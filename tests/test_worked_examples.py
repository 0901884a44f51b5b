"""Test jobs against hand-calculated results, derived independently of the jobs and their SQL."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallystar.jobs import JOBS
from tests import tables
from tests.awkward import MAX_AMOUNT
from tests.compare import assert_rows
from tests.tables import correction, day, ledger_entry, fact, version


@pytest.fixture
def run(spark, source):
    return lambda name, **rows: JOBS[name](spark, tables.write_tables(source, **rows))


def test_calendar_extension_adds_full_days_across_leap_day(run):
    ledger = [ledger_entry(1, step=24 * 59 + 10), ledger_entry(2, step=24 * 61 + 1)]
    calendar_df = run(
        "calendar_extension",
        ledger=ledger,
        dim_date=tables.dim_date_rows(1, 24 * 59 + 2),
    )
    rows = {row.date_key: tuple(row[1:]) for row in calendar_df.collect()}
    assert (len(rows), min(rows), max(rows)) == (70, 2024022902, 2024030223)
    assert rows[2024022916] == (
        *(
            1433,
            datetime(2024, 2, 29, 16),
            date(2024, 2, 29),
            16,
            29,
            60,
            4,
            "Thursday",
            9,
        ),
        *(2, "February", 1, 2024, False, True, "AFTERNOON", True),
    )
    assert rows[2024022917][-4:-1] == (False, False, "AFTERNOON")
    assert rows[2024030209][-4:-1] == (True, False, "MORNING")


def test_type_mapping_is_case_sensitive_and_ignores_duplicates(run):
    ledger = [
        *[ledger_entry(1, type_code="PAYMENT")] * 2,
        ledger_entry(2, type_code="payment"),
    ]
    mapping_df = run("transaction_type_mapping", ledger=ledger)
    assert set(mapping_df.where("type_code > 'E'").collect()) == {
        ("PAYMENT", "MAPPED", 4, "Payment", "OUT", "MERCHANT", False, True, 1),
        ("TRANSFER", "UNUSED", 5, "Transfer", "OUT", "CUSTOMER", True, False, 0),
        ("payment", "UNMAPPED", None, None, None, None, None, None, 1),
    }


def test_risk_signal_combinations_at_boundary_values(run):
    ledger = [
        ledger_entry(1, step=7, amount="149.99"),
        ledger_entry(2, step=7, type_code="CASH_IN"),
        ledger_entry(3, dest_id="M1", dest_after=0, orig_before=0, orig_after=0),
        ledger_entry(4, step=6, amount=150),
        *[ledger_entry(5, step=25, amount=1000, dest_after=0)] * 2,
    ]
    combinations_df = run("risk_signal_combinations", ledger=ledger)
    assert combinations_df.count() == 16
    assert_rows(
        combinations_df.where("transaction_count > 0"),
        "risk_signal_key reason_code_list risk_score risk_tier transaction_count",
        [
            (0, None, 0, "NONE", 3),
            (3, "OFF_HOURS,HIGH_VALUE", 50, "MEDIUM", 1),
            (15, "LEDGER_GAP,EMPTIED,OFF_HOURS,HIGH_VALUE", 100, "CRITICAL", 1),
        ],
    )


def test_missing_and_unmatched_locations_map_to_unknown_member(run):
    ledger = [
        ledger_entry(key, location_id=location_id)
        for key, location_id in enumerate([3, -1, None, 77])
    ]
    assert_rows(
        run("location_lookup", ledger=ledger),
        "transaction_key location_key country_code city_name is_unknown_member lookup_result",
        [
            (0, 3, "AA", None, False, "MATCHED"),
            (1, -1, None, None, True, "MATCHED"),
            (2, -1, None, None, True, "MISSING"),
            (3, -1, None, None, True, "UNMATCHED"),
        ],
    )


def test_fact_measures_account_for_funds_direction(run):
    ledger = [
        ledger_entry(
            1,
            25,
            "PAYMENT",
            20,
            orig_before=30,
            orig_after=0,
            dest_before=0,
            dest_after=0,
        ),
        ledger_entry(2, 24, "CASH_IN", 5, orig_before=0, orig_after=5, location_id=77),
        ledger_entry(3, 1, orig_before=MAX_AMOUNT, orig_after=-1, dest_after=None),
        ledger_entry(4, amount=-1),
        ledger_entry(5, type_code="REFUND"),
    ]
    assert_rows(
        run("transaction_fact_build", ledger=ledger),
        "date_key location_key orig_balance_delta dest_balance_delta orig_ledger_variance "
        "dest_ledger_variance balance_drain_ratio is_account_emptied",
        [
            (2024010200, 1, -30, 0, -10, -20, Decimal("0.666667"), True),
            (2024010123, -1, 5, -5, 0, 0, None, False),
            (
                2024010100,
                1,
                None,
                None,
                Decimal("-9999999999999990.99"),
                None,
                0,
                False,
            ),
        ],
    )


def test_account_history_check_counts_each_violation_type(run):
    intervals_by_account = {
        "sound": [(1, 3), (3, None)],
        "gap": [(1, 3), (4, None)],
        "covered": [(1, 10), (2, 3), (5, None)],
        "empty": [(1, 4), (2, 2), (3, 1), (4, None)],
        "closed": [(1, 2)],
        "open twice": [(1, None), (2, None)],
    }
    rows = [
        (account, *interval)
        for account, intervals in intervals_by_account.items()
        for interval in intervals
    ]
    accounts = [version(key, *row) for key, row in enumerate(rows)]
    assert set(run("account_history_check", dim_account=accounts).collect()) == {
        ("gap", 2, 1, 0, 0, 1),
        ("covered", 3, 1, 0, 2, 0),
        ("empty", 4, 1, 2, 0, 0),
        ("closed", 1, 0, 0, 0, 0),
        ("open twice", 2, 2, 0, 1, 0),
    }


def test_account_lookup_uses_latest_valid_version_with_exclusive_end(run):
    accounts = [
        version(1, "C1", 2, 9),
        version(2, "C1", 4, 6, "HIGH"),
        version(3, "C2", 4),
    ]
    ledger = [
        ledger_entry(day_number, step=24 * day_number) for day_number in (1, 2, 4, 6, 9)
    ]
    assert_rows(
        run("account_key_lookup", dim_account=accounts, ledger=ledger),
        "transaction_key orig_account_key orig_activity_band dest_account_key",
        [
            (1, None, None, None),
            (2, 1, "LOW", None),
            (4, 2, "HIGH", 3),
            (6, 1, "LOW", 3),
        ]
        + [(9, None, None, 3)],
    )


def test_velocity_uses_24_hour_lookback_excluding_current_hour(run):
    transfers = [(1, "C2"), (1, "C2"), (25, "C3"), (26, "C2"), (100, "C3")]
    ledger = [
        ledger_entry(key, step, dest_id=receiver)
        for key, (step, receiver) in enumerate(transfers)
    ]
    assert_rows(
        run("sender_velocity", ledger=ledger),
        "step recent_count recent_amount recent_receivers hours_since_last is_new_receiver",
        [
            *[(1, 0, 0, 0, None, True)] * 2,
            (25, 2, 20, 1, 24, True),
            (26, 1, 10, 1, 1, False),
        ]
        + [(100, 0, 0, 0, 74, False)],
    )


def test_fan_in_needs_five_senders_within_24_steps(run):
    def make_inbound_entries(
        receiver: str, first_key: int, steps: list[int]
    ) -> list[dict]:
        return [
            ledger_entry(first_key + n, step, orig_id=f"S{n % 5}", dest_id=receiver)
            for n, step in enumerate(steps)
        ]

    ledger = make_inbound_entries("C8", 0, [10, 11, 12, 13, 33, 33, 34])
    ledger += make_inbound_entries("C9", 10, [10, 11, 12, 13, 34])
    assert run("fan_in_alerts", ledger=ledger).collect() == [("C8", 33, 5, 6, 60)]


def test_drift_when_all_new_amounts_are_in_top_decile(run):
    facts = [fact(n, amount=n) for n in range(1, 11)]
    ledger = [ledger_entry(n, type_code="PAYMENT", amount="9.01") for n in range(5)]
    (row,) = run("amount_drift", fact_transaction=facts, ledger=ledger).collect()
    psi = 9 * (0.05 - 0.1) * math.log(0.05 / 0.1) + (0.55 - 0.1) * math.log(0.55 / 0.1)
    assert tuple(row) == ("PAYMENT", 10, 5, pytest.approx(psi))


@pytest.mark.parametrize("start", [100, 144, 145])
def test_round_trip_within_72_hours_counts_once_regardless_of_start(run, start):
    legs = [(0, "A", "B"), (30, "B", "C"), (72, "C", "A"), (73, "C", "A")]
    ledger = [
        ledger_entry(n, start + offset, orig_id=orig, dest_id=dest)
        for n, (offset, orig, dest) in enumerate(legs)
    ]
    assert run("round_trip_transfers", ledger=ledger).collect() == [
        (0, 1, 2, "A", 72, 10)
    ]


def test_coverage_reports_first_exclusion_reason_per_fact(run):
    accounts = [version(1, "C1", 1, 2), version(2, "M1")]
    facts = [
        fact(1),
        fact(2, step=9000, transaction_type_key=9),
        fact(3, dest_account_key=1),
    ]
    coverage_df = run("report_coverage", dim_account=accounts, fact_transaction=facts)
    assert_rows(
        coverage_df.where(
            "report IN ('merchant_revenue_trend', 'band_fraud_exposure')"
        ),
        "outcome transaction_count",
        [
            ("COUNTED", 1),
            ("UNKNOWN_DATE", 1),
            ("RECEIVER_NOT_MERCHANT", 1),
            ("EXPIRED_SENDER", 3),
        ],
    )


def test_restatement_nets_voids_against_amendments(run):
    facts = [fact(1, is_fraud=1), fact(2), fact(3, step=30)]
    corrections = [correction(1, 1, 1, "VOID"), correction(2, 2, 1, new_amount=14)]
    restatement_df = run(
        "daily_restatement", fact_transaction=facts, fact_corrections=corrections
    )
    assert restatement_df.collect() == [(day(1), 2, 1, -6, -1)]


def test_reconciliation_lists_mismatched_columns_for_redelivered_facts(run):
    balances = dict.fromkeys(
        ["orig_before", "orig_after", "dest_before", "dest_after"], 0
    )
    ledger = [
        ledger_entry(1, 10, "PAYMENT", **balances),
        ledger_entry(2, 11, "PAYMENT", 12, **balances),
    ]
    ledger.append(ledger_entry(3))
    reconciliation_df = run(
        "ledger_fact_reconciliation", fact_transaction=[fact(1), fact(2)], ledger=ledger
    )
    expected = [(1, None), (2, "date_key,transaction_amount")]
    assert_rows(reconciliation_df, "transaction_key differences", expected)


def test_checksum_ignores_row_order_and_detects_one_cent_change(run):
    facts = [fact(1), fact(2), fact(3, step=30)]
    before = set(run("fact_daily_checksums", fact_transaction=facts).collect())
    changed_facts = [fact(3, step=30, orig_balance_after="0.01"), fact(2), fact(1)]
    after = set(run("fact_daily_checksums", fact_transaction=changed_facts).collect())
    assert len(before) == len(after) == 2 and len(before & after) == 1
