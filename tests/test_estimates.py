import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import combinations

import pyarrow as pa
import pytest

from tallystar.plans import estimates
from tallystar.plans.estimates.sketches import SENDER_SKETCHES, active_senders
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_rows, query, records

MOVEMENTS_SQL = """(
    SELECT DISTINCT *, DATE '2024-01-01' + floor((step - 1) / 24)::INT AS day
    FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0
)"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a dataset with groups large enough that the sketches are no longer exact."""
    folder = tmp_path_factory.mktemp("crowded")
    tables.write_tables(
        folder, ledger=[tables.ledger_entry(1)], fact_transaction=[tables.fact(1)]
    )
    amount_sql = "(hash(n) % 1000000 * 0.01)::DECIMAL(18, 2)"

    def replicate_rows(table_name: str, replacements: str) -> pa.Table:
        subquery = f"(SELECT *, unnest(range(300000)) AS n FROM {table_name})"
        columns = f"* EXCLUDE n REPLACE (n AS transaction_key, {replacements})"
        return query(folder, f"SELECT {columns} FROM {subquery}")

    ledger = replicate_rows(
        "ledger",
        f"{amount_sql} AS amount, (n % 9 * 120)::INT AS step, 'C' || n % 100003 AS orig_id, "
        "'C' || 100000 // (1 + hash(-n) % 100000) || '-' || if(n % 2 = 0, n, 0) AS dest_id",
    )
    facts = replicate_rows(
        "fact_transaction",
        f"{amount_sql} AS transaction_amount, n // 2 AS orig_account_key",
    )
    return tables.write_tables(folder, ledger=ledger, fact_transaction=facts)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_rank(value, sorted_values: list, rank: float, tol: float) -> None:
    left = bisect_left(sorted_values, value)
    right = bisect_right(sorted_values, value)
    assert left < right, "the estimate must be one of the amounts"
    assert (
        left <= rank * len(sorted_values) + tol
        and right >= rank * len(sorted_values) - tol
    )


def test_daily_estimates_are_within_error_bounds(spark, folder):
    sql = """
        SELECT calendar_date, transaction_type_key, count(*), sum(coalesce(transaction_amount, 0)),
            list(transaction_amount) FILTER (transaction_amount IS NOT NULL),
            count(DISTINCT orig_account_key), count(DISTINCT dest_account_key)
        FROM fact_transaction JOIN dim_date USING (date_key) GROUP BY ALL ORDER BY 1, 2
    """
    approx_rows = sorted(estimates.approx_daily_activity(spark, folder).collect())
    for row, exact_row in zip(approx_rows, records(query(folder, sql)), strict=True):
        *keys_and_totals, amounts, sender_count, receiver_count = exact_row.values()
        assert list(row[:4]) == keys_and_totals
        assert_close_count(row.distinct_orig_accounts, sender_count)
        assert_close_count(row.distinct_dest_accounts, receiver_count)
        if amounts:
            assert_rank(row.median_amount, sorted(amounts), 0.5, 0.01 * len(amounts))
        else:
            assert row.median_amount is None


def test_percentiles_are_within_rank_error(spark, folder):
    sql = f"SELECT type_code, list(amount ORDER BY amount) FROM {MOVEMENTS_SQL} GROUP BY ALL"
    amounts_by_type = dict(row.values() for row in records(query(folder, sql)))
    rows = estimates.approx_amount_percentiles(spark, folder).collect()
    assert len(rows) == 5 * len(amounts_by_type)
    for type_code, permille, count, amount in rows:
        assert count == len(amounts_by_type[type_code])
        assert_rank(
            amount, amounts_by_type[type_code], permille / 1000, 0.0005 * count + 1
        )


def test_heavy_hitters_include_all_frequent_receivers_and_exclude_infrequent(
    spark, folder
):
    sql = "SELECT dest_id, count(DISTINCT transaction_key) FROM ledger GROUP BY ALL"
    exact_counts = dict(row.values() for row in records(query(folder, sql)))
    exact_counts.pop(None, None)
    total = sum(exact_counts.values())
    rows = estimates.approx_heavy_receivers(spark, folder).collect()
    heavy_hitters = {
        receiver for receiver, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.dest_id for row in rows}
    for receiver, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[receiver] >= 0.004 * total
        assert abs(estimate - exact_counts[receiver]) <= 0.001 * total


def test_rolling_sender_counts_are_estimated_from_compact_stored_sketches(
    spark, folder, target
):
    sql = f"SELECT day, list(orig_id) FROM {MOVEMENTS_SQL} GROUP BY ALL"
    senders = dict(row.values() for row in records(query(folder, sql)))

    def count_senders(end_date, days: int) -> int:
        return len(
            set().union(
                *(senders.get(end_date - timedelta(n), ()) for n in range(days))
            )
        )

    rows = estimates.approx_rolling_senders(spark, folder, target).collect()
    assert {row[:2] for row in rows} == {
        (day, len(ids)) for day, ids in senders.items()
    }
    for row in rows:
        for days in (1, 7, 30):
            assert_close_count(
                row[f"senders_{days}d"], count_senders(row.calendar_date, days)
            )

    sketches_df = Warehouse(spark, target)[SENDER_SKETCHES]
    last_date = max(senders)
    assert max(len(row.senders) for row in sketches_df.collect()) < 17_000
    estimate = (
        active_senders(sketches_df, last_date - timedelta(11), last_date)
        .first()
        .senders
    )
    assert_close_count(estimate, count_senders(last_date, 12))


def test_payer_shared_by_all_merchants_adds_no_similar_pairs(spark, source):
    payers = {
        f"M{n}": ["everywhere", *(f"C{n}-{k}" for k in range(4))] for n in range(20_000)
    }
    payers["Mtwin"] = [*payers["M7"][:2], *"VWXYZ"]
    pairs = [
        (payer, merchant)
        for merchant, payer_ids in payers.items()
        for payer in payer_ids
    ]
    ledger = [
        tables.ledger_entry(key, 1, "PAYMENT", 1, *pair)
        for key, pair in enumerate(pairs)
    ]
    df = estimates.approx_similar_merchants(
        spark, tables.write_tables(source, ledger=ledger)
    )
    assert df.collect() == [("M7", "Mtwin", 2, 0.2)]


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_similar_merchants_match_exact_jaccard_at_custom_thresholds(
    spark, source, percent
):
    rng = random.Random(percent)
    payers = {
        f"M{n:02}": set(rng.sample(range(7), rng.randint(1, 7))) for n in range(40)
    }
    pairs = [
        (f"C{payer}", merchant) for merchant, ids in payers.items() for payer in ids
    ]
    ledger = [
        tables.ledger_entry(key, 1, "PAYMENT", 1, *pair)
        for key, pair in enumerate(pairs)
    ]
    df = estimates.approx_similar_merchants(
        spark,
        tables.write_tables(source, ledger=ledger),
        min_payers=1,
        min_similarity_pct=percent,
    )
    expected = [
        (a, b, len(payers_a & payers_b))
        for (a, payers_a), (b, payers_b) in combinations(payers.items(), 2)
        if 100 * len(payers_a & payers_b) >= percent * len(payers_a | payers_b)
    ]
    assert expected
    assert_rows(df, "merchant_a merchant_b shared_payers", expected)
