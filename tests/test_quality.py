import pyarrow.parquet as pq
import pytest

from tallystar import model
from tallystar.errors import DataQualityError
from tallystar.operators.gates import failed_gates, evaluate_table_gates
from tallystar.operators.summaries import summary_table
from tallystar.plans import quality
from tallystar.plans.quality import reconciliation
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_matches_sql, assert_rows, bag
from tests.tables import fact, version


def test_strict_mode_reports_all_violations_in_one_error(spark, source):
    calendar = tables.dim_date_rows(1, 24)
    calendar[0] |= {"hour_of_day": 24, "month_number": 13}
    folder = tables.write_tables(
        source,
        dim_date=calendar,
        dim_account=[version(1, "C1", account_class="customer", first_seen_step=None)],
        fact_transaction=[
            fact(1),
            fact(1),
            fact(2, amount=None),
            fact(3, amount="-0.01"),
        ],
    )
    with pytest.raises(DataQualityError) as exc_info:
        quality.quality_report(spark, folder, strict=True)
    assert str(exc_info.value).removeprefix("quality gates failed: ").split("; ") == [
        "dim_account.chk_account_class: 1",
        "dim_date.chk_hour: 1",
        "dim_date.chk_month: 1",
        "fact_transaction.chk_amount: 1",
        "fact_transaction.not_null: 1",
        "fact_transaction.primary_key: 1",
    ]


def test_summary_gates_check_composite_primary_keys(spark, source):
    facts = [fact(1), fact(2, transaction_type_key=5), fact(3, step=30)]
    folder = tables.write_tables(
        source, dim_account=[version(2, "M1")], fact_transaction=facts
    )
    warehouse = Warehouse(spark, folder)
    daily, revenue = (summary_table(warehouse, spec) for spec in model.SUMMARY_TABLES)
    names = [spec.name for spec in model.SUMMARY_TABLES]
    warehouse.publish(
        *warehouse.stage_all(dict(zip(names, (daily, revenue.union(revenue.limit(1))))))
    )
    report = quality.quality_report(spark, folder, with_summaries=True)
    assert report.count() == 20
    assert failed_gates(report) == ["fact_merchant_revenue.primary_key: 1"]


def test_deduplication_splits_facts_without_losing_or_altering_rows(
    spark, awkward, target
):
    quality.fact_deduplication(spark, awkward, target)
    output = Warehouse(spark, target)
    input_rows = bag(pq.read_table(f"{awkward}/fact_transaction.parquet"))
    assert bag(output["fact_transaction"]) + bag(output["surplus_facts"]) == input_rows
    assert set(bag(quality.fact_deduplication(spark, target), "copies")) == {(1,)}


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward, target):
    quality.fact_quarantine(spark, awkward, target)
    output = Warehouse(spark, target)
    spec = model.FACT_TRANSACTION
    input_rows = bag(pq.read_table(f"{awkward}/fact_transaction.parquet"))
    assert (
        bag(output[spec.name]) + bag(output["quarantined_facts"], *spec.columns)
        == input_rows
    )
    assert not failed_gates(evaluate_table_gates(output[spec.name], spec))


@pytest.mark.parametrize("limit", [0, 10_000])
def test_column_diff_matches_sql_regardless_of_pairing_limit(
    spark, awkward, monkeypatch, limit
):
    monkeypatch.setattr(reconciliation, "PAIRING_LIMIT", limit)
    assert_matches_sql(
        quality.load_column_diff(spark, awkward), quality.load_column_diff, awkward
    )


def test_column_diff_avoids_join_explosion_on_many_to_many_key(spark, source):
    copies = 30_000
    folder = tables.write_tables(
        source,
        fact_transaction=[fact(1)] * copies + [fact(1, amount=None)],
        staged_facts=[tables.staged_fact(n, "f", 1) for n in range(copies)],
    )
    assert_rows(
        quality.load_column_diff(spark, folder).where("mismatches > 0"),
        "column_name compared_pairs mismatches null_mismatches",
        [("transaction_amount", copies * (copies + 1), copies, copies)],
    )
