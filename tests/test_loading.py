from decimal import Decimal

import pytest

from tallystar import model
from tallystar.errors import DataQualityError, SchemaError
from tallystar.operators.summaries import summary_table
from tallystar.plans import loading
from tallystar.plans.quality import orphan_key_audit
from tallystar.session import scoped_settings
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.awkward import MAX_AMOUNT
from tests.compare import assert_rows, bag
from tests.measure import recorded_tasks
from tests.tables import correction, ledger_entry, fact, staged_fact, version


def collect_tables(spark, folder: str, *names: str) -> dict:
    warehouse = Warehouse(spark, folder)
    return {name: bag(warehouse[name]) for name in names if name in warehouse}


def assert_no_orphans(spark, folder: str) -> None:
    assert set(bag(orphan_key_audit(spark, folder), "null_rows", "orphan_rows")) == {
        (0, 0)
    }


def test_build_is_idempotent_and_quality_failure_blocks_publish(
    spark, awkward, source, target
):
    loading.warehouse_build(spark, awkward, target)
    first_run = collect_tables(spark, target, *model.TABLES, "rejected")
    assert_no_orphans(spark, target)
    warehouse = Warehouse(spark, target)
    for name, spec in model.TABLES.items():
        assert warehouse[name].schema == spec.schema
    reasons = {reason for (reason,) in bag(warehouse["rejected"], "reject_reason")}
    assert reasons == {"UNMAPPED_TYPE", "NEGATIVE_AMOUNT", "NULL_REQUIRED"}

    duplicate_keys_folder = tables.write_tables(
        source, dim_location=tables.LOCATIONS * 2
    )
    with pytest.raises(DataQualityError, match="dim_location.primary_key"):
        loading.warehouse_build(spark, duplicate_keys_folder, target)
    assert Warehouse(spark, target).version == warehouse.version

    loading.warehouse_build(spark, awkward, target)
    assert collect_tables(spark, target, *first_run) == first_run


def test_build_rejects_rows_with_delta_or_variance_overflow(spark, source, target):
    ledger = [
        ledger_entry(1, orig_before=MAX_AMOUNT, orig_after=f"-{MAX_AMOUNT}"),
        ledger_entry(2, orig_before=0, orig_after=MAX_AMOUNT),
        ledger_entry(3, type_code="CASH_IN", orig_before=0, orig_after=MAX_AMOUNT),
    ]
    loading.warehouse_build(spark, tables.write_tables(source, ledger=ledger), target)
    expected = [(1, "OUT_OF_RANGE"), (2, "OUT_OF_RANGE")]
    assert_rows(
        Warehouse(spark, target)["rejected"], "transaction_key reject_reason", expected
    )


def test_build_finds_rejects_without_rescanning_valid_rows(
    spark, source, target, tmp_path
):
    ledger = [
        ledger_entry(key, type_code="PAYMENT", dest_id="M1") for key in range(5000)
    ]
    ledger += [ledger[0], *[ledger_entry(-1, dest_id=None, memo="kept")] * 2]
    folder = tables.write_tables(source, ledger=ledger)
    with recorded_tasks(spark, tmp_path) as tasks:
        loading.warehouse_build(spark, folder, target)
    # Scans: validation, accounts, fact range bounds, fact rows, summaries (3) and quality checks.
    assert sum(task.rows_read for task in tasks) // 5000 <= 8
    warehouse = Warehouse(spark, target)
    assert warehouse["fact_transaction"].count() == 5000
    assert set(warehouse["rejected"].columns) == {*ledger[0], "reject_reason"}
    assert_rows(
        warehouse["rejected"], "reject_reason memo", [("NULL_REQUIRED", "kept")]
    )


def test_large_totals_for_existing_accounts_load_with_auto_broadcast_disabled(
    spark, source
):
    ledger = [ledger_entry(key, amount=6 * 10**15) for key in (1, 2)]
    accounts = [version(1, "C1"), version(2, "C2")]
    folder = tables.write_tables(source, ledger=ledger, dim_account=accounts)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = loading.ledger_incremental_load(spark, folder)
    assert_rows(result_df, "inserted new_accounts", [(2, 0)])


def test_incremental_load_shuffles_only_accounts_in_batch(spark, source, tmp_path):
    accounts = [version(key, f"C{key}") for key in range(5000)]
    folder = tables.write_tables(source, ledger=[ledger_entry(1)], dim_account=accounts)
    with recorded_tasks(spark, tmp_path) as tasks:
        loading.ledger_incremental_load(spark, folder)
    assert 0 < sum(task.rows_shuffled for task in tasks) < 100


def test_incremental_load_does_not_rescan_batch_for_rejects_hours_or_account_ids(
    spark, source, target, tmp_path
):
    ledger = [ledger_entry(key, step=24 * 20 + key % 30) for key in range(5000)]
    ledger += [
        ledger[0],
        ledger_entry(-1, step=24 * 40, dest_id=None),
        ledger_entry(-2, amount=None),
    ]
    folder = tables.write_tables(source, ledger=ledger, dim_account=[version(1, "C1")])
    with recorded_tasks(spark, tmp_path) as tasks:
        loading.ledger_incremental_load(spark, folder, target)
    # Scans: key range, validation, account totals and fact rows.
    assert sum(task.rows_read for task in tasks) // 5000 == 4
    warehouse = Warehouse(spark, target)
    assert_rows(
        warehouse["fact_transaction"],
        "orig_account_key dest_account_key",
        [(1, 2)] * 5000,
    )
    assert_rows(
        warehouse["dim_account"],
        "account_id total_txn_count",
        [("C1", 1), ("C2", 5000)],
    )
    assert_rows(warehouse["rejected"], "transaction_key", [(-1,), (-2,)])
    assert warehouse["dim_date"].count() == 24 * (14 + 3)


def test_incremental_load_adds_missing_dimension_rows_once(
    spark, source, target, stop_at_publish
):
    folder = tables.write_tables(
        source,
        dim_risk_signal=tables.RISK_SIGNALS[:1],
        dim_location=tables.LOCATIONS[1:],
        dim_account=[version(1, "C1", 2, 4), version(5, "C1", 9), version(2, "M1")],
        fact_transaction=[fact(1)] * 2,
        ledger=[
            ledger_entry(1),
            ledger_entry(2, step=10, amount=200, location_id=77),
            *[ledger_entry(3, step=24 * 5 + 10)] * 2,
            ledger_entry(4, step=24 * 20 + 10),
            ledger_entry(5, type_code="REFUND", memo="kept for review"),
        ],
    )
    initial_tables = collect_tables(spark, folder, *model.TABLES)
    with stop_at_publish():
        loading.ledger_incremental_load(spark, folder, target)
    assert collect_tables(spark, target, *model.TABLES) == initial_tables

    loading.ledger_incremental_load(spark, folder, target)
    warehouse = Warehouse(spark, target)
    assert_rows(
        warehouse["fact_transaction"],
        "transaction_key orig_account_key dest_account_key location_key",
        [(1, 1, 2, 1), (1, 1, 2, 1), (2, 1, 6, -1), (3, 1, 6, 1), (4, 5, 6, 1)],
    )
    assert_rows(
        warehouse["rejected"],
        "reject_reason memo",
        [("UNMAPPED_TYPE", "kept for review")],
    )
    assert warehouse["dim_date"].count() == 24 * 21
    assert_no_orphans(spark, target)

    first_run = collect_tables(spark, target, *model.TABLES, "rejected")
    rerun_df = loading.ledger_incremental_load(spark, folder, target)
    assert set(bag(rerun_df, "inserted", "new_accounts")) == {(0, 0)}
    assert collect_tables(spark, target, *first_run) == first_run
    assert collect_tables(spark, folder, *model.TABLES) == initial_tables


def test_incremental_load_summaries_match_full_rebuild(spark, source, target):
    def make_payment(key, step):
        return ledger_entry(key, step, "PAYMENT", key, dest_id="M1")

    ledger = [make_payment(1, 5), make_payment(2, 30)]
    loading.warehouse_build(spark, tables.write_tables(source, ledger=ledger), target)
    folder = tables.write_tables(
        source, ledger=[*ledger, make_payment(3, 31), make_payment(4, 100)]
    )
    loading.ledger_incremental_load(spark, folder, target)
    warehouse = Warehouse(spark, target)
    for spec in model.SUMMARY_TABLES:
        actual = bag(warehouse[spec.name], *spec.attributes)
        assert (
            actual == bag(summary_table(warehouse, spec), *spec.attributes)
            and len(actual) == 3
        )


def test_load_by_name_is_case_insensitive_and_reports_failed_files(
    spark, source, target
):
    rows = [
        staged_fact(1, "good", 1, amount=f"{MAX_AMOUNT}49"),
        staged_fact(2, "bad", 2),
        staged_fact(3, "bad", 3, dest_balance_after=f"{MAX_AMOUNT}50"),
    ]
    staged = tables.arrow_table("staged_facts", rows)
    uppercased = staged.rename_columns([name.upper() for name in staged.column_names])
    loading.load_by_name(
        spark, tables.write_tables(source, staged_facts=uppercased), target
    )
    warehouse = Warehouse(spark, target)
    assert warehouse["fact_transaction"].schema == model.FACT_TRANSACTION.schema
    assert_rows(
        warehouse["fact_transaction"], "transaction_amount", [(Decimal(MAX_AMOUNT),)]
    )
    assert warehouse["failed_files"].collect() == [("bad", 1)]

    folder = tables.write_tables(
        source, staged_facts=staged.drop_columns("transaction_amount")
    )
    for job in (loading.load_by_name, loading.staged_fact_upsert):
        with pytest.raises(SchemaError, match="transaction_amount"):
            job(spark, folder, target)
    history = loading.staged_file_load(spark, folder, target)
    assert_rows(history, "status rows_loaded", [("FAILED", 0)] * 2)


def test_staged_load_is_idempotent_and_retries_fixed_files(
    spark, source, target, stop_at_publish
):
    valid = [staged_fact(1, "a", 1), staged_fact(2, "a", 1)]
    folder = tables.write_tables(
        source, staged_facts=[*valid, staged_fact(3, "b", 2, amount=-1)]
    )
    with stop_at_publish():
        loading.staged_file_load(spark, folder, target)
    for _ in range(2):
        history = loading.staged_file_load(spark, folder, target)
        assert set(history.collect()) == {
            ("a", 2, 0, "LOADED", 2, 20),
            ("b", 1, 1, "FAILED", 0, 0),
        }
        assert_rows(
            Warehouse(spark, target)["bad_staged_rows"],
            "reasons",
            [("NEGATIVE_AMOUNT",)],
        )

    tables.write_tables(source, staged_facts=[staged_fact(4, "b", 2), *valid])
    history = loading.staged_file_load(spark, folder, target)
    assert_rows(history, "source_file status", [("a", "LOADED"), ("b", "LOADED")])
    warehouse = Warehouse(spark, target)
    assert_rows(warehouse["fact_transaction"], "transaction_key", [(1,), (1,), (2,)])
    assert warehouse["bad_staged_rows"].isEmpty()


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark, source, target):
    folder = tables.write_tables(
        source,
        fact_transaction=[fact(1), fact(2), fact(2), fact(3), fact(9), fact(9)],
        staged_facts=[
            staged_fact(1, "f", 1, amount="9.995"),
            staged_fact(2, "f", 2),
            staged_fact(3, "f", 3, amount=50),
            staged_fact(4, "f", 3, amount=None),
            staged_fact(5, "f", 4),
            staged_fact(6, "f", 4, amount=10**16),
        ],
    )
    actions_df = loading.staged_fact_upsert(spark, folder, target)
    expected = [(1, "UNCHANGED"), (2, "UPDATE"), (4, "UPDATE"), (5, "INSERT")]
    assert_rows(actions_df, "staged_id merge_action", expected)
    warehouse = Warehouse(spark, target)
    facts_df = warehouse["fact_transaction"]
    assert_rows(
        facts_df.selectExpr("*", "year(dw_load_ts) = 2024 AS is_old"),
        "transaction_key transaction_amount location_key is_old",
        [(1, 10, 1, True), (2, 10, 1, False), (3, None, 1, False), (4, 10, -1, False)]
        + [(9, 10, 1, True)] * 2,
    )
    assert_rows(warehouse["set_aside_staged_rows"], "staged_id", [(6,)])

    rerun_df = loading.staged_fact_upsert(spark, folder, target)
    assert set(bag(rerun_df, "merge_action")) == {("UNCHANGED",)}
    assert bag(Warehouse(spark, target)["fact_transaction"]) == bag(facts_df)


def test_corrections_apply_in_event_time_order_and_are_idempotent(
    spark, source, target
):
    corrections = [
        correction(1, 1, step=9, new_amount=30),
        correction(2, 1, step=5, new_amount=20, new_is_fraud=1),
        correction(3, 1, step=7, kind="VOID"),
        correction(5, 2, step=7, kind="VOID"),
        correction(4, 2, step=7, new_amount=1),
        *[correction(6, 404, step=1, new_amount=1)] * 2,
    ]
    facts = [fact(1), fact(1), fact(2), fact(3)]
    folder = tables.write_tables(
        source, fact_transaction=facts, fact_corrections=corrections
    )
    loading.fact_corrections_merge(spark, folder, target)
    warehouse = Warehouse(spark, target)
    columns = "transaction_key transaction_amount is_fraud"
    expected = [(1, 30, 1), (1, 30, 1), (3, 10, 0)]
    assert_rows(warehouse["fact_transaction"], columns, expected)
    assert_rows(warehouse["unmatched_corrections"], "correction_id", [(6,)])

    first_run = warehouse["fact_transaction"].toArrow()
    folder = tables.write_tables(
        source, fact_transaction=first_run, fact_corrections=corrections
    )
    loading.fact_corrections_merge(spark, folder, target)
    assert bag(Warehouse(spark, target)["fact_transaction"]) == bag(first_run)


def test_text_files_are_ingested_in_file_order(spark, source, target):
    def csv_line(key, amount):
        return f"{key},5,PAYMENT,{amount},C1,2,0.50,M1,0,0,0,1,"

    # The malformed lines are synthetic test data.
    source.mkdir()
    (source / "a.csv").write_text(
        f"transaction_key,step\r\n{csv_line(1, 1)}\r\n{csv_line(1, 2)}\r\n"
    )
    (source / "b.csv").write_text(
        "\n".join([csv_line("01", 3), csv_line(2, "1e3"), "", csv_line(3, " 4 ")])
    )
    status_df = loading.ledger_file_ingest(spark, str(source), target, text_files=True)
    expected = ["HEADER", "OK", "DUPLICATE", "DUPLICATE", "BAD_VALUE", "BLANK", "OK"]
    assert [row.status for row in status_df.orderBy("line_id").collect()] == expected
    warehouse = Warehouse(spark, target)
    assert len(warehouse["branch_transactions"].columns) == 13
    assert_rows(
        warehouse["branch_transactions"], "amount location_id", [(1, None), (4, None)]
    )
    (bad_record,) = (
        warehouse["quarantined_lines"].where("reason = 'BAD_VALUE'").collect()
    )
    assert bad_record.line_text == csv_line(2, "1e3") and bad_record.file_name.endswith(
        "b.csv"
    )
