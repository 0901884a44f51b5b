"""Test that rows, summaries and catalog tables stay consistent across jobs on one warehouse."""

from datetime import datetime
from pathlib import Path

import pytest

from tallystar import model
from tallystar.errors import DataQualityError, SettingsError
from tallystar.operators.reports import top_days
from tallystar.operators.summaries import daily_activity, merchant_revenue
from tallystar.plans import loading, migration, modelling, quality, reports
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.awkward import MAX_AMOUNT
from tests.compare import assert_rows, bag
from tests.measure import recorded_tasks
from tests.tables import correction, ledger_entry, fact, staged_fact, version

ACCOUNTS = [version(1, "C1"), version(2, "M1")]


def test_chained_jobs_preserve_rows_and_refresh_tables(spark, source, target):
    folder = tables.write_tables(
        source,
        dim_account=ACCOUNTS,
        fact_transaction=[fact(1), fact(9, step=24 * 20 + 3, amount=1)],
        ledger=[
            ledger_entry(2, 30, "PAYMENT", 20, dest_id="M1"),
            ledger_entry(3, 24 * 20 + 9, amount=30),
        ],
        fact_corrections=[
            correction(1, 2, 1, new_amount=77),
            correction(2, 3, 1, "VOID"),
        ],
        staged_facts=[
            staged_fact(1, "f", 1, step=60, amount=11),
            staged_fact(2, "f", 4, amount=40),
        ],
    )

    def assert_state(amounts_by_key: dict[int, int]) -> None:
        for facts in (
            Warehouse(spark, target)["fact_transaction"],
            "chain.fact_transaction",
        ):
            df = spark.table(facts) if isinstance(facts, str) else facts
            assert_rows(
                df,
                "transaction_key transaction_amount",
                [(9, 1), *amounts_by_key.items()],
            )
        for report in (reports.top_value_days, reports.merchant_revenue_trend):
            assert bag(report(spark, target, from_summary=True)) == bag(
                report(spark, target)
            )

    migration.warehouse_migration(spark, folder, target, database="chain", gates=True)
    loading.ledger_incremental_load(spark, folder, target, gates=True)
    assert_state({1: 10, 2: 20, 3: 30})
    loading.fact_corrections_merge(spark, folder, target)
    assert_state({1: 10, 2: 77})
    loading.staged_fact_upsert(spark, folder, target)
    assert_state({1: 11, 2: 77, 4: 40})
    loading.ledger_incremental_load(spark, folder, target)
    Warehouse(spark, target).compact("fact_transaction")
    assert_state({1: 11, 2: 77, 4: 40})

    unused_dirs = [
        Path(folder).as_posix() for folder in Warehouse(spark, target).unused_folders()
    ]
    active_files = [
        file
        for name in model.TABLES
        for file in spark.table(f"chain.{name}").inputFiles()
    ]
    assert unused_dirs and not any(
        Path(file).is_relative_to(path) for file in active_files for path in unused_dirs
    )


def test_single_row_change_rewrites_only_affected_partitions(spark, source, target):
    accounts = [version(1, "C1", 1, 5), version(3, "C1", 5), version(2, "M1")]
    folder = tables.write_tables(
        source,
        dim_account=accounts,
        fact_transaction=[fact(day, step=24 * day) for day in range(1, 6)],
        fact_corrections=[correction(1, 2, 1, new_amount=77)],
        staged_facts=[staged_fact(1, "f", 3, step=24 * 4)],
    )
    migration.warehouse_load(spark, folder, target, database="by_day")

    def run_and_get_rewritten_days(job, job_source: str) -> set[str]:
        files_before = set(Warehouse(spark, target)["fact_transaction"].inputFiles())
        job(spark, job_source, target)
        files_after = set(Warehouse(spark, target)["fact_transaction"].inputFiles())
        return {Path(file).parent.name[-2:] for file in files_before ^ files_after}

    assert run_and_get_rewritten_days(loading.fact_corrections_merge, folder) == {"02"}
    assert run_and_get_rewritten_days(loading.fact_corrections_merge, folder) == set()
    assert run_and_get_rewritten_days(loading.staged_fact_upsert, folder) == {
        "03",
        "04",
    }
    assert run_and_get_rewritten_days(modelling.fact_account_rekey, target) == {"05"}


def test_merge_handles_out_of_order_corrections_and_late_arriving_facts(
    spark, source, target
):
    def merge_corrections(*corrections: dict):
        source_tables = {
            "fact_transaction": [fact(1)] * 2,
            "fact_corrections": list(corrections),
        }
        folder = tables.write_tables(
            source, **source_tables, staged_facts=[staged_fact(1, "f", 2)]
        )
        return loading.fact_corrections_merge(spark, folder, target)

    assert merge_corrections(
        correction(1, 1, 5, "VOID"), correction(2, 2, 5, new_amount=22)
    ).isEmpty()
    assert merge_corrections(correction(3, 1, 3, new_amount=33)).isEmpty()
    loading.staged_fact_upsert(spark, str(source), target)
    merged_df = merge_corrections(correction(4, 1, 7, new_is_fraud=1))
    expected = [(1, 33, True, 3), (1, 33, True, 3), (2, 22, False, 1)]
    assert_rows(
        merged_df, "transaction_key transaction_amount is_fraud corrections", expected
    )
    assert all(
        Warehouse(spark, target)[name].isEmpty() for name in model.SIDE_TABLES[2:]
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.fact_account_rekey,
        modelling.account_history_repair,
        quality.fact_deduplication,
        quality.fact_quarantine,
    ],
)
def test_rewrite_job_refuses_to_overwrite_table_in_another_warehouse(
    spark, empty, source, job
):
    with pytest.raises(SettingsError, match="has its own"):
        job(spark, empty, tables.write_tables(source))


def test_quality_gates_block_invalid_migration_and_incremental_load(
    spark, source, target
):
    overflow_row = ledger_entry(2, orig_before=MAX_AMOUNT, orig_after=f"-{MAX_AMOUNT}")
    folder = tables.write_tables(
        source, fact_transaction=[fact(1)] * 2, ledger=[overflow_row]
    )
    with pytest.raises(
        DataQualityError, match="failed: fact_transaction.primary_key: 2$"
    ):
        migration.warehouse_migration(spark, folder, target, gates=True)
    assert Warehouse(spark, target).version == 0
    with pytest.raises(DataQualityError, match="failed: fact_transaction.not_null: 1$"):
        loading.ledger_incremental_load(spark, folder, target, gates=True)
    assert Warehouse(spark, target)["dim_account"].isEmpty()


def test_blocked_publish_is_retried_without_invalid_rows(
    spark, source, target, stop_at_publish
):
    staged_rows = [
        staged_fact(1, "f", 1),
        staged_fact(2, "f", 3),
        staged_fact(3, "f", 4, amount=10**16),
    ]
    facts = [fact(1), fact(1, amount=-1), fact(2, amount=None), fact(3, amount=7)]
    dimensions = dict.fromkeys(["dim_date", "dim_risk_signal", "dim_location"], [])
    folder = tables.write_tables(
        source, fact_transaction=facts, staged_facts=staged_rows, **dimensions
    )
    with stop_at_publish(after=True):
        loading.gated_publish(spark, folder, target)
    assert set(loading.gated_publish(spark, folder, target).collect()) == {
        ("MIGRATION", 1, 9, 2, 1, 1, False, 0, 0),
        ("MIGRATION", 2, 6, 0, 0, 0, True, 6, 7),
        ("INCREMENT", 1, 2, 1, 0, 0, False, 6, 7),
        ("INCREMENT", 2, 1, 0, 0, 0, True, 7, 17),
    }
    warehouse = Warehouse(spark, target)
    assert warehouse["quarantined_fact_transaction"].count() == 4
    assert_rows(warehouse["oversized_staged_rows"], "staged_id", [(3,)])


def test_repair_keeps_or_quarantines_each_row_and_is_idempotent(spark, source, target):
    later_load = {"dw_load_ts": datetime(2024, 4, 1)}
    accounts = [
        version(1, "C1", 2, 3),
        version(3, "C1", 3, 5),
        version(4, "C1", 5, band="HIGH"),
    ]
    facts = [
        *[fact(1, location_key=77)] * 2,
        *(
            fact(2, step=120, amount=1),
            fact(2, step=120, **later_load),
            fact(2, amount=-1, **later_load),
        ),
        *(
            fact(3, is_fraud=1),
            fact(3, is_fraud=2),
            fact(4, step=9000, dest_account_key=99),
        ),
    ]
    accounts.append(version(2, "M1"))
    folder = tables.write_tables(source, dim_account=accounts, fact_transaction=facts)
    repaired_df = quality.warehouse_repair(spark, folder, target)
    assert_rows(
        repaired_df,
        "transaction_key orig_account_key location_key",
        [(1, 3, -1), (2, 4, 1)],
    )
    assert_rows(
        Warehouse(spark, target)["set_aside_facts"],
        "transaction_key reasons",
        [
            (1, "REPEATED"),
            (2, "SUPERSEDED"),
            (2, "NEGATIVE_AMOUNT"),
            *[(3, "CONFLICTING")] * 2,
        ]
        + [(4, "UNKNOWN_DATE,UNKNOWN_RECEIVER")],
    )
    assert bag(quality.warehouse_repair(spark, target, target)) == bag(repaired_df)


def test_repair_resolves_suspect_facts_without_extra_full_scans(
    spark, source, target, tmp_path
):
    facts = [*map(fact, range(5000)), fact(1), fact(2, amount=None), *[fact(None)] * 2]
    folder = tables.write_tables(source, dim_account=ACCOUNTS, fact_transaction=facts)
    with recorded_tasks(spark, tmp_path) as tasks:
        repaired_df = quality.warehouse_repair(spark, folder, target)
    # Expected scans: duplicate keys, validation, range bounds, fact write, gates, three for summaries.
    assert sum(task.rows_read for task in tasks) // 5000 <= 8
    assert_rows(repaired_df, "transaction_key", [(key,) for key in range(5000)])
    assert_rows(
        Warehouse(spark, target)["set_aside_facts"],
        "transaction_key reasons",
        [(1, "REPEATED"), (2, "NULL_REQUIRED"), *[(None, "NULL_REQUIRED")] * 2],
    )


def test_repair_keeps_one_fact_row_when_dimension_has_duplicate_keys(
    spark, source, target
):
    dimensions = {"dim_account": ACCOUNTS, "dim_location": tables.LOCATIONS * 2}
    folder = tables.write_tables(source, fact_transaction=[fact(1)], **dimensions)
    assert_rows(
        quality.warehouse_repair(spark, folder, target), "transaction_key", [(1,)]
    )
    assert_rows(Warehouse(spark, target)["set_aside_facts"], "reasons", [("REPEATED",)])


def test_update_cycle_cleans_up_scratch_files(
    spark, source, target, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "tallystar.sources.scratch._shared_folder", lambda _: str(scratch_dir)
    )
    folder = tables.write_tables(
        source, fact_transaction=[fact(1)] * 2, ledger=[ledger_entry(2)] * 2
    )
    metrics_df = loading.warehouse_update_cycle(spark, folder, target, database="tidy")
    assert_rows(metrics_df, "fact_rows", [(2,), (3,), (3,), (3,)])
    assert scratch_dir.is_dir() and not list(scratch_dir.rglob("*.parquet"))


def test_rerun_of_interrupted_update_cycle_deletes_only_its_own_files(
    spark, awkward, target, stop_at_publish
):
    with stop_at_publish(after=True):
        loading.warehouse_update_cycle(spark, awkward, target, database="cycle")
    previous_run_dirs = {
        folder.name for folder in Path(target).glob("tables/*/draft=*")
    }
    final_metrics = loading.warehouse_update_cycle(
        spark, awkward, target, database="cycle"
    ).tail(1)[0]
    warehouse = Warehouse(spark, target)
    assert {
        Path(folder).name for folder in warehouse.unused_folders()
    } == previous_run_dirs
    assert spark.table("cycle.fact_transaction").count() == final_metrics.fact_rows
    for spec, build_summary in zip(
        model.SUMMARY_TABLES, (daily_activity, merchant_revenue)
    ):
        catalog_rows = bag(spark.table(f"cycle.{spec.name}"), *spec.attributes)
        assert catalog_rows == bag(
            build_summary(warehouse["fact_transaction"], warehouse)
        )
    assert bag(warehouse["report_top_value_days"]) == bag(top_days(warehouse))
