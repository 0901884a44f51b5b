from datetime import datetime

import pyarrow.parquet as pq

from tallystar.model import DIM_ACCOUNT, FACT_DAILY_ACTIVITY, OPEN_END_DATE
from tallystar.plans import modelling
from tallystar.plans.quality import account_history_check
from tallystar.session import scoped_settings
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_rows, bag, query
from tests.tables import account_snapshot, day, fact, version

VERSION_COLUMNS = ("account_id", "effective_from_date", "account_key")


def test_scd2_incremental_merge_matches_batch_merge_and_is_idempotent(
    spark, source, target
):
    snapshots = [
        account_snapshot("C1", 3, "HIGH"),
        account_snapshot("C1", 10, "HIGH"),
        account_snapshot("C1", 20, "HIGH", total_txn_count=None),
        account_snapshot("C2", 3, first_seen_step=30),
        account_snapshot("C2", 20, None),
        account_snapshot("C0", 20, first_seen_step=None),
    ]
    existing_versions = [version(7, "C1", start=5)]
    folder = tables.write_tables(
        source, dim_account=existing_versions, account_snapshots=snapshots
    )

    def run_merge(subfolder: str, **settings):
        modelling.account_history_merge(
            spark, folder, f"{target}/{subfolder}", **settings
        )
        return Warehouse(spark, f"{target}/{subfolder}")["dim_account"]

    batch_df = run_merge("at_once", load_ts=datetime(2024, 5, 1))
    assert_rows(
        batch_df,
        "account_key account_id effective_from_date effective_to_date "
        "activity_band total_txn_count",
        [
            (7, "C1", day(5), day(10), "LOW", 1),
            (8, "C2", day(2), day(20), "LOW", 1),
            (9, "C1", day(10), OPEN_END_DATE, "HIGH", None),
            (10, "C0", day(20), OPEN_END_DATE, "LOW", 1),
            (11, "C2", day(20), OPEN_END_DATE, None, 1),
        ],
    )
    for day_number in (3, 10, 20):
        incremental_df = run_merge(
            "stepwise", as_of=day(day_number), load_ts=datetime(2024, 5, 1)
        )
    assert bag(incremental_df) == bag(batch_df) == bag(run_merge("at_once"))


def test_new_surrogate_keys_are_unique_with_extreme_existing_keys(spark, awkward):
    merged = bag(modelling.account_history_merge(spark, awkward), *VERSION_COLUMNS)
    assert (
        bag(pq.read_table(f"{awkward}/dim_account.parquet"), *VERSION_COLUMNS) < merged
    )
    assert len({key for _, _, key in merged} - {None}) == merged.total()


def test_profile_keys_do_not_depend_on_partitioning(spark, sample):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keys = sorted(
            bag(modelling.account_profiles(spark, sample), "account_id", "account_key")
        )
    assert [key for _, key in keys] == list(range(1, len(keys) + 1))


def test_repair_produces_valid_history_and_maps_every_dropped_key(
    spark, awkward, target
):
    modelling.account_history_repair(spark, awkward, target)
    warehouse = Warehouse(spark, target)
    assert warehouse["dim_account"].schema == DIM_ACCOUNT.schema
    assert account_history_check(spark, target).isEmpty()
    assert set(bag(modelling.account_history_repair(spark, target), "was_changed")) == {
        (False,)
    }

    id_by_key = dict(
        bag(query(awkward, "SELECT account_key, account_id FROM dim_account")).keys()
    )
    valid_keys = {key for (key,) in bag(warehouse["dim_account"], "account_key")}
    key_map = dict(warehouse["account_key_map"].collect())
    assert key_map.keys() == id_by_key.keys() - valid_keys
    assert all(
        new in valid_keys and id_by_key[new] == id_by_key[old]
        for old, new in key_map.items()
    )


def test_rekey_updates_only_keys_with_effective_account_version(spark, source, target):
    accounts = [version(1, "C1", 1, 3), version(3, "C1", 5), version(2, "M1")]
    facts = [fact(1, step=10), fact(2, step=80), fact(3, step=120), fact(4, step=9000)]
    folder = tables.write_tables(source, dim_account=accounts, fact_transaction=facts)
    rekeyed_df = modelling.fact_account_rekey(spark, folder, target)
    assert rekeyed_df.collect() == [(3, day(5), "ORIG", 1, 3)]
    facts[2]["orig_account_key"] = 3
    expected = tables.arrow_table("fact_transaction", facts)
    assert bag(Warehouse(spark, target)["fact_transaction"]) == bag(expected)


def test_facts_with_null_type_are_aggregated_separately(spark, source):
    facts = [fact(n, amount=n, transaction_type_key=None if n else 0) for n in range(4)]
    folder = tables.write_tables(source, fact_transaction=facts)
    summary_df = modelling.daily_financial_activity(spark, folder)
    expected = [(0, 0, 0), (None, 6, 2)]
    assert_rows(summary_df, "transaction_type_key total_amount median_amount", expected)


def test_refresh_overwrites_only_affected_date_partitions(
    spark, source, target, stop_at_publish
):
    old = {"dw_load_ts": datetime(2024, 1, 5)}
    facts = [
        fact(1, 5, **old),
        fact(2, 30, **old),
        fact(3, 60, **old),
        fact(4, 6),
        fact(5, 80),
    ]
    folder = tables.write_tables(source, fact_transaction=facts)
    with stop_at_publish(2):
        modelling.daily_activity_refresh(spark, folder, target)
    initial_files = set(Warehouse(spark, target)[FACT_DAILY_ACTIVITY.name].inputFiles())

    result_df = modelling.daily_activity_refresh(spark, folder, target)
    expected = ["UPDATED", "KEPT", "KEPT", "INSERTED"]
    assert [
        row.refresh_action for row in result_df.orderBy("calendar_date").collect()
    ] == expected
    summary_df = Warehouse(spark, target)[FACT_DAILY_ACTIVITY.name]
    assert len(initial_files & set(summary_df.inputFiles())) == 2

    full_rebuild = bag(modelling.daily_financial_activity(spark, folder))
    assert bag(summary_df, *FACT_DAILY_ACTIVITY.attributes) == full_rebuild
    modelling.daily_activity_refresh(spark, folder, target)
    rerun_df = Warehouse(spark, target)[FACT_DAILY_ACTIVITY.name]
    assert bag(rerun_df, *FACT_DAILY_ACTIVITY.attributes) == full_rebuild


def test_refresh_resumes_from_previous_watermark(spark, source, target):
    def run_refresh(num_loads: int) -> set[str]:
        facts = [
            fact(n, 24 * n, dw_load_ts=datetime(2024, 3, n))
            for n in range(1, num_loads + 1)
        ]
        folder = tables.write_tables(source, fact_transaction=facts)
        assert (
            modelling.daily_activity_refresh(spark, folder, target).count() == num_loads
        )
        return set(Warehouse(spark, target)[FACT_DAILY_ACTIVITY.name].inputFiles())

    # The load at the watermark is reprocessed in case it was still being written.
    assert len(run_refresh(num_loads=3) & run_refresh(num_loads=4)) == 2
