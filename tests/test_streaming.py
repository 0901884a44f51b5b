"""Streaming results must match the batch SQL regardless of batching, arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar import streaming
from tallystar.errors import SettingsError
from tallystar.jobs import JOBS
from tallystar.plans import migration
from tallystar.session import scoped_settings
from tallystar.sources import warehouse
from tallystar.sources.warehouse import Warehouse
from tallystar.streaming import upserts
from tallystar.streaming.runner import StreamOptions
from tests import tables
from tests.compare import assert_matches_sql, assert_rows
from tests.measure import recorded_tasks
from tests.tables import correction, ledger_entry, fact

FEEDS = ("ledger", "fact_transaction", "fact_corrections")
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(awkward, source) -> Path:
    """Create a source folder with the `awkward` dimension tables and an empty folder per feed."""
    shutil.copytree(
        awkward, source, ignore=lambda *_: [f"{feed}.parquet" for feed in FEEDS]
    )
    for feed in FEEDS:
        (source / feed).mkdir()
    return source


def write_feed_file(
    inbox: Path, rows: list[dict] | pa.Table, feed: str = "ledger"
) -> None:
    table = rows if isinstance(rows, pa.Table) else tables.arrow_table(feed, rows)
    temp_file = inbox / "arriving"
    pq.write_table(table, temp_file)
    temp_file.rename(inbox / feed / f"{len(list((inbox / feed).iterdir()))}.parquet")


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_matches_batch_sql_across_micro_batches_and_restarts(
    spark, awkward, inbox, target, stop_at_publish, monkeypatch, name
):
    def write_input_chunk(offset: int) -> None:
        for feed in FEEDS:
            write_feed_file(
                inbox, pq.read_table(f"{awkward}/{feed}.parquet")[offset::3], feed
            )

    def run():
        return JOBS[name](spark, str(inbox), target, options=ONE_FILE_PER_BATCH)

    monkeypatch.setattr(upserts, "BATCHES_PER_COMPACTION", 2)
    monkeypatch.setattr(warehouse, "MAX_FOLDERS", 2)
    assert run().isEmpty()
    write_input_chunk(0)
    write_input_chunk(1)
    with stop_at_publish(after=True):
        run()
    with stop_at_publish():
        run()
    write_input_chunk(2)
    assert_matches_sql(run(), JOBS[name], awkward)


def test_late_row_merges_two_sessions(spark, inbox, target):
    write_feed_file(
        inbox,
        [ledger_entry(1, 1), ledger_entry(2, 13), ledger_entry(3, 20, dest_id="C3")],
    )
    sessions = streaming.stream_sender_sessions(spark, str(inbox), target)
    assert_rows(sessions, "first_step", [(1,), (13,), (20,)])
    write_feed_file(inbox, [ledger_entry(4, 7, dest_id="C3"), ledger_entry(1, 1)])
    sessions = streaming.stream_sender_sessions(spark, str(inbox), target)
    assert sorted(sessions.collect()) == [
        ("C1", 1, 13, 3, 30, 2),
        ("C1", 20, 20, 1, 10, 1),
    ]


def test_sessions_match_batch_sql_as_old_sessions_age_out(
    spark, awkward, inbox, target
):
    ledger = pq.read_table(f"{awkward}/ledger.parquet").sort_by("received_ts")
    for offset in range(0, len(ledger), 600):
        write_feed_file(inbox, ledger.slice(offset, 600))
    streaming.stream_sender_sessions(
        spark, str(inbox), target, options=ONE_FILE_PER_BATCH
    )
    sessions = upserts.current_rows(Warehouse(spark, target), "sender_sessions")
    assert_matches_sql(sessions, streaming.stream_sender_sessions, awkward)


def test_ingest_writes_accepted_rows_unchanged_and_partitioned_by_day(
    spark, inbox, target
):
    rows = [
        ledger_entry(1, 1, memo=" rent "),
        ledger_entry(2, 30),
        ledger_entry(3, 30, amount=-1),
    ]
    write_feed_file(inbox, rows)
    streaming.stream_ledger_ingest(spark, str(inbox), target)
    output = Warehouse(spark, target)
    columns = tables.SCHEMAS["ledger"].names
    accepted = output["ledger_accepted"].orderBy("transaction_key").select(*columns)
    assert accepted.toArrow().to_pylist() == rows[:2]
    partitions = {Path(file).parent.name for file in accepted.inputFiles()}
    assert partitions == {"calendar_date=2024-01-01", "calendar_date=2024-01-02"}
    assert_rows(
        output["ledger_quarantine"], "transaction_key outcome", [(3, "BAD_AMOUNT")]
    )


def test_duplicates_across_files_are_counted_once(spark, inbox, target):
    for key in range(2, 6):
        write_feed_file(inbox, [*[ledger_entry(1)] * 5000, ledger_entry(key)])
    activity = streaming.stream_daily_activity(spark, str(inbox), target)
    assert_rows(activity, "transaction_count", [(5,)])


def test_counts_new_rows_and_drops_duplicates_regardless_of_lateness(
    spark, inbox, target
):
    for rows in (
        [ledger_entry(1, 1)],
        [ledger_entry(2, 2000)],
        [ledger_entry(3, 4000)],
        [ledger_entry(1, 1), ledger_entry(5, 2)],
    ):
        write_feed_file(inbox, rows)
    activity = streaming.stream_daily_activity(
        spark, str(inbox), target, options=ONE_FILE_PER_BATCH
    )
    assert_rows(activity, "transaction_count", [(2,), (1,), (1,)])


@pytest.mark.parametrize(
    "name", ["fraud_alerts", "sender_sessions", "transfer_cash_out"]
)
def test_late_row_does_not_shuffle_dimension_or_history(spark, inbox, target, name):
    accounts = [tables.version(key, f"C{key}") for key in range(4000)]
    pq.write_table(
        tables.arrow_table("dim_account", accounts), inbox / "dim_account.parquet"
    )
    history = [
        ledger_entry(n, 1 + n % 90, "TRANSFER", 200, f"C{n}", f"C{n + 1}")
        for n in range(4000)
    ]
    write_feed_file(inbox, history)
    initial_count = JOBS[f"stream_{name}"](spark, str(inbox), target).count()
    write_feed_file(inbox, [ledger_entry(9000, 9, "CASH_OUT", 200)])
    with recorded_tasks(spark, inbox) as tasks:
        result = JOBS[f"stream_{name}"](spark, str(inbox), target)
    assert (
        result.count() == initial_count + 1
        and 0 < sum(task.rows_shuffled for task in tasks) < 50
    )


def test_scorecard_monitor_processes_appends_and_rejects_rewrites(
    spark, source, tmp_path
):
    corrections = [correction(1, 2, 1, new_is_fraud=1)]
    facts = [fact(1, is_fraud=1, risk_signal_key=101), fact(2, step=30)]
    folder = tables.write_tables(
        source, fact_transaction=facts, fact_corrections=corrections
    )
    migration.warehouse_load(spark, folder, f"{tmp_path}/star", database="monitored")
    upstream = Warehouse(spark, f"{tmp_path}/star")

    def run_monitor():
        job = streaming.stream_scorecard_monitor
        return job(spark, f"{tmp_path}/star", f"{tmp_path}/days", verdict_source=folder)

    assert_rows(run_monitor(), "total_frauds true_positives", [(1, 1), (1, 0)])
    upstream.publish(
        upstream.stage_append(
            "fact_transaction", upstream["fact_transaction"].where("is_fraud")
        )
    )
    assert_rows(run_monitor(), "total_frauds true_positives", [(2, 2), (1, 0)])
    upstream.compact("fact_transaction")
    with pytest.raises(SettingsError, match="was rewritten"):
        run_monitor()


def test_running_stream_emits_alerts_without_waiting_for_more_input(
    spark, inbox, target
):
    options = StreamOptions(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_fraud_alerts, spark, str(inbox), target, options=options
        )
        write_feed_file(inbox, [ledger_entry(1, amount=150), ledger_entry(2)])
        deadline = time.monotonic() + 120
        while (
            "fraud_alerts" not in Warehouse(spark, target)
            and time.monotonic() < deadline
        ):
            assert not future.done(), future.exception()
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    alerts = Warehouse(spark, target)["fraud_alerts"]
    assert_rows(alerts, "transaction_key reason_code_list", [(1, "HIGH_VALUE")])


def test_resume_fails_when_checkpoint_is_missing(spark, inbox, target):
    Warehouse(spark, target).publish(progress={"daily_activity": 3})
    with pytest.raises(SettingsError, match="cannot resume"):
        streaming.stream_daily_activity(spark, str(inbox), target)
