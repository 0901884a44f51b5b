from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar.cli import main
from tallystar.jobs import JOBS
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_rows, bag


def test_passes_options_to_job_and_writes_output(spark, source, target):
    folder = tables.write_tables(
        source, ledger=[tables.ledger_entry(1, amount="20.50"), tables.ledger_entry(2)]
    )
    args = ["--source", folder, "--high-value", "20.50", "--output", target]
    assert main(["scored_transactions", *args], spark) == 0
    flags = bag(pq.read_table(target), "transaction_key", "scorecard_flag")
    assert set(flags) == {(1, True), (2, False)}


def test_reads_source_and_target_from_environment(
    spark, source, target, monkeypatch, capsys
):
    folder = tables.write_tables(source, staged_facts=[tables.staged_fact(1, "f", 1)])
    monkeypatch.setenv("TALLYSTAR_SOURCE", folder)
    monkeypatch.setenv("TALLYSTAR_TARGET", target)
    for _ in range(2):
        assert main(["load_by_name", "--load-ts", "2024-05-01T06:00"], spark) == 0
    facts = Warehouse(spark, target)["fact_transaction"]
    assert_rows(facts, "dw_load_ts", [(datetime(2024, 5, 1, 6),)])

    capsys.readouterr()
    assert main(["unused_folders"], spark) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert main(["compact", "fact_transaction"], spark) == 0
    assert bag(Warehouse(spark, target)["fact_transaction"]) == bag(facts)


def test_write_job_requires_target(awkward, monkeypatch, capsys):
    monkeypatch.delenv("TALLYSTAR_TARGET", raising=False)
    with pytest.raises(SystemExit):
        main(["warehouse_load", "--source", awkward])
    assert "required: --target" in capsys.readouterr().err


def test_invalid_value_error_includes_option_name(awkward, capsys):
    with pytest.raises(SystemExit):
        main(["scored_transactions", "--source", awkward, "--high-value", "lots"])
    assert "--high-value: 'lots' is not a valid Decimal" in capsys.readouterr().err


def test_failed_quality_gates_return_nonzero_exit_code(spark, awkward, empty, capsys):
    assert main(["quality_report", "--source", empty, "--strict"], spark) == 0
    assert main(["quality_report", "--source", awkward, "--strict"], spark) == 1
    assert "fact_transaction.primary_key" in capsys.readouterr().err


def test_every_job_has_help_and_is_in_the_readme(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name in JOBS:
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert "--source" in capsys.readouterr().out
        assert f"`{name}`" in readme
