import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tallystar.session import build_session
from tallystar.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.tables import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a DST change mid-ledger; results must be unaffected."""
    session = build_session(
        "tallystar-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic sample warehouse and its feeds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "source"


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def stop_at_publish(monkeypatch):
    """Return a context manager that crashes a job just before or after its n-th publish."""

    @contextmanager
    def inject_crash(nth: int = 1, after: bool = False):
        original_publish = Warehouse.publish
        call_counter = count(1)

        def failing_publish(*args, **kwargs):
            should_crash = next(call_counter) == nth
            if after or not should_crash:
                original_publish(*args, **kwargs)
            if should_crash:
                raise SimulatedCrash("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Warehouse, "publish", failing_publish)
            yield

    return inject_crash
