"""Shared fixtures for the Spark session, test data directories and failure injection."""

import os
from pathlib import Path

import pytest

from ledgerloom.session import local_session
from ledgerloom.sources import filesystem


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a one-time failure just before or after a job marks the named output complete."""
    create_text = filesystem.create_text
    pending_failures = {}

    def create_or_fail(spark, path, text):
        timing = next(
            (
                pending_failures.pop(name)
                for name in list(pending_failures)
                if name in path
            ),
            None,
        )
        if timing != "before":
            create_text(spark, path, text)
        if timing:
            raise RuntimeError(f"stopped {timing} completing {path}")

    def inject_failure(output, timing="before"):
        pending_failures[output] = timing

    monkeypatch.setattr(filesystem, "create_text", create_or_fail)
    return inject_failure
