import os
from pathlib import Path

import pytest

from docketry.operators import skew
from docketry.session import build_session
from tests.awkward import generate_edge_case_tables, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # The same plans run on several sets of extracts, so caching their generated code saves minutes.
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.stage.maxConsecutiveAttempts": "20",
            # A time zone with daylight saving exposes any step that treats wall-clock timestamps as instants.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def full_probe(monkeypatch) -> None:
    """Run hot key detection on all rows, so that even small inputs are salted and sliced."""
    monkeypatch.setattr(skew, "UNPROBED_FILES", 0)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_PROBE_HITS", 3)


@pytest.fixture
def awkward(spark, tmp_path_factory, full_probe) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})
