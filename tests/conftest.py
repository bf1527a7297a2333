from __future__ import annotations

import os
from pathlib import Path

import pytest

from musterbook.session import build_session
from musterbook.sources.warehouse import Warehouse
from musterbook.storage import FileLayout
from tests import awkward
from tests.support import FORCE_SKEW_SETTINGS, get_plan_input_columns


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def every_key_heavy(settings):
    """Simulate a large, skewed input: treat nearly every key as a hot key and disable automatic broadcast joins."""
    settings(FORCE_SKEW_SETTINGS)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the unmodified sample dataset and a small edge-case dataset with all skew handling forced on."""
    if request.param == "awkward":
        request.getfixturevalue("every_key_heavy")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shuffles(monkeypatch) -> list[set[str]]:
    """Record the input columns of every shuffle in the query plans of the test's writes."""
    shuffle_columns = []
    original_write = FileLayout.write

    def record_and_write(layout, df, target) -> None:
        shuffle_columns.extend(get_plan_input_columns(df, "Exchange"))
        original_write(layout, df, target)

    monkeypatch.setattr(FileLayout, "write", record_and_write)
    return shuffle_columns
