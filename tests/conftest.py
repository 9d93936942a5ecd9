from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_study import write_edge_case_study
from tests.support import settings
from trialmill.scale.groups import MAX_GROUP_ROWS
from trialmill.session import start_session
from trialmill.sources.study import Study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "trialmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "512k",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(data_dir, tmp_path_factory) -> str:
    """Write a small study with many data errors and boundary values, and return its path."""
    study_dir = tmp_path_factory.mktemp("odd-study")
    write_edge_case_study(study_dir, rule_tables=data_dir / "sf0.001")
    return str(study_dir)


@pytest.fixture(scope="session")
def odd_study(spark, odd_folder) -> Study:
    return Study(spark, odd_folder)


@pytest.fixture(scope="session")
def catalog(odd_study):
    return odd_study.catalog


@pytest.fixture
def small_tasks(spark):
    """Lower the group size limit so that a few dozen rows are too many for a single task."""
    with settings(spark, {MAX_GROUP_ROWS: "60"}):
        yield
