from __future__ import annotations

import hypothesis
import pytest

from tests import awkward
from tests.support import sample_dir, read_stored_rows, write_rows
from vitalrisk.runtime import build_session
from vitalrisk.sources.tables import SCHEMAS

# Property tests check correctness, so disable timing checks that could fail on a busy machine.
hypothesis.settings.register_profile(
    "patient", deadline=None, suppress_health_check=["too_slow"]
)
hypothesis.settings.load_profile("patient")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with build_session("local[*, 2]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def model_rows(small_dir) -> list[dict]:
    return read_stored_rows(small_dir, "risk_models")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, model_rows) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in (awkward.tables() | {"risk_models": model_rows}).items():
        write_rows(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, model_rows) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_rows(
            data_dir, table_name, model_rows if table_name == "risk_models" else []
        )
    return str(data_dir)
