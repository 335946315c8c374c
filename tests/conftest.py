import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables, write_tables
from tickloom.folders import Location
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # DST and a half-hour offset expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("tests", local_cores=4, extra=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["recorded", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))
