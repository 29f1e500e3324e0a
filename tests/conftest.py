import os
from pathlib import Path

import pytest

from macrofund.session import build_session
from macrofund.storage.warehouse import Warehouse
from tests.odd_inputs import make_edge_case_tables, write_inputs


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
        # Reduce compilation and file creation overhead, which dominates thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write small edge-case input tables and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
