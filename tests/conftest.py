import os
from contextlib import ExitStack

import pytest

from tallybook.operators.running import SLICE_ROWS_CONF
from tallybook.session import build_session
from tallybook.sources.folders import Folder
from tests.awkward_tables import write_edge_case_tables
from tests.builders import changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        # The tests run many tiny queries, for which the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def tiny_slices(configure):
    """Treat groups of just a few rows as hot keys, so that small inputs exercise the skew-handling code paths."""
    configure({SLICE_ROWS_CONF: 3})


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def tables_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables_root):
    return os.path.join(tables_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=1)
    return str(output_dir)
