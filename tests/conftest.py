import os

import pytest
from pyspark.sql import SparkSession

from contactweave.session import apply_recommended_settings
from contactweave.sources.catalog import Catalog
from tests import awkward
from tests.helpers import large_table_paths, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone with daylight saving and a half-hour offset exposes unintended timestamp conversions.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return apply_recommended_settings(session)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(awkward_dir, empty_dir) -> dict[str, str]:
    root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder with sf0.01 and sf0.1."
    )
    return {
        "sample": f"{root}/sf0.01",
        "larger": f"{root}/sf0.1",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture
def restart(spark, awkward_dir, tmp_path):
    """Return a factory of catalogs over the edge-case tables, sharing a work directory to simulate job restarts."""
    return lambda: Catalog(spark, awkward_dir, str(tmp_path / "work"))
