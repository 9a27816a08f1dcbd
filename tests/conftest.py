import os
from pathlib import Path

import pytest

from tests.dirty_tables import generate_dirty_tables
from tests.rows import EMPTY_TABLES
from tests.support import write_tables
from tillbook.session import build_session

# Disable the optimizing JIT compiler, whose overhead does not pay off for thousands of tiny jobs.
# Use vfork because Hadoop spawns a process per file.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a non-UTC session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), generate_dirty_tables())


@pytest.fixture
def books_folder(tmp_path) -> str:
    return str(tmp_path / "the books")


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a function that adds rows to initially empty tables and returns their directory."""
    input_dir = tmp_path / "in put"
    write_tables(input_dir, EMPTY_TABLES)
    return lambda tables: write_tables(input_dir, tables)
