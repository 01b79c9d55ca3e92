import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridetime.config import SESSION_SETTINGS
from ridetime.sources.tables import ensure_database

# Huge pages speed up first access to heap memory, especially on virtual machines.
_HUGE_PAGES_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry each failed task once to mimic a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _HUGE_PAGES_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SESSION_SETTINGS)
        # Share generated classes across the sessions of the many short streaming queries.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Expose any dependence on the session time zone: this one is neither UTC nor the buses'
        # local zone, and has a fractional-hour offset.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def database(spark, tmp_path) -> str:
    return ensure_database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))
