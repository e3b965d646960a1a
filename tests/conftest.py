import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabstand.session import build_session
from cabstand.sources.dataset import Dataset
from cabstand.storage import scratch
from cabstand.storage.database import Database
from cabstand.storage.lake import Lake
from tests import awkward, builders

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch code that does not preserve wall-clock time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={spark_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium(spark: SparkSession) -> Dataset:
    """A dataset large enough to train and evaluate a model."""
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.build_tables()
    )


@pytest.fixture(scope="session")
def awkward_finite_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The edge-case dataset without infinite values, which the embedded database cannot store."""
    tables = awkward.build_tables(with_infinities=False)
    return builders.write_dataset(tmp_path_factory.mktemp("finite"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"), scratch.unique_name("test"))


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database.at(spark)


@pytest.fixture
def downloads(tmp_path: Path) -> Path:
    download_dir = tmp_path / "down loads"
    download_dir.mkdir()
    return download_dir
