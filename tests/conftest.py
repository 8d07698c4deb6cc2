import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetmotion.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone has a DST transition in February 2019, which exposes time zone dependencies.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Inputs are tiny, so the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("fleetmotion-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataDirs(dict):
    """Map dataset names to directories, falling back to the sample archives in TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample archives")
        return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> DataDirs:
    """Return the directories of the four generated datasets and the sample archives."""
    return DataDirs(
        awkward=awkward.write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        tame=awkward.write_baseline_tables(tmp_path_factory.mktemp("tame")),
        extreme=awkward.write_extreme_tables(tmp_path_factory.mktemp("extreme")),
        empty=awkward.write_empty_tables(tmp_path_factory.mktemp("empty")),
    )
