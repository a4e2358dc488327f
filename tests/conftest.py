"""Shared fixtures. TEST_DATA_DIR must point to the directory containing the sample tables for each scale factor."""

import os
from pathlib import Path

import pytest

from hourledger.session import build_session
from tests.awkward_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Hadoop spawns a process for each local file it creates. These settings cut that cost and skip checksum files.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(samples, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample dataset plus schema-valid edge-case rows."""
    return write_with_edge_case_rows(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
