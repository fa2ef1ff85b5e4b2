"""Shared Spark session and dataset fixtures."""

import itertools
import os
from pathlib import Path

import pytest

from fivestack.session import build_session
from fivestack.sources import tables
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so limiting the JIT to the C1 compiler is faster.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        # A half-hour offset and daylight saving expose any reliance on the session's time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fivestack tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def regular(data_root) -> str:
    """Return the path to a dataset of a few thousand realistic matches."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Return the path to a small dataset with ties, duplicates, nulls and malformed records."""
    return samples.write_dataset(
        tmp_path_factory.mktemp("hostile"), **samples.make_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["regular", "hostile", "empty"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory, ``table(name, rows)``, that builds a DataFrame for an input table."""
    file_counter = itertools.count()

    def build_table(name, rows):
        path = samples.write_table(
            tmp_path / f"input-{next(file_counter)}.parquet", name, rows
        )
        return getattr(tables, name.upper()).read(spark, path)

    return build_table
