"""Shared fixtures: a local Spark session, the sample data, and small synthetic datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from termsieve.session import build_session
from tests.brute_force import ReferenceModel
from tests.builders import FORCE_LARGE_DATA_CONF
from tests.made_up_tables import (
    make_edge_case_tables,
    make_single_category_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            # The suite's many tiny jobs run faster without the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark setting for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Force every operator onto its large-data code path."""
    for name, value in FORCE_LARGE_DATA_CONF.items():
        configure(name, value)


@pytest.fixture(params=["usual", "huge"])
def either_path(request) -> None:
    """Run a test twice: with the default settings and on the large-data code path."""
    if request.param == "huge":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def one_category_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("one_category"), **make_single_category_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_model(odd_dir: str) -> ReferenceModel:
    return ReferenceModel.of_folder(odd_dir)


@pytest.fixture(scope="session")
def sample_model(sample_dir: str) -> ReferenceModel:
    return ReferenceModel.of_folder(sample_dir)
