from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from huddle.runtime import create_local_session, create_local_dataframe
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with daylight saving time to expose results that wrongly depend on the session time zone.
    session = create_local_session(
        extra={
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_points(spark):
    """Return a factory for point DataFrames with ids starting at 0. A scalar becomes a one-dimensional point."""

    def make(vectors) -> DataFrame:
        def to_features(vector):
            if vector is None:
                return None
            values = vector if hasattr(vector, "__len__") else [vector]
            return [None if value is None else float(value) for value in values]

        return create_local_dataframe(
            spark,
            enumerate(map(to_features, vectors)),
            "point_id bigint, features array<double>",
        )

    return make


@pytest.fixture
def many_chunks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles stay spread over all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
