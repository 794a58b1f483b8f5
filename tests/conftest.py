"""Shared fixtures for the local Spark session and test datasets."""

import pytest

from skyledger.session import build_session
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.comparison import get_sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


class _LazyDatasets(dict):
    """Resolves sample datasets lazily so tests on generated data can run without them."""

    def __missing__(self, name: str) -> str:
        return get_sample_folder({"sample": "sf0.001", "larger_sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    return _LazyDatasets(
        awkward=write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_dataset(tmp_path_factory.mktemp("empty"), {}),
    )
