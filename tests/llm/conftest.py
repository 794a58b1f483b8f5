"""Fixtures that exercise large-corpus code paths with only a few documents."""

import pytest

from skyledger.llm.core.blocks import BLOCK_BYTES_CONF
from skyledger.operators.joins import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING


@pytest.fixture
def as_if_large(spark):
    """Use tiny batches and blocks, and disable partition coalescing and broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BLOCK_BYTES_CONF: "2000",
        BROADCAST_ROWS_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "20",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def without_python_workers(spark, monkeypatch):
    """Make a query fail if any of its jobs runs a Python function on the executors."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
