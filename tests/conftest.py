"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from sql_checks import duck

from cadence.operators.shop import ShopTables
from cadence.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="cadence-ckpt-"),
                            extra={"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def shop(spark, sf_dir):
    return ShopTables.read(spark, sf_dir)


@pytest.fixture(scope="session")
def con(sf_dir):
    return duck(sf_dir)
