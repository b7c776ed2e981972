"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table sets (and ``odd``, a small set with nulls and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from finlens.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(shuffle_partitions=8)
    session.conf.set("spark.finlens.output.dir", str(tmp_path_factory.mktemp("finlens-out")))
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
