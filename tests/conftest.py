"""Shared fixtures: one local session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from dockline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="dockline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


SCALES = os.environ.get("DOCKLINE_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="session", params=SCALES)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)
