"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
folders comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from clicklens.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("clicklens-work")
    session = local_session(4, app="clicklens-tests", checkpoint_dir=str(work))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def rows(df, *cols):
    """Collected rows as a sorted list of tuples (None sorts first)."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((x is not None, x) for x in t))
