"""Shared fixtures: one local Spark session and the test lake folders.

The folder holding the sf0.001, sf0.01 and sf0.1 lakes comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))
# Python workers import the package from the repository as well
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(REPO)] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from cellscope.session import build_session

    session = build_session("local[4]", app_name="cellscope-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake_small() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def lake_tiny() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def lake_odd() -> str:
    """A small lake with NULLs, repeated rows and repeated keys, next to the
    scale-factor folders."""
    odd = data_dir() / "odd"
    if not odd.exists():
        pytest.skip("no odd lake next to the scale-factor folders")
    return str(odd)
