"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
from decimal import Decimal

import time

import pytest

from orderwell import jobs
from orderwell.session import local_session

# Collected timestamps are rendered in the process time zone; pin it to the session's.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("spark")
    session = local_session(4, 4, checkpoint_dir=str(base / "checkpoints"),
                            warehouse_dir=str(base / "warehouse"))
    # The test tables never change, so tests of one folder may share its warehouse.
    jobs.warehouse = functools.cache(jobs.warehouse)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def normalize(value):
    """Comparable form of a result cell from Spark or DuckDB."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01")) if value == value.quantize(Decimal("0.01")) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records, columns=None) -> list[tuple]:
    out = []
    for r in records:
        values = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(normalize(v) for v in values))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
