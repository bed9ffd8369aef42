"""Shared fixtures: one local Spark session, the table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from roundlens.session import build_session

TABLES = ("headers", "players", "player_ticks", "round_starts", "round_ends", "bomb_plants", "deaths", "player_economy", "assists")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="roundlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roundlens-test-ckpt-"))
    yield session


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
