"""Test folders and their tables in DuckDB."""

import os

import duckdb

from salesvec.sources import schemas


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every input table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
