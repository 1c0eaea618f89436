"""The delivery tables as DuckDB views, for reference SQL."""

from __future__ import annotations

import os

import duckdb

TABLES = ("triple_lines", "label_lines", "link_events", "dump_files", "lineitem", "orders")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
