"""Run a DuckDB statement over a folder of tables and compare it with a DataFrame."""

from __future__ import annotations

import glob
import math
import os

import duckdb

_DUCK_TO_SPARK = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
                  "DATE": "date", "TIMESTAMP": "timestamp", "BOOLEAN": "boolean"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    if isinstance(v, (int, float)):
        return (2, round(float(v), 6))
    return (3, str(v))


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    duck_types = [_DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    assert [f.dataType.simpleString() for f in df.schema.fields] == duck_types
    got = [tuple(_key(x) for x in r) for r in df.collect()]
    want = [tuple(_key(x) for x in r) for r in rel.fetchall()]
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want)
    assert got == want
