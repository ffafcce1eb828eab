"""Reference SQL run over the same tables, outside Spark."""

import datetime as dt
import glob
import os

import duckdb


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return round(value, 9) if isinstance(value, float) else value


def rows_by_sql(root, sql):
    """(column names, sorted rows) of ``sql`` over every table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{files}')")
    found = con.execute(sql)
    return [c[0] for c in found.description], sorted((tuple(map(_plain, r)) for r in found.fetchall()), key=repr)


def rows_of(df):
    return df.columns, sorted((tuple(map(_plain, r)) for r in df.collect()), key=repr)
