"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating, decimal.Decimal)):
        f = float(v)
        if np.isnan(f):
            return None
        return int(f) if f == int(f) else round(f, 6)
    return str(v)


def rows(pdf):
    out = [tuple(_cell(x) for x in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql):
    got = spark_df.toPandas()
    want = con.execute(sql).df()[list(got.columns)]
    a, b = rows(got), rows(want)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
