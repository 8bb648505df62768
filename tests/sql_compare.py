"""Helpers to compare a Spark result with DuckDB reference SQL."""

import decimal
import math

import duckdb

TABLES = ["staff_raw", "staff_clean", "peer_subjects"]


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.11g}")
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canon(rows, ordered=False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, tables_dir, sql, ordered=False):
    cols, want = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = canon([tuple(r) for r in df.collect()], ordered)
    want = canon(want, ordered)
    assert len(got) == len(want)
    assert got == want
