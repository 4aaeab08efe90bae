"""Row-set comparison between Spark results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("station_status_raw", "station_information_captures", "region_captures", "feed_records", "landing_days")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return float(f"{v:.9g}") if math.isfinite(v) else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, reference_rows, ordered: bool = False) -> None:
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in reference_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} reference rows"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-12), f"row {i} col {j}: {u} != {w}\n{x}\n{y}"
            else:
                assert u == w, f"row {i} col {j}: {u!r} != {w!r}\n{x}\n{y}"
