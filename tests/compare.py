"""Order-insensitive comparison of a Spark result with a DuckDB oracle query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["fact_task_history", "fact_task_history_details", "dim_location_master", "dim_product_master",
          "dim_customer_profile", "dim_rf_user", "hr_dim_wages", "fact_location_history", "hsloca_extract",
          "hsdetl_extract", "lawson_fact_expense", "sv_fact_image_analysis_task", "fact_location", "locate_extract",
          "fact_inventory_details", "indetl_extract"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under the directory named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when the two results hold the same rows (as multisets); else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        extra = sorted(set(s_rows) - set(d_rows), key=_sort_key)[:limit]
        missing = sorted(set(d_rows) - set(s_rows), key=_sort_key)[:limit]
        return f"row count {len(s_rows)} vs {len(d_rows)}; only spark {extra}; only oracle {missing}"
    s_sorted, d_sorted = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not all(_close(x, y) for x, y in zip(a, b))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
