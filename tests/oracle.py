"""Helpers that compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDING_TABLES = ("clinics", "clinicians", "patients", "appointments", "sleep_studies",
                  "clinician_notes", "billing", "ingestion_log", "clinician_schedules", "appointment_changes")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):  # Decimal
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows, limit=5):
    a, b = multiset(spark_rows), multiset(duck_rows)
    if a != b:
        only_spark = list((a - b).items())[:limit]
        only_duck = list((b - a).items())[:limit]
        raise AssertionError(f"results differ: {sum((a-b).values())} rows only in Spark, "
                             f"{sum((b-a).values())} only in DuckDB\nSpark: {only_spark}\nDuckDB: {only_duck}")
