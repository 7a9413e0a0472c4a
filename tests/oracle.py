"""Run a job next to its reference SQL and compare the two results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from vigia.sources.tables import TABLES, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def compare(df, root: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result, as messages."""
    cols, rows = duckdb_rows(root, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} sql {cols}")
        common = [c for c in df.columns if c in cols]
        idx = [cols.index(c) for c in common]
        rows = [tuple(r[i] for i in idx) for r in rows]
        df = df.select(*common)
    spark_rows = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    sql_rows = Counter(tuple(_norm(v) for v in r) for r in rows)
    only_spark = spark_rows - sql_rows
    only_sql = sql_rows - spark_rows
    if only_spark or only_sql:
        problems.append(f"rows differ: {sum(only_spark.values())} only in spark, "
                        f"{sum(only_sql.values())} only in sql; e.g. spark {list(only_spark)[:limit]} "
                        f"sql {list(only_sql)[:limit]}")
    return problems
