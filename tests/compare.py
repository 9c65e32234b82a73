"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["page_views", "interaction_lines", "partner_products", "product_relations",
          "legacy_item_lists", "search_keywords", "run_marks"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
        return ts.value // 1000
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_pdf(df) -> pd.DataFrame:
    # Collect through Arrow with timestamps in UTC.
    return df.toPandas()


def diff(got: pd.DataFrame, exp: pd.DataFrame, columns: list[str] | None = None) -> str | None:
    columns = columns or list(exp.columns)
    if list(got.columns) != list(exp.columns):
        return f"columns {list(got.columns)} != {list(exp.columns)}"
    g, e = rows(got, columns), rows(exp, columns)
    if g == e:
        return None
    from collections import Counter
    cg, ce = Counter(g), Counter(e)
    extra = list((cg - ce).elements())[:5]
    missing = list((ce - cg).elements())[:5]
    return f"{len(g)} rows vs {len(e)} expected; extra {extra}; missing {missing}"
