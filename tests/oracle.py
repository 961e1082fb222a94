"""DuckDB reference runs and result comparisons for the tests."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df, columns, digits: int = 6) -> Counter:
    """Multiset of rows (as tuples over ``columns``) of a Spark or pandas frame."""
    if hasattr(df, "toPandas"):
        records = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    else:
        records = [tuple(r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return Counter(tuple(_norm(v, digits) for v in rec) for rec in records)


def assert_same_rows(actual, expected, columns, digits: int = 6) -> None:
    a, e = rows_of(actual, columns, digits), rows_of(expected, columns, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def assert_ranked(actual, expected, rank_col: str, tie_cols, columns) -> None:
    """Ranks agree up to the free order among rows equal on ``tie_cols``.

    Per tie group, the multiset of rows and the set of ranks must agree.
    """
    def groups(df):
        rows = rows_of(df, list(tie_cols) + [c for c in columns if c not in tie_cols] + [rank_col])
        out: dict = {}
        nt = len(tie_cols)
        for row, k in rows.items():
            g = out.setdefault(row[:nt], (Counter(), Counter()))
            g[0][row[nt:-1]] += k
            g[1][row[-1]] += k
        return out

    ga, ge = groups(actual), groups(expected)
    assert ga.keys() == ge.keys(), f"tie groups differ: {list(set(ga) ^ set(ge))[:5]}"
    for key in ge:
        assert ga[key][0] == ge[key][0], f"rows differ in group {key}"
        assert ga[key][1] == ge[key][1], f"ranks differ in group {key}"
