"""Row-set comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["measurements", "site_info", "methods", "envelopes", "workbooks", "polled_envelopes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _flatten_spark(df):
    from pyspark.sql import functions as F

    if "window" in df.columns:
        rest = [c for c in df.columns if c != "window"]
        df = df.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
        )
    return df


def spark_frame(df) -> pd.DataFrame:
    return _normalise(_flatten_spark(df).toPandas())


def duck_frame(con, sql: str) -> pd.DataFrame:
    pdf = con.execute(sql).df()
    if "window" in pdf.columns:
        pdf.insert(0, "window_end", pdf["window"].map(lambda w: w["end"] if w is not None else None))
        pdf.insert(0, "window_start", pdf["window"].map(lambda w: w["start"] if w is not None else None))
        pdf = pdf.drop(columns=["window"])
    return _normalise(pdf)


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "tzinfo"):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    """Equal as multisets of rows; floats equal to 6 decimals, or within ``float_tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    floats = [
        c for c in actual.columns
        if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])
    ]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    a, e = actual.copy(), expected.copy()
    for c in floats:
        a[c] = pd.to_numeric(a[c], errors="coerce").astype("float64")
        e[c] = pd.to_numeric(e[c], errors="coerce").astype("float64")
    con.register("a_raw", a)
    con.register("e_raw", e)
    cols = ", ".join(
        f'round("{c}" + 1e-9, 6) AS "{c}"' if c in floats else f'"{c}"' for c in actual.columns
    )
    only_a = con.execute(f"SELECT {cols} FROM a_raw EXCEPT ALL SELECT {cols} FROM e_raw").df()
    only_e = con.execute(f"SELECT {cols} FROM e_raw EXCEPT ALL SELECT {cols} FROM a_raw").df()
    if len(only_a) == 0 and len(only_e) == 0:
        return
    assert len(only_a) == len(only_e), (only_a.head(), only_e.head())
    # Rows that differ only by rounding at the sixth decimal: compare with tolerance.
    others = [c for c in actual.columns if c not in floats]
    only_a = only_a.sort_values(others + floats, na_position="first").reset_index(drop=True)
    only_e = only_e.sort_values(others + floats, na_position="first").reset_index(drop=True)
    for c in others:
        left, right = only_a[c].astype(str), only_e[c].astype(str)
        assert (left == right).all(), f"column {c} differs:\n{only_a.head()}\n{only_e.head()}"
    for c in floats:
        x, y = only_a[c].to_numpy(dtype=float), only_e[c].to_numpy(dtype=float)
        close = np.isclose(x, y, rtol=float_tol, atol=float_tol) | (np.isnan(x) & np.isnan(y))
        assert close.all(), f"column {c} differs: {x[~close][:5]} vs {y[~close][:5]}"
