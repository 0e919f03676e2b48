"""Jobs whose result plain SQL can state, compared with DuckDB over the same
Parquet tables."""

import os

import duckdb
import pandas as pd
import pytest

from jobsift.plans import catalog

TABLES = ["raw_jobs", "job_details", "job_pages", "search_runs", "blocked_jobs", "title_labels"]


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None else (float(v) if hasattr(v, "as_tuple") else v))
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


@pytest.mark.parametrize("name", sorted(catalog.reference_sql()))
def test_matches_duckdb(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(catalog.reference_sql()[name]).df()
    got = getattr(catalog, name)(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(_normalise(got), _normalise(want), check_dtype=False)
