"""Per-series jobs against DuckDB SQL over the same tables."""

import math

import duckdb
import pytest

from seabound import runs
from seabound.plans import series_sql

TABLES = ("sensor_samples", "instrument_catalog", "parameter_classes")
KEYS = {
    "series_counts": ["ref_des", "parameter"],
    "sigma_range": ["ref_des", "parameter"],
    "percentile_range": ["ref_des", "parameter"],
    "complete_months": ["ref_des", "parameter", "month"],
}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(series_sql.ORACLES))
def test_job_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(series_sql.ORACLES[name])
    cols = [d[0] for d in cur.description]
    want = {tuple(r[cols.index(k)] for k in KEYS[name]): dict(zip(cols, r)) for r in cur.fetchall()}
    got_df = getattr(runs, name)(spark, folder)
    assert got_df.columns == cols
    got = {tuple(r[k] for k in KEYS[name]): r.asDict() for r in got_df.collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        for c in cols:
            g, w = row[c], want[key][c]
            if hasattr(w, "tzinfo") and w is not None and w.tzinfo is not None:
                w = w.replace(tzinfo=None)
            assert _same(g, w), (name, key, c, g, w)
