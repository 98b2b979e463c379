"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import datetime
import math
import os

import duckdb
import pytest

from pawprint import jobs
from pawprint.oracles import ORACLES
from pawprint.tables import TABLES, table_path


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


FOLDERS = ("sf0.01", "sf0.001", "odd")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.mark.parametrize("sf", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, sf, name):
    folder = os.path.join(data_root, sf)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    got = getattr(jobs, name)(spark, folder)
    want = _duck(folder).execute(ORACLES[name])
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == want_cols
    assert _rows(got.collect()) == _rows(want_rows)
