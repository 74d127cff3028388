import math
import os

import duckdb
import pytest

from shelfmark.plans import jobs
from shelfmark.plans.reference_sql import reference_sql
from shelfmark.sources.raw import RAW_TABLES

CASES = sorted(reference_sql())


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _canon(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(source, table)}.parquet')")
    expected = con.execute(reference_sql()[name])
    columns = [d[0] for d in expected.description]
    want = _canon(expected.fetchall())
    got_df = getattr(jobs, name)(spark, source)
    assert got_df.columns == columns
    got = _canon(tuple(r) for r in got_df.collect())
    assert got == want
