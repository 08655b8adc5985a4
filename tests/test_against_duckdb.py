"""Every query with a DuckDB statement returns the same rows as that statement.

Runs on the sf0.01 tables and on the small odd copy, which holds nulls,
repeated rows and repeated keys.
"""

import pytest

from cumulus.plans import duckdb_sql
from cumulus.plans import queries as q
from tests.compare import duckdb_over, rows_differ

NAMES = sorted(duckdb_sql.BY_QUERY)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb(spark, name, folder_name):
    from tests.conftest import data_root
    folder = f"{data_root()}/{folder_name}"
    got = getattr(q, name)(spark, folder).collect()
    want = duckdb_over(folder).sql(duckdb_sql.BY_QUERY[name]).fetchall()
    diff = rows_differ(got, want)
    assert not diff, f"{name} on {folder_name}:\n" + "\n".join(diff)
