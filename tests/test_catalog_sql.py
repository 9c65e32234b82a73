"""Every named job against its SQL statement on DuckDB, on a clean and on a dirty data set."""

import pytest
from compare import diff, duck

from coview import catalog, sql

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(f"{data_root}/{d}") for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, data_root, connections, dataset, name):
    got = getattr(catalog, name)(spark, f"{data_root}/{dataset}").toPandas()
    expected = connections[dataset].sql(sql.load(name)).df()
    problem = diff(got, expected)
    assert problem is None, problem
