"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from fleetscope.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.jobs import job


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, con, name):
    df = job(name)(spark, sf001)
    cols, expected = duck_rows(con, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, cols)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "odd")
    df = job(name)(spark, odd)
    cols, expected = duck_rows(duck(odd), reference_sql(name))
    assert_same_rows(spark_rows(df), expected, cols)
