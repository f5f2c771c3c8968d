"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

import os

import pytest
from compare import diff_multisets, duck, rows_of_duck, rows_of_spark

from voucherflow.operators.sql import available, reference_sql
from voucherflow.plans import jobs

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def con(data_root):
    return duck(os.path.join(data_root, SCALE))


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, con, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, SCALE))
    names, expected = rows_of_duck(con, reference_sql(name))
    assert df.columns == names
    assert diff_multisets(rows_of_spark(df), expected) == []
