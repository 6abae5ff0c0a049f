"""Every job with a reference SQL statement returns the same multiset of rows."""

import os

import pytest

from ridelake import jobs
from ridelake.plans import reference_sql

from .compare import diff, duck, rows_of

QUERIES = sorted(reference_sql.all_queries())
SCALES = os.environ.get("REFERENCE_SCALES", "sf0.001 odd").split()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = reference_sql.all_queries()[name]
    got = getattr(jobs, name)(spark, data_dir)
    want = duck(data_dir, sql)
    spark_rows = got.collect()
    assert rows_of(spark_rows) == rows_of(want), diff(spark_rows, want)
