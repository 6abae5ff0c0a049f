"""Star schema on the edge fixture, and its checks."""

import os
from decimal import Decimal

from ridelake import jobs
from ridelake.warehouse import Warehouse

from .fixtures import  write_dataset


def _build(spark, rows, current=None):
    folder = write_dataset(spark, rows, current)
    # The edge data set has no rule table of its own; borrow the declared rules.
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "check_rules.parquet")).write.parquet(
        f"{folder}/check_rules.parquet")
    return Warehouse(spark, folder)


def test_rule_table_checks_cover_every_rule(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = jobs.rule_table_checks(spark, data_dir)
    n_rules = spark.read.parquet(f"{data_dir}/check_rules.parquet").count()
    rows = report.collect()
    assert len(rows) == n_rules and all(r["passed"] == (r["failures"] == 0) for r in rows)
