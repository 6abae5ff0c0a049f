"""Model quality on held-out bookings and the error bounds of approximate reports."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.plans import analytics
from ridelake.sources import tables


def _bookings(spark, data_dir):
    return analytics.bookings(tables.stage(spark, data_dir))


def test_cancellation_risk_auc(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.cancellation_risk_model(spark, data_dir)
    labels = _bookings(spark, data_dir).select(
        "booking_id", (F.col("booking_status") == "cancelled by customer").cast("double").alias("label"))
    joined = scores.join(labels, "booking_id")
    assert joined.count() == scores.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability").evaluate(joined)
    assert auc >= 0.56
    assert scores.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0


def test_booking_value_r2(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pred = jobs.booking_value_model(spark, data_dir)
    truth = _bookings(spark, data_dir).select("booking_id", F.col("booking_value").cast("double").alias("y"))
    j = pred.join(truth, "booking_id")
    mean = j.agg(F.avg("y")).first()[0]
    sse, sst = j.agg(F.sum((F.col("y") - F.col("predicted_value")) ** 2),
                     F.sum((F.col("y") - F.lit(mean)) ** 2)).first()
    assert 1 - sse / sst >= 0.90


def test_approx_distinct_customers_error(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    from ridelake.functions.casts import parse_date
    approx = {r["booking_date"]: (r["customers"], r["rows"])
              for r in jobs.approx_daily_distinct_customers(spark, data_dir).collect()}
    stage = tables.stage(spark, data_dir)
    exact = {r[0]: (r[1], r[2]) for r in stage.select(parse_date("booking_date").value.alias("d"), "customer_id")
             .where("d IS NOT NULL AND customer_id IS NOT NULL").groupBy("d")
             .agg(F.count_distinct("customer_id"), F.count(F.lit(1))).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[d][0] - exact[d][0]) / exact[d][0] for d in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(approx[d][1] == exact[d][1] for d in exact)


def test_approx_quantiles_rank_error(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    q = {r["vehicle_type"]: r for r in jobs.approx_value_quantiles(spark, data_dir).collect()}
    values = {}
    for r in _bookings(spark, data_dir).where("booking_value IS NOT NULL").select("vehicle_type", "booking_value").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for vt, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[vt]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q[vt][col]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r[0]: r[1] for r in jobs.approx_top_pickups(spark, data_dir).collect()}
    places = tables.stage(spark, data_dir).select(F.trim("pickup_location").alias("p")).where("p IS NOT NULL")
    total = places.count()
    exact = {r[0]: r[1] for r in places.groupBy("p").count().collect()}
    for p, n in exact.items():
        if n >= 0.02 * total:
            assert p in got
        if n < 0.01 * total:
            assert p not in got
    assert all(abs(got[p] - exact[p]) <= 0.005 * total for p in got)
