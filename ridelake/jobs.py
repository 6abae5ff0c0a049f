"""Runnable jobs: each takes a Spark session and a data set folder and returns a DataFrame.

Every job opens a :class:`~ridelake.warehouse.Warehouse` over the data set (the
tables as a run finds them) with a fresh table store under the session's
checkpoint folder, performs the job's writes there, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layout import FEED_COLUMNS, STAGE_COLUMNS
from .plans import (analytics, approx, daily_summary, drift, erasure, forecast, keyed_star, landing, models, quality,
                    recovery, requests, star, typed, withdrawal)
from .sources import tables
from .sources.csv_text import parsed_records
from .streaming import current, feed, first_seen, hourly
from .warehouse import Warehouse


def _wh(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    from .session import run_folder
    return Warehouse(spark, data_dir, run_folder(spark, job))


# -- landing and staging --------------------------------------------------------------------
def newest_staged_load(wh: Warehouse) -> int:
    row = wh.load_log().where(F.col("staged_at").isNotNull()).agg(F.max("load_id")).first()
    if row is None or row[0] is None:
        raise LookupError("no load has been staged")
    return int(row[0])


def land_feed_snapshot(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Land one staged load (standing in for the upstream table) as the CSV snapshot."""
    wh = _wh(spark, data_dir, "land_feed_snapshot")
    load = newest_staged_load(wh) if load_id is None else load_id

    def fetch() -> DataFrame:
        return wh.staging().where(F.col("load_id") == F.lit(load)).select(*FEED_COLUMNS)

    snapshot, _status = landing.land_snapshot(wh.store, fetch)
    return snapshot


def check_feed_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.feed_shape(tables.lines(spark, data_dir))


def stage_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.stage_landed_files(_wh(spark, data_dir, "stage_landed_files")).select(*STAGE_COLUMNS)


def header_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_schema(tables.lines(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_check(tables.lines(spark, data_dir), tables.layout(spark, data_dir))


def strict_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "strict_csv_scan")
    rows, failed = landing.strict_scan(wh.store.replace("landed_records", parsed_records(wh.lines())),
                                       landing.report_unfinished(wh, wh.lines()))
    wh.store.replace("failed_files", failed)
    return rows


def unfinished_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that break off inside a quoted field, with the line where the damage starts."""
    wh = _wh(spark, data_dir, "unfinished_file_report")
    return landing.report_unfinished(wh, wh.lines())


def ragged_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "ragged_record_quarantine")
    return wh.store.replace("quarantine_ragged", landing.ragged_records(wh.lines()))


def stage_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail verdict per landed file; failing files are written to ``blocked_files``."""
    return landing.gate_files(_wh(spark, data_dir, "stage_quality_gate"))


def stage_gated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging behind the quality gate: only files that pass are appended."""
    return landing.stage_gated_files(_wh(spark, data_dir, "stage_gated_files")).select(*STAGE_COLUMNS)


def feed_drift_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.feed_drift_by_load(tables.stage(spark, data_dir))


def inferred_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.inferred_scan(tables.lines(spark, data_dir))


def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_missing_tokens(tables.stage(spark, data_dir))


def dedupe_restaged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "dedupe_restaged_rows")
    return wh.store.replace("stg_bookings", quality.dedupe_restaged_rows(wh.staging()))


# -- typed table ----------------------------------------------------------------------------
def cast_stage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "cast_stage_quarantine")
    casted = typed.cast_stage(wh.staging(), wh.layout)
    wh.store.append("quarantine/cast", typed.quarantine_rows(casted, wh.layout))
    return typed.good_rows(casted)


def cast_stage_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed.strict_cast_table(_wh(spark, data_dir, "cast_stage_strict"))


def latest_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    from .functions.casts import parse_date
    from .operators.latest import booking_order, latest_per_key
    stage = tables.stage(spark, data_dir)
    dated = stage.where(~parse_date("booking_date").failed).withColumn(
        "_d", parse_date("booking_date").value)
    order = [*booking_order(FEED_COLUMNS), F.col("booking_date").desc_nulls_last()]
    order[0] = F.col("_d").desc_nulls_first()
    return latest_per_key(dated, ["booking_id"], order, stage.count()).select(*STAGE_COLUMNS)


def rebuild_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed.rebuild_typed_table(_wh(spark, data_dir, "rebuild_typed_table"))


def typed_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed.incremental_load(_wh(spark, data_dir, "typed_incremental_load"))


def upsert_bookings(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    return typed.upsert_load(_wh(spark, data_dir, "upsert_bookings"), load_id)


def resume_pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed.resume_pending_loads(_wh(spark, data_dir, "resume_pending_loads"))


def withdraw_load(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    return withdrawal.withdraw_load(_wh(spark, data_dir, "withdraw_load"), load_id)


def erase_customer(spark: SparkSession, data_dir: str, customer_id: str | None = None) -> DataFrame:
    """Erase a customer everywhere; by default the one with the most staged rows."""
    wh = _wh(spark, data_dir, "erase_customer")
    return erasure.erase_customer(wh, customer_id or erasure.busiest_customer(wh.staging()))


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans.changes import change_summary
    wh = _wh(spark, data_dir, "upsert_change_summary")
    batch, _ = typed.rebuild(wh.staging(), wh.layout)
    return change_summary(wh.typed(), batch)


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans.changes import version_history
    wh = _wh(spark, data_dir, "booking_version_history")
    return wh.store.replace("booking_history", version_history(wh.staging(), wh.layout))


def recover_quarantined_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of staging, then add the bookings that only bad values kept out."""
    wh = _wh(spark, data_dir, "recover_quarantined_bookings")
    typed.incremental_load(wh)
    return recovery.recover_quarantined_bookings(wh, wh.store.read(typed.PARSED))


def restate_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary.restate_daily_summary(_wh(spark, data_dir, "restate_daily_summary"))


# -- star schema ----------------------------------------------------------------------------
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "dim_customer")
    return wh.store.replace("dim_customer", star.dim_customer(wh.staging(), wh.layout))


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "dim_driver")
    return wh.store.replace("dim_driver", star.dim_driver(wh.staging(), wh.layout))


def fact_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_star(_wh(spark, data_dir, "fact_booking"))["fact_booking"]


def star_build_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_star_with_checks(_wh(spark, data_dir, "star_build_with_checks"))


def star_with_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_star.build_keyed_star(_wh(spark, data_dir, "star_with_declared_keys"))


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.rule_table_checks(_wh(spark, data_dir, "rule_table_checks"))


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from .plans.star_refresh import refresh_from_new_loads
    return refresh_from_new_loads(_wh(spark, data_dir, "incremental_star_refresh"))


# -- quality reports ------------------------------------------------------------------------
def booking_id_surplus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.surplus_duplicates(tables.stage(spark, data_dir))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_preview(tables.stage(spark, data_dir))


def staged_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staged_key_uniqueness(tables.stage(spark, data_dir))


def length_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.length_limit_report(tables.stage(spark, data_dir), tables.layout(spark, data_dir))


def typed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.typed_null_profile(tables.current(spark, data_dir))


def typed_customer_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "typed_customer_orphans")
    customers = wh.store.replace("dim_customer", star.dim_customer(wh.staging(), wh.layout))
    return quality.typed_customer_orphans(wh.typed(), customers)


def customer_rating_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_rating_conflicts(tables.stage(spark, data_dir), tables.layout(spark, data_dir))


def _dimensions(spark: SparkSession, data_dir: str, job: str):
    wh = _wh(spark, data_dir, job)
    stage = wh.staging()
    customers, drivers = star.build_dimensions(wh, stage)
    by_customer, by_group = quality.dimension_matches(customers, drivers)
    return (wh, stage, drivers, wh.store.replace("customer_matches", by_customer),
            wh.store.replace("driver_matches", by_group))


def fact_fanout_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, stage, _, by_customer, by_group = _dimensions(spark, data_dir, "fact_fanout_bookings")
    return quality.fact_fanout_bookings(stage, by_customer, by_group, wh.layout)


def fact_measure_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, stage, _, by_customer, by_group = _dimensions(spark, data_dir, "fact_measure_overcount")
    return quality.fact_measure_overcount(stage, by_customer, by_group, wh.layout)


def driver_group_booking_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, stage, drivers, by_customer, _ = _dimensions(spark, data_dir, "driver_group_booking_stats")
    return analytics.driver_group_booking_stats(stage, by_customer, drivers, wh.layout)


def driver_rating_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.driver_rating_spellings(tables.stage(spark, data_dir), tables.layout(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_column_profile(tables.stage(spark, data_dir))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_failure_report(tables.stage(spark, data_dir), tables.layout(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_record_report(tables.stage(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_reconciliation(tables.loads(spark, data_dir), tables.stage(spark, data_dir))


def typed_only_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.typed_only_bookings(tables.current(spark, data_dir), tables.stage(spark, data_dir))


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.text_variant_report(tables.stage(spark, data_dir))


def status_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_flag_consistency(tables.stage(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_latency(tables.loads(spark, data_dir))


# -- booking analytics ----------------------------------------------------------------------
def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.bookings(tables.stage(spark, data_dir), tables.layout(spark, data_dir))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_status_counts(_bookings(spark, data_dir))


def cancellation_rates_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cancellation_rates_by_vehicle(_bookings(spark, data_dir))


def monthly_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_revenue_by_payment(_bookings(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_routes(_bookings(spark, data_dir))


def cancellation_reasons_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cancellation_reasons_ranked(_bookings(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_demand_profile(_bookings(spark, data_dir))


def customer_booking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_booking_summary(_bookings(spark, data_dir))


def turnaround_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.turnaround_by_pickup(_bookings(spark, data_dir))


def rolling_7day_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_7day_bookings(_bookings(spark, data_dir))


def customer_booking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_booking_gaps(_bookings(spark, data_dir))


def top_pickups_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_pickups_per_hour(_bookings(spark, data_dir))


def monthly_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_customer_retention(_bookings(spark, data_dir))


def unmet_demand_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per pickup location, and those that ended without a completed ride."""
    return requests.unmet_demand_by_pickup(_bookings(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table behind the ride dashboard, with all subtotals."""
    wh = _wh(spark, data_dir, "dashboard_cube")
    return wh.store.replace("dashboard_cube", analytics.dashboard_cube(_bookings(spark, data_dir),
                                                                       tables.stage(spark, data_dir).count()))


def payment_mix_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_mix_by_vehicle(_bookings(spark, data_dir))


# -- approximate aggregates and models ------------------------------------------------------
def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_customers(tables.stage(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_value_quantiles(_bookings(spark, data_dir))


def approx_top_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_pickups(tables.stage(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str, job: str, model) -> DataFrame:
    """Fit on written bookings, write the scores and return them read back."""
    wh = _wh(spark, data_dir, job)
    return wh.store.replace("scores", model(wh.store.replace("model_bookings", _bookings(spark, data_dir))))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "cancellation_risk_model", models.cancellation_risk)


def booking_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "booking_value_model", models.booking_value)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "demand_forecast")
    return forecast.demand_forecast(wh.store.replace("daily_demand", forecast.daily_demand(_bookings(spark, data_dir))))


# -- streaming ------------------------------------------------------------------------------
def _replay(spark: SparkSession, data_dir: str, job: str, start, max_files: int | None = None):
    """Publish every staged load into a stream source (one folder per load) and run the
    query over all of it; ``max_files`` bounds the files a micro-batch takes."""
    wh = _wh(spark, data_dir, job)
    stage = tables.stage(spark, data_dir)
    source, checkpoint = wh.store.path("stream_source"), wh.store.path("stream_checkpoint")
    feed.publish_all(stage, source)
    feed.run_available(lambda: start(feed.stage_stream(spark, source, max_files=max_files), wh.store, checkpoint))
    return wh


def stream_latest_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _replay(spark, data_dir, "stream_latest_booking",
                 lambda s, store, cp: current.start_current_table(s, store, cp, tables.layout(spark, data_dir)),
                 max_files=64)
    return current.compact(wh.store)


def stream_first_seen_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _replay(spark, data_dir, "stream_first_seen_booking", first_seen.start_first_seen, max_files=64)
    return first_seen.compact(wh.store)


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _replay(spark, data_dir, "stream_hourly_status_counts", hourly.start_hourly)
    return hourly.hourly_table(wh.store)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking fact of the star schema: the project's central table."""
    return fact_booking(spark, data_dir)
