"""Quality and profiling reports over staging, the typed table and the star schema.

Each report is one or two aggregation passes. Per-column reports unpivot the
columns into (column, value) pairs first, so a column's distinct values are
counted by one shuffle with map-side pre-aggregation instead of one distinct
aggregation per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import lenient_value, parse_column, parse_date
from ..functions.text import flag_set, missing_to_null, normal_form
from ..layout import FEED_COLUMNS, FEED_LAYOUT, LINEAGE_COLUMNS, PARSED_COLUMNS, STAGE_COLUMNS, SUM_DECIMAL
from ..operators.gathering import gathered
from .star import dim_customer, dim_driver


def _unpivot(df: DataFrame, columns: list[str], value: str = "value", extra: list[str] = ()) -> DataFrame:
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value)) for c in columns]))
    return df.select(*extra, pairs)


def normalize_missing_tokens(stage: DataFrame) -> DataFrame:
    """Missing-value tokens of the upstream export become NULL in every feed column."""
    return stage.select(*[missing_to_null(c).alias(c) for c in FEED_COLUMNS], *LINEAGE_COLUMNS)


def surplus_duplicates(stage: DataFrame) -> DataFrame:
    """Staged rows beyond the first per booking id; NULL counts as one id."""
    ids = stage.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
    return ids.agg((F.sum("n") - F.count(F.lit(1))).cast("long").alias("surplus_rows")).na.fill(0)


def staged_key_uniqueness(stage: DataFrame) -> DataFrame:
    """Non-NULL booking ids held by more than one staged row."""
    return (stage.where(F.col("booking_id").isNotNull()).groupBy("booking_id")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def feed_preview(stage: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` staged records in load and line order (a top-n, not a full sort)."""
    order = [F.col("load_id").asc(), F.col("line_no").asc()] + [F.col(c).asc_nulls_first() for c in FEED_COLUMNS]
    return stage.select(*STAGE_COLUMNS).orderBy(*order).limit(n)


def length_limit_report(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    limited = [c for c in layout if c.max_length is not None]
    aggs = []
    for c in limited:
        n = F.length(F.rtrim(F.col(c.name)))
        aggs += [F.count_if(n > c.max_length).alias(f"v_{c.name}"), F.max(n).alias(f"l_{c.name}")]
    counts = stage.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.lit(c.max_length).alias("max_length"),
                                       F.col(f"v_{c.name}").cast("long").alias("violations"),
                                       F.col(f"l_{c.name}").cast("int").alias("longest")) for c in limited]))
    return counts.select(rows)


def typed_null_profile(typed: DataFrame) -> DataFrame:
    cols = [c for c in typed.columns]
    counts = typed.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").cast("long").alias("rows"),
                                       F.col(f"n_{c}").cast("long").alias("nulls")) for c in cols]))
    return counts.select(rows)


def feed_column_profile(stage: DataFrame) -> DataFrame:
    """Filled, empty and distinct values and the longest value of each feed column."""
    values = _unpivot(stage, FEED_COLUMNS).where(F.col("value").isNotNull())
    per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("non_null"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).cast("long").alias("empty"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"))
    names = stage.sparkSession.createDataFrame([(c,) for c in FEED_COLUMNS], "column_name string")
    # All 21 columns appear, even one holding only NULLs.
    return (names.join(prof, "column_name", "left")
            .select("column_name", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    F.coalesce("empty", F.lit(0)).cast("long").alias("empty"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                    "max_length"))


def parse_failure_report(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    parsed = [c for c in layout if c.name in PARSED_COLUMNS]
    fails = stage.select("load_id", F.inline(F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), parse_column(c).failed.alias("failed")) for c in parsed])))
    per_load = fails.where("failed").groupBy("column_name", "load_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_load.groupBy("column_name").agg(F.sum("n").cast("long").alias("failures"),
                                             F.count(F.lit(1)).cast("long").alias("failing_loads"))
    names = stage.sparkSession.createDataFrame([(c.name,) for c in parsed], "column_name string")
    return names.join(agg, "column_name", "left").na.fill(0, ["failures", "failing_loads"])


def text_variant_report(stage: DataFrame) -> DataFrame:
    cols = ["booking_status", "vehicle_type", "payment_method", "pickup_location"]
    values = _unpivot(stage, cols).where(F.col("value").isNotNull())
    per_text = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_text.groupBy("column_name", normal_form("value").alias("normal_form")).agg(
        F.array_sort(F.collect_list("value")).alias("variants"), F.sum("n").cast("long").alias("rows"))
    return grouped.where(F.size("variants") > 1)


def status_flag_consistency(stage: DataFrame) -> DataFrame:
    status = normal_form("booking_status")
    c, d, i = (flag_set(x) for x in ("cancelled_rides_by_customer", "cancelled_rides_by_driver", "incomplete_rides"))
    flags = F.concat(F.when(c, "c").otherwise(""), F.when(d, "d").otherwise(""), F.when(i, "i").otherwise(""))
    expected = (F.when(status == "cancelled by customer", "c").when(status == "cancelled by driver", "d")
                .when(status == "incomplete", "i").otherwise(""))
    rows = stage.select(status.alias("booking_status"), flags.alias("flags"), expected.alias("_expected"))
    return (rows.where(F.col("flags") != F.col("_expected")).groupBy("booking_status", "flags")
            .agg(F.count(F.lit(1)).alias("rows")))


def driver_rating_spellings(stage: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    rating_col = next(c for c in layout if c.name == "driver_ratings")
    parsed = lenient_value(rating_col)
    texts = (stage.where(F.col("vehicle_type").isNotNull() & parsed.isNotNull())
             .select("vehicle_type", parsed.alias("driver_rating"), F.col("driver_ratings").alias("text"))
             .distinct())
    return (texts.groupBy("vehicle_type", "driver_rating").agg(F.array_sort(F.collect_list("text")).alias("spellings"))
            .where(F.size("spellings") > 1))


def customer_rating_conflicts(stage: DataFrame, layout=FEED_LAYOUT, customers: DataFrame | None = None) -> DataFrame:
    dim = dim_customer(stage, layout) if customers is None else customers
    return (dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ratings"))
            .where(F.col("ratings") > 1))


def dimension_matches(customers: DataFrame, drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many dimension rows each customer id, and each driver rating and vehicle type, matches.

    Write both before joining them to bookings: Spark splits a customer with very many
    bookings over tasks only where the other side is not aggregated in the same plan.
    """
    return (customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_mc")),
            drivers.groupBy(F.col("driver_ratings").alias("_dr"), F.col("vehicle_type").alias("_vt")).agg(
                F.count(F.lit(1)).alias("_md")))


def _fact_multiplicity(stage: DataFrame, layout, c_mult: DataFrame, d_mult: DataFrame) -> DataFrame:
    """Per staged row, how many fact rows the two left joins give it (at least 1 each).

    The fact repeats a staged row once per matching dimension row; counting the
    matches per join key gives the same numbers without producing the fan-out.
    """
    rating = lenient_value(next(c for c in layout if c.name == "driver_ratings"))
    rows = stage.select("booking_id", "booking_value", "customer_id", rating.alias("_rating"), "vehicle_type")
    j = (rows.join(c_mult, "customer_id", "left")
         .join(d_mult, (F.col("_rating") == F.col("_dr")) & (F.col("vehicle_type") == F.col("_vt")), "left"))
    return j.withColumn("_mult", F.coalesce("_mc", F.lit(1)) * F.coalesce("_md", F.lit(1)))


def fact_fanout_bookings(stage: DataFrame, c_mult: DataFrame, d_mult: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Bookings with more fact rows than staged rows; the counts come from :func:`dimension_matches`."""
    m = _fact_multiplicity(stage.where(F.col("booking_id").isNotNull()), layout, c_mult, d_mult)
    per = m.groupBy("booking_id").agg(F.count(F.lit(1)).alias("staged_rows"), F.sum("_mult").cast("long").alias("fact_rows"))
    return per.where(F.col("fact_rows") > F.col("staged_rows"))


def fact_measure_overcount(stage: DataFrame, c_mult: DataFrame, d_mult: DataFrame, layout=FEED_LAYOUT) -> DataFrame:
    """Rows and booking value of staging and of the fact; the counts come from :func:`dimension_matches`."""
    value = lenient_value(next(c for c in layout if c.name == "booking_value"))
    m = _fact_multiplicity(stage, layout, c_mult, d_mult).withColumn("_v", value)
    return m.agg(F.count(F.lit(1)).cast("long").alias("staged_rows"),
                 F.sum("_v").cast(SUM_DECIMAL).alias("staged_value"),
                 F.sum("_mult").cast("long").alias("fact_rows"),
                 F.sum(F.col("_v") * F.col("_mult")).cast(SUM_DECIMAL).alias("fact_value"))


def typed_customer_orphans(typed: DataFrame, customers: DataFrame) -> DataFrame:
    refs = customers.select(F.col("customer_id").alias("_ref"))
    child = typed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("bookings"))
    return child.join(refs, child["customer_id"] == refs["_ref"], "left_anti")


def typed_only_bookings(typed: DataFrame, stage: DataFrame) -> DataFrame:
    staged = stage.select(F.col("booking_id").alias("_id")).where(F.col("_id").isNotNull())
    t = typed.where(F.col("booking_id").isNotNull())
    return (t.join(staged, t["booking_id"] == staged["_id"], "left_anti")
            .select("booking_id", "booking_date", "booking_status"))


def late_record_report(stage: DataFrame) -> DataFrame:
    """Per load, rows dated before the newest date staged by earlier loads.

    The per-load maximum dates form a table with one row per load, so the running
    maximum over loads is cheap. It is broadcast to the dated rows (an inner join,
    so the rows are never shuffled by their few load ids), the rows are counted
    per load, and the counts are attached to the list of all loads.
    """
    dated = stage.select("load_id", parse_date("booking_date").value.alias("d"))
    per_load = dated.groupBy("load_id").agg(F.max("d").alias("_max"))
    w = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select("load_id", F.max("_max").over(w).alias("_mark"))
    # One row per load: the broadcast is bounded by the number of loads.
    rows = dated.where(F.col("d").isNotNull()).join(F.broadcast(marks), "load_id")
    late = F.col("d") < F.col("_mark")
    counts = rows.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(F.when(late, F.datediff(F.col("_mark"), F.col("d")))).cast("int").alias("max_days_late"))
    return (marks.select("load_id").join(counts, "load_id", "left")
            .select("load_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), "max_days_late"))


RECORDS_PER_TASK = 50_000
"""Whole records are compared in smaller tasks, as each step keeps all texts of a task's records in memory."""


def load_reconciliation(loads: DataFrame, stage: DataFrame) -> DataFrame:
    rows = stage.count()
    # Equal records share load and booking, so each step groups within the tasks of the one before.
    records = (gathered(stage, rows, "load_id", "booking_id", per_task=RECORDS_PER_TASK)
               .groupBy("load_id", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_rows")))
    per_booking = records.groupBy("load_id", "booking_id").agg(F.sum("_rows").alias("_rows"),
                                                               F.count(F.lit(1)).alias("_records"))
    per_load = per_booking.groupBy("load_id").agg(
        F.sum("_rows").alias("staged_rows"), F.count("booking_id").alias("distinct_bookings"),
        F.sum("_records").alias("_distinct_rows"))
    distinct_lines = (gathered(stage.select("load_id", "line_no"), rows, "load_id", "line_no")
                      .groupBy("load_id", "line_no").count().groupBy("load_id")
                      .agg(F.count(F.lit(1)).alias("_distinct_lines")))
    j = (loads.select("load_id", "fetch_status").join(per_load, "load_id", "left")
         .join(distinct_lines, "load_id", "left"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return j.select("load_id", "fetch_status", z("staged_rows").alias("staged_rows"),
                    z("distinct_bookings").alias("distinct_bookings"),
                    (z("staged_rows") - z("_distinct_rows")).alias("repeated_records"),
                    (z("staged_rows") - z("_distinct_lines")).alias("restaged_rows"))


def load_latency(loads: DataFrame) -> DataFrame:
    def minutes(end, start):
        return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60_000_000.0)

    return loads.select("load_id", minutes("staged_at", "fetched_at").alias("stage_minutes"),
                        minutes("applied_at", "staged_at").alias("merge_minutes"),
                        (F.col("fetch_status") == "fallback").alias("fallback"),
                        F.col("applied_at").isNull().alias("pending"))


def dedupe_restaged_rows(stage: DataFrame) -> DataFrame:
    """Rows equal in all 23 columns collapse to one (NULL equal to NULL)."""
    return gathered(stage.select(*STAGE_COLUMNS), stage.count(), "load_id", "line_no").distinct()

