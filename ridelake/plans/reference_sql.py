"""Reference SQL: independent DuckDB statements of what each query returns.

The tests register a data set's tables as DuckDB views under their own names
(``ride_stage``, ``ride_current``, ``ride_loads``, ``feed_columns``, ...), run
these statements and compare their rows with the Spark jobs of the same name.
Only queries whose result plain SQL can state exactly have an entry; streaming
queries are stated by their final result.
"""

from __future__ import annotations

# Staging parsed by the typed layout: each feed column's typed value, an
# f_<column> flag that is true when the text fails its cast or length limit,
# and the staged text as raw_<column>.
TYPED_STAGE = """
typed AS (
    SELECT
        CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(booking_date, '%Y-%m-%d') AS DATE) END AS booking_date,
        (booking_date IS NOT NULL AND booking_date <> '' AND (CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(booking_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS f_booking_date,
        CASE WHEN regexp_full_match(booking_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(booking_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(booking_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(booking_time, ':', 3) AS INTEGER) <= 59 THEN lpad(split_part(booking_time, ':', 1), 2, '0') || ':' || lpad(split_part(booking_time, ':', 2), 2, '0') || ':' || lpad(split_part(booking_time, ':', 3), 2, '0') END AS booking_time,
        (booking_time IS NOT NULL AND booking_time <> '' AND NOT coalesce(regexp_full_match(booking_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND TRY_CAST(split_part(booking_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(booking_time, ':', 2) AS INTEGER) <= 59 AND TRY_CAST(split_part(booking_time, ':', 3) AS INTEGER) <= 59, false)) AS f_booking_time,
        CASE WHEN length(booking_id) > 50 THEN substr(booking_id, 1, 50) ELSE booking_id END AS booking_id,
        coalesce(length(rtrim(booking_id)) > 50, false) AS f_booking_id,
        CASE WHEN length(booking_status) > 50 THEN substr(booking_status, 1, 50) ELSE booking_status END AS booking_status,
        coalesce(length(rtrim(booking_status)) > 50, false) AS f_booking_status,
        CASE WHEN length(customer_id) > 50 THEN substr(customer_id, 1, 50) ELSE customer_id END AS customer_id,
        coalesce(length(rtrim(customer_id)) > 50, false) AS f_customer_id,
        CASE WHEN length(vehicle_type) > 50 THEN substr(vehicle_type, 1, 50) ELSE vehicle_type END AS vehicle_type,
        coalesce(length(rtrim(vehicle_type)) > 50, false) AS f_vehicle_type,
        CASE WHEN length(pickup_location) > 100 THEN substr(pickup_location, 1, 100) ELSE pickup_location END AS pickup_location,
        coalesce(length(rtrim(pickup_location)) > 100, false) AS f_pickup_location,
        CASE WHEN length(drop_location) > 100 THEN substr(drop_location, 1, 100) ELSE drop_location END AS drop_location,
        coalesce(length(rtrim(drop_location)) > 100, false) AS f_drop_location,
        CASE WHEN regexp_full_match(trim(avg_vtat), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(avg_vtat) AS DECIMAL(18,6)) END AS avg_vtat,
        (avg_vtat IS NOT NULL AND avg_vtat <> '' AND (CASE WHEN regexp_full_match(trim(avg_vtat), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(avg_vtat) AS DECIMAL(18,6)) END) IS NULL) AS f_avg_vtat,
        CASE WHEN regexp_full_match(trim(avg_ctat), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(avg_ctat) AS DECIMAL(18,6)) END AS avg_ctat,
        (avg_ctat IS NOT NULL AND avg_ctat <> '' AND (CASE WHEN regexp_full_match(trim(avg_ctat), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(avg_ctat) AS DECIMAL(18,6)) END) IS NULL) AS f_avg_ctat,
        CASE WHEN regexp_full_match(trim(cancelled_rides_by_customer), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cancelled_rides_by_customer) AS DECIMAL(18,6)) END AS cancelled_rides_by_customer,
        (cancelled_rides_by_customer IS NOT NULL AND cancelled_rides_by_customer <> '' AND (CASE WHEN regexp_full_match(trim(cancelled_rides_by_customer), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cancelled_rides_by_customer) AS DECIMAL(18,6)) END) IS NULL) AS f_cancelled_rides_by_customer,
        CASE WHEN length(reason_for_cancelling_by_customer) > 255 THEN substr(reason_for_cancelling_by_customer, 1, 255) ELSE reason_for_cancelling_by_customer END AS reason_for_cancelling_by_customer,
        coalesce(length(rtrim(reason_for_cancelling_by_customer)) > 255, false) AS f_reason_for_cancelling_by_customer,
        CASE WHEN regexp_full_match(trim(cancelled_rides_by_driver), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cancelled_rides_by_driver) AS DECIMAL(18,6)) END AS cancelled_rides_by_driver,
        (cancelled_rides_by_driver IS NOT NULL AND cancelled_rides_by_driver <> '' AND (CASE WHEN regexp_full_match(trim(cancelled_rides_by_driver), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cancelled_rides_by_driver) AS DECIMAL(18,6)) END) IS NULL) AS f_cancelled_rides_by_driver,
        CASE WHEN length(driver_cancellation_reason) > 255 THEN substr(driver_cancellation_reason, 1, 255) ELSE driver_cancellation_reason END AS driver_cancellation_reason,
        coalesce(length(rtrim(driver_cancellation_reason)) > 255, false) AS f_driver_cancellation_reason,
        CASE WHEN regexp_full_match(trim(incomplete_rides), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(incomplete_rides) AS DECIMAL(18,6)) END AS incomplete_rides,
        (incomplete_rides IS NOT NULL AND incomplete_rides <> '' AND (CASE WHEN regexp_full_match(trim(incomplete_rides), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(incomplete_rides) AS DECIMAL(18,6)) END) IS NULL) AS f_incomplete_rides,
        CASE WHEN length(incomplete_rides_reason) > 255 THEN substr(incomplete_rides_reason, 1, 255) ELSE incomplete_rides_reason END AS incomplete_rides_reason,
        coalesce(length(rtrim(incomplete_rides_reason)) > 255, false) AS f_incomplete_rides_reason,
        CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(booking_value) AS DECIMAL(18,6)) END AS booking_value,
        (booking_value IS NOT NULL AND booking_value <> '' AND (CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(booking_value) AS DECIMAL(18,6)) END) IS NULL) AS f_booking_value,
        CASE WHEN regexp_full_match(trim(ride_distance), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ride_distance) AS DECIMAL(18,6)) END AS ride_distance,
        (ride_distance IS NOT NULL AND ride_distance <> '' AND (CASE WHEN regexp_full_match(trim(ride_distance), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ride_distance) AS DECIMAL(18,6)) END) IS NULL) AS f_ride_distance,
        CASE WHEN regexp_full_match(trim(driver_ratings), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_ratings) AS DECIMAL(18,6)) END AS driver_ratings,
        (driver_ratings IS NOT NULL AND driver_ratings <> '' AND (CASE WHEN regexp_full_match(trim(driver_ratings), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(driver_ratings) AS DECIMAL(18,6)) END) IS NULL) AS f_driver_ratings,
        CASE WHEN regexp_full_match(trim(customer_rating), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_rating) AS DECIMAL(18,6)) END AS customer_rating,
        (customer_rating IS NOT NULL AND customer_rating <> '' AND (CASE WHEN regexp_full_match(trim(customer_rating), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_rating) AS DECIMAL(18,6)) END) IS NULL) AS f_customer_rating,
        CASE WHEN length(payment_method) > 50 THEN substr(payment_method, 1, 50) ELSE payment_method END AS payment_method,
        coalesce(length(rtrim(payment_method)) > 50, false) AS f_payment_method,
        booking_date AS raw_booking_date,
        booking_time AS raw_booking_time,
        booking_id AS raw_booking_id,
        booking_status AS raw_booking_status,
        customer_id AS raw_customer_id,
        vehicle_type AS raw_vehicle_type,
        pickup_location AS raw_pickup_location,
        drop_location AS raw_drop_location,
        avg_vtat AS raw_avg_vtat,
        avg_ctat AS raw_avg_ctat,
        cancelled_rides_by_customer AS raw_cancelled_rides_by_customer,
        reason_for_cancelling_by_customer AS raw_reason_for_cancelling_by_customer,
        cancelled_rides_by_driver AS raw_cancelled_rides_by_driver,
        driver_cancellation_reason AS raw_driver_cancellation_reason,
        incomplete_rides AS raw_incomplete_rides,
        incomplete_rides_reason AS raw_incomplete_rides_reason,
        booking_value AS raw_booking_value,
        ride_distance AS raw_ride_distance,
        driver_ratings AS raw_driver_ratings,
        customer_rating AS raw_customer_rating,
        payment_method AS raw_payment_method,
        load_id,
        line_no
    FROM ride_stage
),
good AS (
    SELECT * FROM typed WHERE NOT (f_booking_date OR f_booking_time OR f_booking_id OR f_booking_status OR f_customer_id OR f_vehicle_type OR f_pickup_location OR f_drop_location OR f_avg_vtat OR f_avg_ctat OR f_cancelled_rides_by_customer OR f_reason_for_cancelling_by_customer OR f_cancelled_rides_by_driver OR f_driver_cancellation_reason OR f_incomplete_rides OR f_incomplete_rides_reason OR f_booking_value OR f_ride_distance OR f_driver_ratings OR f_customer_rating OR f_payment_method)
)"""

# One kept row per booking id (NULL ids form one group): latest date, NULL first,
# then the greatest time and other feed columns, NULL lowest; identical rows by lineage.
KEPT = TYPED_STAGE + """,
kept AS (
    SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booking_date DESC NULLS FIRST, booking_time DESC NULLS LAST, booking_status DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_type DESC NULLS LAST, pickup_location DESC NULLS LAST, drop_location DESC NULLS LAST, avg_vtat DESC NULLS LAST, avg_ctat DESC NULLS LAST, cancelled_rides_by_customer DESC NULLS LAST, reason_for_cancelling_by_customer DESC NULLS LAST, cancelled_rides_by_driver DESC NULLS LAST, driver_cancellation_reason DESC NULLS LAST, incomplete_rides DESC NULLS LAST, incomplete_rides_reason DESC NULLS LAST, booking_value DESC NULLS LAST, ride_distance DESC NULLS LAST, driver_ratings DESC NULLS LAST, customer_rating DESC NULLS LAST, payment_method DESC NULLS LAST, load_id, line_no) AS rn
        FROM good
    ) WHERE rn = 1
)"""

# One row per booking with coded text trimmed and lower-cased.
BOOKINGS = KEPT + """,
bookings AS (
    SELECT * REPLACE (lower(trim(booking_status)) AS booking_status, lower(trim(vehicle_type)) AS vehicle_type,
                      lower(trim(payment_method)) AS payment_method)
    FROM kept WHERE booking_id IS NOT NULL
)"""

# The star schema: dimensions and the fact, ratings parsed with failures as NULL.
DIMENSIONS = TYPED_STAGE + """,
dim_customer AS (
    SELECT DISTINCT raw_customer_id AS customer_id, customer_rating
    FROM typed
    WHERE raw_customer_id IS NOT NULL
),
driver_groups AS (
    SELECT DISTINCT driver_ratings AS rating_text, vehicle_type FROM ride_stage
),
dim_driver AS (
    SELECT CAST(row_number() OVER (ORDER BY rating_text DESC NULLS FIRST, vehicle_type ASC NULLS LAST) AS BIGINT) AS driver_id,
           CASE WHEN regexp_full_match(trim(rating_text), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(rating_text) AS DECIMAL(18,6)) END AS driver_ratings,
           vehicle_type
    FROM driver_groups
),
fact_booking AS (
    SELECT t.raw_booking_id AS booking_id, c.customer_id, d.driver_id, t.booking_date, t.booking_time, t.raw_vehicle_type AS vehicle_type, t.raw_pickup_location AS pickup_location, t.raw_drop_location AS drop_location, t.avg_vtat, t.avg_ctat, t.cancelled_rides_by_customer, t.raw_reason_for_cancelling_by_customer AS reason_for_cancelling_by_customer, t.cancelled_rides_by_driver, t.raw_driver_cancellation_reason AS driver_cancellation_reason, t.incomplete_rides, t.raw_incomplete_rides_reason AS incomplete_rides_reason, t.booking_value, t.ride_distance, d.driver_ratings, c.customer_rating, t.raw_payment_method AS payment_method
    FROM typed t
    LEFT JOIN dim_customer c ON t.raw_customer_id = c.customer_id
    LEFT JOIN dim_driver d ON t.driver_ratings = d.driver_ratings AND t.raw_vehicle_type = d.vehicle_type
)"""

DIM_CUSTOMER = "WITH" + DIMENSIONS + "\nSELECT * FROM dim_customer"
DIM_DRIVER = "WITH" + DIMENSIONS + "\nSELECT * FROM dim_driver"
FACT_BOOKING = "WITH" + DIMENSIONS + "\nSELECT * FROM fact_booking"

CUSTOMER_RATING_CONFLICTS = "WITH" + DIMENSIONS + """
SELECT customer_id, count(*) AS ratings FROM dim_customer GROUP BY customer_id HAVING count(*) > 1"""

TYPED_CUSTOMER_ORPHANS = "WITH" + DIMENSIONS + """
SELECT customer_id, count(*) AS bookings FROM ride_current r
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = r.customer_id)
GROUP BY customer_id"""

FACT_FANOUT_BOOKINGS = "WITH" + DIMENSIONS + """,
staged AS (SELECT booking_id, count(*) AS staged_rows FROM ride_stage WHERE booking_id IS NOT NULL GROUP BY booking_id),
facts AS (SELECT booking_id, count(*) AS fact_rows FROM fact_booking WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT s.booking_id, s.staged_rows, f.fact_rows FROM staged s JOIN facts f USING (booking_id)
WHERE f.fact_rows > s.staged_rows"""

FACT_MEASURE_OVERCOUNT = "WITH" + DIMENSIONS + """
SELECT (SELECT count(*) FROM ride_stage) AS staged_rows,
       (SELECT CAST(sum(booking_value) AS DECIMAL(28,6)) FROM typed) AS staged_value,
       (SELECT count(*) FROM fact_booking) AS fact_rows,
       (SELECT CAST(sum(booking_value) AS DECIMAL(28,6)) FROM fact_booking) AS fact_value"""

DRIVER_GROUP_BOOKING_STATS = "WITH" + DIMENSIONS + """
SELECT d.driver_id, d.driver_ratings, d.vehicle_type, count(f.driver_id) AS fact_rows,
       CAST(avg(f.booking_value) AS DOUBLE) AS avg_booking_value
FROM dim_driver d LEFT JOIN fact_booking f ON f.driver_id = d.driver_id
GROUP BY d.driver_id, d.driver_ratings, d.vehicle_type"""

DRIVER_RATING_SPELLINGS = "WITH" + TYPED_STAGE + """,
spelled AS (
    SELECT DISTINCT raw_vehicle_type AS vehicle_type, driver_ratings AS driver_rating, raw_driver_ratings AS text
    FROM typed
    WHERE raw_vehicle_type IS NOT NULL AND driver_ratings IS NOT NULL
)
SELECT vehicle_type, driver_rating, list_sort(list(text)) AS spellings
FROM spelled GROUP BY vehicle_type, driver_rating HAVING count(*) > 1"""

CAST_STAGE_QUARANTINE = "WITH" + TYPED_STAGE + """
SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method, load_id, line_no FROM good"""

LATEST_PER_BOOKING = """
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(booking_date, '%Y-%m-%d') AS DATE) END AS d
    FROM ride_stage
),
ok AS (SELECT * FROM dated WHERE booking_date IS NULL OR booking_date = '' OR d IS NOT NULL)
SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method, load_id, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY d DESC NULLS FIRST, booking_time DESC NULLS LAST,
        booking_status DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_type DESC NULLS LAST, pickup_location DESC NULLS LAST, drop_location DESC NULLS LAST, avg_vtat DESC NULLS LAST, avg_ctat DESC NULLS LAST, cancelled_rides_by_customer DESC NULLS LAST, reason_for_cancelling_by_customer DESC NULLS LAST, cancelled_rides_by_driver DESC NULLS LAST, driver_cancellation_reason DESC NULLS LAST, incomplete_rides DESC NULLS LAST, incomplete_rides_reason DESC NULLS LAST, booking_value DESC NULLS LAST, ride_distance DESC NULLS LAST, driver_ratings DESC NULLS LAST, customer_rating DESC NULLS LAST, payment_method DESC NULLS LAST, load_id, line_no, booking_date DESC NULLS LAST) AS rn
    FROM ok
) WHERE rn = 1"""

REBUILD_TYPED_TABLE = "WITH" + KEPT + "\nSELECT * FROM kept"

TYPED_INCREMENTAL_LOAD = "WITH" + KEPT + """
SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM ride_current r
WHERE r.booking_id IS NULL OR r.booking_id NOT IN (SELECT booking_id FROM kept WHERE booking_id IS NOT NULL)
UNION ALL
SELECT * FROM kept"""

# The latest applied load is taken back; its bookings get the row that the other applied loads give them.
WITHDRAW_LOAD = "WITH" + KEPT.replace("        FROM good\n", """        FROM good
        WHERE load_id IN (SELECT load_id FROM ride_loads WHERE applied_at IS NOT NULL)
          AND load_id <> (SELECT max(load_id) FROM ride_loads WHERE applied_at IS NOT NULL)
""") + """,
withdrawn AS (
    SELECT booking_id FROM good
    WHERE booking_id IS NOT NULL AND load_id = (SELECT max(load_id) FROM ride_loads WHERE applied_at IS NOT NULL)
)
SELECT * FROM ride_current WHERE booking_id IS NULL OR booking_id NOT IN (SELECT booking_id FROM withdrawn)
UNION ALL
SELECT * FROM kept WHERE booking_id IN (SELECT booking_id FROM withdrawn)"""

STAR_WITH_DECLARED_KEYS = "WITH" + KEPT + """,
drivers AS (
    SELECT row_number() OVER (ORDER BY driver_ratings DESC NULLS FIRST, vehicle_type ASC NULLS LAST) AS driver_id,
           driver_ratings, vehicle_type
    FROM (SELECT DISTINCT driver_ratings, vehicle_type FROM kept WHERE booking_id IS NOT NULL)
)
SELECT k.booking_id, k.customer_id, d.driver_id, k.* EXCLUDE (booking_id, customer_id)
FROM kept k LEFT JOIN drivers d ON k.driver_ratings = d.driver_ratings AND k.vehicle_type = d.vehicle_type
WHERE k.booking_id IS NOT NULL"""

# The batch of upsert_bookings: the smallest staged load not yet applied.
UPSERT_BOOKINGS = "WITH" + TYPED_STAGE.replace("FROM ride_stage", """FROM ride_stage
    WHERE load_id = (SELECT min(s.load_id) FROM ride_stage s JOIN ride_loads l USING (load_id) WHERE l.applied_at IS NULL)""") + """,
kept AS (
    SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booking_date DESC NULLS FIRST, booking_time DESC NULLS LAST, booking_status DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_type DESC NULLS LAST, pickup_location DESC NULLS LAST, drop_location DESC NULLS LAST, avg_vtat DESC NULLS LAST, avg_ctat DESC NULLS LAST, cancelled_rides_by_customer DESC NULLS LAST, reason_for_cancelling_by_customer DESC NULLS LAST, cancelled_rides_by_driver DESC NULLS LAST, driver_cancellation_reason DESC NULLS LAST, incomplete_rides DESC NULLS LAST, incomplete_rides_reason DESC NULLS LAST, booking_value DESC NULLS LAST, ride_distance DESC NULLS LAST, driver_ratings DESC NULLS LAST, customer_rating DESC NULLS LAST, payment_method DESC NULLS LAST, load_id, line_no) AS rn FROM good
    ) WHERE rn = 1
)
SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM ride_current r
WHERE r.booking_id IS NULL OR r.booking_id NOT IN (SELECT booking_id FROM kept WHERE booking_id IS NOT NULL)
UNION ALL
SELECT * FROM kept"""

# Pending loads applied one after another: per load one row per booking id, and the
# greatest load wins; every load adds its own NULL-key row.
RESUME_PENDING_LOADS = "WITH" + TYPED_STAGE.replace("FROM ride_stage", """FROM ride_stage
    WHERE load_id IN (SELECT load_id FROM ride_loads WHERE staged_at IS NOT NULL AND applied_at IS NULL)""") + """,
per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY load_id, booking_id ORDER BY booking_date DESC NULLS FIRST, booking_time DESC NULLS LAST, booking_status DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_type DESC NULLS LAST, pickup_location DESC NULLS LAST, drop_location DESC NULLS LAST, avg_vtat DESC NULLS LAST, avg_ctat DESC NULLS LAST, cancelled_rides_by_customer DESC NULLS LAST, reason_for_cancelling_by_customer DESC NULLS LAST, cancelled_rides_by_driver DESC NULLS LAST, driver_cancellation_reason DESC NULLS LAST, incomplete_rides DESC NULLS LAST, incomplete_rides_reason DESC NULLS LAST, booking_value DESC NULLS LAST, ride_distance DESC NULLS LAST, driver_ratings DESC NULLS LAST, customer_rating DESC NULLS LAST, payment_method DESC NULLS LAST, load_id, line_no) AS rn FROM good
    ) WHERE rn = 1
),
winners AS (
    SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM per_load WHERE booking_id IS NULL
    UNION ALL
    SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY load_id DESC) AS rk FROM per_load
        WHERE booking_id IS NOT NULL
    ) WHERE rk = 1
)
SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM ride_current r
WHERE r.booking_id IS NULL OR r.booking_id NOT IN (SELECT booking_id FROM winners WHERE booking_id IS NOT NULL)
UNION ALL
SELECT * FROM winners"""

UPSERT_CHANGE_SUMMARY = "WITH" + KEPT + """,
matched AS (
    SELECT CASE WHEN r.booking_id IS NULL THEN 'inserted'
                WHEN k.booking_id IS NULL THEN 'untouched'
                WHEN row(r.booking_date, r.booking_time, r.booking_id, r.booking_status, r.customer_id, r.vehicle_type, r.pickup_location, r.drop_location, r.avg_vtat, r.avg_ctat, r.cancelled_rides_by_customer, r.reason_for_cancelling_by_customer, r.cancelled_rides_by_driver, r.driver_cancellation_reason, r.incomplete_rides, r.incomplete_rides_reason, r.booking_value, r.ride_distance, r.driver_ratings, r.customer_rating, r.payment_method) IS NOT DISTINCT FROM row(k.booking_date, k.booking_time, k.booking_id, k.booking_status, k.customer_id, k.vehicle_type, k.pickup_location, k.drop_location, k.avg_vtat, k.avg_ctat, k.cancelled_rides_by_customer, k.reason_for_cancelling_by_customer, k.cancelled_rides_by_driver, k.driver_cancellation_reason, k.incomplete_rides, k.incomplete_rides_reason, k.booking_value, k.ride_distance, k.driver_ratings, k.customer_rating, k.payment_method) THEN 'unchanged'
                ELSE 'updated' END AS change
    FROM (SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM ride_current WHERE booking_id IS NOT NULL) r
    FULL JOIN (SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM kept WHERE booking_id IS NOT NULL) k ON r.booking_id = k.booking_id
),
all_rows AS (
    SELECT change FROM matched
    UNION ALL SELECT 'untouched' FROM ride_current WHERE booking_id IS NULL
    UNION ALL SELECT 'null_key_added' FROM kept WHERE booking_id IS NULL
),
names(change) AS (VALUES ('inserted'), ('updated'), ('unchanged'), ('untouched'), ('null_key_added'))
SELECT n.change, count(a.change) AS rows FROM names n LEFT JOIN all_rows a USING (change) GROUP BY n.change"""

BOOKING_VERSION_HISTORY = "WITH" + TYPED_STAGE + """,
ordered AS (
    SELECT *, lag(row(booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method)) OVER (PARTITION BY booking_id ORDER BY load_id, line_no, booking_date ASC NULLS FIRST, booking_time ASC NULLS FIRST, booking_id ASC NULLS FIRST, booking_status ASC NULLS FIRST, customer_id ASC NULLS FIRST, vehicle_type ASC NULLS FIRST, pickup_location ASC NULLS FIRST, drop_location ASC NULLS FIRST, avg_vtat ASC NULLS FIRST, avg_ctat ASC NULLS FIRST, cancelled_rides_by_customer ASC NULLS FIRST, reason_for_cancelling_by_customer ASC NULLS FIRST, cancelled_rides_by_driver ASC NULLS FIRST, driver_cancellation_reason ASC NULLS FIRST, incomplete_rides ASC NULLS FIRST, incomplete_rides_reason ASC NULLS FIRST, booking_value ASC NULLS FIRST, ride_distance ASC NULLS FIRST, driver_ratings ASC NULLS FIRST, customer_rating ASC NULLS FIRST, payment_method ASC NULLS FIRST) AS prev
    FROM good WHERE booking_id IS NOT NULL
),
starts AS (
    SELECT * FROM ordered WHERE prev IS NULL OR prev IS DISTINCT FROM row(booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method)
)
SELECT booking_id, CAST(row_number() OVER w AS INTEGER) AS version_no, load_id AS valid_from_load,
       lead(load_id) OVER w AS valid_to_load, lead(load_id) OVER w IS NULL AS is_current,
       booking_status, booking_date, booking_value
FROM starts WINDOW w AS (PARTITION BY booking_id ORDER BY load_id, line_no, booking_date ASC NULLS FIRST, booking_time ASC NULLS FIRST, booking_id ASC NULLS FIRST, booking_status ASC NULLS FIRST, customer_id ASC NULLS FIRST, vehicle_type ASC NULLS FIRST, pickup_location ASC NULLS FIRST, drop_location ASC NULLS FIRST, avg_vtat ASC NULLS FIRST, avg_ctat ASC NULLS FIRST, cancelled_rides_by_customer ASC NULLS FIRST, reason_for_cancelling_by_customer ASC NULLS FIRST, cancelled_rides_by_driver ASC NULLS FIRST, driver_cancellation_reason ASC NULLS FIRST, incomplete_rides ASC NULLS FIRST, incomplete_rides_reason ASC NULLS FIRST, booking_value ASC NULLS FIRST, ride_distance ASC NULLS FIRST, driver_ratings ASC NULLS FIRST, customer_rating ASC NULLS FIRST, payment_method ASC NULLS FIRST)"""

BOOKING_ID_SURPLUS_DUPLICATES = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT booking_id FROM ride_stage)) AS surplus_rows FROM ride_stage"""

STAGED_KEY_UNIQUENESS = """
SELECT booking_id, count(*) AS copies FROM ride_stage WHERE booking_id IS NOT NULL
GROUP BY booking_id HAVING count(*) > 1"""

FEED_PREVIEW = """
SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method, load_id, line_no FROM ride_stage
ORDER BY load_id, line_no, booking_date ASC NULLS FIRST, booking_time ASC NULLS FIRST, booking_id ASC NULLS FIRST, booking_status ASC NULLS FIRST, customer_id ASC NULLS FIRST, vehicle_type ASC NULLS FIRST, pickup_location ASC NULLS FIRST, drop_location ASC NULLS FIRST, avg_vtat ASC NULLS FIRST, avg_ctat ASC NULLS FIRST, cancelled_rides_by_customer ASC NULLS FIRST, reason_for_cancelling_by_customer ASC NULLS FIRST, cancelled_rides_by_driver ASC NULLS FIRST, driver_cancellation_reason ASC NULLS FIRST, incomplete_rides ASC NULLS FIRST, incomplete_rides_reason ASC NULLS FIRST, booking_value ASC NULLS FIRST, ride_distance ASC NULLS FIRST, driver_ratings ASC NULLS FIRST, customer_rating ASC NULLS FIRST, payment_method ASC NULLS FIRST
LIMIT 5"""

NORMALIZE_MISSING_TOKENS = """
SELECT
    CASE WHEN booking_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE booking_date END AS booking_date,
    CASE WHEN booking_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE booking_time END AS booking_time,
    CASE WHEN booking_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE booking_id END AS booking_id,
    CASE WHEN booking_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE booking_status END AS booking_status,
    CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN vehicle_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_type END AS vehicle_type,
    CASE WHEN pickup_location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE pickup_location END AS pickup_location,
    CASE WHEN drop_location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE drop_location END AS drop_location,
    CASE WHEN avg_vtat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE avg_vtat END AS avg_vtat,
    CASE WHEN avg_ctat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE avg_ctat END AS avg_ctat,
    CASE WHEN cancelled_rides_by_customer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cancelled_rides_by_customer END AS cancelled_rides_by_customer,
    CASE WHEN reason_for_cancelling_by_customer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reason_for_cancelling_by_customer END AS reason_for_cancelling_by_customer,
    CASE WHEN cancelled_rides_by_driver IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cancelled_rides_by_driver END AS cancelled_rides_by_driver,
    CASE WHEN driver_cancellation_reason IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_cancellation_reason END AS driver_cancellation_reason,
    CASE WHEN incomplete_rides IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE incomplete_rides END AS incomplete_rides,
    CASE WHEN incomplete_rides_reason IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE incomplete_rides_reason END AS incomplete_rides_reason,
    CASE WHEN booking_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE booking_value END AS booking_value,
    CASE WHEN ride_distance IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ride_distance END AS ride_distance,
    CASE WHEN driver_ratings IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_ratings END AS driver_ratings,
    CASE WHEN customer_rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_rating END AS customer_rating,
    CASE WHEN payment_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_method END AS payment_method,
    load_id, line_no
FROM ride_stage"""

FEED_DRIFT_BY_LOAD = "WITH clean AS (" + NORMALIZE_MISSING_TOKENS + """
),
cells AS (
    SELECT load_id, column_name, value
    FROM clean UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_id, line_no))))
),
counts AS (SELECT load_id, column_name, count(*) AS n, count(*) - count(value) AS missing FROM cells GROUP BY ALL),
first_loads AS (
    SELECT column_name, value, min(load_id) AS load_id FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
fresh AS (SELECT load_id, column_name, count(*) AS new_values FROM first_loads GROUP BY ALL)
SELECT c.load_id, c.column_name, c.missing / c.n, sum(c.missing) OVER earlier / sum(c.n) OVER earlier,
       coalesce(f.new_values, 0)
FROM counts c LEFT JOIN fresh f USING (load_id, column_name)
WINDOW earlier AS (PARTITION BY c.column_name ORDER BY c.load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

DEDUPE_RESTAGED_ROWS = "SELECT DISTINCT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method, load_id, line_no FROM ride_stage"

LENGTH_LIMIT_REPORT = """
SELECT 'booking_id' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(rtrim(booking_id)) > 50) AS violations, CAST(max(length(rtrim(booking_id))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'booking_status' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(rtrim(booking_status)) > 50) AS violations, CAST(max(length(rtrim(booking_status))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'customer_id' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(rtrim(customer_id)) > 50) AS violations, CAST(max(length(rtrim(customer_id))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'vehicle_type' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(rtrim(vehicle_type)) > 50) AS violations, CAST(max(length(rtrim(vehicle_type))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'pickup_location' AS column_name, 100 AS max_length, count(*) FILTER (WHERE length(rtrim(pickup_location)) > 100) AS violations, CAST(max(length(rtrim(pickup_location))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'drop_location' AS column_name, 100 AS max_length, count(*) FILTER (WHERE length(rtrim(drop_location)) > 100) AS violations, CAST(max(length(rtrim(drop_location))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'reason_for_cancelling_by_customer' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim(reason_for_cancelling_by_customer)) > 255) AS violations, CAST(max(length(rtrim(reason_for_cancelling_by_customer))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'driver_cancellation_reason' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim(driver_cancellation_reason)) > 255) AS violations, CAST(max(length(rtrim(driver_cancellation_reason))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'incomplete_rides_reason' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim(incomplete_rides_reason)) > 255) AS violations, CAST(max(length(rtrim(incomplete_rides_reason))) AS INTEGER) AS longest FROM ride_stage
UNION ALL SELECT 'payment_method' AS column_name, 50 AS max_length, count(*) FILTER (WHERE length(rtrim(payment_method)) > 50) AS violations, CAST(max(length(rtrim(payment_method))) AS INTEGER) AS longest FROM ride_stage"""

TYPED_NULL_PROFILE = """
SELECT 'booking_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE booking_date IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'booking_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE booking_time IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'booking_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE booking_id IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'booking_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE booking_status IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'vehicle_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_type IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'pickup_location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pickup_location IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'drop_location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE drop_location IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'avg_vtat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE avg_vtat IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'avg_ctat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE avg_ctat IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'cancelled_rides_by_customer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cancelled_rides_by_customer IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'reason_for_cancelling_by_customer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE reason_for_cancelling_by_customer IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'cancelled_rides_by_driver' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cancelled_rides_by_driver IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'driver_cancellation_reason' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driver_cancellation_reason IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'incomplete_rides' AS column_name, count(*) AS rows, count(*) FILTER (WHERE incomplete_rides IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'incomplete_rides_reason' AS column_name, count(*) AS rows, count(*) FILTER (WHERE incomplete_rides_reason IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'booking_value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE booking_value IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'ride_distance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ride_distance IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'driver_ratings' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driver_ratings IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'customer_rating' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_rating IS NULL) AS nulls FROM ride_current
UNION ALL SELECT 'payment_method' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_method IS NULL) AS nulls FROM ride_current"""

FEED_COLUMN_PROFILE = """
SELECT 'booking_date' AS column_name, count(booking_date) AS non_null, count(*) FILTER (WHERE booking_date = '') AS empty, count(DISTINCT booking_date) AS distinct_values, CAST(max(length(booking_date)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'booking_time' AS column_name, count(booking_time) AS non_null, count(*) FILTER (WHERE booking_time = '') AS empty, count(DISTINCT booking_time) AS distinct_values, CAST(max(length(booking_time)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'booking_id' AS column_name, count(booking_id) AS non_null, count(*) FILTER (WHERE booking_id = '') AS empty, count(DISTINCT booking_id) AS distinct_values, CAST(max(length(booking_id)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'booking_status' AS column_name, count(booking_status) AS non_null, count(*) FILTER (WHERE booking_status = '') AS empty, count(DISTINCT booking_status) AS distinct_values, CAST(max(length(booking_status)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'customer_id' AS column_name, count(customer_id) AS non_null, count(*) FILTER (WHERE customer_id = '') AS empty, count(DISTINCT customer_id) AS distinct_values, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'vehicle_type' AS column_name, count(vehicle_type) AS non_null, count(*) FILTER (WHERE vehicle_type = '') AS empty, count(DISTINCT vehicle_type) AS distinct_values, CAST(max(length(vehicle_type)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'pickup_location' AS column_name, count(pickup_location) AS non_null, count(*) FILTER (WHERE pickup_location = '') AS empty, count(DISTINCT pickup_location) AS distinct_values, CAST(max(length(pickup_location)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'drop_location' AS column_name, count(drop_location) AS non_null, count(*) FILTER (WHERE drop_location = '') AS empty, count(DISTINCT drop_location) AS distinct_values, CAST(max(length(drop_location)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'avg_vtat' AS column_name, count(avg_vtat) AS non_null, count(*) FILTER (WHERE avg_vtat = '') AS empty, count(DISTINCT avg_vtat) AS distinct_values, CAST(max(length(avg_vtat)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'avg_ctat' AS column_name, count(avg_ctat) AS non_null, count(*) FILTER (WHERE avg_ctat = '') AS empty, count(DISTINCT avg_ctat) AS distinct_values, CAST(max(length(avg_ctat)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'cancelled_rides_by_customer' AS column_name, count(cancelled_rides_by_customer) AS non_null, count(*) FILTER (WHERE cancelled_rides_by_customer = '') AS empty, count(DISTINCT cancelled_rides_by_customer) AS distinct_values, CAST(max(length(cancelled_rides_by_customer)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'reason_for_cancelling_by_customer' AS column_name, count(reason_for_cancelling_by_customer) AS non_null, count(*) FILTER (WHERE reason_for_cancelling_by_customer = '') AS empty, count(DISTINCT reason_for_cancelling_by_customer) AS distinct_values, CAST(max(length(reason_for_cancelling_by_customer)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'cancelled_rides_by_driver' AS column_name, count(cancelled_rides_by_driver) AS non_null, count(*) FILTER (WHERE cancelled_rides_by_driver = '') AS empty, count(DISTINCT cancelled_rides_by_driver) AS distinct_values, CAST(max(length(cancelled_rides_by_driver)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'driver_cancellation_reason' AS column_name, count(driver_cancellation_reason) AS non_null, count(*) FILTER (WHERE driver_cancellation_reason = '') AS empty, count(DISTINCT driver_cancellation_reason) AS distinct_values, CAST(max(length(driver_cancellation_reason)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'incomplete_rides' AS column_name, count(incomplete_rides) AS non_null, count(*) FILTER (WHERE incomplete_rides = '') AS empty, count(DISTINCT incomplete_rides) AS distinct_values, CAST(max(length(incomplete_rides)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'incomplete_rides_reason' AS column_name, count(incomplete_rides_reason) AS non_null, count(*) FILTER (WHERE incomplete_rides_reason = '') AS empty, count(DISTINCT incomplete_rides_reason) AS distinct_values, CAST(max(length(incomplete_rides_reason)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'booking_value' AS column_name, count(booking_value) AS non_null, count(*) FILTER (WHERE booking_value = '') AS empty, count(DISTINCT booking_value) AS distinct_values, CAST(max(length(booking_value)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'ride_distance' AS column_name, count(ride_distance) AS non_null, count(*) FILTER (WHERE ride_distance = '') AS empty, count(DISTINCT ride_distance) AS distinct_values, CAST(max(length(ride_distance)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'driver_ratings' AS column_name, count(driver_ratings) AS non_null, count(*) FILTER (WHERE driver_ratings = '') AS empty, count(DISTINCT driver_ratings) AS distinct_values, CAST(max(length(driver_ratings)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'customer_rating' AS column_name, count(customer_rating) AS non_null, count(*) FILTER (WHERE customer_rating = '') AS empty, count(DISTINCT customer_rating) AS distinct_values, CAST(max(length(customer_rating)) AS INTEGER) AS max_length FROM ride_stage
UNION ALL SELECT 'payment_method' AS column_name, count(payment_method) AS non_null, count(*) FILTER (WHERE payment_method = '') AS empty, count(DISTINCT payment_method) AS distinct_values, CAST(max(length(payment_method)) AS INTEGER) AS max_length FROM ride_stage"""

PARSE_FAILURE_REPORT = "WITH" + TYPED_STAGE + """
SELECT 'booking_date' AS column_name, count(*) FILTER (WHERE f_booking_date) AS failures, count(DISTINCT load_id) FILTER (WHERE f_booking_date) AS failing_loads FROM typed
UNION ALL SELECT 'booking_time' AS column_name, count(*) FILTER (WHERE f_booking_time) AS failures, count(DISTINCT load_id) FILTER (WHERE f_booking_time) AS failing_loads FROM typed
UNION ALL SELECT 'avg_vtat' AS column_name, count(*) FILTER (WHERE f_avg_vtat) AS failures, count(DISTINCT load_id) FILTER (WHERE f_avg_vtat) AS failing_loads FROM typed
UNION ALL SELECT 'avg_ctat' AS column_name, count(*) FILTER (WHERE f_avg_ctat) AS failures, count(DISTINCT load_id) FILTER (WHERE f_avg_ctat) AS failing_loads FROM typed
UNION ALL SELECT 'cancelled_rides_by_customer' AS column_name, count(*) FILTER (WHERE f_cancelled_rides_by_customer) AS failures, count(DISTINCT load_id) FILTER (WHERE f_cancelled_rides_by_customer) AS failing_loads FROM typed
UNION ALL SELECT 'cancelled_rides_by_driver' AS column_name, count(*) FILTER (WHERE f_cancelled_rides_by_driver) AS failures, count(DISTINCT load_id) FILTER (WHERE f_cancelled_rides_by_driver) AS failing_loads FROM typed
UNION ALL SELECT 'incomplete_rides' AS column_name, count(*) FILTER (WHERE f_incomplete_rides) AS failures, count(DISTINCT load_id) FILTER (WHERE f_incomplete_rides) AS failing_loads FROM typed
UNION ALL SELECT 'booking_value' AS column_name, count(*) FILTER (WHERE f_booking_value) AS failures, count(DISTINCT load_id) FILTER (WHERE f_booking_value) AS failing_loads FROM typed
UNION ALL SELECT 'ride_distance' AS column_name, count(*) FILTER (WHERE f_ride_distance) AS failures, count(DISTINCT load_id) FILTER (WHERE f_ride_distance) AS failing_loads FROM typed
UNION ALL SELECT 'driver_ratings' AS column_name, count(*) FILTER (WHERE f_driver_ratings) AS failures, count(DISTINCT load_id) FILTER (WHERE f_driver_ratings) AS failing_loads FROM typed
UNION ALL SELECT 'customer_rating' AS column_name, count(*) FILTER (WHERE f_customer_rating) AS failures, count(DISTINCT load_id) FILTER (WHERE f_customer_rating) AS failing_loads FROM typed"""

LOAD_LATENCY = """
SELECT load_id,
       epoch_us(staged_at - fetched_at) / 60000000.0 AS stage_minutes,
       epoch_us(applied_at - staged_at) / 60000000.0 AS merge_minutes,
       fetch_status = 'fallback' AS fallback,
       applied_at IS NULL AS pending
FROM ride_loads"""

LOAD_RECONCILIATION = """
WITH per AS (
    SELECT load_id, count(*) AS staged_rows, count(DISTINCT booking_id) AS distinct_bookings,
           count(DISTINCT line_no) AS lines
    FROM ride_stage GROUP BY load_id
),
distinct_rows AS (
    SELECT load_id, count(*) AS n FROM (SELECT DISTINCT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method, load_id FROM ride_stage) GROUP BY load_id
)
SELECT l.load_id, l.fetch_status, coalesce(p.staged_rows, 0) AS staged_rows,
       coalesce(p.distinct_bookings, 0) AS distinct_bookings,
       coalesce(p.staged_rows, 0) - coalesce(r.n, 0) AS repeated_records,
       coalesce(p.staged_rows, 0) - coalesce(p.lines, 0) AS restaged_rows
FROM ride_loads l LEFT JOIN per p USING (load_id) LEFT JOIN distinct_rows r USING (load_id)"""

TYPED_ONLY_BOOKINGS = """
SELECT booking_id, booking_date, booking_status FROM ride_current r
WHERE booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ride_stage s WHERE s.booking_id = r.booking_id)"""

TEXT_VARIANT_REPORT = """
WITH v AS (
    SELECT 'booking_status' AS column_name, booking_status AS value FROM ride_stage
    UNION ALL SELECT 'vehicle_type', vehicle_type FROM ride_stage
    UNION ALL SELECT 'payment_method', payment_method FROM ride_stage
    UNION ALL SELECT 'pickup_location', pickup_location FROM ride_stage
)
SELECT column_name, lower(trim(value)) AS normal_form, list_sort(list(DISTINCT value)) AS variants, count(*) AS rows
FROM v WHERE value IS NOT NULL
GROUP BY column_name, lower(trim(value)) HAVING count(DISTINCT value) > 1"""

STATUS_FLAG_CONSISTENCY = """
WITH f AS (
    SELECT lower(trim(booking_status)) AS booking_status,
           coalesce(TRY_CAST(trim(cancelled_rides_by_customer) AS DECIMAL(18,6)) = 1, false) AS c,
           coalesce(TRY_CAST(trim(cancelled_rides_by_driver) AS DECIMAL(18,6)) = 1, false) AS d,
           coalesce(TRY_CAST(trim(incomplete_rides) AS DECIMAL(18,6)) = 1, false) AS i
    FROM ride_stage
),
g AS (
    SELECT booking_status,
           (CASE WHEN c THEN 'c' ELSE '' END) || (CASE WHEN d THEN 'd' ELSE '' END) || (CASE WHEN i THEN 'i' ELSE '' END) AS flags,
           CASE booking_status WHEN 'cancelled by customer' THEN 'c' WHEN 'cancelled by driver' THEN 'd'
                               WHEN 'incomplete' THEN 'i' ELSE '' END AS expected
    FROM f
)
SELECT booking_status, flags, count(*) AS rows FROM g WHERE flags <> expected GROUP BY booking_status, flags"""

LATE_RECORD_REPORT = "WITH" + TYPED_STAGE + """,
per AS (SELECT load_id, max(booking_date) AS mx FROM typed GROUP BY load_id),
marks AS (SELECT load_id, max(mx) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per)
SELECT m.load_id, count(t.booking_date) AS rows,
       count(*) FILTER (WHERE t.booking_date < m.mark) AS late_rows,
       CAST(max(m.mark - t.booking_date) FILTER (WHERE t.booking_date < m.mark) AS INTEGER) AS max_days_late
FROM marks m LEFT JOIN typed t ON t.load_id = m.load_id
GROUP BY m.load_id"""

DAILY_STATUS_COUNTS = "WITH" + BOOKINGS + """
SELECT booking_date, booking_status, count(*) AS bookings FROM bookings
WHERE booking_date IS NOT NULL GROUP BY booking_date, booking_status"""

CANCELLATION_RATES_BY_VEHICLE = "WITH" + BOOKINGS + """
SELECT vehicle_type, count(*) AS bookings,
       count(*) FILTER (WHERE cancelled_rides_by_customer = 1) AS customer_cancels,
       count(*) FILTER (WHERE cancelled_rides_by_driver = 1) AS driver_cancels,
       count(*) FILTER (WHERE incomplete_rides = 1) AS incomplete,
       (count(*) FILTER (WHERE cancelled_rides_by_customer = 1) + count(*) FILTER (WHERE cancelled_rides_by_driver = 1))
           / count(*) AS cancel_rate
FROM bookings GROUP BY vehicle_type"""

MONTHLY_REVENUE_BY_PAYMENT = "WITH" + BOOKINGS + """
SELECT strftime(booking_date, '%Y-%m') AS month, payment_method, count(*) AS rides,
       CAST(sum(booking_value) AS DECIMAL(28,6)) AS revenue
FROM bookings WHERE booking_status = 'completed' AND booking_date IS NOT NULL AND booking_value IS NOT NULL
GROUP BY month, payment_method"""

TOP_ROUTES = "WITH" + BOOKINGS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, trim(pickup_location), trim(drop_location)) AS INTEGER) AS rank,
       trim(pickup_location) AS pickup_location, trim(drop_location) AS drop_location, count(*) AS bookings
FROM bookings WHERE pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY trim(pickup_location), trim(drop_location)
ORDER BY rank LIMIT 20"""

CANCELLATION_REASONS_RANKED = "WITH" + BOOKINGS + """,
r AS (
    SELECT 'customer' AS side, trim(reason_for_cancelling_by_customer) AS reason FROM bookings
    UNION ALL SELECT 'driver', trim(driver_cancellation_reason) FROM bookings
    UNION ALL SELECT 'incomplete', trim(incomplete_rides_reason) FROM bookings
)
SELECT side, reason, count(*) AS bookings,
       CAST(rank() OVER (PARTITION BY side ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM r WHERE reason IS NOT NULL AND reason <> '' GROUP BY side, reason"""

HOURLY_DEMAND_PROFILE = "WITH" + BOOKINGS + """
SELECT CAST(isodow(booking_date) AS INTEGER) AS weekday, CAST(substr(booking_time, 1, 2) AS INTEGER) AS hour,
       count(*) AS bookings, count(*) FILTER (WHERE booking_status = 'completed') AS completed
FROM bookings WHERE booking_date IS NOT NULL AND booking_time IS NOT NULL
GROUP BY weekday, hour"""

CUSTOMER_BOOKING_SUMMARY = "WITH" + BOOKINGS + """
SELECT customer_id, count(*) AS bookings, count(*) FILTER (WHERE booking_status = 'completed') AS completed,
       CAST(sum(booking_value) AS DECIMAL(28,6)) AS total_value, min(booking_date) AS first_date,
       max(booking_date) AS last_date
FROM bookings WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TURNAROUND_BY_PICKUP = "WITH" + BOOKINGS + """
SELECT trim(pickup_location) AS pickup_location, count(*) AS bookings,
       CAST(avg(avg_vtat) AS DOUBLE) AS avg_vtat, CAST(avg(avg_ctat) AS DOUBLE) AS avg_ctat
FROM bookings WHERE pickup_location IS NOT NULL GROUP BY trim(pickup_location)"""

ROLLING_7DAY_BOOKINGS = "WITH" + BOOKINGS + """,
daily AS (
    SELECT vehicle_type, booking_date, count(*) AS day_bookings FROM bookings
    WHERE booking_date IS NOT NULL GROUP BY vehicle_type, booking_date
)
SELECT a.vehicle_type, a.booking_date, a.day_bookings, sum(b.day_bookings) AS bookings_7d
FROM daily a JOIN daily b ON a.vehicle_type IS NOT DISTINCT FROM b.vehicle_type
    AND b.booking_date BETWEEN a.booking_date - 6 AND a.booking_date
GROUP BY a.vehicle_type, a.booking_date, a.day_bookings"""

CUSTOMER_BOOKING_GAPS = "WITH" + BOOKINGS + """,
g AS (
    SELECT customer_id, booking_date,
           booking_date - lag(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date) AS gap
    FROM bookings WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL
)
SELECT customer_id, count(*) AS bookings,
       CAST((max(booking_date) - min(booking_date)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

TOP_PICKUPS_PER_HOUR = "WITH" + BOOKINGS + """,
c AS (
    SELECT CAST(substr(booking_time, 1, 2) AS INTEGER) AS hour, trim(pickup_location) AS pickup_location,
           count(*) AS bookings
    FROM bookings WHERE booking_time IS NOT NULL AND pickup_location IS NOT NULL
    GROUP BY hour, trim(pickup_location)
)
SELECT hour, rank, pickup_location, bookings FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY bookings DESC, pickup_location) AS INTEGER) AS rank FROM c
) WHERE rank <= 3"""

MONTHLY_CUSTOMER_RETENTION = "WITH" + BOOKINGS + """,
m AS (SELECT DISTINCT customer_id, date_trunc('month', booking_date) AS month FROM bookings
      WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
       count(*) AS customers
FROM m JOIN f USING (customer_id) GROUP BY cohort_month, months_since"""

PAYMENT_MIX_BY_VEHICLE = "WITH" + BOOKINGS + """,
c AS (SELECT vehicle_type, payment_method, count(*) AS rides FROM bookings WHERE payment_method IS NOT NULL
      GROUP BY vehicle_type, payment_method)
SELECT vehicle_type, payment_method, rides, rides / sum(rides) OVER (PARTITION BY vehicle_type) AS share FROM c"""

DASHBOARD_CUBE = "WITH" + BOOKINGS + """,
b AS (SELECT *, strftime(booking_date, '%Y-%m') AS month FROM bookings)
SELECT CASE WHEN grouping(month) = 1 THEN 'ALL' ELSE month END AS month,
       CASE WHEN grouping(vehicle_type) = 1 THEN 'ALL' ELSE vehicle_type END AS vehicle_type,
       CASE WHEN grouping(booking_status) = 1 THEN 'ALL' ELSE booking_status END AS booking_status,
       CASE WHEN grouping(payment_method) = 1 THEN 'ALL' ELSE payment_method END AS payment_method,
       count(*) AS bookings, count(DISTINCT customer_id) AS customers, CAST(sum(booking_value) AS DECIMAL(28, 6)) AS booking_value
FROM b GROUP BY CUBE (b.month, b.vehicle_type, b.booking_status, b.payment_method)"""

STREAM_LATEST_BOOKING = "WITH" + TYPED_STAGE + """
SELECT booking_date, booking_time, booking_id, booking_status, customer_id, vehicle_type, pickup_location, drop_location, avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver, driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance, driver_ratings, customer_rating, payment_method FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY load_id DESC, booking_date DESC NULLS FIRST, booking_time DESC NULLS LAST, booking_status DESC NULLS LAST, customer_id DESC NULLS LAST, vehicle_type DESC NULLS LAST, pickup_location DESC NULLS LAST, drop_location DESC NULLS LAST, avg_vtat DESC NULLS LAST, avg_ctat DESC NULLS LAST, cancelled_rides_by_customer DESC NULLS LAST, reason_for_cancelling_by_customer DESC NULLS LAST, cancelled_rides_by_driver DESC NULLS LAST, driver_cancellation_reason DESC NULLS LAST, incomplete_rides DESC NULLS LAST, incomplete_rides_reason DESC NULLS LAST, booking_value DESC NULLS LAST, ride_distance DESC NULLS LAST, driver_ratings DESC NULLS LAST, customer_rating DESC NULLS LAST, payment_method DESC NULLS LAST) AS rn
    FROM good WHERE booking_id IS NOT NULL
) WHERE rn = 1"""

# Records sharing a load and line are taken in status order, NULL first.
STREAM_FIRST_SEEN_BOOKING = """
SELECT booking_id, load_id, line_no, booking_status FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY load_id, line_no, booking_status ASC NULLS FIRST) AS rn
    FROM ride_stage WHERE booking_id IS NOT NULL
) WHERE rn = 1"""

# Event time is the parsed date plus time; a load's watermark is the newest event
# time of earlier loads minus 48 hours, and rows strictly older are dropped.
STREAM_HOURLY_STATUS_COUNTS = "WITH" + TYPED_STAGE + """,
ev AS (
    SELECT t.load_id, CAST(t.booking_date AS TIMESTAMP) + CAST(t.booking_time AS INTERVAL) AS event_time,
           lower(trim(t.raw_booking_status)) AS booking_status
    FROM typed t
    WHERE t.booking_date IS NOT NULL AND t.booking_time IS NOT NULL
),
per AS (SELECT load_id, max(event_time) AS mx FROM ev GROUP BY load_id),
marks AS (SELECT load_id, max(mx) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          - INTERVAL 48 HOUR AS mark FROM per)
SELECT date_trunc('hour', e.event_time) AS window_start, e.booking_status, count(*) AS bookings
FROM ev e JOIN marks m USING (load_id)
WHERE m.mark IS NULL OR e.event_time >= m.mark
GROUP BY window_start, e.booking_status"""


# A line starts a record when the lines before it hold an even number of double quotes.
UNFINISHED_FILE_REPORT = """
WITH quotes AS (SELECT file_name, line_no, (length(line) - length(replace(line, '"', ''))) % 2 AS odd FROM ride_lines),
starts AS (SELECT *, (sum(odd) OVER (PARTITION BY file_name ORDER BY line_no) - odd) % 2 = 0 AS is_start FROM quotes)
SELECT file_name, sum(odd) % 2 = 0 AS complete,
       CASE WHEN sum(odd) % 2 = 1 THEN max(line_no) FILTER (is_start) END AS unfinished_line,
       greatest(count(*) FILTER (is_start) - 1 - sum(odd) % 2, 0) AS intact_records
FROM starts GROUP BY file_name"""


def all_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference statement."""
    return {
        name.lower(): value for name, value in globals().items()
        if name.isupper() and name not in ("TYPED_STAGE", "KEPT", "BOOKINGS", "DIMENSIONS")
    }
