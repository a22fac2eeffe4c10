"""Expected results as SQL (DuckDB dialect) stating what each deterministic job returns.

Each statement runs over the raw tables registered as views under their names
(green_trips, green_trips_ext, trip_files, taxi_zones) and is compared with the
Spark job in the tests. The SQL is written independently of the DataFrame code:
it spells out the rules (validity, rounding, keys) directly.

Rounding: Spark rounds a double half-up from its shortest decimal text, so the
SQL rounds the text form as a DECIMAL. Sunday is day 1 in Spark and 0 in DuckDB.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    return f"round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


def _dec(x: str) -> str:
    """A double's shortest decimal text as an exact DECIMAL, for exact sums and means."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"


def _tk(ts: str) -> str:
    return (
        f"(year({ts}) * 100000000 + month({ts}) * 1000000 + day({ts}) * 10000 "
        f"+ hour({ts}) * 100 + minute({ts}))::BIGINT"
    )


def _zone_id(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^\\s*([0-9]+)\\s*$', 1), '') AS BIGINT)"


def _holiday(ts: str) -> str:
    m, d, w = f"month({ts})", f"day({ts})", f"(dayofweek({ts}) + 1)"
    return (
        f"COALESCE(({m} = 1 AND {d} = 1) OR ({m} = 7 AND {d} = 4) OR ({m} = 12 AND {d} = 25) "
        f"OR ({m} = 11 AND {w} = 5 AND {d} BETWEEN 22 AND 28) "
        f"OR ({m} = 5 AND {w} = 2 AND {d} BETWEEN 25 AND 31), false)"
    )


def _period(ts: str) -> str:
    h = f"hour({ts})"
    return (
        f"CASE WHEN {h} BETWEEN 6 AND 9 THEN 'Morning Rush' WHEN {h} BETWEEN 10 AND 15 THEN 'Midday' "
        f"WHEN {h} BETWEEN 16 AND 19 THEN 'Evening Rush' WHEN {h} BETWEEN 20 AND 23 THEN 'Night' "
        f"ELSE 'Late Night' END"
    )


# The surcharge text as a number: a plain signed decimal, else NULL.
_SURCHARGE_AMOUNT = (
    "TRY_CAST(NULLIF(regexp_extract(improvement_surcharge, '^\\s*(-?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') AS DOUBLE)"
)

_COLS = (
    "vendorID, lpepPickupDatetime, lpepDropoffDatetime, {pc}, tripDistance, puLocationId, doLocationId, "
    "pickupLongitude, pickupLatitude, dropoffLongitude, dropoffLatitude, rateCodeID, storeAndFwdFlag, "
    "paymentType, fareAmount, extra, mtaTax, improvementSurcharge, tipAmount, tollsAmount, ehailFee, "
    "totalAmount, tripType"
)
BRONZE_SELECT = _COLS.format(pc="passengerCount")

_DUR = _r2(
    "CAST(floor(epoch_us(lpepDropoffDatetime) / 1000000) - floor(epoch_us(lpepPickupDatetime) / 1000000) AS DOUBLE) / 60.0"
)

# Bronze rows, the location dimension, measured and classified rows, valid trips.
BASE_CTES = f"""
bronze_src AS (
  SELECT {_COLS.format(pc='passengerCount')}, sourceFile FROM green_trips
  UNION ALL
  SELECT {_COLS.format(pc='CAST(passengerCount AS INTEGER) AS passengerCount')}, sourceFile FROM green_trips_ext
),
bronze AS (SELECT {BRONZE_SELECT} FROM bronze_src),
dim_location AS (
  SELECT DISTINCT {_zone_id('LocationID')} AS location_key, {_zone_id('LocationID')} AS location_id,
         Borough AS borough, Zone AS zone, service_zone
  FROM taxi_zones WHERE {_zone_id('LocationID')} IS NOT NULL
),
measured0 AS (SELECT *, {_DUR} AS dur FROM bronze),
measured AS (
  SELECT *,
    CASE WHEN dur > 0 THEN {_r2('tripDistance / (dur / 60.0)')} ELSE 0.0 END AS speed,
    CASE WHEN tripDistance > 0 THEN {_r2('totalAmount / tripDistance')} ELSE 0.0 END AS cpm,
    CASE WHEN fareAmount > 0 THEN {_r2('tipAmount / fareAmount * 100.0')} ELSE 0.0 END AS tip_pct,
    CASE WHEN lpepPickupDatetime IS NULL THEN 'null_pickup'
         WHEN lpepDropoffDatetime IS NULL THEN 'null_dropoff'
         WHEN dur IS NULL OR dur <= 0 THEN 'duration_not_positive'
         WHEN dur >= 480 THEN 'duration_too_long'
         WHEN tripDistance IS NULL OR tripDistance <= 0 THEN 'distance_not_positive'
         WHEN tripDistance >= 100 THEN 'distance_too_long'
         WHEN totalAmount IS NULL OR totalAmount <= 0 THEN 'amount_not_positive'
         WHEN totalAmount >= 1000 THEN 'amount_too_high'
         ELSE 'kept' END AS outcome
  FROM measured0
),
trips AS (
  SELECT {_tk('m.lpepPickupDatetime')} AS pickup_time_key, {_tk('m.lpepDropoffDatetime')} AS dropoff_time_key,
    pl.location_key AS pickup_location_key, dl.location_key AS dropoff_location_key,
    vendorID AS vendor_key, paymentType AS payment_type_key, rateCodeID AS rate_code_key,
    tripType AS trip_type_key, storeAndFwdFlag AS store_and_fwd_flag, passengerCount AS passenger_count,
    tripDistance AS trip_distance, dur AS trip_duration_minutes, speed AS speed_mph,
    fareAmount AS fare_amount, extra, mtaTax AS mta_tax, improvementSurcharge AS improvement_surcharge,
    tipAmount AS tip_amount, tollsAmount AS tolls_amount, ehailFee AS ehail_fee, totalAmount AS total_amount,
    cpm AS cost_per_mile, tip_pct AS tip_percentage,
    lpepPickupDatetime AS pickup_datetime, lpepDropoffDatetime AS dropoff_datetime
  FROM measured m
  LEFT JOIN dim_location pl ON pl.location_id = {_zone_id('m.puLocationId')}
  LEFT JOIN dim_location dl ON dl.location_id = {_zone_id('m.doLocationId')}
  WHERE outcome = 'kept'
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY pickup_datetime NULLS FIRST, dropoff_datetime NULLS FIRST,
      pickup_location_key NULLS FIRST, pickup_time_key NULLS FIRST, dropoff_time_key NULLS FIRST,
      dropoff_location_key NULLS FIRST, vendor_key NULLS FIRST, payment_type_key NULLS FIRST,
      rate_code_key NULLS FIRST, trip_type_key NULLS FIRST, store_and_fwd_flag NULLS FIRST,
      passenger_count NULLS FIRST, trip_distance NULLS FIRST, trip_duration_minutes NULLS FIRST,
      speed_mph NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
      improvement_surcharge NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
      ehail_fee NULLS FIRST, total_amount NULLS FIRST, cost_per_mile NULLS FIRST,
      tip_percentage NULLS FIRST) AS BIGINT) AS trip_id, *
  FROM trips
),
instants AS (
  SELECT DISTINCT t AS datetime FROM (
    SELECT lpepPickupDatetime AS t FROM bronze UNION ALL SELECT lpepDropoffDatetime FROM bronze
  ) WHERE t IS NOT NULL
),
dim_time AS (
  SELECT datetime, CAST(datetime AS DATE) AS date, CAST(year(datetime) AS INT) AS year,
    CAST(quarter(datetime) AS INT) AS quarter, CAST(month(datetime) AS INT) AS month,
    CAST(day(datetime) AS INT) AS day, CAST(dayofweek(datetime) + 1 AS INT) AS dayofweek,
    CAST(weekofyear(datetime) AS INT) AS weekofyear, CAST(hour(datetime) AS INT) AS hour,
    CAST(minute(datetime) AS INT) AS minute, dayname(datetime) AS dayname, monthname(datetime) AS monthname,
    strftime(datetime, '%Y-%m') AS yearmonth, dayofweek(datetime) IN (0, 6) AS is_weekend,
    {_period('datetime')} AS time_period, {_tk('datetime')} AS time_key,
    {_holiday('datetime')} AS is_holiday, 'Q' || quarter(datetime) AS fiscal_quarter
  FROM instants
)"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTES.strip()}\n{body.strip()}"


_FACT_COLS = (
    "trip_id, pickup_time_key, dropoff_time_key, pickup_location_key, dropoff_location_key, vendor_key, "
    "payment_type_key, rate_code_key, trip_type_key, store_and_fwd_flag, passenger_count, trip_distance, "
    "trip_duration_minutes, speed_mph, fare_amount, extra, mta_tax, improvement_surcharge, tip_amount, "
    "tolls_amount, ehail_fee, total_amount, cost_per_mile, tip_percentage, pickup_datetime, dropoff_datetime"
)

_LABELS = """
labelled AS (
  SELECT t.*, l.borough AS pickup_borough, l.zone AS pickup_zone
  FROM trips t LEFT JOIN dim_location l ON l.location_key = t.pickup_location_key
)"""

EXPECTED_SQL: dict[str, str] = {
    "bronze_trip_load": _with(f"SELECT {BRONZE_SELECT} FROM bronze_src WHERE sourceFile IN "
                              "(SELECT file_path FROM trip_files WHERE file_format = 'parquet')"),
    "zone_lookup_load": f"SELECT {_zone_id('LocationID')} AS LocationID, Borough, Zone, service_zone FROM taxi_zones",
    "dim_location_build": _with("SELECT * FROM dim_location"),
    "dim_time_build": _with("SELECT * FROM dim_time"),
    "observed_instants": _with("SELECT datetime FROM instants"),
    "fact_trips_build": _with(f"SELECT {_FACT_COLS} FROM fact"),
    "trip_measures": _with(
        "SELECT lpepPickupDatetime AS pickup_datetime, lpepDropoffDatetime AS dropoff_datetime, "
        "tripDistance AS trip_distance, fareAmount AS fare_amount, tipAmount AS tip_amount, "
        "totalAmount AS total_amount, dur AS trip_duration_minutes, speed AS speed_mph, "
        "cpm AS cost_per_mile, tip_pct AS tip_percentage FROM measured"
    ),
    "trip_lineage_tagging": _with(f"SELECT {BRONZE_SELECT}, sourceFile AS source_file, CURRENT_DATE AS ingest_run_date FROM bronze_src"),
    "schema_evolution_merge": f"""
SELECT {_COLS.format(pc='CAST(passengerCount AS DOUBLE) AS passengerCount')},
       CAST(NULL AS DOUBLE) AS congestionSurcharge, CAST(NULL AS DOUBLE) AS cbdCongestionFee FROM green_trips
UNION ALL
SELECT {_COLS.format(pc='passengerCount')}, congestionSurcharge, cbdCongestionFee FROM green_trips_ext""",
    "daily_trip_summary": _with(f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trip_count,
  {_r2(f"avg({_dec('trip_distance')})")} AS avg_distance, {_r2(f"avg({_dec('total_amount')})")} AS avg_amount,
  {_r2(f"avg({_dec('trip_duration_minutes')})")} AS avg_duration_minutes
FROM trips GROUP BY 1 ORDER BY 1 DESC LIMIT 30"""),
    "fact_quality_summary": _with(f"""
SELECT count(*) AS total_trips, count(DISTINCT trip_id) AS unique_trips,
  count(DISTINCT pickup_time_key) AS unique_pickup_times,
  count(DISTINCT pickup_location_key) AS unique_pickup_locations,
  count(DISTINCT payment_type_key) AS unique_payment_types,
  min(pickup_datetime) AS earliest_trip, max(pickup_datetime) AS latest_trip,
  {_r2(f"avg({_dec('trip_distance')})")} AS avg_trip_distance, {_r2(f"avg({_dec('total_amount')})")} AS avg_trip_amount
FROM fact"""),
    "payment_summary": _with(f"""
SELECT payment_type_key, count(*) AS trip_count, {_r2(f"avg({_dec('total_amount')})")} AS avg_amount
FROM trips GROUP BY 1 ORDER BY trip_count DESC, payment_type_key NULLS FIRST"""),
    "vendor_summary": _with(f"""
SELECT vendor_key, count(*) AS trip_count, {_r2(f"avg({_dec('trip_distance')})")} AS avg_distance
FROM trips GROUP BY 1 ORDER BY trip_count DESC, vendor_key NULLS FIRST"""),
    "hourly_zone_demand": _with(f"""
SELECT pickup_location_key, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INT) AS pickup_hour,
  count(*) AS trip_count, {_r2(f"avg({_dec('fare_amount')})")} AS avg_fare, {_r2(f"avg({_dec('trip_distance')})")} AS avg_distance
FROM trips GROUP BY 1, 2, 3"""),
    "weekday_hour_heatmap": _with(f"""
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INT) AS dayofweek, CAST(hour(pickup_datetime) AS INT) AS hour,
  min(dayname(pickup_datetime)) AS dayname, count(*) AS trip_count, {_r2(f"avg({_dec('speed_mph')})")} AS avg_speed_mph
FROM trips GROUP BY 1, 2"""),
    "time_period_demand": _with(f"""
SELECT {_period('pickup_datetime')} AS time_period, dayofweek(pickup_datetime) IN (0, 6) AS is_weekend,
  count(*) AS trip_count, {_r2(f"avg({_dec('total_amount')})")} AS avg_total, {_r2(f"avg({_dec('tip_percentage')})")} AS avg_tip_percentage
FROM trips GROUP BY 1, 2"""),
    "holiday_demand_comparison": _with(f"""
SELECT is_holiday, days, trip_count, {_r2('CAST(trip_count AS DOUBLE) / days')} AS trips_per_day, avg_total FROM (
  SELECT {_holiday('pickup_datetime')} AS is_holiday, count(DISTINCT CAST(pickup_datetime AS DATE)) AS days,
    count(*) AS trip_count, {_r2(f"avg({_dec('total_amount')})")} AS avg_total
  FROM trips GROUP BY 1)"""),
    "airport_trip_summary": _with(f"""
SELECT rate_code_key, CAST(year(pickup_datetime) AS INT) AS pickup_year,
  CASE rate_code_key WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' END AS rate_code_name, count(*) AS trip_count,
  {_r2(f"avg({_dec('total_amount')})")} AS avg_total, {_r2(f"avg({_dec('trip_distance')})")} AS avg_distance, {_r2(f"avg({_dec('fare_amount')})")} AS avg_fare
FROM trips WHERE rate_code_key IN (2, 3) GROUP BY 1, 2, 3"""),
    "card_tip_distribution": _with(f""", {_LABELS.strip()}
SELECT pickup_borough, count(*) AS trip_count, {_r2(f"avg({_dec('tip_percentage')})")} AS avg_tip_percentage,
  CAST(count(*) FILTER (WHERE tip_amount = 0) AS DOUBLE) / count(*) AS zero_tip_share
FROM labelled WHERE payment_type_key = 1 GROUP BY 1"""),
    "monthly_revenue_by_vendor": _with(f"""
SELECT strftime(pickup_datetime, '%Y-%m') AS yearmonth, vendor_key, count(*) AS trip_count,
  {_r2(f"sum({_dec('fare_amount')})")} AS fare, {_r2(f"sum({_dec('extra')})")} AS extras, {_r2(f"sum({_dec('mta_tax')})")} AS mta_tax,
  {_r2(f"sum({_dec(_SURCHARGE_AMOUNT)})")} AS surcharge,
  {_r2(f"sum({_dec('tip_amount')})")} AS tips, {_r2(f"sum({_dec('tolls_amount')})")} AS tolls, {_r2(f"sum({_dec('total_amount')})")} AS total
FROM trips GROUP BY 1, 2"""),
    "zone_revenue_share_by_month": _with(f"""
, m AS (SELECT strftime(pickup_datetime, '%Y-%m') AS yearmonth, pickup_location_key, count(*) AS trip_count,
  sum({_dec('total_amount')}) AS exact, {_r2(f"sum({_dec('total_amount')})")} AS revenue FROM trips GROUP BY 1, 2)
SELECT yearmonth, pickup_location_key, trip_count, revenue,
  CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY yearmonth) AS DOUBLE) AS revenue_share,
  CASE WHEN pickup_location_key IS NOT NULL THEN CAST(rank() OVER (PARTITION BY yearmonth, pickup_location_key IS NULL ORDER BY revenue DESC) AS INT) END AS revenue_rank
FROM m"""),
    "speed_by_hour_borough": _with(f""", {_LABELS.strip()}
SELECT pickup_borough, CAST(hour(pickup_datetime) AS INT) AS hour, count(*) AS trip_count,
  {_r2(f"avg({_dec('speed_mph')})")} AS avg_speed_mph, quantile_cont(speed_mph, 0.1) AS p10_speed_mph
FROM labelled GROUP BY 1, 2"""),
    "trip_distance_histogram": _with("""
, bands(band, band_order, lo, hi) AS (VALUES ('0-1', 1, 0, 1), ('1-2', 2, 1, 2), ('2-3', 3, 2, 3),
   ('3-5', 4, 3, 5), ('5-10', 5, 5, 10), ('10-20', 6, 10, 20), ('20-100', 7, 20, 100))
SELECT b.band, CAST(b.band_order AS INT) AS band_order, count(t.trip_distance) AS trip_count,
  CAST(count(t.trip_distance) AS DOUBLE) / (SELECT count(*) FROM trips) AS share,
  """ + _r2("avg(" + _dec("t.total_amount") + ")") + """ AS avg_total
FROM bands b LEFT JOIN trips t ON t.trip_distance >= b.lo AND t.trip_distance < b.hi
GROUP BY 1, 2"""),
    "zone_daily_rank": _with("""
, daily AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_location_key, count(*) AS trip_count
  FROM trips WHERE pickup_location_key IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT pickup_date, pickup_location_key,
  CAST(rank() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC) AS INT) AS zone_rank, trip_count,
  CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY pickup_date) AS share_of_day FROM daily)
SELECT * FROM ranked WHERE zone_rank <= 5"""),
    "daily_trend_with_moving_average": _with(f"""
, daily AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trip_count FROM trips GROUP BY 1)
SELECT d.trip_date, d.trip_count, COALESCE(p.trip_count, 0) AS prev_day_count,
  {_r2('(SELECT CAST(sum(w.trip_count) AS DOUBLE) FROM daily w WHERE w.trip_date BETWEEN d.trip_date - 6 AND d.trip_date) / 7.0')} AS moving_avg_7,
  CASE WHEN COALESCE(p.trip_count, 0) <> 0 THEN {_r2('CAST(d.trip_count - p.trip_count AS DOUBLE) / p.trip_count * 100')} END AS change_pct
FROM daily d LEFT JOIN daily p ON p.trip_date = d.trip_date - 1"""),
    "monthly_running_revenue": _with(f"""
, m AS (SELECT CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
  sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,18))) AS rev FROM trips GROUP BY 1, 2)
SELECT year, month, {_r2('rev')} AS revenue,
  {_r2('sum(rev) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS ytd_revenue,
  CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE) AS year_share FROM m"""),
    "zone_pickup_gaps": _with(f"""
, g AS (SELECT pickup_location_key, epoch_us(pickup_datetime) - epoch_us(lag(pickup_datetime) OVER
    (PARTITION BY pickup_location_key ORDER BY pickup_datetime)) AS gap_us
  FROM trips WHERE pickup_location_key IS NOT NULL)
SELECT pickup_location_key, count(*) AS trip_count, count(gap_us) AS gap_count,
  {_r2('CAST(sum(gap_us) AS DOUBLE) / 60000000.0 / count(gap_us)')} AS avg_gap_minutes,
  max(gap_us) / 60000000.0 AS max_gap_minutes FROM g GROUP BY 1"""),
    "zone_activity_sessions": _with(f"""
, g AS (SELECT pickup_location_key, pickup_datetime, total_amount,
    CASE WHEN lag(pickup_datetime) OVER w IS NULL
      OR (epoch_us(pickup_datetime) - epoch_us(lag(pickup_datetime) OVER w)) > 30 * 60000000 THEN 1 ELSE 0 END AS new_s
  FROM trips WHERE pickup_location_key IS NOT NULL
  WINDOW w AS (PARTITION BY pickup_location_key ORDER BY pickup_datetime)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY pickup_location_key ORDER BY pickup_datetime
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT pickup_location_key, min(pickup_datetime) AS session_start, max(pickup_datetime) AS session_end,
  count(*) AS trip_count, {_r2(f"sum({_dec('total_amount')})")} AS revenue FROM s GROUP BY pickup_location_key, sid"""),
    "unserved_zones": _with("""
SELECT location_id, borough, zone, service_zone FROM dim_location
WHERE location_key NOT IN (SELECT pickup_location_key FROM trips WHERE pickup_location_key IS NOT NULL)
  AND location_key NOT IN (SELECT dropoff_location_key FROM trips WHERE dropoff_location_key IS NOT NULL)"""),
    "borough_zone_rollup": _with(f""", {_LABELS.strip()}
SELECT CASE GROUPING(pickup_borough, pickup_zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level,
  pickup_borough AS borough, pickup_zone AS zone, count(*) AS trip_count, {_r2(f"sum({_dec('total_amount')})")} AS revenue
FROM labelled GROUP BY ROLLUP (pickup_borough, pickup_zone)"""),
    "calendar_rollup": _with(f"""
SELECT CASE GROUPING(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
  y AS year, q AS quarter, m AS month, count(*) AS trip_count, {_r2(f"sum({_dec('total_amount')})")} AS revenue,
  {_r2(f"avg({_dec('trip_distance')})")} AS avg_distance
FROM (SELECT *, CAST(year(pickup_datetime) AS INT) AS y, CAST(quarter(pickup_datetime) AS INT) AS q,
  CAST(month(pickup_datetime) AS INT) AS m FROM trips) GROUP BY ROLLUP (y, q, m)"""),
    "vendor_payment_cube": _with(f"""
SELECT vendor_key, payment_type_key, GROUPING(vendor_key) = 1 AS vendor_rolled,
  GROUPING(payment_type_key) = 1 AS payment_rolled, count(*) AS trip_count,
  {_r2(f"avg({_dec('total_amount')})")} AS avg_amount, {_r2(f"sum({_dec('tip_amount')})")} AS tip_total
FROM trips GROUP BY CUBE (vendor_key, payment_type_key)"""),
    "borough_flow_matrix": _with("""
, lab AS (SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough FROM trips t
  LEFT JOIN dim_location p ON p.location_key = t.pickup_location_key
  LEFT JOIN dim_location d ON d.location_key = t.dropoff_location_key),
f AS (SELECT pickup_borough, dropoff_borough, count(*) AS trip_count FROM lab GROUP BY 1, 2)
SELECT *, CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY pickup_borough) AS share FROM f"""),
    "zone_pair_top_flows": _with(f"""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_location_key, dropoff_location_key) AS INT) AS rank_no, *
FROM (SELECT pickup_location_key, dropoff_location_key, count(*) AS trip_count,
  {_r2(f"avg({_dec('trip_duration_minutes')})")} AS avg_duration_minutes FROM trips
  WHERE pickup_location_key IS NOT NULL AND dropoff_location_key IS NOT NULL GROUP BY 1, 2)
ORDER BY rank_no LIMIT 20"""),
    "fare_anomaly_flags": _with("""
, q AS (SELECT pickup_location_key, count(*) AS trip_count, quantile_cont(total_amount, 0.25) AS q1,
  quantile_cont(total_amount, 0.75) AS q3 FROM trips GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.pickup_location_key, f.trip_count, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence,
  (SELECT count(*) FROM trips t WHERE t.pickup_location_key IS NOT DISTINCT FROM f.pickup_location_key
    AND (t.total_amount < f.lower_fence OR t.total_amount > f.upper_fence)) AS anomaly_count
FROM f"""),
    "labeled_trips": _with("""
SELECT f.trip_id, f.pickup_datetime, f.dropoff_datetime, f.total_amount, p.borough AS pickup_borough,
  p.zone AS pickup_zone, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
  CASE f.vendor_key WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' WHEN 3 THEN 'Other' WHEN 4 THEN 'Unknown' END AS vendor_name,
  CASE f.payment_type_key WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_type_name,
  CASE f.rate_code_key WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride' END AS rate_code_name,
  CASE f.trip_type_key WHEN 1 THEN 'Street Hail' WHEN 2 THEN 'Dispatch' END AS trip_type_name,
  t.dayname AS pickup_dayname, t.time_period AS pickup_time_period, t.is_holiday AS pickup_is_holiday
FROM fact f LEFT JOIN dim_location p ON p.location_key = f.pickup_location_key
LEFT JOIN dim_location d ON d.location_key = f.dropoff_location_key
LEFT JOIN dim_time t ON t.datetime = f.pickup_datetime"""),
    "dim_time_checks": _with("""
SELECT count(*) FILTER (WHERE datetime IS NULL) AS null_datetime_count,
  (SELECT count(*) FROM (SELECT time_key FROM dim_time GROUP BY 1 HAVING count(*) > 1)) AS duplicated_time_keys,
  min(datetime) AS earliest_datetime, max(datetime) AS latest_datetime FROM dim_time"""),
    "latest_time_rows": _with("SELECT * FROM dim_time ORDER BY datetime DESC LIMIT 10"),
    "trip_rejection_reconciliation": _with("""
, names(outcome) AS (VALUES ('null_pickup'), ('null_dropoff'), ('duration_not_positive'), ('duration_too_long'),
  ('distance_not_positive'), ('distance_too_long'), ('amount_not_positive'), ('amount_too_high'), ('kept'))
SELECT n.outcome, count(m.outcome) AS row_count FROM names n LEFT JOIN measured m ON m.outcome = n.outcome GROUP BY 1"""),
    "rejected_trip_quarantine": _with(f"SELECT {BRONZE_SELECT}, outcome AS reject_reason FROM measured WHERE outcome <> 'kept'"),
    "semantic_default_summary": _with("""
SELECT strftime(lpepPickupDatetime, '%Y-%m') AS pickup_month, count(vendorID) AS count_vendorID,
  count(rateCodeID) AS count_rateCodeID, CAST(sum(passengerCount) AS BIGINT) AS sum_passengerCount,
  sum(tripDistance) AS sum_tripDistance, sum(pickupLongitude) AS sum_pickupLongitude,
  sum(pickupLatitude) AS sum_pickupLatitude, sum(dropoffLongitude) AS sum_dropoffLongitude,
  sum(dropoffLatitude) AS sum_dropoffLatitude, CAST(sum(paymentType) AS BIGINT) AS sum_paymentType,
  sum(fareAmount) AS sum_fareAmount, sum(extra) AS sum_extra, sum(mtaTax) AS sum_mtaTax,
  sum(tipAmount) AS sum_tipAmount, sum(tollsAmount) AS sum_tollsAmount, sum(ehailFee) AS sum_ehailFee,
  sum(totalAmount) AS sum_totalAmount, CAST(sum(tripType) AS BIGINT) AS sum_tripType
FROM bronze GROUP BY 1"""),
    "duplicate_trip_report": _with(f"""
SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups,
  CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM bronze GROUP BY {BRONZE_SELECT})"""),
    "surcharge_amount_parse": _with("""
SELECT improvementSurcharge AS improvement_surcharge,
  TRY_CAST(NULLIF(regexp_extract(improvementSurcharge, '^\\s*(-?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') AS DOUBLE) AS amount,
  count(*) AS row_count FROM bronze GROUP BY 1"""),
    "stage_row_counts": _with("""
SELECT 'bronze' AS stage, (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM trips)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM bronze) - (SELECT count(*) FROM trips)"""),
    "late_arrival_report": _with("""
SELECT f.puYear AS folder_year, f.puMonth AS folder_month, count(*) AS total_rows,
  count(*) FILTER (WHERE year(b.lpepPickupDatetime) * 12 + month(b.lpepPickupDatetime) = f.puYear * 12 + f.puMonth) AS same_month_rows,
  count(*) FILTER (WHERE year(b.lpepPickupDatetime) * 12 + month(b.lpepPickupDatetime) < f.puYear * 12 + f.puMonth) AS late_rows,
  count(*) FILTER (WHERE year(b.lpepPickupDatetime) * 12 + month(b.lpepPickupDatetime) > f.puYear * 12 + f.puMonth) AS early_rows,
  count(*) FILTER (WHERE b.lpepPickupDatetime IS NULL) AS null_pickup_rows
FROM bronze_src b JOIN trip_files f ON f.file_path = b.sourceFile GROUP BY 1, 2"""),
    "bronze_month_backfill": _with("""
SELECT f.puYear, f.puMonth, count(*) AS row_count FROM bronze_src b
JOIN trip_files f ON f.file_path = b.sourceFile AND f.file_format = 'parquet' GROUP BY 1, 2"""),
    "date_partitioned_fact_write": _with(f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS row_count,
  {_r2(f"sum({_dec('total_amount')})")} AS total_amount_sum FROM trips GROUP BY 1"""),
    "register_silver_tables": _with("""
SELECT 'dim_time' AS table_name, (SELECT count(*) FROM dim_time) AS row_count
UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM trips)"""),
}


_BRONZE_TYPES = [
    ("vendorID", "int"), ("lpepPickupDatetime", "ts"), ("lpepDropoffDatetime", "ts"), ("passengerCount", "int"),
    ("tripDistance", "double"), ("puLocationId", "text"), ("doLocationId", "text"), ("pickupLongitude", "double"),
    ("pickupLatitude", "double"), ("dropoffLongitude", "double"), ("dropoffLatitude", "double"),
    ("rateCodeID", "int"), ("storeAndFwdFlag", "text"), ("paymentType", "int"), ("fareAmount", "double"),
    ("extra", "double"), ("mtaTax", "double"), ("improvementSurcharge", "text"), ("tipAmount", "double"),
    ("tollsAmount", "double"), ("ehailFee", "double"), ("totalAmount", "double"), ("tripType", "int"),
]


def _bytes(col: str, kind: str) -> str:
    if kind == "text":
        return f"COALESCE(sum(strlen({col})), 0)"
    width = 4 if kind == "int" else 8
    return f"{width} * count({col})"


EXPECTED_SQL["column_completeness"] = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) ELSE 0.0 END AS null_rate "
        f"FROM bronze"
        for c, _ in _BRONZE_TYPES
    )
)

EXPECTED_SQL["column_storage_profile"] = _with(
    ", per_col AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(DISTINCT {c}) AS distinct_count, CAST({_bytes(c, k)} AS BIGINT) AS logical_bytes FROM bronze"
        for c, k in _BRONZE_TYPES
    )
    + ")\nSELECT *, CASE WHEN sum(logical_bytes) OVER () > 0 THEN CAST(logical_bytes AS DOUBLE) / sum(logical_bytes) OVER () "
    "ELSE 0.0 END AS byte_share FROM per_col"
)

_FK = [
    ("pickup_time_key", "dim_time", "(SELECT time_key FROM dim_time)"),
    ("dropoff_time_key", "dim_time", "(SELECT time_key FROM dim_time)"),
    ("pickup_location_key", "dim_location", "(SELECT location_key FROM dim_location)"),
    ("dropoff_location_key", "dim_location", "(SELECT location_key FROM dim_location)"),
    ("vendor_key", "dim_vendor", "(1, 2, 3, 4)"),
    ("payment_type_key", "dim_payment_type", "(1, 2, 3, 4, 5, 6)"),
    ("rate_code_key", "dim_rate_code", "(1, 2, 3, 4, 5, 6)"),
    ("trip_type_key", "dim_trip_type", "(1, 2)"),
]

EXPECTED_SQL["fact_orphan_keys"] = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{fk}' AS fk_column, '{dim}' AS dimension, count(*) FILTER (WHERE {fk} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN {keys}) AS orphan_rows, "
        f"count(DISTINCT {fk}) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN {keys}) AS orphan_values FROM trips"
        for fk, dim, keys in _FK
    )
)

_REL_FACT = [
    "pickup_time_key", "dropoff_time_key", "pickup_location_key", "dropoff_location_key", "vendor_key",
    "payment_type_key", "rate_code_key", "trip_type_key", "passenger_count",
]
_REL_DIMS = [
    ("dim_time", "time_key", "SELECT CAST(time_key AS BIGINT) AS v FROM dim_time"),
    ("dim_location", "location_id", "SELECT CAST(location_id AS BIGINT) AS v FROM dim_location"),
    ("dim_vendor", "vendor_id", "SELECT * FROM (VALUES (1), (2), (3), (4)) t(v)"),
    ("dim_payment_type", "payment_type_id", "SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) t(v)"),
    ("dim_rate_code", "rate_code_id", "SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) t(v)"),
    ("dim_trip_type", "trip_type_id", "SELECT * FROM (VALUES (1), (2)) t(v)"),
]


def _rel(f: str, table: str, col: str, values: str) -> str:
    fd = f"(SELECT count(DISTINCT CAST({f} AS BIGINT)) FROM trips WHERE {f} IS NOT NULL)"
    m = f"(SELECT count(DISTINCT CAST({f} AS BIGINT)) FROM trips WHERE {f} IS NOT NULL AND CAST({f} AS BIGINT) IN ({values}))"
    u = f"(SELECT CAST(count(DISTINCT v) AS DOUBLE) / count(*) FROM ({values}))"
    c = f"(CASE WHEN {fd} > 0 THEN CAST({m} AS DOUBLE) / {fd} ELSE 0.0 END)"
    return (
        f"SELECT '{f}' AS fact_column, '{table}' AS dim_table, '{col}' AS dim_column, {c} AS containment, "
        f"{u} AS uniqueness, {c} >= 0.95 AND {u} = 1 AS is_candidate"
    )


EXPECTED_SQL["relationship_discovery"] = _with(
    "\nUNION ALL\n".join(_rel(f, t, c, v) for f in _REL_FACT for t, c, v in _REL_DIMS)
)

_PADDED = " OR ".join(
    f"COALESCE(regexp_matches({c}, '^\\s|\\s$'), false)" for c in ("LocationID", "Borough", "Zone", "service_zone")
)

EXPECTED_SQL["zone_lookup_validation"] = f"""
WITH z AS (SELECT *, {_zone_id('LocationID')} AS id FROM taxi_zones),
d AS (SELECT DISTINCT LocationID, Borough, Zone, service_zone, id FROM z),
conflict AS (SELECT id FROM (SELECT DISTINCT id, Borough, Zone, service_zone FROM z) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT 'bad_id' AS issue, count(*) FILTER (WHERE id IS NULL) AS line_count FROM z
UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM z) - (SELECT count(*) FROM d)
UNION ALL SELECT 'conflicting_id', count(*) FROM z WHERE id IN (SELECT id FROM conflict)
UNION ALL SELECT 'padded_text', count(*) FROM z WHERE {_PADDED}"""

EXPECTED_SQL["dim_payment_type_build"] = """
SELECT CAST(id AS INT) AS payment_type_id, name AS payment_type_name, descr AS payment_type_description,
  cat AS payment_category, CURRENT_DATE AS created_date, true AS is_active
FROM (VALUES (1, 'Credit Card', 'Credit card payment', 'Electronic'), (2, 'Cash', 'Cash payment', 'Cash'),
  (3, 'No Charge', 'No charge - ride was free', 'Other'), (4, 'Dispute', 'Disputed fare', 'Other'),
  (5, 'Unknown', 'Unknown payment method', 'Other'), (6, 'Voided Trip', 'Trip was voided', 'Other')) t(id, name, descr, cat)"""

EXPECTED_SQL["dim_vendor_build"] = """
SELECT CAST(id AS INT) AS vendor_id, name AS vendor_name, abbr AS vendor_abbreviation, kind AS vendor_type,
  CURRENT_DATE AS created_date, true AS is_active
FROM (VALUES (1, 'Creative Mobile Technologies', 'CMT', 'Yellow Cab'), (2, 'VeriFone Inc.', 'VTS', 'Yellow Cab'),
  (3, 'Other', 'Other', 'Other'), (4, 'Unknown', 'Unknown', 'Unknown')) t(id, name, abbr, kind)"""

EXPECTED_SQL["dim_rate_code_build"] = """
SELECT CAST(id AS INT) AS rate_code_id, name AS rate_code_name, descr AS rate_code_description,
  CAST(fare AS DOUBLE) AS flat_fare_amount, CURRENT_DATE AS created_date, id IN (2, 3) AS is_airport_rate
FROM (VALUES (1, 'Standard Rate', 'Standard metered fare', 0.0), (2, 'JFK', 'JFK Airport flat fare', 52.0),
  (3, 'Newark', 'Newark Airport flat fare', 0.0), (4, 'Nassau or Westchester', 'Nassau or Westchester rate', 0.0),
  (5, 'Negotiated Fare', 'Negotiated flat fare', 0.0), (6, 'Group Ride', 'Group ride rate', 0.0)) t(id, name, descr, fare)"""

EXPECTED_SQL["dim_trip_type_build"] = """
SELECT CAST(id AS INT) AS trip_type_id, name AS trip_type_name, descr AS trip_type_description,
  CURRENT_DATE AS created_date, true AS is_active
FROM (VALUES (1, 'Street Hail', 'Street hail trip'), (2, 'Dispatch', 'Dispatch trip')) t(id, name, descr)"""

EXPECTED_SQL["silver_refresh"] = _with("""
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (VALUES ('dim_payment_type', 6), ('dim_vendor', 4), ('dim_rate_code', 6), ('dim_trip_type', 2),
  ('quality_report', 12)) t(table_name, row_count)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location)
UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM trips)""")

EXPECTED_SQL["vendor_quality_scorecard"] = _with("""
SELECT vendorID AS vendor_key, count(*) AS total_rows, count(*) FILTER (WHERE outcome = 'kept') AS kept_rows,
  CAST(count(*) FILTER (WHERE outcome <> 'kept') AS DOUBLE) / count(*) AS rejected_share,
  CAST(count(*) FILTER (WHERE passengerCount IS NULL AND rateCodeID IS NULL AND storeAndFwdFlag IS NULL
    AND paymentType IS NULL AND tripType IS NULL) AS DOUBLE) / count(*) AS missing_codes_share,
  CAST(count(*) FILTER (WHERE COALESCE(epoch_us(lpepPickupDatetime) % 1000000 <> 0
    OR epoch_us(lpepDropoffDatetime) % 1000000 <> 0, false)) AS DOUBLE) / count(*) AS fractional_time_share
FROM measured GROUP BY 1""")

EXPECTED_SQL["refund_and_void_report"] = _with(f"""
SELECT strftime(lpepPickupDatetime, '%Y-%m') AS pickup_month, paymentType AS payment_type, count(*) AS row_count,
  {_r2(f"sum({_dec('totalAmount')})")} AS total_amount
FROM bronze WHERE fareAmount < 0 AND totalAmount < 0 GROUP BY 1, 2""")

EXPECTED_SQL["gold_daily_mart"] = _with(f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, pickup_location_key, vendor_key, payment_type_key, count(*) AS trip_count,
  {_r2(f"sum({_dec('trip_distance')})")} AS distance_sum, {_r2(f"sum({_dec('trip_duration_minutes')})")} AS minutes_sum,
  {_r2(f"sum({_dec('fare_amount')})")} AS fare_sum, {_r2(f"sum({_dec('tip_amount')})")} AS tip_sum,
  {_r2(f"sum({_dec('total_amount')})")} AS revenue
FROM trips GROUP BY 1, 2, 3, 4""")

# The level changes only at pickups and dropoffs; an hour also starts at the level it takes over.
EXPECTED_SQL["trips_in_progress"] = _with("""
, hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM trips),
changes AS (
  SELECT t, sum(d) AS d FROM (
    SELECT pickup_datetime AS t, 1 AS d FROM trips UNION ALL SELECT dropoff_datetime, -1 FROM trips UNION ALL SELECT h, 0 FROM hours
  ) GROUP BY t
),
levels AS (SELECT t, sum(d) OVER (ORDER BY t) AS level, coalesce(lead(t) OVER (ORDER BY t), t) AS until FROM changes)
SELECT h AS hour_start, CAST(max(level) AS BIGINT) AS peak_trips,
  CAST(sum(CAST(level AS BIGINT) * date_diff('microsecond', t, least(until, h + INTERVAL 1 HOUR))) AS DOUBLE) / 3600000000 AS avg_trips
FROM hours JOIN levels ON date_trunc('hour', t) = h GROUP BY h""")

EXPECTED_SQL["file_delivery_audit"] = f"""
WITH {BASE_CTES.strip()},
files AS (SELECT file_path, landed_at, row_number() OVER (ORDER BY landed_at, file_path) AS place FROM trip_files WHERE file_format = 'parquet'),
delivered AS (
  SELECT f.file_path, b.*, min(f.place) OVER (PARTITION BY {BRONZE_SELECT}) < f.place AS known,
    row_number() OVER (PARTITION BY f.file_path, {BRONZE_SELECT}) > 1 AS repeated,
    {_DUR} > 0 AND {_DUR} < 480 AND tripDistance > 0 AND tripDistance < 100 AND totalAmount > 0 AND totalAmount < 1000 AS valid
  FROM bronze_src b JOIN files f ON f.file_path = b.sourceFile
)
SELECT f.file_path, f.landed_at, count(d.file_path) AS row_count, count(*) FILTER (repeated) AS repeated_count,
  count(*) FILTER (known) AS redelivered_count, count(*) FILTER (valid) AS fact_count,
  coalesce({_r2(f"sum({_dec('totalAmount')}) FILTER (valid)")}, 0) AS fact_revenue
FROM files f LEFT JOIN delivered d ON d.file_path = f.file_path GROUP BY 1, 2"""

EXPECTED_SQL["month_completeness_curve"] = f"""
WITH {BASE_CTES.strip()},
known AS (
  SELECT strftime(lpepPickupDatetime, '%Y-%m') AS pickup_month, strftime(landed_at, '%Y-%m') AS landed_month, totalAmount AS total
  FROM bronze_src JOIN trip_files ON file_path = sourceFile
  WHERE {_DUR} > 0 AND {_DUR} < 480 AND tripDistance > 0 AND tripDistance < 100 AND totalAmount > 0 AND totalAmount < 1000
),
pairs AS (SELECT pickup_month, landed_month, count(*) AS new_trips FROM known GROUP BY 1, 2)
SELECT p.*, (SELECT count(*) FROM known k WHERE k.pickup_month = p.pickup_month AND k.landed_month <= p.landed_month) AS known_trips,
  (SELECT {_r2(f"sum({_dec('total')})")} FROM known k WHERE k.pickup_month = p.pickup_month AND k.landed_month <= p.landed_month) AS known_revenue,
  CAST((SELECT count(*) FROM known k WHERE k.pickup_month = p.pickup_month AND k.landed_month <= p.landed_month) AS DOUBLE)
    / (SELECT count(*) FROM known k WHERE k.pickup_month = p.pickup_month) AS known_share
FROM pairs p"""

_MIX_COLUMNS = (
    "vendorID", "passengerCount", "puLocationId", "doLocationId", "rateCodeID",
    "storeAndFwdFlag", "paymentType", "improvementSurcharge", "tripType",
)
EXPECTED_SQL["feed_drift_report"] = f"""
WITH {BASE_CTES.strip()},
cells AS ({" UNION ALL ".join(
    f"SELECT puYear * 12 + puMonth - 1 AS m, '{c}' AS col, CAST({c} AS VARCHAR) AS v FROM bronze_src JOIN trip_files ON file_path = sourceFile" for c in _MIX_COLUMNS
)}),
months AS (SELECT m, count(*) AS total, lag(m) OVER (ORDER BY m) AS before FROM cells WHERE col = 'vendorID' GROUP BY m),
shares AS (SELECT c.m, col, v, count(*) / CAST(any_value(total) AS DOUBLE) AS share FROM cells c JOIN months USING (m) GROUP BY 1, 2, 3),
pairs AS (
  SELECT m, col, v, share, 0.0 AS old FROM shares
  UNION ALL SELECT months.m, col, v, 0.0, share FROM shares JOIN months ON months.before = shares.m
)
SELECT CAST(m // 12 AS INT) AS folder_year, CAST(m % 12 + 1 AS INT) AS folder_month, col AS column_name,
  coalesce(sum(share) FILTER (v IS NULL), 0) AS null_share, sum(abs(share - old)) / 2 AS drift,
  count(*) FILTER (v IS NOT NULL AND share > 0 AND first = m) AS new_values
FROM (SELECT m, col, v, sum(share) AS share, sum(old) AS old FROM pairs GROUP BY 1, 2, 3)
LEFT JOIN (SELECT col, v, min(m) AS first FROM cells GROUP BY 1, 2) USING (col, v)
WHERE m > (SELECT min(m) FROM months) GROUP BY 1, 2, 3"""

EXPECTED_SQL["demand_anomaly_days"] = _with("""
, counts AS (SELECT pickup_location_key AS z, CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM trips WHERE pickup_location_key IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT z, CAST(d AS DATE) AS d FROM (SELECT DISTINCT z FROM counts), generate_series(DATE '2021-03-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)),
levels AS (
  SELECT g.z, g.d, median(coalesce(c.n, 0)) AS usual
  FROM grid g CROSS JOIN range(1, 9) w(k) LEFT JOIN counts c ON c.z = g.z AND c.d = g.d - CAST(7 * k AS INT) GROUP BY 1, 2
)
SELECT l.z AS pickup_location_key, l.d AS trip_date, coalesce(n, 0) AS trip_count, usual AS expected_trips,
  CASE WHEN coalesce(n, 0) > usual THEN 'surge' ELSE 'drop' END AS direction
FROM levels l LEFT JOIN counts c ON c.z = l.z AND c.d = l.d WHERE (coalesce(n, 0) - usual) ** 2 > 9 * greatest(usual, 1)""")

EXPECTED_SQL["refresh_diff"] = f"""
WITH {BASE_CTES.strip().replace('bronze AS (SELECT', 'bronze AS (SELECT sourceFile,')},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {BRONZE_SELECT}) AS copy, sourceFile IN (SELECT file_path FROM trip_files WHERE landed_at < '2024-07-01') AS early
  FROM measured WHERE outcome = 'kept'
),
facts AS (
  SELECT CAST(lpepPickupDatetime AS DATE) AS d, count(*) FILTER (early) AS a, count(*) FILTER (copy = 1) AS b
  FROM (
    SELECT n.*, pl.location_key AS pk, dl.location_key AS dk FROM numbered n
    LEFT JOIN dim_location pl ON pl.location_id = {_zone_id('n.puLocationId')}
    LEFT JOIN dim_location dl ON dl.location_id = {_zone_id('n.doLocationId')}
  )
  GROUP BY 1, pk, dk, {BRONZE_SELECT.replace('puLocationId, doLocationId, ', '').replace('pickupLongitude, pickupLatitude, dropoffLongitude, dropoffLatitude, ', '')}
)
SELECT d AS trip_date, CAST(sum(b - least(a, b)) AS BIGINT) AS added_rows, CAST(sum(a - least(a, b)) AS BIGINT) AS removed_rows,
  CAST(sum(least(a, b)) AS BIGINT) AS unchanged_rows
FROM facts GROUP BY 1"""

EXPECTED_SQL["fare_component_audit"] = f"""
WITH rows AS (
  SELECT * REPLACE (CAST(passengerCount AS DOUBLE) AS passengerCount) FROM green_trips
  UNION ALL BY NAME SELECT * FROM green_trips_ext
),
cents AS (
  SELECT strftime(lpepPickupDatetime, '%Y-%m') AS pickup_month, vendorID, round({_dec('totalAmount')}, 2)
    - ({" + ".join(f"coalesce(round({_dec(c)}, 2), 0)" for c in (
        "fareAmount", "extra", "mtaTax", _SURCHARGE_AMOUNT.replace("improvement_surcharge", "improvementSurcharge"),
        "tipAmount", "tollsAmount", "ehailFee", "congestionSurcharge", "cbdCongestionFee"))}) AS difference
  FROM rows
)
SELECT pickup_month, vendorID, count(*) AS row_count, count(*) FILTER (difference IS NULL) AS no_total_rows,
  count(*) FILTER (difference > 0) AS above_rows, count(*) FILTER (difference < 0) AS below_rows,
  CAST(coalesce(sum(difference), 0) AS DOUBLE) AS difference_sum
FROM cents GROUP BY 1, 2"""

EXPECTED_SQL["zone_car_positioning"] = _with("""
, ends AS (
  SELECT pickup_location_key AS z, pickup_datetime AS t, 1 AS p, 0 AS d FROM trips
  UNION ALL SELECT dropoff_location_key, dropoff_datetime, 0, 1 FROM trips
),
levels AS (SELECT *, sum(d - p) OVER (PARTITION BY z, CAST(t AS DATE) ORDER BY t) AS balance FROM ends WHERE z IS NOT NULL)
SELECT z AS location_key, CAST(t AS DATE) AS service_date, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
  CAST(greatest(0, -min(balance)) AS BIGINT) AS start_cars, CAST(greatest(0, -min(balance)) - sum(p) + sum(d) AS BIGINT) AS end_cars
FROM levels GROUP BY 1, 2""")

EXPECTED_SQL["route_price_index"] = _with("""
, prices AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS m, pickup_location_key AS a, dropoff_location_key AS b, avg(total_amount) AS p, count(*) AS q
  FROM trips WHERE a IS NOT NULL AND b IS NOT NULL AND m BETWEEN '2021-01' AND '2024-12' GROUP BY 1, 2, 3
),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM prices)),
ratios AS (
  SELECT months.m, count(*) AS n, sqrt(sum(x.p * o.q) / sum(o.p * o.q) * sum(x.p * x.q) / sum(o.p * x.q)) AS ratio
  FROM months JOIN prices x ON x.m = months.m JOIN prices o ON o.m = before AND o.a = x.a AND o.b = x.b GROUP BY 1
)
SELECT m AS yearmonth, coalesce(n, 0) AS route_count, ratio AS price_ratio,
  100 * exp(sum(ln(coalesce(ratio, 1))) OVER (ORDER BY m)) AS price_index
FROM months LEFT JOIN ratios USING (m)""")

EXPECTED_SQL["private_trip_release"] = _with("""
, t0 AS (SELECT pickup_location_key AS a, dropoff_location_key AS b, CAST(pickup_datetime AS DATE) AS day,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, trip_distance AS x, trip_duration_minutes AS y, total_amount AS z FROM trips),
t1 AS (SELECT *, count(*) OVER (PARTITION BY a, b, day) AS n1 FROM t0),
t2 AS (SELECT *, count(*) FILTER (n1 < 10) OVER (PARTITION BY a, day) AS n2 FROM t1),
t3 AS (SELECT *, count(*) FILTER (n1 < 10 AND n2 < 10) OVER (PARTITION BY a, month) AS n3 FROM t2),
t4 AS (SELECT *, CASE WHEN n1 >= 10 THEN 1 WHEN n2 >= 10 THEN 2 WHEN n3 >= 10 THEN 3 ELSE 4 END AS level FROM t3)
SELECT level, CASE WHEN level < 4 THEN a END AS pickup_location_key, CASE WHEN level = 1 THEN b END AS dropoff_location_key,
  CASE WHEN level < 3 THEN day ELSE month END AS period_start, count(*) AS trip_count, avg(x) AS avg_distance, avg(y) AS avg_minutes, avg(z) AS avg_amount
FROM t4 GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10""")
