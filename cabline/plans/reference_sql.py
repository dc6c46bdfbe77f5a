"""Reference SQL: the same results stated independently, in DuckDB's dialect.

Each statement runs over the source tables registered as views under their
own names (``trip_messages``, ``taxi_zones``, ``trip_records``,
``model_runs``).  Tests run them next to the Spark jobs of the same name and
compare the rows.  They restate the rules from scratch (JSON decoding, time
parsing, validity, zone defaults), so they catch slips in either version.
"""

from __future__ import annotations

_INT_FIELDS = ["VendorID", "PULocationID", "DOLocationID", "payment_type"]
_DOUBLE_FIELDS = ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra",
                  "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                  "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]
_TEXT_FIELDS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"]


def _field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type(j, {path})"
    if name in _INT_FIELDS:
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS INTEGER) END AS \"{name}\"")
    if name in _DOUBLE_FIELDS:
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END AS \"{name}\"")
    return f"CASE WHEN {kind} <> 'NULL' THEN json_extract_string(j, {path}) END AS \"{name}\""


_ALL_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
               "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
               "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
               "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
               "airport_fee", "cbd_congestion_fee"]

_TIME = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
         "THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")

# Silver: decoded, dated, valid trips with both zones attached.
SILVER_CTE = f"""
WITH envelopes AS (
    SELECT topic, "partition", "offset", "timestamp", decode(value, 'replace') AS txt
    FROM trip_messages
    WHERE value IS NOT NULL AND octet_length(value) > 0
),
objects AS (
    SELECT topic, "partition", "offset", "timestamp", CAST(txt AS JSON) AS j
    FROM envelopes
    WHERE CASE WHEN json_valid(txt) THEN json_type(CAST(txt AS JSON)) END = 'OBJECT'
),
decoded AS (
    SELECT topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset,
           "timestamp" AS kafka_timestamp,
           {", ".join(_field(f) for f in _ALL_FIELDS)}
    FROM objects
),
timed AS (
    SELECT *, {_TIME.format(c="tpep_pickup_datetime")} AS pickup_datetime,
              {_TIME.format(c="tpep_dropoff_datetime")} AS dropoff_datetime
    FROM decoded
),
derived AS (
    SELECT *,
           round((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0, 2) AS trip_duration_minutes,
           CAST(pickup_datetime AS DATE) AS pickup_date,
           hour(pickup_datetime) AS pickup_hour,
           dayofweek(pickup_datetime) + 1 AS pickup_day_of_week,
           month(pickup_datetime) AS pickup_month,
           year(pickup_datetime) AS pickup_year
    FROM timed
),
valid AS (
    SELECT * FROM derived
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND dropoff_datetime > pickup_datetime
      AND trip_distance > 0 AND trip_distance <= 100
      AND fare_amount > 0 AND fare_amount <= 500
      AND trip_duration_minutes > 0 AND trip_duration_minutes <= 240
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
      AND (passenger_count IS NULL OR (passenger_count >= 0 AND passenger_count <= 8))
),
zones AS (
    SELECT CASE WHEN regexp_full_match(trim(LocationID, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(LocationID, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS id,
           trim(Borough, ' ') AS borough, trim(Zone, ' ') AS zone, trim(service_zone, ' ') AS service_zone
    FROM taxi_zones
),
silver AS (
    SELECT v.*,
           coalesce(pz.borough, 'Unknown') AS pickup_borough,
           coalesce(pz.zone, 'Unknown') AS pickup_zone,
           coalesce(pz.service_zone, 'Unknown') AS pickup_service_zone,
           coalesce(dz.borough, 'Unknown') AS dropoff_borough,
           coalesce(dz.zone, 'Unknown') AS dropoff_zone,
           coalesce(dz.service_zone, 'Unknown') AS dropoff_service_zone
    FROM valid v
    LEFT JOIN zones pz ON v.PULocationID = pz.id
    LEFT JOIN zones dz ON v.DOLocationID = dz.id
)
"""

FARE_BY_HOUR_SQL = SILVER_CTE + """
SELECT pickup_hour, avg(fare_amount) AS mean_fare, median(fare_amount) AS median_fare,
       count(*) AS trips
FROM silver GROUP BY pickup_hour
"""

FARE_BY_WEEKDAY_SQL = SILVER_CTE + """
SELECT pickup_day_of_week,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][pickup_day_of_week] AS day_name,
       avg(fare_amount) AS mean_fare, count(*) AS trips
FROM silver GROUP BY pickup_day_of_week
"""

DAILY_TRIP_COUNTS_SQL = SILVER_CTE + """
SELECT pickup_date, count(*) AS trips FROM silver GROUP BY pickup_date
"""

HOURLY_TRIP_COUNTS_SQL = SILVER_CTE + """
SELECT pickup_hour, count(*) AS trips FROM silver GROUP BY pickup_hour
"""

WEEKDAY_TRIP_COUNTS_SQL = SILVER_CTE + """
SELECT pickup_day_of_week,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][pickup_day_of_week] AS day_name,
       count(*) AS trips
FROM silver GROUP BY pickup_day_of_week
"""

BOROUGH_FLOWS_SQL = SILVER_CTE + """
SELECT pickup_borough, dropoff_borough, count(*) AS trips
FROM silver GROUP BY pickup_borough, dropoff_borough
"""

PICKUP_BOROUGH_SHARES_SQL = SILVER_CTE + """
SELECT pickup_borough, count(*) AS trips,
       100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_borough) AS INTEGER) AS rank
FROM silver GROUP BY pickup_borough
"""

PASSENGER_COUNT_SHARES_SQL = SILVER_CTE + """
SELECT passenger_count, count(*) AS trips,
       100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, passenger_count) AS INTEGER) AS rank
FROM silver WHERE passenger_count IS NOT NULL GROUP BY passenger_count
"""

PAYMENT_MIX_SQL = SILVER_CTE + """
SELECT payment, count(*) AS trips, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM (
    SELECT CASE payment_type WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash'
                WHEN 3 THEN 'no_charge' WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown'
                WHEN 6 THEN 'void' ELSE 'other' END AS payment
    FROM silver
) GROUP BY payment
"""

HEADLINE_SUMMARY_SQL = SILVER_CTE + """
SELECT count(*) AS trips, avg(fare_amount) AS mean_fare, median(fare_amount) AS median_fare,
       avg(trip_distance) AS mean_distance, avg(trip_duration_minutes) AS mean_duration,
       (SELECT pickup_hour FROM silver GROUP BY pickup_hour
        ORDER BY count(*) DESC, pickup_hour LIMIT 1) AS busiest_hour,
       (SELECT pickup_borough FROM silver GROUP BY pickup_borough
        ORDER BY count(*) DESC, pickup_borough LIMIT 1) AS busiest_borough
FROM silver
"""

_DESCRIBED = ["fare_amount", "trip_distance", "trip_duration_minutes", "passenger_count",
              "tip_amount", "total_amount"]

DESCRIBE_TRIP_COLUMNS_SQL = SILVER_CTE + " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c}) AS max,
       CASE WHEN avg({c}) <> 0 THEN 100.0 * stddev_samp({c}) / avg({c}) END AS cv_pct
FROM silver""" for c in _DESCRIBED)

_MEASURES = ["fare_amount", "trip_distance", "trip_duration_minutes", "passenger_count",
             "tip_amount", "pickup_hour", "pickup_day_of_week"]

CORRELATION_MATRIX_SQL = SILVER_CTE + " UNION ALL ".join(
    f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
             AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
            THEN {"1.0" if a == b else
                  f"greatest(-1.0, least(1.0, regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)))))"}
       END AS r
FROM silver""" for a in _MEASURES for b in _MEASURES)

LAYER_ROW_COUNTS_SQL = SILVER_CTE + """
SELECT (SELECT count(*) FROM trip_messages WHERE value IS NOT NULL AND octet_length(value) > 0)
           AS bronze_rows,
       (SELECT count(*) FROM envelopes
        WHERE NOT (regexp_full_match(txt, '[ \\t\\n\\r]*')
                   OR coalesce(CASE WHEN json_valid(txt) THEN json_type(CAST(txt AS JSON)) END
                               <> 'OBJECT', false)))
           AS parsed_rows,
       (SELECT count(*) FROM silver) AS silver_rows
"""

LOAD_ZONE_LOOKUP_SQL = SILVER_CTE + """
SELECT id AS LocationID, borough, zone, service_zone FROM zones
"""

_SPLIT = ("CASE WHEN CAST(('0x' || substr(md5('42:' || source_partition || ':' || source_offset), 1, 8)) "
          "AS UBIGINT) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END")

SPLIT_TRAIN_TEST_SQL = SILVER_CTE + f"""
SELECT source_partition, source_offset, fare_amount AS label, {_SPLIT} AS split FROM silver
"""

FARE_DISTANCE_LINE_SQL = SILVER_CTE + f"""
SELECT count(*) AS n, regr_slope(fare_amount, trip_distance) AS slope,
       regr_intercept(fare_amount, trip_distance) AS intercept
FROM silver WHERE {_SPLIT} = 'train'
"""

FARE_DISTANCE_RIDGE_SQL = SILVER_CTE + f"""
SELECT count(*) AS n, regr_sxy(fare_amount, trip_distance) / (regr_sxx(fare_amount, trip_distance) + 1.0) AS slope,
       avg(fare_amount) - regr_sxy(fare_amount, trip_distance)
           / (regr_sxx(fare_amount, trip_distance) + 1.0) * avg(trip_distance) AS intercept
FROM silver WHERE {_SPLIT} = 'train'
"""

PREPARE_RAW_TRIPS_SQL = """
SELECT * FROM (
    SELECT *, (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS trip_duration_minutes,
           CAST(tpep_pickup_datetime AS DATE) AS pickup_date, hour(tpep_pickup_datetime) AS pickup_hour,
           dayofweek(tpep_pickup_datetime) + 1 AS pickup_day_of_week,
           month(tpep_pickup_datetime) AS pickup_month, year(tpep_pickup_datetime) AS pickup_year
    FROM trip_records
) WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 AND fare_amount <= 500
    AND trip_duration_minutes > 0 AND trip_duration_minutes <= 240
    AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
"""

PREPARE_RAW_REPORT_TRIPS_SQL = """
SELECT * FROM (
    SELECT *, (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS trip_duration_minutes,
           CAST(tpep_pickup_datetime AS DATE) AS pickup_date, hour(tpep_pickup_datetime) AS pickup_hour,
           dayofweek(tpep_pickup_datetime) + 1 AS pickup_day_of_week
    FROM trip_records
) WHERE trip_distance > 0 AND trip_distance <= 50 AND fare_amount > 0 AND fare_amount <= 200
    AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
"""

SEARCH_RUNS_SQL = """
SELECT run_id, run_name, status, start_time, params['model_type'] AS model_type,
       metrics['rmse'] AS rmse, metrics['mae'] AS mae, metrics['r2_score'] AS r2_score
FROM model_runs WHERE experiment_name = 'fare_regression'
"""

LATEST_RUNS_SQL = """
SELECT model_type, run_id, start_time, status, rmse, mae, r2_score FROM (
    SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY start_time DESC, run_id) AS rn
    FROM (""" + SEARCH_RUNS_SQL + """) WHERE model_type IS NOT NULL
) WHERE rn = 1
"""

MODEL_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY (rmse IS NULL OR isnan(rmse)), round_even(rmse, 3), model_type) AS INTEGER) AS rank,
       model_type, round_even(rmse, 3) AS rmse, round_even(mae, 3) AS mae,
       round_even(r2_score, 4) AS r2_score
FROM (""" + LATEST_RUNS_SQL + ")"

# Gold and the engineered features on top of Silver.
FEATURES_CTE = SILVER_CTE + """,
gold AS (
    SELECT fare_amount AS label, trip_distance, coalesce(passenger_count, 1.0) AS passenger_count,
           pickup_hour, pickup_day_of_week, PULocationID, DOLocationID,
           coalesce(RatecodeID, 1.0) AS RatecodeID, coalesce(payment_type, 1) AS payment_type,
           pickup_borough, dropoff_borough, pickup_zone, dropoff_zone,
           CASE WHEN lower(pickup_zone) LIKE '%airport%' OR lower(dropoff_zone) LIKE '%airport%'
                THEN 1 ELSE 0 END AS is_airport_trip
    FROM silver
),
features AS (
    SELECT *,
           least(round_even(label / greatest(trip_distance, 0.1) * 100, 0) / 100, 50.0) AS fare_per_mile,
           CASE WHEN pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 19 THEN 1 ELSE 0 END
               AS is_rush_hour,
           CASE WHEN pickup_day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN trip_distance > 0 AND trip_distance <= 1 THEN 'cok_kisa'
                WHEN trip_distance > 1 AND trip_distance <= 3 THEN 'kisa'
                WHEN trip_distance > 3 AND trip_distance <= 7 THEN 'orta'
                WHEN trip_distance > 7 AND trip_distance <= 15 THEN 'uzun'
                WHEN trip_distance > 15 AND trip_distance <= 100 THEN 'cok_uzun' END AS distance_bin,
           CASE WHEN pickup_borough <> dropoff_borough AND pickup_borough <> 'Unknown'
                     AND dropoff_borough <> 'Unknown' THEN 1 ELSE 0 END AS cross_borough,
           CASE WHEN passenger_count <= 1 THEN 'tek' WHEN passenger_count <= 3 THEN 'kucuk_grup'
                ELSE 'buyuk_grup' END AS passenger_group
    FROM gold
)
"""

FLAG_RATES_SQL = FEATURES_CTE + """
SELECT count(*) AS trips, 100.0 * count(*) FILTER (WHERE is_rush_hour = 1) / count(*) AS rush_hour_pct,
       100.0 * count(*) FILTER (WHERE is_airport_trip = 1) / count(*) AS airport_pct
FROM features
"""

FARE_BY_FLAG_SQL = FEATURES_CTE + " UNION ALL ".join(
    f"""
SELECT '{f}' AS flag, {f} AS value, avg(label) AS mean_label, count(*) AS trips,
       {"median(label)" if f == "is_weekend" else "CAST(NULL AS DOUBLE)"} AS median_label
FROM features GROUP BY {f}""" for f in ("is_rush_hour", "is_weekend", "cross_borough", "is_airport_trip"))

DISTANCE_BIN_STATS_SQL = FEATURES_CTE + """
SELECT distance_bin, count(*) AS trips, avg(label) AS mean_label,
       100.0 * count(*) / (SELECT count(*) FROM features) AS share_pct
FROM features WHERE distance_bin IS NOT NULL GROUP BY distance_bin
"""

PASSENGER_GROUP_SHARES_SQL = FEATURES_CTE + """
SELECT passenger_group, count(*) AS trips, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, passenger_group) AS INTEGER) AS rank
FROM features GROUP BY passenger_group
"""

DISTANCE_BAND_SHARES_SQL = FEATURES_CTE + """
SELECT distance_band, count(*) AS trips, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, min(band_order)) AS INTEGER) AS rank
FROM (
    SELECT CASE WHEN trip_distance > 0 AND trip_distance <= 1 THEN '<1 mil'
                WHEN trip_distance > 1 AND trip_distance <= 3 THEN '1-3 mil'
                WHEN trip_distance > 3 AND trip_distance <= 7 THEN '3-7 mil'
                WHEN trip_distance > 7 AND trip_distance <= 100 THEN '7+ mil' END AS distance_band,
           CASE WHEN trip_distance <= 1 THEN 0 WHEN trip_distance <= 3 THEN 1
                WHEN trip_distance <= 7 THEN 2 ELSE 3 END AS band_order
    FROM features
) WHERE distance_band IS NOT NULL GROUP BY distance_band
"""

WEEKDAY_HOUR_FARE_PIVOT_SQL = FEATURES_CTE + "SELECT pickup_day_of_week, " + ", ".join(
    f"avg(label) FILTER (WHERE pickup_hour = {h}) AS h{h}" for h in range(24)) + """
FROM features GROUP BY pickup_day_of_week
"""

GOLD_NULL_CHECK_SQL = FEATURES_CTE + """
SELECT column_name, missing, sum(missing) OVER () = 0 AS clean FROM (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("label", "trip_distance", "passenger_count", "RatecodeID") else "")
    + ") AS missing FROM gold"
    for c in ("label", "trip_distance", "passenger_count", "pickup_hour", "pickup_day_of_week",
              "PULocationID", "DOLocationID", "RatecodeID", "payment_type", "pickup_borough",
              "dropoff_borough", "pickup_zone", "dropoff_zone", "is_airport_trip")) + ")"


def _histogram_sql(values_sql: str, bins: int, stats: bool) -> str:
    """Equal-width bins between the kept minimum and maximum, empty bins kept."""
    return f""",
vals AS ({values_sql}),
rng AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0, avg(v) AS m, median(v) AS med
        FROM vals GROUP BY column_name),
e AS (SELECT column_name,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN (hi0 + 0.5 - (lo0 - 0.5)) / {bins}
                  ELSE (hi0 - lo0) / {bins} END AS w, m, med FROM rng),
counted AS (SELECT column_name, least(floor((v - lo) / w), {bins - 1}) AS b, count(*) AS c
            FROM vals JOIN e USING (column_name) GROUP BY ALL)
SELECT e.column_name, CAST(g.b AS INTEGER) AS bin, lo + g.b * w AS lower, lo + (g.b + 1) * w AS upper,
       coalesce(c, 0) AS count{", m, med" if stats else ""}
FROM e CROSS JOIN range({bins}) g(b)
LEFT JOIN counted ON counted.column_name = e.column_name AND counted.b = g.b
"""


VALUE_HISTOGRAMS_SQL = SILVER_CTE + _histogram_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS v FROM silver "
    f"WHERE {c} BETWEEN {lo} AND {hi} AND NOT isnan({c})"
    for c, lo, hi in (("fare_amount", 0, 100), ("trip_distance", 0, 30),
                      ("trip_duration_minutes", 0, 120), ("tip_amount", 0, 30))), 50, True)

CAPPED_FARE_HISTOGRAM_SQL = "SELECT bin, lower, upper, count, m AS capped_mean, med AS capped_median FROM (" + (
    FEATURES_CTE + _histogram_sql(
        "SELECT 'label' AS column_name, least(label, 80.0) AS v FROM features", 60, True)) + ")"

FARE_PER_MILE_HISTOGRAM_SQL = "SELECT bin, lower, upper, count FROM (" + (
    FEATURES_CTE + _histogram_sql(
        "SELECT 'fpm' AS column_name, least(fare_per_mile, 20.0) AS v FROM features "
        "WHERE fare_per_mile IS NOT NULL", 60, False)) + ")"

FARE_BOX_STATS_SQL = FEATURES_CTE + """,
q AS (SELECT pickup_hour, quantile_cont(label, 0.25) AS q1, quantile_cont(label, 0.5) AS median,
             quantile_cont(label, 0.75) AS q3
      FROM features WHERE pickup_hour IN (0, 6, 8, 12, 17, 18, 22) GROUP BY pickup_hour)
SELECT f.pickup_hour, q1, median, q3, q3 - q1 AS iqr,
       min(label) FILTER (WHERE label >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(label) FILTER (WHERE label <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE label < q1 - 1.5 * (q3 - q1) OR label > q3 + 1.5 * (q3 - q1)) AS outliers,
       count(*) AS trips
FROM features f JOIN q USING (pickup_hour) GROUP BY f.pickup_hour, q1, median, q3
"""

_REQUIRED = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
             "PULocationID", "DOLocationID", "fare_amount", "total_amount", "_ingested_at"]

CHECK_REQUIRED_FIELDS_SQL = SILVER_CTE + """,
keyed AS (
    SELECT CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
                THEN json_keys(CAST(txt AS JSON)) END AS keys
    FROM envelopes
)
""" + " UNION ALL ".join(
    f"""SELECT '{f}' AS field, count(*) FILTER (WHERE keys IS NULL OR NOT list_contains(keys, '{f}')) AS missing,
       count(*) AS messages,
       100.0 * count(*) FILTER (WHERE keys IS NULL OR NOT list_contains(keys, '{f}')) / count(*) AS missing_pct
FROM keyed""" for f in _REQUIRED)

PAYLOAD_PROFILE_SQL = """
WITH m AS (
    SELECT octet_length(value) AS b, decode(value, 'replace') AS txt
    FROM trip_messages WHERE value IS NOT NULL AND octet_length(value) > 0
), k AS (
    SELECT b, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
                   THEN len(json_keys(CAST(txt AS JSON))) END AS n
    FROM m
)
SELECT count(*) AS messages, min(b) AS min_bytes, avg(b) AS avg_bytes, max(b) AS max_bytes,
       count(n) AS objects, CAST(min(n) AS INTEGER) AS min_fields, avg(n) AS avg_fields,
       CAST(max(n) AS INTEGER) AS max_fields
FROM k
"""

_TARGET_FEATURES = ["is_airport_trip", "fare_per_mile", "is_rush_hour", "is_weekend",
                    "distance_bin_code", "cross_borough", "trip_distance"]

TARGET_CORRELATIONS_SQL = FEATURES_CTE + """,
coded AS (
    SELECT *, CASE WHEN distance_bin IS NOT NULL
                   THEN dense_rank() OVER (ORDER BY distance_bin) - 1 END AS distance_bin_code
    FROM features
),
r AS (""" + " UNION ALL ".join(
    f"""
    SELECT '{f.replace("_code", "")}' AS feature,
           CASE WHEN regr_sxx(label, CAST({f} AS DOUBLE)) > 0 AND regr_syy(label, CAST({f} AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, regr_sxy(label, CAST({f} AS DOUBLE))
                     / sqrt(regr_sxx(label, CAST({f} AS DOUBLE)) * regr_syy(label, CAST({f} AS DOUBLE)))))
           END AS r
    FROM coded""" for f in _TARGET_FEATURES) + """
)
SELECT feature, r, CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, feature) AS INTEGER) AS rank
FROM r
"""

ZONE_PAIR_FARES_SQL = SILVER_CTE + """
SELECT PULocationID, DOLocationID,
       any_value(pickup_borough) AS pickup_borough, any_value(pickup_zone) AS pickup_zone,
       any_value(dropoff_borough) AS dropoff_borough, any_value(dropoff_zone) AS dropoff_zone,
       count(*) AS trips, avg(fare_amount) AS mean_fare,
       median(trip_duration_minutes) AS median_duration_minutes
FROM silver GROUP BY PULocationID, DOLocationID
"""

LATE_TRIP_REPORT_SQL = SILVER_CTE + """,
counts AS (
    SELECT pickup_year, pickup_month, CAST(kafka_timestamp AS DATE) AS broker_date,
           count(*) AS trips
    FROM silver WHERE kafka_timestamp IS NOT NULL
    GROUP BY pickup_year, pickup_month, broker_date
)
SELECT pickup_year, pickup_month, broker_date, trips,
       datediff('day', last_day(make_date(pickup_year, pickup_month, 1)), broker_date)
           AS days_after_month_end,
       broker_date > last_day(make_date(pickup_year, pickup_month, 1)) AS after_month_end,
       sum(trips) OVER (PARTITION BY pickup_year, pickup_month ORDER BY broker_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_trips_so_far,
       100.0 * sum(trips) OVER (PARTITION BY pickup_year, pickup_month ORDER BY broker_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(trips) OVER (PARTITION BY pickup_year, pickup_month) AS month_share_pct
FROM counts
"""

DUPLICATE_MESSAGES_SQL = """
WITH bronze AS (
    SELECT decode(key, 'replace') AS message_key, sha256(value) AS raw_json_sha256,
           "partition", "offset", "timestamp" AS kafka_timestamp
    FROM trip_messages
    WHERE value IS NOT NULL AND octet_length(value) > 0
),
pairs AS (
    SELECT message_key, raw_json_sha256, count(*) AS copies,
           count(DISTINCT ("partition", "offset")) AS envelopes,
           min(kafka_timestamp) AS first_broker_time, max(kafka_timestamp) AS last_broker_time
    FROM bronze GROUP BY message_key, raw_json_sha256
)
SELECT message_key, raw_json_sha256, copies, envelopes, envelopes - 1 AS republished,
       copies - envelopes AS exact_repeats, first_broker_time, last_broker_time,
       (epoch_us(last_broker_time) - epoch_us(first_broker_time)) / 1e6 AS spread_seconds
FROM pairs WHERE copies > 1
"""

ONE_HOT_LEVELS_SQL = SILVER_CTE + f""",
levels AS (
    SELECT column_name, level, count(*) AS train_rows
    FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level FROM silver WHERE {_SPLIT} = 'train'"
    for c in ["pickup_borough", "dropoff_borough", "pickup_zone", "dropoff_zone"]) + """)
    WHERE level IS NOT NULL
    GROUP BY column_name, level
)
SELECT column_name, level,
       CASE WHEN rn > 1 THEN CAST(rn - 2 AS INTEGER) END AS slot, train_rows
FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) AS rn FROM levels)
"""

ORACLE_SQL: dict[str, str] = {
    "fare_by_hour": FARE_BY_HOUR_SQL,
    "fare_by_weekday": FARE_BY_WEEKDAY_SQL,
    "daily_trip_counts": DAILY_TRIP_COUNTS_SQL,
    "hourly_trip_counts": HOURLY_TRIP_COUNTS_SQL,
    "weekday_trip_counts": WEEKDAY_TRIP_COUNTS_SQL,
    "borough_flows": BOROUGH_FLOWS_SQL,
    "zone_pair_fares": ZONE_PAIR_FARES_SQL,
    "late_trip_report": LATE_TRIP_REPORT_SQL,
    "pickup_borough_shares": PICKUP_BOROUGH_SHARES_SQL,
    "passenger_count_shares": PASSENGER_COUNT_SHARES_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "headline_summary": HEADLINE_SUMMARY_SQL,
    "describe_trip_columns": DESCRIBE_TRIP_COLUMNS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "load_zone_lookup": LOAD_ZONE_LOOKUP_SQL,
    "split_train_test": SPLIT_TRAIN_TEST_SQL,
    "one_hot_levels": ONE_HOT_LEVELS_SQL,
    "fare_distance_line": FARE_DISTANCE_LINE_SQL,
    "fare_distance_ridge": FARE_DISTANCE_RIDGE_SQL,
    "prepare_raw_trips": PREPARE_RAW_TRIPS_SQL,
    "prepare_raw_report_trips": PREPARE_RAW_REPORT_TRIPS_SQL,
    "search_runs": SEARCH_RUNS_SQL,
    "latest_runs": LATEST_RUNS_SQL,
    "model_leaderboard": MODEL_LEADERBOARD_SQL,
    "flag_rates": FLAG_RATES_SQL,
    "fare_by_flag": FARE_BY_FLAG_SQL,
    "distance_bin_stats": DISTANCE_BIN_STATS_SQL,
    "passenger_group_shares": PASSENGER_GROUP_SHARES_SQL,
    "distance_band_shares": DISTANCE_BAND_SHARES_SQL,
    "weekday_hour_fare_pivot": WEEKDAY_HOUR_FARE_PIVOT_SQL,
    "gold_null_check": GOLD_NULL_CHECK_SQL,
    "value_histograms": VALUE_HISTOGRAMS_SQL,
    "capped_fare_histogram": CAPPED_FARE_HISTOGRAM_SQL,
    "fare_per_mile_histogram": FARE_PER_MILE_HISTOGRAM_SQL,
    "fare_box_stats": FARE_BOX_STATS_SQL,
    "target_correlations": TARGET_CORRELATIONS_SQL,
}
