"""The dashboard's numbers, related trip reports and data-quality checks as named queries.

Each query aggregates the distinct trips (whole-row distinct, NaN as missing), which are stored
once per input and read column-pruned; the ``*_SQL`` constants state the same results in DuckDB
SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import reports as R
from fareline.operators.cleaning import abs_columns, distinct_rows, drop_voided
from fareline.operators.reports import demand_profile
from fareline.operators.trips import negative_durations, with_times
from fareline.plans.common import DISTINCT_TRIPS_SQL, distinct_trips
from fareline.sources.trips import nan_to_null, read_raw_trips


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct trips; no date filter."""
    return R.trip_count(distinct_trips(spark, data_dir))


TRIP_COUNT_SQL = DISTINCT_TRIPS_SQL + "SELECT count(*)::BIGINT AS trips FROM trips"


def global_trip_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers (missing read as one) and mean tip (zeros included) per trip."""
    return R.global_means(distinct_trips(spark, data_dir))


GLOBAL_TRIP_MEANS_SQL = DISTINCT_TRIPS_SQL + """
SELECT avg(coalesce(abs(passenger_count), 1.0))::DOUBLE AS mean_passengers,
       avg(abs(tip_amount))::DOUBLE AS mean_tip
FROM trips"""


def top_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent drop-off borough(s), ties kept."""
    return R.top_dropoff_borough(distinct_trips(spark, data_dir))


TOP_DROPOFF_BOROUGH_SQL = DISTINCT_TRIPS_SQL + """,
counts AS (SELECT split_part(do_location, ',', 1) AS drop_off_borough, count(*)::BIGINT AS trips
           FROM trips GROUP BY 1)
SELECT * FROM counts WHERE trips = (SELECT max(trips) FROM counts)"""


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count after imputation."""
    return R.passenger_count_distribution(distinct_trips(spark, data_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = DISTINCT_TRIPS_SQL + """
SELECT coalesce(abs(passenger_count), 1.0)::DOUBLE AS passenger_count, count(*)::BIGINT AS trips
FROM trips GROUP BY 1"""


def tip_rate_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of trips tipped per passenger count below seven; untipped counts absent."""
    return R.tip_rate_by_passengers(distinct_trips(spark, data_dir))


TIP_RATE_BY_PASSENGERS_SQL = DISTINCT_TRIPS_SQL + """,
g AS (SELECT coalesce(abs(passenger_count), 1.0) AS passenger_count,
             count(*) AS trips, count(*) FILTER (WHERE abs(tip_amount) > 0) AS tipped
      FROM trips WHERE coalesce(abs(passenger_count), 1.0) < 7 GROUP BY 1)
SELECT passenger_count::DOUBLE AS passenger_count, (100.0::DOUBLE * tipped / trips)::DOUBLE AS tip_rate
FROM g WHERE tipped > 0"""


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of trips tipped per payment type, groups without tips at 0."""
    return R.tip_rate_by_payment_type(distinct_trips(spark, data_dir)).select(
        "payment_type", "trips", "tipped", "tip_rate")


TIP_RATE_BY_PAYMENT_TYPE_SQL = DISTINCT_TRIPS_SQL + """,
g AS (SELECT payment_type, count(*)::BIGINT AS trips,
             (count(*) FILTER (WHERE abs(tip_amount) > 0))::BIGINT AS tipped
      FROM trips GROUP BY 1)
SELECT payment_type, trips, tipped, (100.0::DOUBLE * tipped / trips)::DOUBLE AS tip_rate FROM g"""


def avg_tip_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per drop-off borough, Unknown kept as a group."""
    return R.avg_tip_by_dropoff_borough(distinct_trips(spark, data_dir))


AVG_TIP_BY_BOROUGH_SQL = DISTINCT_TRIPS_SQL + """
SELECT split_part(do_location, ',', 1) AS drop_off_borough, avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM trips GROUP BY 1"""


def avg_tip_by_borough_without_ewr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-off borough means with the airport borough EWR removed after averaging."""
    return R.avg_tip_by_dropoff_borough(distinct_trips(spark, data_dir), exclude=["EWR"])


AVG_TIP_BY_BOROUGH_WITHOUT_EWR_SQL = DISTINCT_TRIPS_SQL + """
SELECT * FROM (
  SELECT split_part(do_location, ',', 1) AS drop_off_borough,
         avg(abs(tip_amount))::DOUBLE AS avg_tip
  FROM trips GROUP BY 1)
WHERE drop_off_borough IS NULL OR drop_off_borough <> 'EWR'"""


def avg_tip_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per day of month of the drop-off."""
    return R.avg_tip_by_dropoff_day(distinct_trips(spark, data_dir))


AVG_TIP_BY_DAY_SQL = DISTINCT_TRIPS_SQL + """
SELECT day(dropoff_ts)::INTEGER AS day, avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM timed WHERE dropoff_ts IS NOT NULL GROUP BY 1"""


def avg_tip_by_day_and_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean tip per drop-off day of month and drop-off borough."""
    return R.avg_tip_by_day_and_borough(distinct_trips(spark, data_dir))


AVG_TIP_BY_DAY_AND_BOROUGH_SQL = DISTINCT_TRIPS_SQL + """
SELECT day(dropoff_ts)::INTEGER AS day, split_part(do_location, ',', 1) AS drop_off_borough,
       count(*)::BIGINT AS trips, avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM timed WHERE dropoff_ts IS NOT NULL GROUP BY 1, 2"""


def avg_tip_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean tip per pickup borough."""
    return R.avg_tip_by_pickup_borough(distinct_trips(spark, data_dir))


AVG_TIP_BY_PICKUP_BOROUGH_SQL = DISTINCT_TRIPS_SQL + """
SELECT split_part(pu_location, ',', 1) AS pick_up_borough, count(*)::BIGINT AS trips,
       avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM trips GROUP BY 1"""


def avg_tip_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean tip per vendor value, the missing vendor as one group."""
    return R.avg_tip_by_vendor(distinct_trips(spark, data_dir))


AVG_TIP_BY_VENDOR_SQL = DISTINCT_TRIPS_SQL + """
SELECT vendor, count(*)::BIGINT AS trips, avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM trips GROUP BY 1"""


def borough_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (pickup borough, drop-off borough)."""
    return R.borough_flow_counts(distinct_trips(spark, data_dir))


BOROUGH_FLOW_COUNTS_SQL = DISTINCT_TRIPS_SQL + """
SELECT split_part(pu_location, ',', 1) AS pick_up_borough,
       split_part(do_location, ',', 1) AS drop_off_borough, count(*)::BIGINT AS trips
FROM trips GROUP BY 1, 2"""


def trips_by_week_and_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean tip per week of month and weekend flag of the pickup."""
    return R.trips_by_week_and_weekend(distinct_trips(spark, data_dir))


TRIPS_BY_WEEK_AND_WEEKEND_SQL = DISTINCT_TRIPS_SQL + """
SELECT ceil(day(pickup_ts) / 7.0)::INTEGER AS week_number,
       coalesce(isodow(pickup_ts) >= 6, false) AS weekend,
       count(*)::BIGINT AS trips, avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM timed GROUP BY 1, 2"""


def avg_duration_by_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a duration, negative ones among them, and the mean duration per borough."""
    return R.avg_duration_by_dropoff_borough(distinct_trips(spark, data_dir))


AVG_DURATION_BY_DROPOFF_BOROUGH_SQL = DISTINCT_TRIPS_SQL + """,
d AS (SELECT split_part(do_location, ',', 1) AS drop_off_borough,
             date_diff('second', pickup_ts, dropoff_ts)::DOUBLE AS duration FROM timed)
SELECT drop_off_borough, count(duration)::BIGINT AS trips,
       (count(*) FILTER (WHERE duration < 0))::BIGINT AS negative_trips,
       avg(duration)::DOUBLE AS avg_duration
FROM d GROUP BY 1"""


def trips_outside_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting before November 2017, ending on or after 1 December, or missing a time."""
    return R.trips_outside_month(distinct_trips(spark, data_dir))


TRIPS_OUTSIDE_MONTH_SQL = DISTINCT_TRIPS_SQL + """
SELECT (count(*) FILTER (WHERE pickup_ts < TIMESTAMP '2017-11-01 00:00:00'))::BIGINT AS early_pickups,
       (count(*) FILTER (WHERE dropoff_ts >= TIMESTAMP '2017-12-01 00:00:00'))::BIGINT AS late_dropoffs,
       (count(*) FILTER (WHERE pickup_ts IS NULL OR dropoff_ts IS NULL))::BIGINT AS missing_times
FROM timed"""


def negative_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips whose drop-off precedes the pickup, with their (negative) duration."""
    neg = negative_durations(distinct_trips(spark, data_dir))
    return neg.select("lpep_pickup_datetime", "lpep_dropoff_datetime", "pu_location",
                      "do_location",
                      R.duration(neg).alias("date_range"))


NEGATIVE_DURATION_TRIPS_SQL = DISTINCT_TRIPS_SQL + """
SELECT pickup_ts AS lpep_pickup_datetime, dropoff_ts AS lpep_dropoff_datetime, pu_location,
       do_location, date_diff('second', pickup_ts, dropoff_ts)::DOUBLE AS date_range
FROM timed WHERE dropoff_ts < pickup_ts"""


TRIP_COUNT_BY_DROPOFF_BOROUGH_SQL = DISTINCT_TRIPS_SQL + """
SELECT split_part(do_location, ',', 1) AS drop_off_borough, count(*)::BIGINT AS trips
FROM trips GROUP BY 1"""


def trip_count_by_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per drop-off borough (the batch twin of the running count)."""
    return R.count_by(distinct_trips(spark, data_dir), {"drop_off_borough": R.address_borough("do_location")})


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and distinct rows, location vocabulary size and negative durations (one row).

    The raw row count reads only Parquet metadata; the other figures come from the stored
    distinct trips.
    """
    raw = read_raw_trips(spark, data_dir)
    return summary_of(raw, distinct_trips(spark, data_dir))


def summary_of(raw: DataFrame, distinct: DataFrame) -> DataFrame:
    """The cleaning summary from a raw frame and its distinct rows."""
    stats = distinct.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(R.duration(distinct) < 0).alias("negative_durations"))
    places = (distinct.select(F.explode(F.array("pu_location", "do_location")).alias("place"))
              .distinct().agg(F.count(F.lit(1)).alias("location_values")))
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    return _side_by_side([raw_rows, stats, places], {
        "raw_rows": "bigint", "distinct_rows": "bigint", "location_values": "bigint",
        "negative_durations": "bigint"})


def _side_by_side(parts: list[DataFrame], cols: dict[str, str]) -> DataFrame:
    """Combine one-row results into one row: union them with NULL fillers, keep the values."""
    filled = [df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                          for c, t in cols.items()]) for df in parts]
    out = filled[0]
    for df in filled[1:]:
        out = out.unionByName(df)
    return out.agg(*[F.max(c).alias(c) for c in cols])


def _with_copies(raw: DataFrame) -> DataFrame:
    rows = nan_to_null(raw)
    return rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(
        F.count(F.lit(1)).alias("_copies"))


def clean_trip_means_of(raw: DataFrame) -> DataFrame:
    """Raw and distinct rows, place vocabulary, negative durations, and the means of the
    imputed passenger count and of the absolute tip over the distinct rows (one row)."""
    grouped = _with_copies(raw)
    stats = grouped.agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(R.duration(grouped) < 0).alias("negative_durations"),
        F.avg(R.imputed_passengers()).alias("mean_passengers"),
        F.avg(R.abs_tip()).alias("mean_tip"))
    places = (grouped.select(F.explode(F.array("pu_location", "do_location")).alias("place"))
              .distinct().agg(F.count(F.lit(1)).alias("locations")))
    return _side_by_side([stats, places], {
        "raw_rows": "bigint", "distinct_rows": "bigint", "locations": "bigint",
        "negative_durations": "bigint", "mean_passengers": "double", "mean_tip": "double"})


CLEANING_SUMMARY_SQL = DISTINCT_TRIPS_SQL + """
SELECT (SELECT count(*) FROM green_trips)::BIGINT AS raw_rows,
       (SELECT count(*) FROM trips)::BIGINT AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT pu_location AS v FROM green_trips
                             UNION SELECT DISTINCT do_location FROM green_trips))::BIGINT
         AS location_values,
       (SELECT count(*) FROM timed WHERE dropoff_ts < pickup_ts)::BIGINT AS negative_durations"""


def approx_median_duration_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median duration per week of month of the pickup."""
    return R.approx_median_duration_by_week(distinct_trips(spark, data_dir))


def approx_tip_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tip median and 90th percentile per drop-off borough."""
    return R.approx_tip_quantiles_by_borough(distinct_trips(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the location vocabulary (non-missing places).

    One scan of the two address columns; map tasks merge their sketches before the shuffle.
    """
    raw = read_raw_trips(spark, data_dir)
    places = raw.select(F.explode(F.array("pu_location", "do_location")).alias("place"))
    return places.agg(F.approx_count_distinct("place", rsd).cast("bigint")
                      .alias("approx_locations"))


def voided_twin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct rows are voided copies (negated dollars) and how many trips they void.

    Deduplication keeps a trip and its voided twin apart, and the cleaning job's absolute values
    then make them identical; this report shows how many such pairs the cleaned data holds.
    """
    return R.voided_twin_summary(distinct_trips(spark, data_dir))


VOIDED_TWIN_SUMMARY_SQL = DISTINCT_TRIPS_SQL + """,
g AS (
  SELECT count(*) FILTER (WHERE coalesce(total_amount < 0, false)) AS voided,
         count(*) FILTER (WHERE NOT coalesce(total_amount < 0, false)) AS kept
  FROM trips
  GROUP BY vendor, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, rate_type,
    pu_location, do_location, passenger_count, trip_distance, abs(fare_amount), abs(extra),
    abs(mta_tax), abs(tip_amount), abs(tolls_amount), abs(ehail_fee),
    abs(improvement_surcharge), abs(total_amount), payment_type, trip_type,
    abs(congestion_surcharge))
SELECT sum(voided)::BIGINT AS voided_rows,
       sum(CASE WHEN kept > 0 THEN voided ELSE 0 END)::BIGINT AS matched_voided_rows,
       sum(CASE WHEN voided > 0 THEN kept ELSE 0 END)::BIGINT AS voided_trips
FROM g"""


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per payment type whose total is not the sum of their charges."""
    return R.fare_total_mismatches(distinct_trips(spark, data_dir))


FARE_TOTAL_MISMATCHES_SQL = DISTINCT_TRIPS_SQL + """
SELECT payment_type, count(*)::BIGINT AS trips,
  (count(*) FILTER (WHERE abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0)
     + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
     + coalesce(improvement_surcharge, 0) + coalesce(ehail_fee, 0)
     + coalesce(congestion_surcharge, 0))) > 0.01))::BIGINT AS mismatched_trips,
  (count(*) FILTER (WHERE total_amount IS NULL))::BIGINT AS missing_totals
FROM trips GROUP BY 1"""


def hourly_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, percent tipped and mean tip per pickup hour of day."""
    return R.hourly_tip_profile(distinct_trips(spark, data_dir))


HOURLY_TIP_PROFILE_SQL = DISTINCT_TRIPS_SQL + """
SELECT hour(pickup_ts)::INTEGER AS hour, count(*)::BIGINT AS trips,
       (100.0::DOUBLE * count(*) FILTER (WHERE abs(tip_amount) > 0) / count(*))::DOUBLE AS tip_rate,
       avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM timed WHERE pickup_ts IS NOT NULL GROUP BY 1"""


def trips_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips, percent tipped and mean tip per trip-distance band."""
    return R.trips_by_distance_band(distinct_trips(spark, data_dir))


TRIPS_BY_DISTANCE_BAND_SQL = DISTINCT_TRIPS_SQL + """
SELECT CASE WHEN trip_distance IS NULL THEN NULL
            WHEN abs(trip_distance) < 1 THEN '0-1' WHEN abs(trip_distance) < 2 THEN '1-2'
            WHEN abs(trip_distance) < 5 THEN '2-5' WHEN abs(trip_distance) < 10 THEN '5-10'
            ELSE '10+' END AS distance_band,
       count(*)::BIGINT AS trips,
       (100.0::DOUBLE * count(*) FILTER (WHERE abs(tip_amount) > 0) / count(*))::DOUBLE AS tip_rate,
       avg(abs(tip_amount))::DOUBLE AS avg_tip
FROM trips GROUP BY 1"""


def store_and_forward_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per vendor value and the share held in the vehicle before sending."""
    return R.store_and_forward_by_vendor(distinct_trips(spark, data_dir))


STORE_AND_FORWARD_BY_VENDOR_SQL = DISTINCT_TRIPS_SQL + """
SELECT vendor, count(*)::BIGINT AS trips,
       (count(*) FILTER (WHERE store_and_fwd_flag = 'Y'))::BIGINT AS held_trips,
       (100.0::DOUBLE * count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*))::DOUBLE
         AS held_rate
FROM trips GROUP BY 1"""


DOLLAR_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
                  "total_amount", "congestion_surcharge")


def settle_voided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips without voided ones and the copies that void them."""
    return drop_voided(distinct_trips(spark, data_dir), DOLLAR_COLUMNS)


SETTLE_VOIDED_TRIPS_SQL = DISTINCT_TRIPS_SQL + f"""
SELECT t.* FROM trips t WHERE NOT (
  greatest({", ".join(f"coalesce(abs(t.{c}), 0)" for c in DOLLAR_COLUMNS)}) > 0
  AND EXISTS (SELECT 1 FROM trips u WHERE
    {" AND ".join(f"u.{c} IS NOT DISTINCT FROM (-t.{c})" for c in DOLLAR_COLUMNS)}
    AND {" AND ".join(f"u.{c} IS NOT DISTINCT FROM t.{c}" for c in (
        "vendor", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "rate_type", "pu_location",
        "do_location", "passenger_count", "trip_distance", "payment_type", "trip_type"))}))"""


def pickup_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups to expect at each place by weekday and hour."""
    return demand_profile(with_times(distinct_trips(spark, data_dir)))


PICKUP_DEMAND_PROFILE_SQL = DISTINCT_TRIPS_SQL + """,
placed AS (SELECT pu_location, isodow(pickup_ts)::INTEGER AS weekday, hour(pickup_ts)::INTEGER AS hour, pickup_ts::DATE AS d
  FROM timed WHERE pickup_ts IS NOT NULL AND pu_location IS NOT NULL)
SELECT pu_location, weekday, hour, count(*)::BIGINT AS pickups,
  count(*) / (SELECT count(DISTINCT d) FROM placed p WHERE p.weekday = placed.weekday)::DOUBLE AS avg_pickups
FROM placed GROUP BY pu_location, weekday, hour"""


def unsigned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with absolute amounts, so that a trip and the copy that voids it are one."""
    return with_times(distinct_rows(abs_columns(distinct_trips(spark, data_dir))))


UNSIGNED_TRIPS_SQL = DISTINCT_TRIPS_SQL + """,
unsigned AS (SELECT DISTINCT * REPLACE (abs(passenger_count) AS passenger_count, abs(trip_distance) AS trip_distance,
  abs(fare_amount) AS fare_amount, abs(extra) AS extra, abs(mta_tax) AS mta_tax, abs(tip_amount) AS tip_amount,
  abs(tolls_amount) AS tolls_amount, abs(ehail_fee) AS ehail_fee, abs(improvement_surcharge) AS improvement_surcharge,
  abs(total_amount) AS total_amount, abs(congestion_surcharge) AS congestion_surcharge) FROM timed)
"""


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs that are busy at once, by clock hour."""
    return R.under_way(unsigned_trips(spark, data_dir))


# Each hour is compared with all trips that touch it, moment by moment.
TRIPS_UNDER_WAY_SQL = UNSIGNED_TRIPS_SQL + """,
ride AS (SELECT pickup_ts AS a, dropoff_ts AS b FROM unsigned WHERE dropoff_ts > pickup_ts),
part AS (
  SELECT h AS hour_start, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT a, b, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM ride) WHERE h < b),
step AS (SELECT hour_start, moment, sum(change) AS change FROM (
  SELECT hour_start, a AS moment, 1 AS change FROM part UNION ALL SELECT hour_start, b, -1 FROM part) GROUP BY ALL),
level AS (SELECT hour_start, moment, sum(change) OVER (PARTITION BY hour_start ORDER BY moment) AS n FROM step),
busy AS (SELECT hour_start, sum(date_diff('second', a, b)) / 3600.0 AS busy_hours FROM part GROUP BY hour_start)
SELECT hour_start, max(n)::BIGINT AS peak_trips, first(moment ORDER BY n DESC, moment) AS peak_at, any_value(busy_hours)::DOUBLE AS busy_hours
FROM level JOIN busy USING (hour_start) GROUP BY hour_start"""


def release_private_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip figures in which every group holds at least ten trips."""
    return R.private_groups(unsigned_trips(spark, data_dir))


RELEASE_PRIVATE_TRIPS_SQL = UNSIGNED_TRIPS_SQL + """,
one AS (SELECT *, pickup_ts::DATE AS d, split_part(pu_location, ',', 1) AS p, split_part(do_location, ',', 1) AS q,
  count(*) OVER (PARTITION BY pu_location, do_location, pickup_ts::DATE) AS n FROM unsigned),
two AS (SELECT *, count(*) OVER (PARTITION BY p, q, d) AS m FROM one WHERE n < 10),
three AS (SELECT *, count(*) OVER (PARTITION BY p, q) AS k FROM two WHERE m < 10)
SELECT 1 AS detail, pu_location AS pick_up, do_location AS drop_off, d AS pickup_date, count(*)::BIGINT AS trips, avg(fare_amount) AS avg_fare
FROM one WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 2, p, q, d, count(*), avg(fare_amount) FROM two WHERE m >= 10 GROUP BY ALL
UNION ALL SELECT 3, p, q, NULL, count(*), avg(fare_amount) FROM three WHERE k >= 10 GROUP BY p, q"""
