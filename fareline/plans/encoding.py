"""Encoding queries: fixed 0/1 flags, fitted label codes, reuse and checks of saved dictionaries.

Dictionaries are fitted over the whole table.  Deduplication does not change the set of values,
so a dictionary alone is fitted from just the encoded columns of the raw table; queries that
encode the distinct trips fit from the stored distinct trips they read anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import encoding as E
from fareline.operators.joins import dimension_join, dimension_rows
from fareline.plans.common import DISTINCT_TRIPS_SQL, distinct_trips, table, table_name
from fareline.sources.database import load_table
from fareline.sources.trips import read_raw_trips

CATEGORY_CODE_COLUMNS = {
    "rate_type": {"rate_type": "rate_type_code"},
    "location": {"pu_location": "pu_location_code", "do_location": "do_location_code"},
    "payment_type": {"payment_type": "payment_type_code"},
}

# DuckDB reference SQL of a freshly fitted dictionary over green_trips (to append after
# DISTINCT_TRIPS_SQL): code-point order, a missing value last.
FRESH_DICTIONARY_SQL = """,
vocab AS (
  SELECT 'rate_type' AS column_name, rate_type AS original_value FROM green_trips
  UNION SELECT 'payment_type', payment_type FROM green_trips
  UNION SELECT 'location', pu_location FROM green_trips
  UNION SELECT 'location', do_location FROM green_trips),
dict AS (
  SELECT column_name, original_value,
         (row_number() OVER (PARTITION BY column_name ORDER BY original_value ASC NULLS LAST)
          - 1)::BIGINT AS imputed_value
  FROM vocab)
"""


def encode_binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-and-forward flag and trip type with their fixed 0/1 codes, per distinct trip."""
    trips = distinct_trips(spark, data_dir)
    return trips.select(
        "store_and_fwd_flag",
        E.fixed_code("store_and_fwd_flag", E.STORE_AND_FWD_MAPPING).alias("store_and_fwd_code"),
        "trip_type",
        E.fixed_code("trip_type", E.TRIP_TYPE_MAPPING).alias("ordered_through_phone_or_app"))


ENCODE_BINARY_FLAGS_SQL = DISTINCT_TRIPS_SQL + """
SELECT store_and_fwd_flag,
       (CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END)::INTEGER AS store_and_fwd_code,
       trip_type,
       (CASE trip_type WHEN 'Street-hail' THEN 0 WHEN 'Dispatch' THEN 1 END)::INTEGER
         AS ordered_through_phone_or_app
FROM trips"""


def encode_categories(trips: DataFrame, dictionary: DataFrame, sizes: dict,
                      dedupe: bool = False) -> DataFrame:
    """Add the rate, location and payment code columns from one dictionary."""
    out = trips
    for attribute, columns in CATEGORY_CODE_COLUMNS.items():
        out = E.apply_dictionary(out, dictionary, attribute, columns,
                                 rows=sizes.get(attribute) if sizes else None, dedupe=dedupe)
    return out


def _category_columns(df: DataFrame) -> DataFrame:
    return df.select("rate_type", "rate_type_code", "pu_location", "pu_location_code",
                     "do_location", "do_location_code", "payment_type", "payment_type_code")


def encode_trip_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate, payment and shared location codes from a fresh fit, beside the raw values."""
    trips = distinct_trips(spark, data_dir)
    dictionary, sizes = E.fit_dictionary(trips)
    return _category_columns(encode_categories(trips, dictionary, sizes))


def _category_join_sql(dict_cte: str) -> str:
    return f"""
SELECT t.rate_type, r.imputed_value AS rate_type_code, t.pu_location,
       p.imputed_value AS pu_location_code, t.do_location, d.imputed_value AS do_location_code,
       t.payment_type, y.imputed_value AS payment_type_code
FROM trips t
LEFT JOIN {dict_cte} r ON r.column_name = 'rate_type' AND r.original_value IS NOT DISTINCT FROM t.rate_type
LEFT JOIN {dict_cte} p ON p.column_name = 'location' AND p.original_value IS NOT DISTINCT FROM t.pu_location
LEFT JOIN {dict_cte} d ON d.column_name = 'location' AND d.original_value IS NOT DISTINCT FROM t.do_location
LEFT JOIN {dict_cte} y ON y.column_name = 'payment_type' AND y.original_value IS NOT DISTINCT FROM t.payment_type"""


ENCODE_TRIP_CATEGORIES_SQL = DISTINCT_TRIPS_SQL + FRESH_DICTIONARY_SQL + _category_join_sql("dict")


def saved_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "saved_lookup").select(E.ATTRIBUTE, E.VALUE, E.CODE)


def apply_saved_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes from last month's saved dictionary; values it lacks get a missing code."""
    saved = saved_dictionary(spark, data_dir)
    return _category_columns(encode_categories(distinct_trips(spark, data_dir), saved, {},
                                               dedupe=True))


# The saved dictionary with repeated rows counted once and one code per value.
SAVED_DICTIONARY_SQL = """,
saved AS (
  SELECT column_name, original_value, min(imputed_value)::BIGINT AS imputed_value
  FROM (SELECT DISTINCT * FROM saved_lookup) GROUP BY 1, 2)
"""

APPLY_SAVED_LOOKUP_SQL = DISTINCT_TRIPS_SQL + SAVED_DICTIONARY_SQL + _category_join_sql("saved")


def lookup_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values whose code differs between the saved dictionary and a fresh fit, or that one lacks."""
    fresh, _ = E.fit_dictionary(read_raw_trips(spark, data_dir))
    attrs = list(E.TRIP_DICTIONARY_SOURCES)
    saved = (saved_dictionary(spark, data_dir).where(F.col(E.ATTRIBUTE).isin(attrs))
             .groupBy(E.ATTRIBUTE, E.VALUE).agg(F.min(E.CODE).alias("saved_code"))
             .select(F.col(E.ATTRIBUTE).alias("s_attr"), F.col(E.VALUE).alias("s_value"),
                     "saved_code"))
    new = fresh.select(F.col(E.ATTRIBUTE).alias("n_attr"), F.col(E.VALUE).alias("n_value"),
                       F.col(E.CODE).alias("new_code"))
    both = new.join(saved, (F.col("n_attr") == F.col("s_attr"))
                    & F.col("n_value").eqNullSafe(F.col("s_value")), "full")
    present = F.col("n_attr").isNotNull()
    return both.select(
        F.when(present, F.col("n_attr")).otherwise(F.col("s_attr")).alias("attribute"),
        F.when(present, F.col("n_value")).otherwise(F.col("s_value")).alias("original_value"),
        "saved_code", "new_code",
        (~F.coalesce(F.col("saved_code") == F.col("new_code"), F.lit(False))).alias("changed"))


LOOKUP_CODE_DRIFT_SQL = DISTINCT_TRIPS_SQL + FRESH_DICTIONARY_SQL + SAVED_DICTIONARY_SQL + """
SELECT CASE WHEN n.column_name IS NOT NULL THEN n.column_name ELSE s.column_name END AS attribute,
       CASE WHEN n.column_name IS NOT NULL THEN n.original_value ELSE s.original_value END
         AS original_value,
       s.imputed_value AS saved_code, n.imputed_value AS new_code,
       NOT coalesce(s.imputed_value = n.imputed_value, false) AS changed
FROM dict n FULL OUTER JOIN
  (SELECT * FROM saved WHERE column_name IN ('rate_type', 'location', 'payment_type')) s
  ON n.column_name = s.column_name AND n.original_value IS NOT DISTINCT FROM s.original_value"""


def validate_saved_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute: rows, repeated identical rows, codes with several values, values with
    several codes.  A dictionary is safe to reuse when both conflict counts are 0."""
    return validate_dictionary(saved_dictionary(spark, data_dir))


def validate_dictionary(lookup: DataFrame) -> DataFrame:
    copies = lookup.groupBy(E.ATTRIBUTE, E.VALUE, E.CODE).agg(F.count(F.lit(1)).alias("_n"))
    base = copies.groupBy(E.ATTRIBUTE).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"))
    codes = (copies.groupBy(E.ATTRIBUTE, E.CODE).count().where(F.col("count") > 1)
             .groupBy(E.ATTRIBUTE).agg(F.count(F.lit(1)).alias("conflicting_codes")))
    values = (copies.groupBy(E.ATTRIBUTE, E.VALUE).count().where(F.col("count") > 1)
              .groupBy(E.ATTRIBUTE).agg(F.count(F.lit(1)).alias("conflicting_values")))
    out = base.join(codes, E.ATTRIBUTE, "left").join(values, E.ATTRIBUTE, "left")
    return out.select(
        F.col(E.ATTRIBUTE).alias("attribute"), "rows", "repeated_rows",
        F.coalesce("conflicting_codes", F.lit(0)).cast("bigint").alias("conflicting_codes"),
        F.coalesce("conflicting_values", F.lit(0)).cast("bigint").alias("conflicting_values"))


VALIDATE_SAVED_LOOKUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM saved_lookup),
a AS (SELECT column_name, count(*) AS rows FROM saved_lookup GROUP BY 1),
r AS (SELECT column_name, count(*) AS n FROM d GROUP BY 1),
cc AS (SELECT column_name, count(*) AS n FROM
        (SELECT column_name, imputed_value FROM d GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
cv AS (SELECT column_name, count(*) AS n FROM
        (SELECT column_name, original_value FROM d GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT a.column_name AS attribute, a.rows::BIGINT AS rows, (a.rows - r.n)::BIGINT AS repeated_rows,
       coalesce(cc.n, 0)::BIGINT AS conflicting_codes, coalesce(cv.n, 0)::BIGINT AS conflicting_values
FROM a JOIN r USING (column_name) LEFT JOIN cc USING (column_name) LEFT JOIN cv USING (column_name)"""


def location_dictionary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    return E.fit_dictionary(read_raw_trips(spark, data_dir),
                            {"location": E.TRIP_DICTIONARY_SOURCES["location"]})


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location part of the dictionary, loaded once into the database table lookup_table.

    Returns the rows offered to the load; an existing table is left unchanged.
    """
    dictionary, _ = location_dictionary(spark, data_dir)
    rows = dictionary.select(E.ATTRIBUTE, E.VALUE, E.CODE)
    load_table(rows, table_name(spark, data_dir, "lookup_table"))
    return rows


LOCATION_LOOKUP_SQL = DISTINCT_TRIPS_SQL + FRESH_DICTIONARY_SQL + """
SELECT * FROM dict WHERE column_name = 'location'"""


def decode_trip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both ends with a fresh shared dictionary, then decode the codes to addresses.

    Decoding joins codes to the location rows only, so no trip multiplies.
    """
    dictionary, sizes = location_dictionary(spark, data_dir)
    trips = distinct_trips(spark, data_dir)
    coded = E.apply_dictionary(trips, dictionary, "location",
                               CATEGORY_CODE_COLUMNS["location"], rows=sizes["location"])
    coded = coded.select("pu_location_code", "do_location_code")
    return decode_locations(coded, dictionary, sizes["location"])


def decode_locations(coded: DataFrame, dictionary: DataFrame, rows: int | None = None) -> DataFrame:
    """Add ``pu_location_address`` and ``do_location_address`` from the location codes."""
    names, n = dimension_rows(
        dictionary.where(F.col(E.ATTRIBUTE) == "location").select(E.CODE, E.VALUE), rows)
    out = coded
    for end in ("pu", "do"):
        d = names.select(F.col(E.CODE).alias(f"_{end}_code"),
                         F.col(E.VALUE).alias(f"{end}_location_address"))
        out = dimension_join(out, d, f"{end}_location_code", f"_{end}_code", rows=n)
    return out


DECODE_TRIP_LOCATIONS_SQL = DISTINCT_TRIPS_SQL + FRESH_DICTIONARY_SQL + """
SELECT p.imputed_value AS pu_location_code, d.imputed_value AS do_location_code,
       t.pu_location AS pu_location_address, t.do_location AS do_location_address
FROM trips t
LEFT JOIN dict p ON p.column_name = 'location' AND p.original_value IS NOT DISTINCT FROM t.pu_location
LEFT JOIN dict d ON d.column_name = 'location' AND d.original_value IS NOT DISTINCT FROM t.do_location"""


def trips_by_rate_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per rate type, with the code a fresh fit gives the value."""
    counts = distinct_trips(spark, data_dir).groupBy("rate_type").agg(
        F.count(F.lit(1)).alias("trips")).cache()
    numbered, _ = E.number_values(counts, group=None, value="rate_type", code="rate_type_code")
    return numbered.select("rate_type", "rate_type_code", "trips")


TRIPS_BY_RATE_TYPE_SQL = DISTINCT_TRIPS_SQL + """
SELECT rate_type, (row_number() OVER (ORDER BY rate_type ASC NULLS LAST) - 1)::BIGINT AS rate_type_code,
       count(*)::BIGINT AS trips
FROM trips GROUP BY rate_type"""


def unmapped_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing flag and trip-type values outside the fixed mappings, with their trips."""
    trips = distinct_trips(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("store_and_fwd_flag").alias("attribute"),
                 F.col("store_and_fwd_flag").alias("raw_value"),
                 F.col("store_and_fwd_flag").isin(list(E.STORE_AND_FWD_MAPPING)).alias("known")),
        F.struct(F.lit("trip_type").alias("attribute"), F.col("trip_type").alias("raw_value"),
                 F.col("trip_type").isin(list(E.TRIP_TYPE_MAPPING)).alias("known")))
    return (trips.select(F.explode(pairs).alias("_p")).select("_p.*")
            .where(F.col("raw_value").isNotNull() & ~F.col("known"))
            .groupBy("attribute", "raw_value").agg(F.count(F.lit(1)).alias("trips")))


UNMAPPED_CATEGORY_VALUES_SQL = DISTINCT_TRIPS_SQL + """
SELECT 'store_and_fwd_flag' AS attribute, store_and_fwd_flag AS raw_value, count(*)::BIGINT AS trips
FROM trips WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('N', 'Y') GROUP BY 2
UNION ALL
SELECT 'trip_type', trip_type, count(*)::BIGINT FROM trips
WHERE trip_type IS NOT NULL AND trip_type NOT IN ('Street-hail', 'Dispatch') GROUP BY 2"""


def vendor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor values that become one-hot columns, their column position and their trips."""
    counts = (distinct_trips(spark, data_dir).where(F.col("vendor").isNotNull())
              .groupBy("vendor").agg(F.count(F.lit(1)).alias("trips")).cache())
    numbered, _ = E.number_values(counts, group=None, value="vendor", code="position")
    return numbered.select("vendor", F.col("position").cast("int"), "trips")


VENDOR_CATEGORIES_SQL = DISTINCT_TRIPS_SQL + """
SELECT vendor, (row_number() OVER (ORDER BY vendor) - 1)::INTEGER AS position, count(*)::BIGINT AS trips
FROM trips WHERE vendor IS NOT NULL GROUP BY vendor"""


def vendor_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with ``vendor`` replaced by one boolean column per vendor value."""
    return E.one_hot(distinct_trips(spark, data_dir), "vendor")


def cleaned_trips_by_vendor_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of each one-hot vendor column.

    The columns are kept as rows (column, trip), one for each trip with a vendor, so there can be any
    number of them, and values that differ only in case stay apart."""
    trips = distinct_trips(spark, data_dir).where("vendor is not null")
    return trips.groupBy(F.col("vendor").alias("vendor_column")).agg(F.count("*").alias("trips"))


CLEANED_TRIPS_BY_VENDOR_COLUMN_SQL = DISTINCT_TRIPS_SQL + """
SELECT vendor AS vendor_column, count(*)::BIGINT AS trips FROM trips WHERE vendor IS NOT NULL GROUP BY vendor"""


def merge_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agreed spelling for each raw spelling of a place."""
    return E.agreed_spellings(distinct_trips(spark, data_dir))


MERGE_PLACE_SPELLINGS_SQL = DISTINCT_TRIPS_SQL + """,
spellings AS (
  SELECT spelling, lower(trim(regexp_replace(spelling, '\\s+', ' ', 'g'))) AS same, count(*)::BIGINT AS trip_ends
  FROM (SELECT pu_location AS spelling FROM trips UNION ALL SELECT do_location FROM trips)
  WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT spelling, first_value(spelling) OVER (PARTITION BY same ORDER BY trip_ends DESC, spelling) AS place, trip_ends
FROM spellings"""
