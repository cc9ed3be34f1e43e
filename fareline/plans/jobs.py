"""The four batch jobs, composed from the operators, and the named queries built on them.

* :func:`clean_trips`  -- raw trips to deduplicated, absolute, imputed, feature-enriched and
  encoded trips, plus the encoding lookup that decodes them;
* :func:`coordinates_for` -- coordinates for the trip addresses (cache, then geocoder log);
  :func:`refresh_geo_cache` fills the cache from a live geocoder;
* :func:`integrate`    -- cleaned trips with decoded addresses and both ends' coordinates;
* :func:`trip_report`  -- the dashboard's numbers as result tables.

:func:`cleaned_outputs` stores the cleaning job's two outputs once per input; the integration
job and the report read them from there, as the original task chain reads the cleaned file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import encoding as E
from fareline.operators import geocoding as G
from fareline.operators import reports as R
from fareline.operators.cleaning import drop_duplicate_rows
from fareline.operators.joins import dimension_join, dimension_rows
from fareline.operators.trips import add_features, clean_measures, with_times
from fareline.plans.common import DISTINCT_TRIPS_SQL, distinct_trips, table, table_name
from fareline.plans.encoding import FRESH_DICTIONARY_SQL, decode_locations
from fareline.session import storage_dir
from fareline.sources.database import TableSink, load_parquet_table as load_parquet
from fareline.sources.database import load_table, session_sink
from fareline.sources.files import is_complete, materialize_once, source_key, write_outputs
from fareline.sources.versions import Version, publish
from fareline.sources.trips import RAW_TRIP_SCHEMA, ingest_trips, normalized_names, read_trips

# Database tables that the integration job fills unless it is given others.
TRIPS_TABLE = "M4_green_taxis_11_2017"
LOOKUP_TABLE = "lookup_table"

CLEANED_OUTPUTS = ["trips", "lookup"]


# ---------------------------------------------------------------------------------------------
# Jobs


def clean_trips(raw: DataFrame, vendors: list[str] | None = None,
                dictionary: DataFrame | None = None, sizes: dict | None = None,
                deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """The cleaning job.  Returns ``(cleaned, lookup)``; both are lazy.

    Steps, in order: whole-row deduplication (the one shuffle of trips), absolute values of
    every double, imputed passenger count and extra, drop of the unused surcharge, typed times,
    boroughs, weekend flag, week of month, duration, one-hot vendor columns, the fixed flag
    code, the rate, location and payment codes (broadcast joins on a checked-size dictionary)
    and the trip-type code.  The dictionary is fitted over the input unless one is given.
    Pass ``deduplicated=True`` when ``raw`` already holds distinct rows.
    """
    if dictionary is None:
        # The vendor vocabulary (for the one-hot columns) is fitted in the same pass.
        dictionary, sizes = E.fit_dictionary(raw, {**E.TRIP_DICTIONARY_SOURCES,
                                                   "vendor": ("vendor",)})
        cats = vendors if vendors is not None else E.dictionary_values(
            dictionary, sizes, "vendor")
        dictionary = dictionary.where(F.col(E.ATTRIBUTE) != "vendor")
    else:
        cats = vendors if vendors is not None else E.category_values(raw, "vendor")
    distinct = raw if deduplicated else drop_duplicate_rows(raw)
    features = add_features(clean_measures(distinct))
    cleaned = E.encode_trips(features, dictionary, cats, sizes)
    lookup = E.lookup_table(raw.sparkSession, dictionary)
    if sizes:
        fixed = len(E.STORE_AND_FWD_MAPPING) + len(E.TRIP_TYPE_MAPPING)
        rows = fixed + sum(n for a, n in sizes.items() if a in E.TRIP_DICTIONARY_SOURCES)
        lookup = small_output(lookup, rows)
    return cleaned, lookup


def write_cleaned(cleaned: DataFrame, lookup: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write the cleaned trips and the lookup side by side (``<folder>/trips``, ``/lookup``)."""
    write_outputs({"trips": cleaned, "lookup": lookup}, folder, fmt)


def small_output(lookup: DataFrame, rows: int | None = None,
                 max_rows: int = 1_000_000) -> DataFrame:
    """One partition for a lookup of at most ``max_rows`` rows (one file, one task)."""
    n = lookup.count() if rows is None else rows
    return lookup.coalesce(1) if n <= max_rows else lookup


def clean_once(spark: SparkSession, raw_path: str, folder: str, fmt: str = "parquet",
               input_format: str = "parquet", schema: T.StructType = RAW_TRIP_SCHEMA
               ) -> dict[str, DataFrame]:
    """Restartable cleaning of one raw trip file or folder into ``folder``.

    Reuses ``folder`` when its trips and lookup are both complete, else rebuilds both.  The raw
    input may be Parquet or CSV (``input_format``) following ``schema``; the outputs are
    written as ``fmt``.
    """
    def build():
        raw = read_trips(spark, raw_path, fmt=input_format, schema=schema)
        cleaned, lookup = clean_trips(raw)
        return {"trips": cleaned, "lookup": lookup}
    return materialize_once(spark, folder, CLEANED_OUTPUTS, build, fmt)


def coordinates_for(trips: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Coordinates for every address the trips may carry (see ``address_coordinates``)."""
    return G.address_coordinates(trips, cache, replies)


def log_geocoder_replies(spark: SparkSession, trips: DataFrame, cache: DataFrame, provider, log_path: str,
                         max_attempts: int = G.MAX_ATTEMPTS, partitions: int | None = None,
                         backoff_seconds: float = 0.0) -> DataFrame:
    """Ask ``provider`` for the known addresses that ``cache`` lacks, and return the log as written.

    A complete log under ``log_path`` is returned as it is, so a restart asks nobody twice."""
    return materialize_once(spark, log_path, ["replies"], lambda: {"replies": G.fetch_replies(
        G.cache_misses(G.known_addresses(trips), cache), provider, max_attempts, partitions, backoff_seconds)})["replies"]


def refresh_geo_cache(spark: SparkSession, trips: DataFrame, cache: DataFrame,
                      provider, log_path: str, cache_path: str,
                      max_attempts: int = G.MAX_ATTEMPTS, partitions: int | None = None,
                      backoff_seconds: float = 0.0) -> DataFrame:
    """Geocode the known addresses the cache lacks with a live ``provider`` and save the result.

    Only places without coordinates are sent.  Each refresh that asks stores its requests once,
    the first as ``<log_path>/replies`` and later ones as ``<log_path>/<number>/replies``, and
    reads them back, so later steps never repeat a request.  The cache is saved as ``<cache_path>/<logs merged>/cache`` and the next refresh
    starts from the newest one: it asks for new places and again for those without a hit, and
    for nothing when all are known.

    The job is restartable: outputs are committed by renaming a staging folder, and replies
    that no saved cache has merged yet are merged instead of asked for again.
    """
    log_path, cache_path = log_path.rstrip("/"), cache_path.rstrip("/")

    def log(number: int) -> str:
        return f"{log_path}/{number:06d}" if number else log_path

    logged = 0
    while is_complete(spark, f"{log(logged)}/replies"):
        logged += 1
    merged = next((n for n in range(logged, -1, -1)
                   if is_complete(spark, f"{cache_path}/{n:06d}/cache")), None)
    if merged is not None:
        saved = spark.read.parquet(f"{cache_path}/{merged:06d}/cache")
        cache = saved.unionByName(cache.select(saved.columns).join(saved, "city", "left_anti"))
    misses = G.cache_misses(G.known_addresses(trips), cache).select("city", "query").cache()
    pending = [spark.read.parquet(f"{log(n)}/replies") for n in range(merged or 0, logged)]
    unasked = misses
    for replies in pending:
        unasked = unasked.join(replies, "query", "left_anti")
    if not logged or not unasked.isEmpty():
        pending.append(materialize_once(spark, log(logged), ["replies"], lambda: {
            "replies": G.fetch_replies(unasked, provider, max_attempts, partitions,
                                       backoff_seconds)})["replies"])
        logged += 1
    if merged == logged:
        return cache
    replies = reduce(DataFrame.unionByName, pending)
    return materialize_once(spark, f"{cache_path}/{logged:06d}", ["cache"], lambda: {
        "cache": G.merge_cache(cache, misses, replies)})["cache"]


def integrate(cleaned: DataFrame, lookup: DataFrame, coords: DataFrame) -> DataFrame:
    """Cleaned trips with decoded ``*_location_address`` and both ends' coordinates.

    Location codes are decoded through the location rows of the lookup only, so no trip
    multiplies; both dimensions are broadcast after a size check (salted joins beyond it).
    """
    locations = lookup.where(F.col(E.ATTRIBUTE) == "location")
    decoded = decode_locations(cleaned.withColumnsRenamed(
        {"pu_location": "pu_location_code", "do_location": "do_location_code"}), locations)
    decoded = decoded.withColumnsRenamed(
        {"pu_location_code": "pu_location", "do_location_code": "do_location"})
    dim, n = dimension_rows(coords.select("city", "longitude", "latitude"))
    out = decoded
    for end in ("do", "pu"):
        d = dim.select(F.col("city").alias(f"_{end}_city"),
                       F.col("longitude").alias(f"{end}_longitude"),
                       F.col("latitude").alias(f"{end}_latitude"))
        out = dimension_join(out, d, f"{end}_location_address", f"_{end}_city", rows=n)
    return out.select(*[F.col(f"`{c}`") for c in cleaned.columns],
                      "do_location_address", "pu_location_address", "do_longitude",
                      "do_latitude", "pu_longitude", "pu_latitude")


def integrate_and_load(integrated: DataFrame, lookup: DataFrame, sink: TableSink | None = None,
                       full_lookup: bool = False, trips_table: str = TRIPS_TABLE,
                       lookup_table: str = LOOKUP_TABLE) -> None:
    """Load the integrated trips and the lookup (location rows unless ``full_lookup``) once.

    Codes belong to one fit, so give each month's trips and lookup tables of their own.
    """
    rows = lookup if full_lookup else lookup.where(F.col(E.ATTRIBUTE) == "location")
    load_table(integrated, trips_table, sink)
    load_table(rows, lookup_table, sink)


def trip_report(cleaned: DataFrame, exclude_boroughs: list[str] | None = None
                ) -> dict[str, DataFrame]:
    """The dashboard's numbers over cleaned trips, one small table each.

    All sections come from one pass: a grouping-sets aggregate by drop-off borough, by drop-off
    day, by passenger count and overall (one scan, one shuffle of partial aggregates).  The
    small result is cached and each section is a slice of it.
    """
    rows = cleaned.select(
        F.col("drop_off_neighborhood").alias("drop_off_borough"),
        F.dayofmonth("lpep_dropoff_datetime").alias("day"),
        R.imputed_passengers().alias("passenger_count"),
        R.abs_tip().alias("tip"))
    keys = ["drop_off_borough", "day", "passenger_count"]
    stats = rows.groupingSets([["drop_off_borough"], ["day"], ["passenger_count"], []],
                              *keys).agg(
        F.grouping_id(*keys).alias("_set"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(F.col("tip") > 0, F.lit(False))).alias("tipped"),
        F.avg("tip").alias("avg_tip"),
        F.avg("passenger_count").alias("mean_passengers")).cache()
    # grouping_id has a 1 bit for every key a row is aggregated over.
    overall = stats.where(F.col("_set") == 7)
    by_borough = stats.where(F.col("_set") == 3)
    by_day = stats.where((F.col("_set") == 5) & F.col("day").isNotNull())
    by_passengers = stats.where((F.col("_set") == 6) & (F.col("passenger_count") < 7)
                                & (F.col("tipped") > 0))
    borough_tips = by_borough.select("drop_off_borough", "avg_tip")
    if exclude_boroughs:
        borough_tips = R.exclude_groups(borough_tips, "drop_off_borough", exclude_boroughs)
    return {
        "trip_count": overall.select("trips"),
        "global_means": overall.select("mean_passengers", F.col("avg_tip").alias("mean_tip")),
        "top_dropoff_borough": R.order_by_key(
            R.top_groups(by_borough.select("drop_off_borough", "trips")), "drop_off_borough"),
        "tip_rate_by_passengers": R.order_by_key(by_passengers.select(
            "passenger_count",
            (F.lit(100.0) * F.col("tipped") / F.col("trips")).alias("tip_rate")),
            "passenger_count"),
        "avg_tip_by_borough": R.order_by_key(borough_tips, "drop_off_borough"),
        "avg_tip_by_day": R.order_by_key(by_day.select("day", "avg_tip"), "day"),
    }


def trip_report_table(report: dict[str, DataFrame]) -> DataFrame:
    """The report as one long table ``(section, key, value)``."""
    def s(c):
        return F.col(c).cast("string")

    def v(c):
        return F.col(c).cast("double")

    parts = [
        report["trip_count"].select(F.lit("trips").alias("section"),
                                    F.lit(None).cast("string").alias("key"), v("trips").alias("value")),
        report["global_means"].select(F.lit("mean_passengers").alias("section"),
                                      F.lit(None).cast("string").alias("key"),
                                      v("mean_passengers").alias("value")),
        report["global_means"].select(F.lit("mean_tip").alias("section"),
                                      F.lit(None).cast("string").alias("key"),
                                      v("mean_tip").alias("value")),
        report["top_dropoff_borough"].select(F.lit("top_dropoff_borough").alias("section"),
                                             s("drop_off_borough").alias("key"),
                                             v("trips").alias("value")),
        report["tip_rate_by_passengers"].select(F.lit("tip_rate_by_passengers").alias("section"),
                                                s("passenger_count").alias("key"),
                                                v("tip_rate").alias("value")),
        report["avg_tip_by_borough"].select(F.lit("avg_tip_by_borough").alias("section"),
                                            s("drop_off_borough").alias("key"),
                                            v("avg_tip").alias("value")),
        report["avg_tip_by_day"].select(F.lit("avg_tip_by_day").alias("section"),
                                        s("day").alias("key"), v("avg_tip").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Named queries over a data folder


def ingest_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row typed: declared schema, normalised names, NaN as missing, parsed times."""
    return ingest_trips(table(spark, data_dir, "green_trips"))


def _typed_raw_sql(source: str) -> str:
    return f"""
SELECT vendor, strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
  strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
  store_and_fwd_flag, rate_type, pu_location, do_location,
  passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
FROM {source}"""


INGEST_RAW_TRIPS_SQL = DISTINCT_TRIPS_SQL.replace(
    "SELECT DISTINCT vendor", "SELECT vendor") + _typed_raw_sql("trips")


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw record, values unchanged (times stay text)."""
    return distinct_trips(spark, data_dir)


DEDUP_TRIPS_SQL = DISTINCT_TRIPS_SQL + "SELECT * FROM trips"


def clean_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with absolute doubles, imputed passengers and extra, typed times and
    no surcharge column."""
    return clean_measures(distinct_trips(spark, data_dir))


CLEAN_TRIP_MEASURES_SQL = DISTINCT_TRIPS_SQL + """
SELECT vendor, pickup_ts AS lpep_pickup_datetime, dropoff_ts AS lpep_dropoff_datetime,
  store_and_fwd_flag, rate_type, pu_location, do_location,
  coalesce(abs(passenger_count), 1.0)::DOUBLE AS passenger_count, abs(trip_distance) AS trip_distance,
  abs(fare_amount) AS fare_amount, coalesce(abs(extra), 0.0)::DOUBLE AS extra, abs(mta_tax) AS mta_tax,
  abs(tip_amount) AS tip_amount, abs(tolls_amount) AS tolls_amount, abs(ehail_fee) AS ehail_fee,
  abs(improvement_surcharge) AS improvement_surcharge, abs(total_amount) AS total_amount,
  payment_type, trip_type
FROM timed"""


def derive_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs, weekend flag, week of month and duration of each distinct trip."""
    feats = add_features(with_times(distinct_trips(spark, data_dir)))
    return feats.select("lpep_pickup_datetime", "lpep_dropoff_datetime", "pick_up_neighborhood",
                        "drop_off_neighborhood", "weekend", "week_number", "date_range")


DERIVE_TRIP_FEATURES_SQL = DISTINCT_TRIPS_SQL + """
SELECT pickup_ts AS lpep_pickup_datetime, dropoff_ts AS lpep_dropoff_datetime,
  split_part(pu_location, ',', 1) AS pick_up_neighborhood,
  split_part(do_location, ',', 1) AS drop_off_neighborhood,
  coalesce(isodow(pickup_ts) >= 6, false) AS weekend,
  ceil(day(pickup_ts) / 7.0)::INTEGER AS week_number,
  date_diff('second', pickup_ts, dropoff_ts)::DOUBLE AS date_range
FROM timed"""


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered column name beside its normalised name; fails on a collision.

    Only the file's schema is read.
    """
    raw_names = table(spark, data_dir, "green_trips").columns
    norm = normalized_names(raw_names)
    return E.literal_rows(spark, [(i + 1, r, n) for i, (r, n) in enumerate(zip(raw_names, norm))],
                          {"position": "int", "raw_name": "string", "normalized_name": "string"})


NORMALIZE_COLUMN_NAMES_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name AS raw_name,
       replace(lower(column_name), ' ', '_') AS normalized_name
FROM information_schema.columns WHERE table_name = 'green_trips'"""


def cleaned_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The cleaning job's stored outputs for a data folder, built once per input.

    The trips and the lookup are written together into one folder keyed by the input's path,
    size and modification time; a later call finds both complete and computes nothing, and an
    interrupted build is redone as a whole.
    """
    path = f"{data_dir.rstrip('/')}/green_trips.parquet"
    folder = f"{storage_dir(spark)}/cleaned-{source_key(spark, path)}"

    def build():
        distinct = distinct_trips(spark, data_dir)
        cleaned, lookup = clean_trips(distinct, deduplicated=True)
        return {"trips": cleaned, "lookup": lookup}
    return materialize_once(spark, folder, CLEANED_OUTPUTS, build)


def clean_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning job; trips and lookup are stored side by side, the trips returned."""
    return cleaned_outputs(spark, data_dir)["trips"]


def build_trip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job's encoding dictionary (fixed flag rows plus fitted attributes), stored
    beside the cleaned trips that it decodes."""
    return cleaned_outputs(spark, data_dir)["lookup"]


BUILD_TRIP_LOOKUP_SQL = DISTINCT_TRIPS_SQL + FRESH_DICTIONARY_SQL + """
SELECT * FROM dict
UNION ALL SELECT * FROM (VALUES ('store_and_fwd_flag', 'N', 0::BIGINT),
  ('store_and_fwd_flag', 'Y', 1::BIGINT), ('ordered_through_phone_or_app', 'Street-hail', 0::BIGINT),
  ('ordered_through_phone_or_app', 'Dispatch', 1::BIGINT)) v(column_name, original_value, imputed_value)"""


def materialize_cleaned_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restartable cleaning: skipped when the stored trips and lookup are both complete."""
    return cleaned_outputs(spark, data_dir)["trips"]


def export_csv(spark: SparkSession, cleaned: DataFrame, lookup: DataFrame, folder: str) -> Version:
    """Cleaned trips and lookup as CSV with a header, in place of an earlier export to ``folder``.

    Readers get the folders of the current export from ``current_version``; nothing of an earlier one
    is among them."""
    return publish(spark, folder, {"trips": cleaned, "lookup": lookup}, fmt="csv")


def _exported(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Export the cleaned trips and the lookup, and read both back."""
    outputs = cleaned_outputs(spark, data_dir)
    key = source_key(spark, f"{data_dir.rstrip('/')}/green_trips.parquet")
    export = export_csv(spark, outputs["trips"], outputs["lookup"], f"{storage_dir(spark)}/cleaned-csv-{key}")
    return tuple(export.read(spark, name, outputs[name].schema) for name in ("trips", "lookup"))


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips and lookup as CSV in place of the last export; returns the trips read back."""
    return _exported(spark, data_dir)[0]


def decode_trips(cleaned: DataFrame, lookup: DataFrame, vendors: dict[str, str]) -> DataFrame:
    """The texts that cleaned trips were encoded from, with their times, passengers and tip.

    ``vendors`` has the column of each vendor value.  A raw text outside the fixed mappings has no
    code, so it comes back as missing.
    """
    out = cleaned
    for attribute, columns in {**{a: {c: c for c in cs} for a, cs in E.TRIP_DICTIONARY_SOURCES.items()},
                               "store_and_fwd_flag": {"store_and_fwd_flag": "store_and_fwd_flag"},
                               "ordered_through_phone_or_app": {"ordered_through_phone_or_app": "trip_type"}}.items():
        codes = lookup.where(F.col(E.ATTRIBUTE) == attribute).select(
            F.col(E.CODE).alias("_code"), F.col(E.VALUE).alias("_text"))
        codes, n = dimension_rows(codes)
        for source, target in columns.items():
            out = dimension_join(out, codes, source, "_code", rows=n).drop(source).withColumnRenamed("_text", target)
    vendor = F.coalesce(*[F.when(F.col(f"`{name}`"), F.lit(value)) for value, name in vendors.items()], F.lit(None).cast("string"))
    return out.withColumn("vendor", vendor).select(
        "vendor", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "rate_type", "pu_location",
        "do_location", "passenger_count", "tip_amount", "payment_type", "trip_type")


def restore_trips_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned trips and lookup as CSV over the last export, read both back and decode them."""
    trips, lookup = _exported(spark, data_dir)
    vendors = E.category_values(distinct_trips(spark, data_dir), "vendor")
    return decode_trips(trips, lookup, E.column_names(vendors))


RESTORE_TRIPS_FROM_CSV_SQL = DISTINCT_TRIPS_SQL + """
SELECT vendor, pickup_ts AS lpep_pickup_datetime, dropoff_ts AS lpep_dropoff_datetime,
  CASE WHEN store_and_fwd_flag IN ('N', 'Y') THEN store_and_fwd_flag END AS store_and_fwd_flag,
  rate_type, pu_location, do_location, coalesce(abs(passenger_count), 1.0)::DOUBLE AS passenger_count,
  abs(tip_amount) AS tip_amount, payment_type,
  CASE WHEN trip_type IN ('Street-hail', 'Dispatch') THEN trip_type END AS trip_type
FROM timed"""


def _integrated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    outputs = cleaned_outputs(spark, data_dir)
    # The lookup lists every place of the trips, so they need no scan of their own here.
    places = outputs["lookup"].where(F.col(E.ATTRIBUTE) == "location").select(
        *[F.col(E.VALUE).alias(c) for c in G.TRIP_ADDRESS_COLUMNS])
    coords = coordinates_for(places, table(spark, data_dir, "geo_cache"),
                             table(spark, data_dir, "geocoder_replies"))
    return integrate(outputs["trips"], outputs["lookup"], coords), outputs["lookup"]


def integrate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with addresses and coordinates; loads trips and location lookup once."""
    integrated, lookup = _integrated(spark, data_dir)
    sink, name = session_sink(spark), table_name(spark, data_dir, TRIPS_TABLE)
    integrate_and_load(integrated, lookup, sink, trips_table=name,
                       lookup_table=table_name(spark, data_dir, LOOKUP_TABLE))
    return sink.read(spark, name)


def load_integrated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and fill the integrated-trips table once; returns the table as stored."""
    integrated, _ = _integrated(spark, data_dir)
    sink, name = session_sink(spark), table_name(spark, data_dir, TRIPS_TABLE)
    load_table(integrated, name, sink)
    return sink.read(spark, name)


def load_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole raw trip table into a database table of its own once."""
    sink, name = session_sink(spark), table_name(spark, data_dir, "green_trips")
    load_parquet(spark, f"{data_dir.rstrip('/')}/green_trips.parquet", name, sink)
    return sink.read(spark, name)


def trip_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's numbers over the stored cleaned trips, as one long table."""
    return trip_report_table(trip_report(cleaned_outputs(spark, data_dir)["trips"]))
