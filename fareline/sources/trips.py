"""Reading raw trip records and the side tables with declared schemas.

A trip feed is delivered as Parquet or CSV.  Column names may arrive with blanks and capitals
(``PU Location``); they are normalised by lower-casing and turning each blank into ``_``.  The
declared schema fixes the type of every known column; unknown columns pass through under their
normalised names.  No reader infers types from the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.sources.files import read_csv

# Columns of the green-taxi trip feed, by normalised name, with their declared types.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("vendor", T.StringType()),
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("rate_type", T.StringType()),
    T.StructField("pu_location", T.StringType()),
    T.StructField("do_location", T.StringType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("trip_type", T.StringType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
TIME_COLUMNS = (PICKUP, DROPOFF)

# Wall-clock text format of the feed's pickup and drop-off times.
WALLCLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text tokens that a CSV delivery uses for a missing value.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

GEO_CACHE_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

GEOCODER_REPLIES_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("original_value", T.StringType()),
    T.StructField("imputed_value", T.LongType()),
])


def normalize_name(name: str) -> str:
    """Lower-case a column name and turn every blank into an underscore; nothing else changes."""
    return name.lower().replace(" ", "_")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalise a header, failing when two names collide afterwards."""
    names = list(names)
    result = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, result):
        if norm in seen:
            raise ValueError(
                f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return result


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name (one projection, no data movement)."""
    return df.toDF(*normalized_names(df.columns))


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the given (default: all double/float) columns.

    The feed's only missing-value marker is NULL; NaN would otherwise group apart from NULL,
    average to NaN and compare greater than any number.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = set(columns) if columns is not None else {
        n for n, t in fields.items() if isinstance(t, (T.DoubleType, T.FloatType))}
    return df.select(*[
        F.when(~F.isnan(F.col(f"`{n}`")), F.col(f"`{n}`")).alias(n) if n in targets
        else F.col(f"`{n}`")
        for n in df.columns])


def conform(df: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA, partial: bool = False) -> DataFrame:
    """Normalise names, then cast every declared column to its declared type.

    Columns missing from the input are an error unless ``partial``; undeclared columns pass through
    unchanged.  A value that its column's type cannot hold fails the job (under ANSI mode).
    """
    df = normalize_columns(df)
    declared = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in declared if n not in df.columns]
    if missing and not partial:
        raise ValueError(f"input lacks declared columns {missing}; pass the schema it follows")
    current = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        F.col(f"`{n}`").cast(declared[n]).alias(n)
        if n in declared and current[n] != declared[n] else F.col(f"`{n}`")
        for n in df.columns])


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType = RAW_TRIP_SCHEMA,
               null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Read raw trips with the declared schema, normalised names and NaN as NULL.

    Parquet carries its own column names and types in the footer, so nothing is inferred; the
    declared types are enforced with a cast.  CSV is read as text with its header, the missing
    tokens become NULL, and the declared columns are cast (a bad number fails under ANSI mode).
    """
    if fmt == "parquet":
        # Files of one folder may differ in columns; what a file lacks is missing in its rows.
        df = spark.read.option("mergeSchema", True).parquet(path)
    elif fmt == "csv":
        df = read_csv(spark, path)
        tokens = list(null_tokens)
        df = df.select(*[
            F.when(~F.col(f"`{n}`").isin(tokens), F.col(f"`{n}`")).alias(n)
            for n in df.columns])
    else:
        raise ValueError(f"unsupported trip format {fmt!r}")
    return nan_to_null(conform(df, schema))


def read_layouts(spark: SparkSession, paths: Iterable[str], fmt: str = "parquet",
                 schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Raw trips from files or folders that differ in layout: names, order and types of columns.

    Each path is read by itself and conformed; all rows are put together by column name.  Declared
    columns come first, in the schema's order, then others in order of name.  A declared column that
    no path has is missing in all rows.
    """
    frames = [nan_to_null(conform(
        spark.read.option("mergeSchema", True).parquet(p) if fmt == "parquet" else read_csv(spark, p), schema, partial=True))
        for p in paths]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    declared = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.select(*declared, *[F.col(f"`{n}`") for n in sorted(set(rows.columns) - set(schema.names))])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``green_trips`` table of a data folder, conformed and with NaN as NULL."""
    return read_trips(spark, f"{data_dir.rstrip('/')}/green_trips.parquet")


def wallclock(col: Column | str, data_type: T.DataType | None = None,
              fmt: str = WALLCLOCK_FORMAT) -> Column:
    """Parse wall-clock text into ``timestamp_ntz``; a non-missing text that does not parse fails.

    A column that already holds ``timestamp_ntz`` values is returned unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, T.TimestampNTZType):
        return c
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable trip time: "), c))
                  ).otherwise(parsed)


def parse_times(df: DataFrame, columns: Iterable[str] = TIME_COLUMNS,
                fmt: str = WALLCLOCK_FORMAT) -> DataFrame:
    """Replace the given time columns by parsed ``timestamp_ntz`` values, in place."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = set(columns)
    return df.select(*[
        wallclock(F.col(f"`{n}`"), types[n], fmt).alias(n) if n in cols else F.col(f"`{n}`")
        for n in df.columns])


def ingest_trips(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: normalised names, declared types, NaN as NULL, parsed times."""
    return parse_times(nan_to_null(conform(raw)))
