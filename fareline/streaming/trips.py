"""Structured Streaming over a trip feed.

Trip files land in a folder (or a single file is replayed); each micro-batch is conformed like a
batch read.  Deduplication keeps a key of every distinct row in the state store (RocksDB, on local
disk of the executors and checkpointed to the shared folder), because a copy may arrive any time
later: no watermark can bound it without dropping valid repeats.  Every query writes
through a checkpoint, so a stopped query resumes where it left off without losing or repeating
rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import encoding as E
from fareline.operators import reports as R
from fareline.operators.cleaning import row_hashes
from fareline.operators.trips import add_features, clean_measures
from fareline.functions.columns import address_borough
from fareline.session import stream_settings
from fareline.sources.files import fs_path, is_complete
from fareline.sources.trips import DROPOFF, RAW_TRIP_SCHEMA, conform, nan_to_null, wallclock


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A folder is streamed as is; a single file is turned into a glob matching only itself."""
    fs, p = fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_trip_stream(spark: SparkSession, path: str, schema: T.StructType = RAW_TRIP_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet trip files under ``path`` with the declared schema, NaN as NULL."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_to_null(conform(reader.parquet(stream_source_path(spark, path)), schema))


def distinct_stream(stream: DataFrame, event_time: str | None = None,
                    max_delay: str | None = None) -> DataFrame:
    """Each distinct trip row once, whenever its copies arrive (state: 128 bits of each row).

    By default the state keeps the key of every distinct row, so copies may arrive at any
    distance.  With ``event_time`` (a timestamp column) and ``max_delay`` (such as
    ``"3 days"``), state older than the watermark is dropped, and so is every row that arrives
    later than the delay, even the first copy of its trip; use this only when the feed
    guarantees the bound.
    """
    hashes = row_hashes(stream)
    keyed, key = stream.withColumns(hashes), list(hashes)
    if event_time is None:
        return keyed.dropDuplicates(key).drop(*key)
    # Watermarks need a zoned timestamp; it is derived from the wall-clock time, so it does not
    # change which rows are equal, and is dropped again afterwards.
    clock = wallclock(F.col(event_time), stream.schema[event_time].dataType)
    marked = keyed.withColumn("_event_time", clock.cast("timestamp"))
    return (marked.withWatermark("_event_time", max_delay).dropDuplicatesWithinWatermark(key)
            .drop("_event_time", *key))


def _dropoff_day(stream: DataFrame) -> Column:
    return F.dayofmonth(wallclock(F.col(DROPOFF), stream.schema[DROPOFF].dataType))


def avg_tip_by_day(stream: DataFrame) -> DataFrame:
    """Running mean tip per drop-off day over distinct trips."""
    d = distinct_stream(stream)
    day = _dropoff_day(d)
    return d.where(day.isNotNull()).groupBy(day.alias("day")).agg(
        F.avg(R.abs_tip()).alias("avg_tip"))


def tip_rate_by_passengers(stream: DataFrame, max_passengers: float = 7.0) -> DataFrame:
    """Running share of tipped distinct trips per passenger count below ``max_passengers``."""
    d = distinct_stream(stream)
    p = R.imputed_passengers()
    counts = d.where(p < max_passengers).groupBy(p.alias("passenger_count")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(R.abs_tip() > 0, F.lit(False))).alias("tipped"))
    return counts.where(F.col("tipped") > 0).select(
        "passenger_count", (F.lit(100.0) * F.col("tipped") / F.col("trips")).alias("tip_rate"))


def trip_count_by_dropoff_borough(stream: DataFrame) -> DataFrame:
    """Running count of distinct trips per drop-off borough."""
    d = distinct_stream(stream)
    return d.groupBy(address_borough("do_location").alias("drop_off_borough")).agg(
        F.count(F.lit(1)).alias("trips"))


def clean_stream(stream: DataFrame, dictionary: DataFrame, sizes: dict | None,
                 vendors: list[str]) -> DataFrame:
    """Distinct trips cleaned and encoded as the batch job does, with a fixed dictionary and
    vendor list (values unknown to them get NULL codes / no indicator)."""
    features = add_features(clean_measures(distinct_stream(stream)))
    return E.encode_trips(features, dictionary, vendors, sizes)


def append_to_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    fmt: str = "parquet"):
    """Append the stream's rows to a file table (exactly once through the checkpoint)."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_settings(stream.sparkSession):
        return writer.start()


def keep_current(result: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep a running aggregate's complete result in a file table.

    Every attempt at a micro-batch writes the complete result into a new folder
    ``<path>/batch=<id>-<attempt>``, so a batch that Spark replays after a failure runs again
    whatever the first attempt left, no row is counted twice and no earlier output is removed;
    :func:`read_current` reads the newest committed attempt of the last batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{path.rstrip('/')}/batch={batch_id}-{uuid.uuid4().hex[:12]}")

    writer = (result.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with stream_settings(result.sparkSession):
        return writer.start()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed result that :func:`keep_current` wrote under ``path``."""
    fs, root = fs_path(spark, path)
    batches = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            folder = f"{path.rstrip('/')}/{name}"
            if is_complete(spark, folder):
                number = int(name.removeprefix("batch=").split("-")[0])
                batches.append((number, status.getModificationTime(), folder))
    if not batches:
        raise FileNotFoundError(f"no committed result under {path}")
    return spark.read.parquet(max(batches)[2])


def run_until_caught_up(start: Callable[[], object]) -> None:
    """Start a streaming query (built with an available-now trigger) and wait for it."""
    query = start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
