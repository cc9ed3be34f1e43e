"""File outputs: CSV export, completeness markers and build-once materialisation.

A Spark writer commits a folder by writing ``_SUCCESS`` last, so a folder without it is an
interrupted write.  Paths go through Hadoop's file-system API, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
WALLCLOCK_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Rows of a CSV file at most.  One task reads a whole file, so its size must not grow with the table.
CSV_FILE_ROWS = 250_000
#: Tasks, at most, that sum up the files of a folder.
LISTING_TASKS = 1_000


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV folder with a header; a missing value is an empty field, text with commas, quotes or line
    breaks is quoted with doubled quotes, blanks at its ends stay, wall-clock times keep the feed's
    format.  :func:`read_csv` gives every value back, from files of :data:`CSV_FILE_ROWS` rows at most.  An existing ``path`` is an error unless another
    ``mode`` is asked for."""
    (df.write.mode(mode).option("maxRecordsPerFile", CSV_FILE_ROWS).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", WALLCLOCK_WRITE_FORMAT).csv(path))


def write_outputs(outputs: Mapping[str, DataFrame], folder: str, fmt: str = "parquet") -> None:
    """Write each named output to ``<folder>/<name>``; an existing output is an error, so
    nothing already stored is ever replaced."""
    for name, df in outputs.items():
        target = f"{folder.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(df, target)
        else:
            df.write.format(fmt).save(target)


def source_key(spark: SparkSession, path: str) -> str:
    """A short key naming ``path`` and the size and modification time of every file below it, so
    that outputs derived from it are rebuilt when the input changes, in whatever subfolder.

    The files of a folder are listed and summed up by Spark, since there may be millions."""
    fs, p = fs_path(spark, path)
    status = fs.getFileStatus(p)
    if status.isFile():
        state = (status.getLen(), status.getModificationTime())
    else:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        state = tuple(files.select("path", "length", "modificationTime").coalesce(LISTING_TASKS).agg(
            F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))).first())
    return hashlib.sha1(repr((path.rstrip("/"), *state)).encode()).hexdigest()[:16]


def materialize_once(spark: SparkSession, folder: str, names: list[str],
                     build: Callable[[], Mapping[str, DataFrame]], fmt: str = "parquet"
                     ) -> dict[str, DataFrame]:
    """Return the outputs ``names`` under ``folder``, building them only if needed.

    When every output has its completion marker nothing is computed.  Otherwise all of them are
    built into a fresh staging folder beside ``folder`` and the staging folder is renamed to
    ``folder`` in one step, so readers see both outputs or neither: a crash between two writes
    leaves only an unused staging folder, and the next run builds again.  If ``folder`` exists
    without complete outputs, they are moved into it one by one, and what an interrupted attempt
    left under their names is set aside beside them.
    """
    folder = folder.rstrip("/")

    def complete(base: str) -> bool:
        return all(is_complete(spark, f"{base}/{n}") for n in names)

    target = folder
    if not complete(folder):
        outputs = build()
        missing = set(names) - set(outputs)
        if missing:
            raise ValueError(f"build produced no {sorted(missing)}")
        staging = f"{folder}.staging-{uuid.uuid4().hex[:12]}"
        write_outputs({n: outputs[n] for n in names}, staging, fmt)
        fs, dst = fs_path(spark, folder)
        parent = dst.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        _, src = fs_path(spark, staging)
        if not fs.exists(dst):
            fs.rename(src, dst)
        elif not complete(folder):
            for name in names:
                part = fs_path(spark, f"{folder}/{name}")[1]
                if fs.exists(part):
                    fs.rename(part, fs_path(spark, f"{folder}/{name}.incomplete-{uuid.uuid4().hex[:12]}")[1])
                fs.rename(fs_path(spark, f"{staging}/{name}")[1], part)
        target = folder if complete(folder) else staging
    return {n: read_output(spark, f"{target}/{n}", fmt) for n in names}


def read_csv(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header, as text or with the types of ``schema``.

    A line break may stand in a quoted field, so a file cannot be split: one task reads each."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (reader.option("header", True).option("escape", '"').option("multiLine", True)
            .option("timestampNTZFormat", WALLCLOCK_WRITE_FORMAT).csv(list(paths)))


def read_output(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read an output written by :func:`write_outputs` (without ``schema``, CSV columns come back as text)."""
    if fmt == "csv":
        return read_csv(spark, path, schema=schema)
    return spark.read.format(fmt).load(path)
