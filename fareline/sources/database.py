"""Loading result tables into a database, create-once by default.

A sink is chosen by session settings, so the same job runs against a real database on a
cluster and against files in tests:

* ``spark.fareline.database.url`` (with optional ``.user``, ``.password``, ``.driver``):
  Spark's JDBC writer, one connection per partition, ``batchsize`` rows per round trip;
* ``spark.fareline.database.catalog``: a database of the session catalog (``saveAsTable``);
* otherwise a folder of Parquet tables beside the checkpoint folders, which later sessions find.

The default mode ``ignore`` creates and fills a table only when it does not exist yet; an
existing table is left untouched.  A JDBC load is not atomic across partitions: a failed first
load can leave a partial table that ``ignore`` then keeps, so recover with ``overwrite``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fareline.session import storage_dir
from fareline.sources.files import fs_path, is_complete, path_exists


@dataclass
class TableSink:
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    catalog_database: str | None = None
    folder: str | None = None
    batch_size: int = 10_000
    # Most concurrent JDBC connections while loading (Spark coalesces to this many tasks).
    max_connections: int | None = None

    def load(self, df: DataFrame, table: str, mode: str = "ignore") -> None:
        """Create and fill ``table`` from ``df`` (``mode`` as in ``DataFrameWriter``)."""
        if self.url:
            props = dict(self.properties)
            props.setdefault("batchsize", str(self.batch_size))
            if self.max_connections:
                props.setdefault("numPartitions", str(self.max_connections))
            # Quote the name so that the database keeps its case.
            df.write.jdbc(self.url, f'"{table}"', mode=mode, properties=props)
        elif self.catalog_database:
            df.write.mode(mode).saveAsTable(f"`{self.catalog_database}`.`{table}`")
        elif self.folder:
            spark, path = df.sparkSession, self.table_path(table)
            if mode == "ignore" and path_exists(spark, path) and not is_complete(spark, path):
                # An interrupted load: set it aside and fill the table.
                fs, started = fs_path(spark, path)
                fs.rename(started, fs_path(spark, f"{path}.incomplete-{uuid.uuid4().hex[:12]}")[1])
            df.write.mode(mode).parquet(path)
        else:
            raise ValueError("the sink names no database, catalog or folder")

    def table_path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.url:
            return spark.read.jdbc(self.url, f'"{table}"', properties=dict(self.properties))
        if self.catalog_database:
            return spark.table(f"`{self.catalog_database}`.`{table}`")
        return spark.read.parquet(self.table_path(table))


def session_sink(spark: SparkSession) -> TableSink:
    """The sink the session's settings name (see the module description)."""
    conf = spark.conf
    url = conf.get("spark.fareline.database.url", None)
    if url:
        props = {k: conf.get(f"spark.fareline.database.{k}", None)
                 for k in ("user", "password", "driver")}
        return TableSink(url=url, properties={k: v for k, v in props.items() if v})
    catalog = conf.get("spark.fareline.database.catalog", None)
    if catalog:
        return TableSink(catalog_database=catalog)
    return TableSink(folder=f"{storage_dir(spark)}/database")


def load_table(df: DataFrame, table: str, sink: TableSink | None = None,
               mode: str = "ignore") -> None:
    """Create and fill ``table`` once; a later run leaves an existing table untouched."""
    (sink or session_sink(df.sparkSession)).load(df, table, mode)


def load_parquet_table(spark: SparkSession, path: str, table: str,
                       sink: TableSink | None = None, mode: str = "ignore") -> DataFrame:
    """Read a whole Parquet table and load it into ``table``; returns what was offered."""
    df = spark.read.parquet(path)
    load_table(df, table, sink, mode)
    return df
