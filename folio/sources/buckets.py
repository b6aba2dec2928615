"""Tables kept in buckets by one column, so that joins on it don't shuffle them.

Spark learns how a table is bucketed from its session catalog only. The number of buckets is
therefore kept in a small file beside the table, and each session declares the tables it reads.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from folio import fs

# Tables that can be kept in buckets, by the column that is joined on. It must be (nearly) unique and
# never null: all rows of one value share a bucket, which one task reads.
BUCKET_KEYS = {"staged_files": "document_id"}


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """How many buckets the table at `path` is kept in; None if it isn't."""
    note = f"{path}.buckets"
    return int(fs.read_text(spark, note)) if fs.exists(spark, note) else None


def write_buckets(df: DataFrame, path: str, key: str, buckets: int, partitions: Sequence[str] = ()) -> None:
    """Write `df` as Parquet in buckets by `key`; one file for each bucket and value of `partitions`.

    Use as many buckets as the session has shuffle partitions, or more: with fewer, Spark may
    shuffle the table again to use all tasks.
    """
    spark, name = df.sparkSession, f"writing_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.option("path", fs.qualified(spark, path)).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # only its declaration: the files have a place of their own
    fs.put_if_absent(spark, f"{path}.buckets", str(buckets))


def read_buckets(
    spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int, partitions: Sequence[str] = ()
) -> DataFrame:
    """The table at `path`, declared to the session with its buckets."""
    place = fs.qualified(spark, path)
    name = f"bucketed_{hashlib.md5(place.encode()).hexdigest()}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        quoted = place.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {parts} "
            f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{quoted}'"
        )
        if partitions:
            spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*schema.names)
