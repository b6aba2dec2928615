"""Reading the sync's tables with their declared schemas.

A table set is a folder holding one Parquet dataset per table, named
`<table>.parquet`. Staging and state tables may be absent on a first run;
they then read as empty (and can be created empty). Catalog and source
tables must exist.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import fs
from folio.schemas import CREATABLE, PARTITIONS, REQUIRED, TABLES
from folio.sources.buckets import BUCKET_KEYS, bucket_count, read_buckets


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of the set, with its declared schema; creatable tables read empty if absent.

    A table published in buckets is read by them.
    """
    p = table_path(location, name)
    if not fs.exists(spark, p):
        if name in CREATABLE:
            return empty(spark, name)
        raise FileNotFoundError(f"required table {name} is missing at {p}")
    if name in BUCKET_KEYS and (buckets := bucket_count(spark, p)):
        return read_buckets(spark, p, TABLES[name], BUCKET_KEYS[name], buckets, PARTITIONS.get(name, ()))
    return spark.read.schema(TABLES[name]).parquet(p)


def read_tables(spark: SparkSession, location: str, names: list[str] | None = None
                ) -> dict[str, DataFrame]:
    return {n: read_table(spark, location, n) for n in (names or list(TABLES))}


SCANNED = (
    "staged_files", "staged_folders", "sync_state", "accounts", "catalog_documents",
    "catalog_folders",
)


def state_scan(spark: SparkSession, location: str, create_in: str | None = None
               ) -> DataFrame:
    """Open the staging, state and catalog tables and report what was found.

    One row per table: table_name, present, row_count. A missing staging or
    state table is created empty with its schema under `create_in` (default:
    the table folder itself) and reported with present = false. A missing
    catalog table is an error.
    """
    parts = []
    for name in SCANNED:
        present = fs.exists(spark, table_path(location, name))
        if present:
            df = spark.read.schema(TABLES[name]).parquet(table_path(location, name))
        elif name in CREATABLE:
            target = table_path(create_in or location, name)
            if not fs.exists(spark, target):
                empty(spark, name).write.mode("errorifexists").parquet(target)
            df = spark.read.schema(TABLES[name]).parquet(target)
        else:
            raise FileNotFoundError(f"catalog table {name} is missing under {location}")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(present).alias("present"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...]
            ) -> tuple[DataFrame, DataFrame]:
    """Apply a declared schema to raw rows.

    Returns (valid, quarantine). Each column is cast with try_cast; a value
    that does not fit its type, a missing required value or a malformed
    record sends the row to quarantine with the reason, all other rows pass
    unchanged.
    """
    present = set(df.columns)
    casts: dict[str, Column] = {}
    problems: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            raw = F.col(f.name)
            if df.schema[f.name].dataType == f.dataType:
                typed = raw
            else:
                typed = raw.try_cast(f.dataType)
                problems.append(
                    F.when(raw.isNotNull() & typed.isNull(), F.lit(f"{f.name}: not a {f.dataType.simpleString()}"))
                )
        else:
            typed = F.lit(None).cast(f.dataType)
        casts[f.name] = typed
        if f.name in required:
            problems.append(F.when(typed.isNull(), F.lit(f"{f.name}: missing")))
    if "_corrupt_record" in present:
        problems.append(F.when(F.col("_corrupt_record").isNotNull(), F.lit("malformed record")))
    reason = F.concat_ws("; ", F.array_compact(F.array(*problems))) if problems else F.lit("")
    typed_df = df.select(*[casts[f.name].alias(f.name) for f in schema.fields],
                         reason.alias("_reason"))
    valid = typed_df.filter(F.col("_reason") == "").drop("_reason")
    quarantine = typed_df.filter(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
    return valid, quarantine


def _parquet_listing(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    schema, required = TABLES["source_nodes"], REQUIRED["source_nodes"]
    try:  # the columns of all files together
        return conform(spark.read.option("mergeSchema", "true").parquet(path), schema, required)
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE" not in str(e):
            raise
    # Some files differ in a column's type: read those of each layout by themselves.
    layouts: dict[str, list[str]] = {}
    for file in spark.read.parquet(path).inputFiles():
        layouts.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    parts = [conform(spark.read.parquet(*files), schema, required) for files in layouts.values()]
    return tuple(reduce(DataFrame.unionByName, side) for side in zip(*parts))


def listing_scan(spark: SparkSession, path: str, fmt: str = "parquet"
                 ) -> tuple[DataFrame, DataFrame]:
    """Read a listing capture with the declared schema, no inference.

    Parquet files are conformed by the types each one is stored with, so a file that lacks a
    column or holds another type changes no other file's rows. JSON and CSV are read
    permissively with the malformed text kept aside. Returns (rows, quarantine).
    """
    schema = TABLES["source_nodes"]
    if fmt == "parquet":
        return _parquet_listing(spark, path)
    else:
        text_schema = T.StructType(
            [T.StructField(f.name, T.StringType(), True) for f in schema.fields]
            + [T.StructField("_corrupt_record", T.StringType(), True)]
        )
        reader = spark.read.schema(text_schema).option("mode", "PERMISSIVE").option(
            "columnNameOfCorruptRecord", "_corrupt_record"
        )
        raw = reader.option("header", "true").csv(path) if fmt == "csv" else reader.json(path)
    return conform(raw, schema, REQUIRED["source_nodes"])
