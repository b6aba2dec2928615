"""From raw documents to a training corpus, in stages that are each written before the next reads.

Run `run(spark, tables_dir)` on a folder with documents, labels and benchmark as Parquet. The stages
drop low quality text, keep one document of each group of near duplicates, drop documents with
benchmark passages, replace personal data by pseudonyms, and draw sources to their target weights.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.contamination import find_contamination
from folio.llm.jobs import GOOD_SCORE, mixture, pii_key, table
from folio.llm.pii import pseudonymise
from folio.llm.quality import in_fold, quality_score, train_quality
from folio.llm.simhash import simhash_groups
from folio.llm.tables import as_rows, with_rows
from folio.session import checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes as good."""
    raw, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    trained_on = ~in_fold(F.col("doc_id"))
    model = train_quality(raw.filter(trained_on), labels.filter(trained_on))
    return docs.filter(quality_score(docs["text"], model) >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Exactly one row of each group of near duplicates, the one with the smallest id.

    Rows without an id are grouped like all others; one of them is kept only if no row of its group
    has an id. Of rows that share the smallest id, one is kept.
    """
    # Ids can be null or repeated, so each row gets a key, written so that later reads agree on it.
    folder = f"{checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash_groups(rows, "__row", words_per_shingle=4, distance=4).withColumnRenamed("doc_id", "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")
    ids = rows.select("__row", "doc_id")
    kept = groups.select("__row", "component_id").join(ids, "__row").groupBy("component_id").agg(first)
    return rows.join(kept.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without notable benchmark passages; those without a text have none."""
    found = find_contamination(docs.select(as_rows(docs), "text"), table(spark, tables_dir, "benchmark"))
    return with_rows(found.filter("NOT contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data, and n_chars as the length of the new text."""
    made = pseudonymise(docs.select(as_rows(docs, "text", "n_chars"), "text"), pii_key(spark))
    return with_rows(made, "text", F.length("text").cast("long").alias("n_chars")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn to the target weights, none of them twice."""
    return mixture(docs, epochs=1)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; the result of each is kept in a new checkpoint folder."""
    docs = table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
