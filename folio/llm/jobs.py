"""The text operators applied to the tables of a corpus folder.

Each job takes (spark, tables_dir) and returns a DataFrame over its whole table. The folder holds
documents, benchmark, labels, embeddings and pages as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.contamination import find_contamination
from folio.llm.embeddings import embedding_groups
from folio.llm.html_text import extract_text
from folio.llm.mixing import listed_groups, mix_sources
from folio.llm.periodic import collapsed, periodic_runs
from folio.llm.pieces import decode, encode
from folio.llm.pii import pseudonymise
from folio.llm.quality import in_fold, quality_score, train_quality
from folio.llm.search import best_documents
from folio.llm.simhash import simhash_groups
from folio.llm.tokens import token_counts

TOKENIZER = "piece_bpe_32k.model"
# A text is taken as good from this score on.
GOOD_SCORE = 0.7

# The mixture: curated sources get more than their size would give them, the open web the rest.
DOMAINS = {"reference": ["src1", "src2", "src3", "src4"], "books": ["src5", "src6", "src7"]}
MIX_WEIGHTS = {
    "domain": {"reference": 0.3, "books": 0.2, "web": 0.5},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
# Part of all tokens that the mixture holds.
MIX_SHARE = 0.6


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pii_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms: `spark.folio.pii.key`, or a fixed one for trial runs."""
    return spark.conf.get("spark.folio.pii.key", "trial-key")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with those longer than a 4,096 token context marked."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all web pages."""
    return extract_text(table(spark, tables_dir, "pages"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93, and which one to keep."""
    return embedding_groups(table(spark, tables_dir, "embeddings"), 0.93)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_contamination(
        table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "hit_spans",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    return simhash_groups(table(spark, tables_dir, "documents"), words_per_shingle=4, distance=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned without the fold marked as held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_fold(F.col("doc_id"))
    model = train_quality(docs.filter(~held_out), labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonymise(table(spark, tables_dir, "documents"), pii_key(spark))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to the target weights of their domains and languages."""
    return mixture(table(spark, tables_dir, "documents")).select("doc_id", "lang", "source", "epoch")


def repeating_documents(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, with digests of all its runs and of its text without them."""
    found = periodic_runs(docs.select("doc_id", "text"))
    # The longest run; of equal ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")
    )))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(""))
    top = F.col("longest")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-top["before"]).alias("start"),
        top["length"].alias("length"), (-top["shorter"]).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(collapsed(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = table(spark, tables_dir, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def searched_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), 50)


def mixture(docs: DataFrame, epochs: int = 4) -> DataFrame:
    levels = {
        "domain": listed_groups(F.col("source"), DOMAINS, "web"), "lang": F.col("lang"), "source": F.col("source"),
    }
    return mix_sources(docs, levels, MIX_WEIGHTS, MIX_SHARE, epochs)
