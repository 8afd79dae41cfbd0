"""Preparing a training corpus: documents in, shuffled shards out.

``STAGES`` names the steps in order. Each takes (spark, documents, folder) and
returns a DataFrame that is written and read again before the next step. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, language_id, mixing, near_duplicates, sharding
from ledgerloom.llm.storage import staged
from ledgerloom.sources.tables import read_parquet_table

SHARDS = 24


def identify_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language; label those without a label."""
    model = language_id.fit_languages(documents)
    found = documents.select(F.struct("*").alias("row"), language_id.language_of(spark, model).alias("found"))
    lang = F.coalesce("row.lang", "found.lang")
    return found.where("found.lang <> 'und'").select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Documents without
    ``doc_id`` are not judged and stay; of rows that repeat id and text one stays."""
    found = near_duplicates.near_duplicate_components(documents).where("kept and doc_id is not null")
    kept = found.groupBy("doc_id", F.coalesce("group", "text_hash")).agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash")
    rows = documents.where("doc_id is not null").select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    judged = rows.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return judged.select("row.*").unionByName(documents.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.benchmark_overlaps(documents, read_parquet_table(spark, folder, "benchmark"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    return rows.join(staged(leaks.select("document").distinct(), "leaks"), "document", "left_anti").select("row.*")


def mix_to_targets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut documents so that each source has its target weight."""
    return mixing.mixed_documents(documents)


def assign_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents and say which shard and slot each goes to."""
    return sharding.shuffled_shards(documents, SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_to_targets),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    documents = read_parquet_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
