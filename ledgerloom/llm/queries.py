"""The corpus operations over a folder of tables, at production settings.

Each function reads ``<folder>/<table>.parquet`` whole and returns compact
rows: ids, counts, and digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import new_state_dir
from ledgerloom.sources.tables import read_parquet_table

from . import (decontamination, language_id, line_dedup, mixing, near_duplicates, piece_tokens, repeated_passages,
               secret_scan, sharding, vector_search, warc)
from .storage import staged

SHARDS = 24


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its coverage."""
    return decontamination.benchmark_overlaps(read_parquet_table(spark, folder, "documents"),
                                              read_parquet_table(spark, folder, "benchmark")).drop("document")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the known formats and all spans."""
    documents = read_parquet_table(spark, folder, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.fit_random_strings(documents))
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    known = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts[:-1], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), counts[-1])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed from each document because an earlier one has them."""
    kept = line_dedup.remove_repeated_lines(read_parquet_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, and whether it is kept."""
    return near_duplicates.near_duplicate_components(read_parquet_table(spark, folder, "documents")).drop("text_hash", "group")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.top_products(read_parquet_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage."""
    kept = repeated_passages.remove_repeated_passages(read_parquet_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's target."""
    documents = read_parquet_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("words"))
    return mixing.mix_sources(staged(documents, "word-counts"), F.col("words")).select("row.doc_id", "size", "source_size", "target", "taken")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in a global shuffle."""
    text = F.coalesce("text", F.lit(""))
    rows = read_parquet_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffled_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_parquet_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.fit_languages(documents.where(~F.coalesce("held_out", F.lit(False))))
    return documents.select("doc_id", "held_out", language_id.language_of(spark, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    path = new_state_dir(spark, "archives")
    warc.write_archives(read_parquet_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path)

    def page(urn: str):
        return F.expr(f"try_cast(regexp_extract({urn}, '{warc.PAGE_URN}(-?[0-9]+)', 1) as long)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of each document, and the text they decode to. The
    environment variable TOKENIZER_DIR names the folder of the model."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokens.encode_texts(read_parquet_table(spark, folder, "documents"), model_file)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(piece_tokens.decoded(encoded, "ids", model_file), 256).alias("decoded_sha256"))
