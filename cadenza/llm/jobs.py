"""Runs of the operators over the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import alignment, byte_dedup, contamination, language, lexical_search, line_dedup, packing, quality, simhash, token_counts, token_files, toxicity, warc
from cadenza.session import new_run_dir
from cadenza.sources import read_table


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, each piece with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents over 3-word shingles, and the groups linked within 3 bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.where(~held_out))
    found = language.predict_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item's 5-word shingles, with the item and the share."""
    return contamination.find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier place already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeats(docs)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), keep=["doc_id"])


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the rules of its language and source."""
    return quality.apply_quality_rules(read_table(spark, data_dir, "documents"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids in compressed blocks, reads them back and gives each document's checksum."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path)
    found = token_files.read_token_files(spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/frequencies"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads every capture back through the index."""
    path = new_run_dir(spark, "web_archive")
    directory = warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_captures(directory, path, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model trained on two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    found = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a SentencePiece model cut every document, and which of their tokens go together."""
    found = alignment.align_tokenizers(read_table(spark, data_dir, "documents"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that start earlier too."""
    found = byte_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
