"""One job per corpus operator: each reads whole tables below ``root`` and returns the full result.

Columns that identify content (checksums, digests, lengths) are derived here from the
operators' real outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.decontamination import benchmark_leaks
from reelstats.llm.divergence import source_divergence
from reelstats.llm.exact_copies import lower_ascii, mark_copies, text_digest
from reelstats.llm.main_text import main_text
from reelstats.llm.merkle import prove_rows, row_digest
from reelstats.llm.packing import pack_documents
from reelstats.llm.repeats import repeated_passages
from reelstats.llm.resampling import resample
from reelstats.llm.sharding import assign_shards
from reelstats.llm.simhash import near_duplicates
from reelstats.llm.top_k import top_matches
from reelstats.llm.url_rules import judge_urls
from reelstats.llm.warc import read_pages, write_pages
from reelstats.session import job_folder

#: Tokenizer file, in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END = "word_bpe_49k.json", 2
#: Labelled documents that training text should resemble.
TARGET = "quality = 1 and toxic = 0"
#: Host, path and verdict of the site rules.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def leaked_tests(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, verbatim or edited, with the alignment score."""
    return benchmark_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = pack_documents(_read(spark, root, "documents"), tokenizer_path(), END)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = main_text(_read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_read(spark, root, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector."""
    return top_matches(_read(spark, root, "embeddings"), "vec_id % 100 = 0")


def document_weights(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like good text, and whether it is kept."""
    return resample(_read(spark, root, "documents").select("doc_id", "text"), _read(spark, root, "labels"), TARGET).drop("text")


def passages_in_several_places(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that stand in several places, each time they occur."""
    return repeated_passages(_read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record reads after a round trip through WARC archives."""
    archives = write_pages(_read(spark, root, "pages"), job_folder(spark, "warc"))
    return read_pages(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 16 shards, and its shard if there were 17."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(_read(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", F.concat("rule_host", "rule_path").alias("rule"), "verdict")


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays of its text, and how many copies there are."""
    digests = _read(spark, root, "documents").select("doc_id", text_digest("text").alias("digest")).checkpoint()
    return mark_copies(digests, "doc_id", "digest").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document checked against the dataset's Merkle root, some of them after their text was altered.

    A fifth of the documents, picked by their ids, are checked with their text in lower case.
    """
    docs = _read(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = row_digest(*fields)
    found = F.when(altered, row_digest(*fields[:-1], lower_ascii(F.col("text")))).otherwise(leaf)
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), found.alias("found"))
    return prove_rows(rows, "doc_id", "source", "leaf", "found", job_folder(spark, "manifest")).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.col("siblings").cast("binary"), 256).alias("proof_sha256"),
        "folded_root", "verified")


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words, and which terms set each apart."""
    return source_divergence(_read(spark, root, "documents"))
