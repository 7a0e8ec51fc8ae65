"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step before it
kept; its result is written to the shared folder as Parquet and read again, so that a
lost executor costs no more than the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.decontamination import drop_leaks
from reelstats.llm.packing import pack_documents
from reelstats.llm.queries import END, TARGET, tokenizer_path
from reelstats.llm.repeats import cut_repeats
from reelstats.llm.resampling import resample
from reelstats.llm.simhash import keep_one
from reelstats.session import job_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that do not read like those labelled good and not toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return resample(docs, labels, TARGET).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one(docs, shingle=3, radius=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave passages that several documents share only in the first of them."""
    cut = cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the tokens of all documents into sequences of 4096."""
    return pack_documents(docs, tokenizer_path(), END)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    folder = job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
