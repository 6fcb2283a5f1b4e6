"""A corpus prepared for language-model training: filtered, deduplicated, decontaminated and encoded.

STAGES lists (name, function); each function takes (spark, docs, folder of
tables) and returns the documents it keeps with their columns, the last one with
their token ids and decoded text as well.  ``run`` writes what each stage returns
to the shared checkpoint folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import bpe, decontaminate, quality_model, simhash, substrings
from gridledger.llm.queries import learning_labels
from gridledger.session import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network holds for good at least as likely as not."""
    network = quality_model.fit(docs, learning_labels(spark, folder, 3, 1))
    return quality_model.score(docs, network).where("score >= 0.5").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, size=3, radius=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share; n_chars follows the text."""
    kept = substrings.remove_repeats(docs, size=35)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode_and_decode(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    held, docs = None, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        done = Scratch(stage(spark, docs, folder), name.replace(" ", "-"))
        if held is not None:
            held.drop()
        held, docs = done, done.rows
    return docs
