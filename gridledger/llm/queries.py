"""The operators applied to a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import (bpe, chat, conversations, decontaminate, quality_model, quality_rules, sharding, simhash, substrings,
                            suffixes, token_counts, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return decontaminate.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint as hex digits and the least doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the words that stay."""
    found = substrings.remove_repeats(_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["first"])
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2(spaced, 256).alias("kept_sha256"))


def earlier_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in strings of 100 bytes that also start earlier, and a digest of the bytes that stay."""
    found = suffixes.remove_earlier_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["first"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and whether they exceed a context of 2,048."""
    found = token_counts.token_counts(_table(spark, folder, "documents"))
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and the verdict of the quality rules."""
    return quality_rules.apply_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    found = sharding.assign_shards(_table(spark, folder, "documents"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Each conversation of a table of turns, formatted, with digests of what the formatted text gives back."""
    found = chat.format_chats(chat.gather_turns(turns)).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _digests(lines: DataFrame) -> DataFrame:
    """(conv_id, digest) of each conversation's lines (conv_id, step, line), joined by line breaks and hashed as they pass."""
    def run(batches):
        at, held = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if held is None or key != at:
                    if held is not None:
                        done.append((at, held.hexdigest()))
                    at, held = key, sha256(line.encode())
                else:
                    held.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.column("conv_id").type), pa.array([d for _, d in done], pa.string())],
                                             ["conv_id", "digest"])
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], batch.column("conv_id").type), pa.array([held.hexdigest()])], ["conv_id", "digest"])

    kind = lines.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line").mapInArrow(
        run, f"conv_id {kind}, digest string")


def conversation_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``conv_ids`` (conv_id), its repairs, and a digest of the repaired turns."""
    reports, repaired = conversations.repair_conversations(turns)
    digests = _digests(repaired.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line")))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conv_ids.select("conv_id").distinct().join(reports, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def _held_out(parts: int, part: int):
    """Whether a document is kept from learning, by the checksum of its id; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def learning_labels(spark: SparkSession, folder: str, parts: int, part: int) -> DataFrame:
    """The labels of all documents but the held-out ones."""
    return _table(spark, folder, "labels").where(~_held_out(parts, part))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learnt from two thirds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    network = quality_model.fit(docs, learning_labels(spark, folder, 3, 1))
    return quality_model.score(docs, network).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity with its nearest labelled examples, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    index = toxicity.fit(docs, learning_labels(spark, folder, 5, 0))
    return toxicity.score(docs, index).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
