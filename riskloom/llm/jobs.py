"""One function per job of (spark, data_dir), returning its report over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.byte_bpe import decode_documents, encode_documents
from riskloom.llm.exact_dedup import exact_duplicates
from riskloom.llm.jaccard_join import near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import STATISTICS, quality_verdicts
from riskloom.llm.quality_classifier import is_held_out, score_quality, train_classifier
from riskloom.llm.repeated_spans import remove_repeated_spans
from riskloom.llm.secrets import BASE_RULES, find_secrets
from riskloom.llm.tables import read_documents
from riskloom.llm.token_counts import document_token_counts
from riskloom.sources.tables import read_table

#: Up to so many ids (some tens of MB) are sent to every executor.
BROADCAST_IDS = 1_000_000


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that were labelled as good, as reference texts."""
    good = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where("quality = 1").select("doc_id")
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)  # else the texts would be shuffled
    return read_documents(spark, data_dir).join(good, "doc_id", "left_semi")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    verdicts = quality_verdicts(read_documents(spark, data_dir), good_documents(spark, data_dir))
    return verdicts.select("doc_id", *STATISTICS, "base_failed", "kept", "perplexity")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a classifier that never saw the held-out fifth."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    weights = train_classifier(docs, labels.where(~is_held_out(labels["doc_id"])))
    return score_quality(docs, weights).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return document_token_counts(read_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document whose four-word shingles overlap by 85 % or more."""
    return near_duplicates(read_documents(spark, data_dir), words_each=4, percent=85)


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stay."""
    return exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_documents(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, a checksum of the basic kinds' spans, all spans."""
    docs = read_documents(spark, data_dir)
    base = [rule.kind for rule in BASE_RULES]
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, base)), F.col("kind")), F.lit(0))
    order = F.when(rank == 0, F.lit(len(base) + 1)).otherwise(rank)
    spans = (find_secrets(docs)
             .groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("rank"), "kind", "end"))).alias("spans")))

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")

    basic = F.filter("spans", lambda s: s["rank"] <= len(base))
    return (docs.select("doc_id").join(spans, "doc_id", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))
            .select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
                    F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")))
