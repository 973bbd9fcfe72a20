"""From crawled documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.exact_dedup import exact_duplicates
from riskloom.llm.jaccard_join import near_duplicates
from riskloom.llm.jobs import good_documents, tokenizer_path
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import quality_verdicts
from riskloom.llm.secrets import mask_secrets
from riskloom.llm.tables import read_documents, stored


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key``: their id or, where that is null, a negative number made from the text."""
    made = F.xxhash64("lang", "text").bitwiseOR(F.lit(-2**63))
    return docs.withColumn("row_key", F.coalesce("doc_id", made))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not among the dropped ones (a column ``doc_id``)."""
    dropped = stored(dropped.select(F.col("doc_id").alias("dropped_key")).distinct(), "dropped_documents")
    return keyed.join(dropped, keyed["row_key"] == dropped["dropped_key"], "left_anti").drop("row_key")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text statistics or read unlike good texts of their language."""
    keyed = _keyed(docs)
    return _without(keyed, quality_verdicts(keyed, good_documents(spark, sf_dir), id_col="row_key").where("not kept"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the newest document."""
    keyed = _keyed(docs)
    # Copies without an id share their key, so one of them is taken first.
    keyed = keyed.where("doc_id is not null").unionByName(keyed.where("doc_id is null").dropDuplicates(["row_key"]))
    return _without(keyed, exact_duplicates(keyed, id_col="row_key").where("not kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    keyed = _keyed(docs)
    return _without(keyed, near_duplicates(keyed, id_col="row_key").where("doc_id != component_id"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens; the rest of each text stays."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near duplicates", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
