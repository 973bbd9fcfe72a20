"""Documents as (id, UTF-8 bytes) rows, and intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.session import fresh_path
from riskloom.sources.tables import read_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` (UTF-8 bytes, empty for a null text) and no others."""
    return docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in shared storage and read it back.

    This cuts the lineage, so a lost executor costs one re-read, and it gives
    later joins the table's real size to choose their strategy by. Nothing needs the
    shuffle files of the write afterwards, so they are removed at once.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
