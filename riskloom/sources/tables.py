"""Readers for the landed tables.

Each table is one Parquet dataset under a data folder. Reads name only the
columns a job needs, so the scan's ``ReadSchema`` stays narrow, and filters
applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_TXNS = "card_txns"
TXN_MESSAGES = "txn_messages"
OFFLINE_MESSAGES = "offline_messages"
MERCHANTS = "merchants"
BORROWERS = "borrowers"
FEATURE_ROWS = "feature_rows"
DEFAULT_EVENTS = "default_events"
SCORE_LOG = "score_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` limits the scan to those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df
