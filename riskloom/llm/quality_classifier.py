"""Text quality classifier: logistic regression on hashed word n-grams, trained by FTRL-proximal.

Training rows are dealt into shards. Each shard gets online updates in a task of its
own, and the shards' weights are averaged. The model is one array of
``n_weights`` numbers; a score is its sparse dot product with a text's features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from riskloom.llm.tables import id_and_bytes

N_WEIGHTS = 1 << 18
SCALE = 10.0
#: Runs of letters, of digits, and of other marks, over UTF-8 bytes.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")


def features(text: bytes, n_weights: int = N_WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words and word pairs with their counts, scaled to length ``SCALE``.

    All pairs of a word with itself share one feature, which marks stuttering text.
    """
    words = WORD.findall(text)
    single = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    pairs = np.where(single[:-1] == single[1:], 1, (single[:-1] * 1_000_003 + single[1:]) >> 7)
    found, counts = np.unique(np.concatenate([single, pairs]) % (n_weights - 1) + 1, return_counts=True)
    values = np.sqrt(counts)  # a long run of one word must not drown the others
    return np.append(found, 0), np.append(values * (SCALE / max(1.0, np.sqrt((values ** 2).sum()))), 1.0)


def train_ftrl(texts: Iterable[bytes], labels: Iterable[int], *, n_weights: int = N_WEIGHTS,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4, epochs: int = 3) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader updates; weight 0 is the bias."""
    z, n = np.zeros(n_weights), np.zeros(n_weights)

    def weights(at):
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = [(*features(text, n_weights), label) for text, label in zip(texts, labels)]
    for at, values, label in rows * epochs:
        w = weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
        n[at] += gradient ** 2
    return weights(slice(None))


def train_classifier(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", max_rows: int = 10_000, shards: int = 4) -> np.ndarray:
    """Fit on at most about ``max_rows`` labelled documents, chosen by a hash of the id.

    Rows without a text or a label are left out. Without any training row all
    weights are 0, and every text scores one half.
    """
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")).where(
        "doc_id is not null and label is not null")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = id_and_bytes(docs, id_col, text_col).join(chosen, "doc_id").withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(shards)))

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        w = train_ftrl((text.as_py() for text in table.column("text")), table.column("label").to_pylist())
        return pa.table({"weights": [w.astype("<f4").tobytes()], "n": [table.num_rows]})

    fitted = rows.groupBy("shard").applyInArrow(train, "weights binary, n long").collect()  # one row a shard
    if not fitted:
        return np.zeros(N_WEIGHTS, np.float32)
    return np.average([np.frombuffer(row.weights, "<f4") for row in fitted], axis=0,
                      weights=[row.n for row in fitted]).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The probability that each whole text is good: ``doc_id`` and ``score``.

    Null and empty texts score by the bias alone. Repeated rows score alike; other
    columns are ignored.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column(1)):
                at, values = features(text.as_py(), len(w))
                sums[i] = w[at] @ values
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))],
                                             names=["doc_id", "score"])

    return rows.mapInArrow(score, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def is_held_out(id_col: Column, folds: int = 5) -> Column:
    """Every fifth document by a checksum of its id is kept for evaluation."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == 0
