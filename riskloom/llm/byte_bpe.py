"""Byte-level BPE encoding and decoding, with long texts encoded in parallel pieces.

A text longer than ``chunk_chars`` is dealt out as overlapping chunks. Each chunk
is split into pre-tokens from its own start. Splitting depends only on what
follows a boundary, so once two neighbouring scans share a boundary they agree
from there on: the text is cut at the first shared boundary of each overlap and
the pieces between cuts are encoded on their own. Where an overlap has no shared
boundary (one very long run of letters), the two chunks stay one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, functions as F, types as T

from riskloom.llm.tables import id_and_bytes

#: How the public rank files split a text into pre-tokens.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str, pattern: str):
    """The encoding of a rank file, loaded once per Python process."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _cut_places(text: str, pattern: regex.Pattern) -> list[int]:
    """Starts of pre-tokens that follow a character other than white space.

    White space before a cut would make the piece's last run of it look like the
    end of a text, where it is split differently.
    """
    return [m.start() for m in pattern.finditer(text)
            if m.start() and not text[m.start() - 1].isspace()]


def _pieces_of_long_texts(rows: DataFrame, pattern: str, chunk_chars: int,
                          overlap: int) -> DataFrame:
    """Rows (row, doc_id, piece, text): the long texts cut where chunks agree."""
    chunk_schema = T.StructType([
        T.StructField("row", T.LongType()), rows.schema["doc_id"],
        T.StructField("chunk", T.IntegerType()), T.StructField("text", T.StringType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py().decode("utf-8", "replace")
                starts = range(0, len(text), chunk_chars)
                same = pa.array(np.zeros(len(starts), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1).take(same), batch.column(1).slice(i, 1).take(same),
                     pa.array(range(len(starts)), pa.int32()),
                     pa.array([text[at:at + chunk_chars + overlap] for at in starts], pa.string())],
                    names=chunk_schema.names)

    scanned_schema = T.StructType([*chunk_schema, T.StructField("head", T.ArrayType(T.IntegerType())),
                                   T.StructField("tail", T.ArrayType(T.IntegerType()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        compiled = regex.compile(pattern)
        for batch in batches:
            head, tail = [], []
            for text in batch.column(3).to_pylist():
                cuts = _cut_places(text, compiled)
                head.append([at for at in cuts if at < overlap])
                tail.append([at - chunk_chars for at in cuts if at >= chunk_chars])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(head, pa.list_(pa.int32())),
                 pa.array(tail, pa.list_(pa.int32()))], names=scanned_schema.names)

    chunks = (rows.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text")
              .mapInArrow(deal, chunk_schema).repartition("row", "chunk"))
    in_text = Window.partitionBy("row").orderBy("chunk")
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    own = F.substring("text", 1, chunk_chars)
    halves = F.array(
        F.struct((F.col("piece") - F.col("cut").isNotNull().cast("int")).alias("piece"),
                 F.lit(0).alias("half"),
                 F.when(F.col("cut").isNull(), F.lit("")).otherwise(own.substr(F.lit(1), F.col("cut")))
                 .alias("text")),
        F.struct("piece", F.lit(1).alias("half"),
                 F.when(F.col("cut").isNull(), own)
                 .otherwise(own.substr(F.col("cut") + 1, F.lit(chunk_chars))).alias("text")))
    return (chunks.mapInArrow(scan, scanned_schema)
            .withColumn("cut", agreed)
            .withColumn("piece", F.count("cut").over(in_text).cast("int"))
            .select("row", "doc_id", "chunk", F.explode(halves).alias("part"))
            .groupBy("row", "doc_id", F.col("part.piece").alias("piece"))
            .agg(F.array_sort(F.collect_list(F.struct("chunk", "part.half", "part.text"))).alias("parts"))
            .select("row", "doc_id", "piece", F.array_join("parts.text", "").alias("text")))


def encode_documents(docs: DataFrame, ranks_file: str, *, pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 16_384,
                     overlap: int = 512) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Result: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers), one row
    per input row. A null or empty text has no ids; repeated rows give repeated
    results; other columns are ignored. ``ranks_file`` must exist on every executor.
    """
    rows = id_and_bytes(docs, id_col, text_col)

    def encoder(text_at: int, names: list[str]):
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            encoding = load_encoding(ranks_file, pattern)
            for batch in batches:
                ids = [np.array(encoding.encode_ordinary(text.as_py().decode("utf-8", "replace")),
                                "<u4").tobytes() for text in batch.column(text_at)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:text_at], pa.array(ids, pa.binary())], names=names)
        return encode

    doc_id = rows.schema["doc_id"]
    ids = T.StructField("ids", T.BinaryType())
    is_long = F.octet_length("text") > chunk_chars
    short = rows.where(~is_long).mapInArrow(encoder(1, ["doc_id", "ids"]), T.StructType([doc_id, ids]))
    pieces = (_pieces_of_long_texts(rows.where(is_long), pattern, chunk_chars, overlap)
              .withColumn("text", F.col("text").cast("binary"))
              .mapInArrow(encoder(3, ["row", "doc_id", "piece", "ids"]), T.StructType([
                  T.StructField("row", T.LongType()), doc_id,
                  T.StructField("piece", T.IntegerType()), ids])))
    joined = F.unhex(F.array_join(F.transform("parts", lambda part: F.hex(part["ids"])), ""))
    long = (pieces.groupBy("row", "doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
            .select("doc_id", joined.alias("ids")))
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, ranks_file: str, *, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``: the concatenated bytes of each row's ``ids`` (``doc_id`` and ``ids`` stay)."""
    rows = encoded.select("doc_id", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encoding = load_encoding(ranks_file, pattern)
        for batch in batches:
            texts = [encoding.decode_bytes(np.frombuffer(ids.as_py(), "<u4").tolist())
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField("decoded", T.BinaryType())]))
