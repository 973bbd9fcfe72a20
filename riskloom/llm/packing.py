"""Best-fit packing of tokenised documents into sequences of fixed length.

Each task packs the documents it reads, one after another, and keeps a fixed
number of sequences open, so memory does not grow with the input and nothing is
shuffled. Free space is kept as a bitset: bit ``f`` is set while an open sequence
has ``f`` free places, so the tightest fit is the lowest set bit from the piece's
length upwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, types as T

from riskloom.llm.tables import id_and_bytes

ID_BYTES = 4


class OpenSequences:
    """At most ``limit`` open sequences; the fullest closes when room for a new one is needed."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.free_bits = 0
        self.by_free: dict[int, list[int]] = {}
        self.n_open = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free_bits ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's offset there."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


class WordEncoder:
    """Token ids of texts under a tokenizer that never merges across white space.

    Texts are cut at ASCII white space and each distinct word is encoded once
    while it stays in the cache. The cache is emptied when it is full; this
    changes the time taken, never the ids.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_words = max_words
        self.ids: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words = text.split()
        new = set(words).difference(self.ids)
        if new:
            if len(self.ids) + len(new) > self.max_words:
                self.ids.clear()
                new = set(words)
            encoded = self.tokenizer.encode_batch_fast(
                [word.decode("utf-8", "replace") for word in new], add_special_tokens=False)
            for word, ids in zip(new, encoded):
                self.ids[word] = np.array(ids.ids, "<u4").tobytes()
        return b"".join(map(self.ids.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python process, so that tasks after the first find common words encoded."""
    return WordEncoder(tokenizer_file)


def pack_documents(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = 4096, end_id: int = 1,
                   open_sequences: int = 512) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``capacity`` tokens.

    Every document ends with ``end_id``. Only documents longer than a sequence are
    cut, into pieces of ``capacity`` tokens and a shorter last one. Result, one row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``. The pieces of a sequence fill it from 0 without
    gaps.

    A null or empty text is a document of ``end_id`` alone; repeated rows are packed
    as often as they occur; an empty table gives an empty result. Other columns are
    ignored. ``tokenizer_file`` must exist on every executor.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    schema = T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 32)
        step = capacity * ID_BYTES
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                row, piece, length, ids, sequence, offset = [], [], [], [], [], []
                for i, text in enumerate(part.column(1)):
                    tokens = encode(text.as_py()) + end
                    for k, at in enumerate(range(0, len(tokens), step)):
                        own = tokens[at:at + step]
                        where = sequences.place(len(own) // ID_BYTES)
                        row.append(i)
                        piece.append(k)
                        length.append(len(own) // ID_BYTES)
                        ids.append(own)
                        sequence.append(where[0])
                        offset.append(where[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(np.array(piece, np.int64) * capacity), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(sequence, pa.int64()),
                     pa.array(offset, pa.int64())], names=schema.names)

    return rows.mapInArrow(pack, schema)
