"""Token counts under a unigram vocabulary, sharing the work of common word beginnings.

The best split of a word into pieces is found left to right: each position keeps
the score and length of its best split. These values depend on the prefix alone, so
a trie of the distinct words needs them once per node. Visiting the words in sorted
order walks that trie depth first; the path to the current node is all that is held.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from riskloom.llm.tables import id_and_bytes

WORD_START = "▁"


@lru_cache(maxsize=2)
def piece_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece of a vocabulary file.

    The file ranks its pieces but has no probabilities, so they follow Zipf's law:
    in inverse proportion to the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(pieces, key=model.get_score, reverse=True)
    norm = math.log(sum(1 / (rank + 1) for rank in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(rank + 1) - norm for rank, i in enumerate(ranked)}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Pieces in the best split of each distinct word.

    A character outside the vocabulary becomes its UTF-8 bytes, each scored below
    every piece. Of equally good splits the one with the longer last piece counts.
    """
    longest = max(map(len, scores), default=1)
    byte_score = min(scores.values(), default=0.0) - 10.0
    counts: dict[str, int] = {}
    best, length, previous = [0.0], [0], ""
    for word in sorted(set(words)):
        shared = len(commonprefix((previous, word)))
        del best[shared + 1:], length[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "replace"))
            top, pieces = best[end - 1] + byte_score * n_bytes, length[end - 1] + n_bytes
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score >= top:
                    top, pieces = best[start] + score, length[start] + 1
            best.append(top)
            length.append(pieces)
        counts[word] = length[-1]
        previous = word
    return counts


def document_token_counts(docs: DataFrame, model_file: str, *, id_col: str = "doc_id",
                          text_col: str = "text", max_words: int = 400_000) -> DataFrame:
    """Words and tokens of every whole text: ``doc_id``, ``n_words``, ``n_tokens``.

    Words are separated by ASCII white space and start with a marker, as in the
    vocabulary. Each task keeps the counts of up to ``max_words`` words and starts
    afresh beyond that, which changes the time taken, never a count. Null and empty
    texts have 0 tokens; repeated rows count alike; other columns are ignored.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        scores = piece_scores(model_file)
        known: dict[bytes, int] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [text.as_py().split() for text in part.column(1)]
                new = set().union(*texts).difference(known)
                if len(known) + len(new) > max_words:
                    known, new = {}, set().union(*texts)
                names = {WORD_START + word.decode("utf-8", "replace"): word for word in new}
                counted = count_tokens(names, scores)
                known.update((word, counted[WORD_START + word.decode("utf-8", "replace")]) for word in new)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, texts), pa.int64()),
                     pa.array((sum(map(known.__getitem__, words)) for words in texts), pa.int64())],
                    names=schema.names)

    return rows.mapInArrow(count, schema)
