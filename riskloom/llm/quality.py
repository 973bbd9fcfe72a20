"""Quality rules: simple text statistics and language-model perplexity.

The language model predicts each character from the four before it, with interpolated
modified Kneser-Ney smoothing. Spark counts the n-grams of the reference texts per
language and computes the model as a table of sorted hash arrays, one per range of
hashes, which grows with the reference and is never held in one place. In back-off
form, the log probability of a text is a sum of one value per n-gram, with 0 for
n-grams that the model lacks. Texts are packed into slices; each slice asks the hash
ranges once for each of its different n-grams and adds up the answers itself, so
frequent n-grams cost no more than rare ones.

Each text is judged by a model of the other half of the reference texts (halves are
dealt by a hash of the text), so no text is judged by a model that has seen it. A
document is rejected when its perplexity lies outside its language's band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from riskloom.llm.tables import stored

ORDER = 5
SLICE_BYTES = 1 << 24
BLOCK_CHARS = 1 << 21
RANGE_ROWS = 1 << 21
NOISE_SYMBOLS = b"#*$%&|<>"
TEXT_START, TEXT_END = "\x02", "\x03"
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]
CHARS = [f"c{k}" for k in range(ORDER)]
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def chained_hash(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64`` of one more long column, after columns that hash to ``seed``."""
    def turned(x, bits):
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = (seed + PRIMES[4] + np.uint64(8)) ^ (turned(values * PRIMES[1], 31) * PRIMES[0])
    h = turned(h, 27) * PRIMES[0] + PRIMES[3]
    h = (h ^ (h >> np.uint64(33))) * PRIMES[1]
    h = (h ^ (h >> np.uint64(29))) * PRIMES[2]
    return h ^ (h >> np.uint64(32))


def model_seed(model: int) -> np.ndarray:
    """What the keys of a model's n-grams start from."""
    return chained_hash(np.array([model], np.int64).view(np.uint64), np.full(1, 42, np.uint64))


def numbered(codes: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, all below ``bound``, and the place of each code among them."""
    if bound > 4 * len(codes) + (1 << 22):
        return np.unique(codes, return_inverse=True)
    place = np.zeros(bound, np.int32)
    place[codes] = 1
    different = np.flatnonzero(place)
    place[different] = np.arange(len(different))
    return different, place[codes]


class Grams:
    """The different n-grams, up to ``ORDER`` characters long, in a run of characters.

    ``levels[k]`` has, for each n-gram of k + 1 characters, its key, whether it ends in a
    start mark, and the number of the n-gram without its first character. ``ids`` has the
    number of the longest n-gram up to each character, ``at`` one place of each of these.
    The run counts as if its first character also stood before it.
    """

    def __init__(self, chars: np.ndarray, model: int):
        symbols, symbol = numbered(chars, 0x110000)
        keys, self.levels = model_seed(model), []
        self.ids = np.zeros(len(chars), np.int32)
        for _ in range(ORDER):
            before = np.concatenate([self.ids[:1], self.ids[:-1]]).astype(np.int64)
            different, ids = numbered(before * len(symbols) + symbol, len(keys) * len(symbols))
            last = symbols[different % len(symbols)]
            keys = chained_hash(last.astype(np.uint64), keys[different // len(symbols)])
            self.at = np.zeros(len(different), np.int64)
            self.at[ids] = np.arange(len(chars))
            self.levels.append((keys, last == ord(TEXT_START), self.ids[self.at]))
            self.ids = ids.astype(np.int32, copy=False)

    def values(self, known: np.ndarray, value: np.ndarray) -> np.ndarray:
        """What each character adds to the log likelihood, from the values of the ``known`` keys, which include all."""
        total = np.zeros(1)
        for keys, is_start, shorter in self.levels:
            total = np.where(is_start, 0.0, value[np.searchsorted(known, keys)]) + total[shorter]
        return total[self.ids]


def marked_runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """The characters of all texts in a row, with marks before and after each, BLOCK_CHARS at a time."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(np.frombuffer((TEXT_START * (ORDER - 1) + text.as_py() + TEXT_END).encode("utf-32-le"), np.uint32))
        size += len(waiting[-1])
        if size >= BLOCK_CHARS:
            chars, rest = np.concatenate(waiting), size % BLOCK_CHARS
            yield from np.split(chars[:size - rest], size // BLOCK_CHARS)
            waiting, size = [chars[size - rest:].copy()], rest
    if size:
        yield np.concatenate(waiting)


def text_ends(texts: pa.Array) -> np.ndarray:
    """Where each text ends among the characters of ``marked_runs``."""
    return np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + ORDER)


def in_blocks(texts: pa.Array, model: int) -> Iterator[tuple[int, np.ndarray, Grams]]:
    """Number of characters before each block that are included for context, all its characters, and its n-grams."""
    before = np.zeros(0, np.uint32)
    for run in marked_runs(texts):
        chars = np.concatenate([before, run])
        yield len(before), chars, Grams(chars, model)
        before = chars[1 - ORDER:].copy()


def by_model(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each model, which the first column names."""
    for model in pc.unique(batch.column(0)).to_pylist():
        yield model, batch.filter(pc.equal(batch.column(0), model))


def count_grams(rows: DataFrame) -> DataFrame:
    """Occurrences of each longest n-gram in the texts of each model: ``model``, its characters, ``n``."""
    names = ["model", *CHARS, "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for model, part in by_model(batch):
                for context, own, grams in in_blocks(part.column(1), model):
                    n = np.bincount(grams.ids[context:], minlength=len(grams.at))
                    found = np.flatnonzero((n > 0) & ~grams.levels[-1][1])
                    columns = [own[np.maximum(grams.at[found] - back, 0)].astype(np.int64) for back in range(ORDER - 1, -1, -1)]
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, (np.full(len(found), model), *columns, n[found]))), names=names)

    return (rows.where("text != ''").select("model", "text")
            .mapInArrow(count, ", ".join(f"{name} long" for name in names))
            .groupBy("model", *CHARS).agg(F.sum("n").alias("n")))


def fit_kneser_ney(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Interpolated modified Kneser-Ney estimates from the counts of the longest n-grams.

    Returns (``key``, ``value``) and (``model``, ``log_unknown``). An n-gram's key is the
    ``xxhash64`` of its model and characters. Its values add up to the log of how much more
    likely its last character is after the others than by backing off, plus the log of its
    weight when longer n-grams back off to it. ``log_unknown`` is for any character.
    """
    levels = [stored(counts, "ngram_counts")]
    for length in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters seen before them
        levels.append(stored(levels[-1].groupBy("model", *CHARS[-length:]).agg(F.count(F.lit(1)).alias("n")),
                             "ngram_counts"))
    values, lower, unknown = [], None, None
    for level in reversed(levels):
        chars = [name for name in level.columns if name in CHARS]
        seen = [F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4)]
        y = F.expr("n1 / (n1 + 2 * n2)")
        steps = [F.least(F.greatest(k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(0.05)), F.lit(0.95 * k))
                 .alias(f"d{k}") for k in (1, 2, 3)]
        discounts = stored(level.groupBy("model").agg(*seen).select("model", *steps), "discounts")
        level = level.join(F.broadcast(discounts), "model").select(
            "model", *chars, "n", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2"))
            .otherwise(F.col("d3")).alias("discount"))
        context = stored(level.groupBy("model", *chars[:-1]).agg(
            F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("weight"),
            F.count(F.lit(1)).alias("n_next")), "ngram_contexts")
        if lower is None:
            unknown = context.select("model", F.log(F.col("weight") / (F.col("n_next") + 1)).alias("log_unknown"))
            level = level.join(F.broadcast(context), "model").withColumn("p_lower", 1 / (F.col("n_next") + 1))
        else:
            values.append(context.select(F.xxhash64("model", *chars[:-1]).alias("key"), F.log("weight").alias("value")))
            level = level.join(context, ["model", *chars[:-1]]).join(lower, ["model", *chars[1:]])
        own, rest = (F.col("n") - F.col("discount")) / F.col("total"), F.col("weight") * F.col("p_lower")
        level = level.select("model", *chars, (own + rest).alias("p"), F.log1p(own / rest).alias("value"))
        if len(chars) < ORDER:
            level = stored(level, "ngram_values")
            lower = level.select("model", *chars, F.col("p").alias("p_lower"))
        values.append(level.select(F.xxhash64("model", *chars).alias("key"), "value"))
    table = values[0]
    for more in values[1:]:
        table = table.unionByName(more)
    return table, unknown


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, noise symbols, repeated lines, words in repeated 3-word windows."""
    words = text.split()
    n = len(words)
    chars = len(b"".join(words).decode("utf-8", "replace"))
    noise = sum(map(text.count, (bytes([c]) for c in NOISE_SYMBOLS)))
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\f")]
    in_repeat = 0
    if n > 3:
        ids: dict[bytes, int] = {}
        numbers = np.fromiter((ids.setdefault(word, len(ids)) for word in words), np.int64, n)
        pairs = np.unique(numbers[:-1] * len(ids) + numbers[1:], return_inverse=True)[1]
        _, which, times = np.unique(pairs[:-1] * len(ids) + numbers[2:], return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(times[which] > 1)
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[repeated + k] = True
        in_repeat = int(covered.sum())
    return n, chars, noise, len(lines) - len(set(lines)), in_repeat


def short_keys(keys: np.ndarray) -> bytes:
    """The first 48 bits of sorted keys, as steps in byte planes, which Spark's compression halves.

    A missing n-gram passes for a known one with a chance of the model's size / 2**48.
    """
    return np.diff(keys >> np.uint64(16), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_short_keys(body: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(body, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def range_bounds(n_ranges: int) -> np.ndarray:
    return np.array([(k << 64) // n_ranges for k in range(1, n_ranges)], np.uint64)


def sorted_arrays(values: DataFrame) -> tuple[DataFrame, int]:
    """The model as one row per range of keys (``part``, ``keys``, ``items``), sorted by key, and the number of ranges."""
    values = stored(values, "language_model_values")
    n_ranges = max(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), values.count() // RANGE_ROWS + 1)
    bounds = range_bounds(n_ranges)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            parts = np.searchsorted(bounds, batch.column(0).to_numpy().view(np.uint64), "right")
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *batch.columns], names=["part", "key", "value"])

    def packed(part: int, waiting: list) -> pa.RecordBatch:
        keys, value = map(np.concatenate, zip(*waiting))
        keys, which = np.unique(keys, return_inverse=True)
        items = np.bincount(which, value).astype(np.float32)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([keys.tobytes()], pa.binary()),
                                           pa.array([items.tobytes()], pa.binary())], names=["part", "keys", "items"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        current, waiting = None, []
        for batch in batches:
            for part, rows in by_model(batch):
                if part != current and waiting:
                    yield packed(current, waiting)
                    waiting = []
                current = part
                waiting.append((rows.column(1).to_numpy().view(np.uint64), rows.column(2).to_numpy()))
        if waiting:
            yield packed(current, waiting)

    arrays = (values.mapInArrow(place, "part int, key long, value double").repartitionById(n_ranges, F.col("part"))
              .sortWithinPartitions("part").mapInArrow(pack, "part int, keys binary, items binary"))
    return stored(arrays, "language_models"), n_ranges


def in_slices(rows: DataFrame) -> DataFrame:
    """Rows (``model``, ``text`` and others) packed into slices of one model and about SLICE_BYTES of text.

    A slice's number is a hash of its content.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = {}
        sizes: dict[int, int] = {}

        def packed(model: int) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            table = pa.Table.from_batches(waiting.pop(model)).combine_chunks()
            del sizes[model]
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            body = sink.getvalue().to_pybytes()
            number = int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), "little", signed=True)
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([model]), pa.array([body], pa.binary())],
                                              names=["slice", "model", "body"])

        for batch in batches:
            for model, part in by_model(batch):
                waiting.setdefault(model, []).append(part)
                sizes[model] = sizes.get(model, 0) + pc.sum(pc.binary_length(part.column(1))).as_py()
                if sizes[model] >= SLICE_BYTES:
                    yield packed(model)
            while sum(sizes.values()) >= 4 * SLICE_BYTES:
                yield packed(max(sizes, key=sizes.get))
        for model in list(waiting):
            yield packed(model)

    return rows.mapInArrow(pack, "slice long, model long, body binary")


def slice_grams(model: int, body: bytes) -> tuple[pa.Table, list[tuple[int, Grams]], np.ndarray]:
    """A slice's rows, the context and n-grams of its blocks, and all their keys in order."""
    table = pa.ipc.open_stream(body).read_all().combine_chunks()
    blocks = [(context, grams) for context, _, grams in in_blocks(table.column(1).combine_chunks(), model)]
    keys = np.unique(np.concatenate([np.unique(keys) for _, grams in blocks for keys, *_ in grams.levels]))
    return table, blocks, keys


def judge_texts(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Statistics of each text and the sum of its n-grams' values.

    ``rows`` has ``model``, ``text`` and other columns, which stay; ``text`` gives way to
    the statistics, ``gain`` (the sum) and ``n`` (its characters and end mark, null for an empty text).
    """
    arrays, n_ranges = sorted_arrays(values)
    bounds = range_bounds(n_ranges)
    # Both uses below read this one exchange.
    slices = in_slices(rows).repartition("slice")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for number, model, body in zip(*batch.columns):
                keys = slice_grams(model.as_py(), body.as_buffer())[-1]
                parts = np.split(keys, np.searchsorted(keys, bounds))
                filled = [k for k, part in enumerate(parts) if len(part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), pa.array([short_keys(parts[k]) for k in filled], pa.binary()),
                     pa.array([None] * len(filled), pa.binary()), pa.array([number.as_py()] * len(filled), pa.int64())],
                    names=["part", "keys", "items", "slice"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        current, known, value = None, np.zeros(1, np.uint64), np.zeros(1, np.float32)
        for batch in batches:
            for part, keys, items, number in zip(*batch.columns):
                if items.is_valid:
                    known = np.frombuffer(keys.as_buffer(), np.uint64) >> np.uint64(16)
                    current, value = part.as_py(), np.frombuffer(items.as_buffer(), np.float32)
                    continue
                keys = from_short_keys(keys.as_buffer())
                if part.as_py() != current:  # a range that the model has nothing in
                    current, known, value = part.as_py(), np.zeros(1, np.uint64), np.zeros(1, np.float32)
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found = np.where(known[at] == keys, value[at], np.float32(0))
                yield pa.RecordBatch.from_arrays([pa.array([number.as_py()]), pa.array([part.as_py()], pa.int32()),
                                                  pa.array([found.tobytes()], pa.binary())], names=["slice", "part", "found"])

    asked = slices.mapInArrow(ask, "part int, keys binary, items binary, slice long")
    answers = (asked.unionByName(arrays.withColumn("slice", F.lit(None).cast("long")))
               .repartitionById(n_ranges, F.col("part")).sortWithinPartitions("part", F.col("slice").asc_nulls_first())
               .mapInArrow(answer, "slice long, part int, found binary")
               .groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("part", "found"))).alias("found")))

    kept = [field for field in rows.schema if field.name != "text"]
    schema = T.StructType([*kept, *[T.StructField(name, T.LongType()) for name in STATISTICS],
                           T.StructField("gain", T.DoubleType()), T.StructField("n", T.LongType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for model, body, found in zip(*batch.columns):
                table, blocks, keys = slice_grams(model.as_py(), body.as_buffer())
                ends, start = text_ends(table.column(1).combine_chunks()), 0
                value = np.frombuffer(b"".join(part["found"] for part in found.as_py()), np.float32)
                gain, key = np.zeros(len(ends)), model_seed(model.as_py())
                for _ in range(ORDER - 1):  # the start marks are the first character's context
                    key = chained_hash(np.full(1, ord(TEXT_START), np.uint64), key)
                    gain += value[np.searchsorted(keys, key[0])]
                for context, grams in blocks:
                    own = grams.values(keys, value)[context:]
                    first, last = np.searchsorted(ends, [start, start + len(own) - 1], "right")
                    cuts = np.diff(np.minimum(ends[first:last + 1], start + len(own)), prepend=start)
                    gain[first:last + 1] += np.bincount(np.repeat(np.arange(len(cuts)), cuts), own, len(cuts))
                    start += len(own)
                del blocks, grams
                n = np.diff(ends, prepend=0) - (ORDER - 1)
                texts = table.column(1).cast(pa.binary()).to_pylist()
                statistics = [pa.array(column, pa.int64()) for column in zip(*map(text_statistics, texts))]
                out = pa.table([*(table.column(field.name) for field in kept), *statistics, pa.array(gain),
                                pa.array(n, pa.int64(), mask=n == 1)], names=schema.names)
                yield from out.combine_chunks().to_batches()

    # An inner join would filter one side first, and Spark would pack and send the slices twice.
    return slices.join(answers, "slice", "left").select("model", "body", "found").mapInArrow(judge, schema)


def quality_verdicts(docs: DataFrame, reference: DataFrame, *, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang", min_words: int = 50,
                     max_repeat_share: float = 0.5, tail: float = 0.005, slack: float = 1.1) -> DataFrame:
    """Judge every whole text by statistics and by its perplexity per character.

    ``reference`` holds trusted texts with the same columns; all of them are counted.
    A language's band runs from the ``tail`` quantile of the perplexities of its reference
    texts of ``min_words`` or more, divided by ``slack``, to the matching upper quantile times ``slack``. Result, one
    row per input row: ``doc_id``, the statistics, ``base_failed``, ``perplexity``
    and ``kept``.

    Null and empty texts have no words and fail. A null language is one of its own.
    Where a language has no reference texts in the other half, perplexity is null and
    the statistics alone decide. Repeated rows are judged alike; other columns are ignored.
    An empty table gives an empty result.
    """
    def keyed(table: DataFrame, doc_id, *, is_doc: bool, other_half: bool = False) -> DataFrame:
        text = F.make_valid_utf8(F.coalesce(table[text_col], F.lit("")))
        rows = table.select(F.coalesce(table[lang_col], F.lit("")).alias("lang"), text.alias("text"), doc_id.alias("doc_id"))
        rows = rows.withColumn("text_key", F.xxhash64("lang", "text"))
        model = F.xxhash64("lang", F.pmod(F.col("text_key") + int(other_half), F.lit(2)))
        return rows.select(model.alias("model"), "text", "doc_id", "lang", "text_key", F.lit(is_doc).alias("is_doc"))

    rows = keyed(docs, docs[id_col], is_doc=True)
    trusted = keyed(reference, F.lit(None).cast(docs.schema[id_col].dataType), is_doc=False)
    values, unknown = fit_kneser_ney(count_grams(keyed(reference, F.lit(None), is_doc=False, other_half=True)))
    trusted_keys = stored(trusted.select("text_key").distinct(), "reference_texts")
    missing = stored(trusted_keys.join(rows.select("text_key"), "text_key", "left_anti"), "reference_texts")
    judged = rows
    if not missing.isEmpty():
        judged = rows.unionByName(trusted.join(missing, "text_key", "left_semi"))
    perplexity = F.exp(-(F.col("log_unknown") + F.col("gain") / F.col("n"))).alias("perplexity")
    judged = stored(judge_texts(judged, values), "judged_texts").join(stored(unknown, "unknown_characters"), "model", "left")
    judged = judged.select("doc_id", "lang", "text_key", "is_doc", *STATISTICS, perplexity)

    # Shorter texts fail anyway, and their averages scatter too widely to set a band.
    bands = (judged.where(F.col("n_words") >= min_words).join(trusted_keys, "text_key", "left_semi").groupBy("lang")
             .agg((F.percentile_approx("perplexity", tail, 10_000) / slack).alias("low"),
                  (F.percentile_approx("perplexity", 1 - tail, 10_000) * slack).alias("high")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    inside = F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    return (judged.where("is_doc").join(stored(bands, "perplexity_bands"), "lang", "left")
            .select("doc_id", *STATISTICS, failed.alias("base_failed"), (~failed & inside).alias("kept"), "perplexity"))
