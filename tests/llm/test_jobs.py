"""The text jobs against plain Python versions of what they report, over the smallest documents table."""

from __future__ import annotations

import hashlib
import os
import re
import struct

import pytest

from riskloom.llm import jobs
from riskloom.llm.byte_bpe import SPLIT_PATTERN, load_encoding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {row["doc_id"]: row["text"] or "" for row in jobs.read_documents(spark, small_dir).select("doc_id", "text").collect()}


def sha(data):
    return hashlib.sha256(data).hexdigest()


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def found(df, *columns):
    rows = df.collect()
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in rows}


def test_duplicate_texts(spark, small_dir, texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(folded(text), []).append(doc_id)
    expected = {i: (max(groups[folded(t)]), len(groups[folded(t)]), i == max(groups[folded(t)]), sha(folded(t).encode()))
                for i, t in texts.items()}
    assert found(jobs.duplicate_texts(spark, small_dir), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_near_duplicate_groups(spark, small_dir, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(folded(text))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    assert found(jobs.near_duplicate_groups(spark, small_dir), "n_shingles", "component_id") == {
        i: (len(own), top(i)) for i, own in sets.items()}


def test_encoded_and_decoded(spark, small_dir, texts):
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN)
    ids = {i: encoding.encode_ordinary(text) for i, text in texts.items()}
    assert found(jobs.encoded_and_decoded(spark, small_dir), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(own), sha(struct.pack(f"<{len(own)}I", *own)), sha(texts[i].encode())) for i, own in ids.items()}


def test_repeated_passages(spark, small_dir, texts):
    first = {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc_id)
    expected = {}
    for doc_id, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(b for b, x in zip(data, gone) if not x)))
    assert found(jobs.repeated_passages(spark, small_dir), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_secrets_per_document(spark, small_dir, texts):
    kinds = {"assign": (r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    expected = {}
    for doc_id, text in texts.items():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[doc_id] = (*(sum(span[2] == kind for span in spans) for kind in kinds), sha(listed.encode()))
    assert found(jobs.secrets_per_document(spark, small_dir), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_quality_report(spark, small_dir, texts):
    expected = {}
    for doc_id, text in texts.items():
        words = WORD.findall(text)
        windows = {}
        for i in range(len(words) - 2):
            windows.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected[doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert found(jobs.quality_report(spark, small_dir), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "base_failed") == expected
