"""Secret scanning with a trigram index in front of the regular expressions.

Every match of a rule contains certain literal strings. Their trigrams make a
Boolean query: one clause for each literal part of the pattern, true if all
trigrams of one of its spellings occur. The postings of these trigrams are
intersected per document, and only candidates are searched with the expression.
Rules without a mandatory trigram search every text. All work on rows is done by
DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.llm.tables import stored

MAX_SPELLINGS = 128
MAX_CLASS = 8


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches count if their ``value_group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Token formats with a fixed prefix, and private key blocks.
KNOWN_FORMATS = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
ALL_RULES = BASE_RULES + KNOWN_FORMATS


def _spellings(node) -> set[str] | None:
    """All strings that a part of a pattern matches, or None if it has too many."""
    kind, value = node
    if kind is patterns.LITERAL:
        return {chr(value)}
    if kind is patterns.IN and len(value) <= MAX_CLASS and all(k is patterns.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is patterns.SUBPATTERN:
        return _joined(value[-1])
    if kind is patterns.BRANCH:
        branches = [_joined(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is patterns.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return inner if inner is None or value[0] else inner | {""}
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        own = _spellings(node)
        if own is None or len(found) * len(own) > MAX_SPELLINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Clauses that hold for every text with a match; each is a choice of trigram sets.

    Trigrams are in lower case, as the index is. An empty list means that every text
    must be searched.
    """
    clauses, run = [], {""}
    for node in [*patterns.parse(pattern), None]:
        own = _spellings(node) if node else None
        if own is not None and len(run) * len(own) <= MAX_SPELLINGS:
            run = {a + b for a in run for b in own}
            continue
        choices = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in choices:
            clauses.append({c for c in choices if not any(other < c for other in choices)})
        run = own or {""}
    return clauses


def candidates(rows: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(candidate_id, kinds): the documents whose trigrams satisfy a rule's query."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    wanted = sorted({t for query in queries.values() for clause in query for c in clause for t in c})
    lower = F.col("lower_text")
    postings = (rows.select("doc_id", F.lower("text").alias("lower_text"))
                .select("doc_id", F.explode(F.array_compact(F.array(*[
                    F.when(lower.contains(t), F.lit(t)) for t in wanted]))).alias("trigram")))

    def holds(query) -> Column:
        result = F.lit(True)
        for clause in query:
            choice = F.lit(False)
            for trigrams in clause:
                every = F.lit(True)
                for t in sorted(trigrams):
                    every = every & F.array_contains("trigrams", t)
                choice = choice | every
            result = result & choice
        return result

    kinds = F.array_compact(F.array(*[F.when(holds(query), F.lit(kind)) for kind, query in queries.items()]))
    return (postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
            .select(F.col("doc_id").alias("candidate_id"), kinds.alias("kinds")).where("size(kinds) > 0"))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES, *,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every secret in every whole text: ``doc_id``, ``kind``, ``start``, ``end``.

    Positions count characters from 0, ``end`` is exclusive. Matches of one kind are
    leftmost and do not overlap; matches of different kinds may. Null and empty
    texts and rows with a null id have none. Rows that share an id are reported
    together, each span once. Other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).where(
        "doc_id is not null and text is not null")
    found = stored(candidates(rows, rules), "secret_candidates")
    texts = rows.join(found, F.col("doc_id") == F.col("candidate_id"), "left")

    def searched(rule: SecretRule) -> Column:
        pattern = F.lit(rule.pattern)
        lengths = F.struct(
            F.lit(rule.kind).alias("kind"),
            F.transform(F.split("text", rule.pattern, -1), F.char_length).alias("gaps"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length).alias("matches"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.value_group)), F.char_length).alias("values"))
        here = F.col("text").rlike(rule.pattern)
        if trigram_query(rule.pattern):
            here = F.array_contains("kinds", rule.kind) & here
        return F.when(here, lengths)

    in_text = Window.partitionBy("row", "kind").orderBy("at")
    minimum = F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, rule.min_length)])
    return (texts.select("doc_id", F.monotonically_increasing_id().alias("row"),
                         F.explode(F.array_compact(F.array(*map(searched, rules)))).alias("hit"))
            .select("doc_id", "row", "hit.kind", F.posexplode(F.arrays_zip("hit.gaps", "hit.matches", "hit.values"))
                    .alias("at", "part"))
            .where("part.matches is not null")
            .select("doc_id", "kind", F.col("part.values").alias("value_length"),
                    F.sum(F.col("part.gaps") + F.col("part.matches")).over(in_text).alias("end"),
                    F.col("part.matches").alias("length"))
            .where(F.col("value_length") >= minimum[F.col("kind")])
            .select("doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
            .distinct())


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES, *, text_col: str = "text",
                 mask: str = "[secret]") -> DataFrame:
    """The same rows with every secret in their texts replaced by ``mask``; overlapping ones share a mask.

    Secrets are matched to rows by a digest of the text, so ids may be null or repeated.
    """
    digest = F.sha2(F.col(text_col).cast("binary"), 256)
    spans = (find_secrets(docs.select(digest.alias("digest"), text_col), rules, id_col="digest", text_col=text_col)
             .groupBy(F.col("doc_id").alias("secret_digest"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("secret_spans")))
    text = F.col(text_col)
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        at, start, end = done["at"], span["start"].cast("long"), span["end"].cast("long")
        clear = F.substring(text, (at + 1).cast("int"), (start - at).cast("int"))
        fresh = (start >= at) & (end > at)
        return F.struct(F.greatest(at, end).alias("at"),
                        F.when(fresh, F.concat(done["parts"], F.array(clear, F.lit(mask)))).otherwise(done["parts"]).alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    masked = F.when(F.col("secret_spans").isNull(), text).otherwise(F.aggregate("secret_spans", begin, add, finish))
    return (docs.join(stored(spans, "secret_spans"), digest == F.col("secret_digest"), "left")
            .select(*[masked.alias(name) if name == text_col else docs[name] for name in docs.columns]))
