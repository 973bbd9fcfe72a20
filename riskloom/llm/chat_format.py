"""Conversations as training text, written so that it always reads back to the same turns.

A turn is written as opening, role, middle, text, closing. The text is first written as
it is and read back by the parser that also reads finished output. Where that gives
another role or text, because the content holds a control string, the turn is escaped
and must then read back. The loss mask lists where the learned roles' texts lie.

Everything is a column expression, so all work stays in Spark's own operators.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn. None of them may hold a backslash or begin as it ends."""

    opening: str = "[INST] "
    middle: str = " [/INST] "
    closing: str = "</s>"

    @property
    def controls(self) -> tuple[str, ...]:
        return tuple(part.strip() or part for part in (self.opening, self.middle, self.closing))

    @property
    def pattern(self) -> str:
        """One turn: group 1 is its role, group 2 its text. Each ends at the first string that can end it."""
        opening, middle, closing = map(re.escape, (self.opening, self.middle, self.closing))
        return f"(?s){opening}(.*?){middle}(.*?){closing}"


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash and a digit for each control string, and ``\\e`` for a backslash."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "e"))
    for i, control in enumerate(template.controls):
        text = F.replace(text, F.lit(control), F.lit(f"{ESCAPE}{i}"))
    return text


def unescaped(text: Column, template: ChatTemplate) -> Column:
    for i, control in enumerate(template.controls):
        text = F.replace(text, F.lit(f"{ESCAPE}{i}"), F.lit(control))
    return F.replace(text, F.lit(ESCAPE + "e"), F.lit(ESCAPE))


def written(role: Column, text: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), role, F.lit(template.middle), text, F.lit(template.closing))


def parsed(formatted: Column, template: ChatTemplate) -> Column:
    """The turns in a formatted text, as an array of (role, text)."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(template.pattern), F.lit(group)) for group in (1, 2))
    return F.arrays_zip(F.transform(roles, lambda role: unescaped(role, template)).alias("role"),
                        F.transform(texts, lambda text: unescaped(text, template)).alias("text"))


def _reads_back(role: Column, text: Column, as_role: Column, as_text: Column, template: ChatTemplate) -> Column:
    turns = parsed(written(as_role, as_text, template), template)
    return (F.size(turns) == 1) & (turns[0]["role"] == role) & (turns[0]["text"] == text)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                         learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``formatted`` is the training text. ``loss_mask`` lists the (start, end) of each
    learned text in it, in code points, end exclusive.

    A null role or text counts as empty. Turns come in the order of their number, null
    first, those of equal number by role and text; repeated rows are turns of their own.
    Rows without a conversation id form one conversation. Other columns are ignored, and
    an empty table gives an empty result. Text that does not read back even when escaped
    raises an error; this takes a template against the rule above.
    """
    role, text = F.col("role"), F.col("text")
    rows = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    safe_role, safe_text = escaped(role, template), escaped(text, template)
    kept = (F.when(_reads_back(role, text, role, text, template), F.struct(role.alias("role"), text.alias("text")))
            .when(_reads_back(role, text, safe_role, safe_text, template),
                  F.struct(safe_role.alias("role"), safe_text.alias("text")))
            .otherwise(F.raise_error(F.lit("a turn does not read back from this template"))))

    so_far = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    written_turn = written(F.col("kept.role"), F.col("kept.text"), template)
    end = F.col("end") - len(template.closing)
    span = F.struct((end - F.char_length("kept.text")).alias("start"), end.alias("end"))
    return (rows.withColumn("kept", kept).withColumn("written", written_turn)
            .withColumn("end", F.sum(F.char_length("written")).over(so_far))
            .withColumn("position", F.count("*").over(so_far))
            .groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", "written"))).alias("turns"),
                 F.array_sort(F.collect_list(F.when(role.isin(*learned_roles), span))).alias("loss_mask"))
            .select("conv_id", F.array_join("turns.written", "").alias("formatted"), "loss_mask"))


def parse_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add ``turns``, the (role, text) of each turn in ``formatted``, and ``learned``, the texts under ``loss_mask``."""
    def under(span: Column) -> Column:
        return unescaped(F.substring(F.col("formatted"), span["start"].cast("int") + 1,
                                     (span["end"] - span["start"]).cast("int")), template)

    return formatted.withColumns({"turns": parsed(F.col("formatted"), template),
                                  "learned": F.transform("loss_mask", under)})
