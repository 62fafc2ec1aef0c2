"""Positions of pattern matches in texts, with DataFrame functions only.

A span is a struct ``kind``, ``start``, ``end`` in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def between(text: Column, pattern: str, found: Column) -> Column:
    """The text before each match; only texts with matches are split."""
    return F.when(F.size(found) > 0, F.split(text, pattern, -1))


def located(kind: str, found: Column, gaps: Column, valid: Column) -> Column:
    """Spans of the matches for which the boolean array ``valid`` holds."""
    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["text"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(match["valid"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    rows = F.zip_with(
        F.arrays_zip(found.alias("text"), valid.alias("valid")), F.slice(gaps, 1, F.size(found)),
        lambda m, gap: F.struct(m["text"].alias("text"), m["valid"].alias("valid"), gap.alias("gap")),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans"))
    spans = F.aggregate(rows, start, step, lambda state: state["spans"])
    return F.when(F.exists(valid, lambda v: v), spans).otherwise(F.expr(NO_SPANS))


def ordered(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then by the order of the kinds."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
    ))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask) -> Column:
    """The text with each span replaced by ``mask(kind)``; overlapping spans become one mask."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        piece = F.when(span["start"] >= state["at"], F.concat(gap, mask(span["kind"]))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], piece).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    tail = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, tail)).otherwise(text)
