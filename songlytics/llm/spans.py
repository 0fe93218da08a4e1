"""Places of pattern matches in texts, with built-in column functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int, kind: string, value: string, before: string>>"


def always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class SpanRule:
    """Matches of ``pattern`` for which ``confirm`` holds are spans of ``kind``.

    Groups that repeat must be possessive: Java matches other repeated groups
    recursively, and a long text would exhaust the stack. Texts without the
    literal ``needs`` are not searched.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] = always
    needs: str = ""


def _texts_before(steps: Column, count: int) -> Column:
    """The last ``count`` characters of what ``steps`` cover; each step covers at least one."""
    last = F.slice(steps, F.greatest(F.lit(1), F.size(steps) - count + 1), count)
    return F.right(F.array_join(F.transform(last, lambda s: F.concat(F.right(s["gap"], F.lit(count)), s["value"])), ""), F.lit(count))


def _spans_of(rule: SpanRule, chunks: Column, lengths: Column, before: int) -> Column:
    """The confirmed spans of a rule from its chunked steps, ``lengths`` being those of the chunks."""
    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        near = F.right(F.concat(state["near"], F.right(x["gap"], F.lit(before))), F.lit(before)) if before else F.lit("")
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"), x["value"].alias("value"), near.alias("before"))
        passed = F.right(F.concat(near, x["value"]), F.lit(before)) if before else F.lit("")
        return F.struct(end.alias("at"), passed.alias("near"), F.concat(state["out"], F.array(span)).alias("out"))

    def places(chunk: Column, i: Column) -> Column:
        at = F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda total, n: total + n)
        near = F.when(i > 0, _texts_before(F.get(chunks, i - 1), before)).otherwise("") if before else F.lit("")
        begin = F.struct(at.alias("at"), near.alias("near"), F.array().cast(SPANS).alias("out"))
        return F.aggregate(chunk, begin, step, lambda state: state["out"])

    return F.filter(F.flatten(F.transform(chunks, places)), lambda s: rule.confirm(s["value"]))


def find_spans(df: DataFrame, text: str, rules: list[SpanRule], before: int = 0) -> DataFrame:
    """``df`` with ``spans``: by rule, then by start.

    Matches are leftmost and do not overlap within a rule; ``start`` and the
    exclusive ``end`` count characters, and ``before`` holds that many characters
    before the span. ``text`` names a string column without nulls. Columns of
    ``df`` must not be named ``spans`` or ``match_``, ``steps_``, ``chunks_`` or
    ``lengths_`` with a number.

    A place is the sum of all lengths before it. Appending to an array copies it,
    so matches are added up in chunks of about the square root of their number:
    a hundred thousand of them in one text take a second.
    """
    def columns(name: str, make: Callable[[int, SpanRule], Column]) -> dict[str, Column]:
        return {f"{name}_{i}": make(i, rule) for i, rule in enumerate(rules)}

    def steps(i: int, rule: SpanRule) -> Column:
        match = F.col(f"match_{i}")
        gaps = F.split(text, rule.pattern, -1)  # what lies between the matches gives their places
        pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(match)), match, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.when(F.size(match) > 0, pairs)

    def chunks(i: int, rule: SpanRule) -> Column:
        size = F.greatest(F.lit(max(64, before)), F.ceil(F.sqrt(F.size(f"steps_{i}")))).cast("int")
        starts = F.sequence(F.lit(1), F.size(f"steps_{i}"), size)
        return F.when(F.col(f"steps_{i}").isNotNull(), F.transform(starts, lambda at: F.slice(f"steps_{i}", at, size)))

    def lengths(i: int, rule: SpanRule) -> Column:
        return F.transform(f"chunks_{i}", lambda chunk: F.aggregate(
            chunk, F.lit(0), lambda total, s: total + F.length(s["gap"]) + F.length(s["value"])))

    made = {}
    for name, make in (("match", lambda i, r: F.when(F.contains(F.col(text), F.lit(r.needs)), F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)))),
                       ("steps", steps), ("chunks", chunks), ("lengths", lengths)):
        made |= (added := columns(name, make))
        df = df.withColumns(added)
    found = [F.coalesce(_spans_of(rule, F.col(f"chunks_{i}"), F.col(f"lengths_{i}"), before), F.array().cast(SPANS))
             for i, rule in enumerate(rules)]
    return df.withColumn("spans", F.concat(*found)).drop(*made)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("bigint")
