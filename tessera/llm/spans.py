"""Positions of pattern matches in whole texts, with built-in functions only.

``regexp_extract_all`` gives the matches and ``split`` the text between them; both walk the
text with the same matcher, so running sums of their lengths are the positions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,hit:string,i:int>>"
#: Matches are numbered in chunks, so that a text with a million of them takes no quadratic time.
CHUNK = 1024


def _around(hits: Column, gaps: Column, i: Column, context: int) -> tuple[Column, Column]:
    """Up to ``context`` characters of the text before match ``i`` and after it, other matches included."""
    if not context:
        return F.lit(""), F.lit("")
    size = F.lit(context)
    # Every match has a character or more, so the nearest ``context`` matches and gaps are enough.
    before = F.transform(F.sequence(F.greatest(i - context, F.lit(0)), i), lambda k: F.concat(
        F.right(F.get(gaps, k), size), F.when(k < i, F.right(F.get(hits, k), size)).otherwise(""),
    ))
    after = F.transform(F.sequence(i + 1, F.least(i + 1 + context, F.size(hits))), lambda k: F.concat(
        F.left(F.get(gaps, k), size), F.coalesce(F.left(F.get(hits, k), size), F.lit("")),
    ))
    near, next_ = F.get(gaps, i), F.get(gaps, i + 1)
    return (
        F.right(F.when(F.char_length(near) >= context, near).otherwise(F.array_join(before, "")), size),
        F.left(F.when(F.char_length(next_) >= context, next_).otherwise(F.array_join(after, "")), size),
    )


def _located(hits: Column, gaps: Column) -> Column:
    def span(i: Column, at: Column) -> Column:
        start = at + F.char_length(F.get(gaps, i))
        return F.struct(
            start.alias("start"),
            (start + F.char_length(F.get(hits, i))).alias("end"),
            F.get(hits, i).alias("hit"),
            i.alias("i"),
        )

    def chunk(done: Column, first: Column) -> Column:
        # A chunk begins where the last match of the chunk before it ended.
        at = F.coalesce(F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(-1))["end"], F.lit(0))
        return F.concat(done, F.array(F.aggregate(
            F.sequence(first, F.least(first + (CHUNK - 1), F.size(hits) - 1)),
            F.array().cast(SPAN),
            lambda got, i: F.concat(
                got, F.array(span(i, F.coalesce(F.try_element_at(got, F.lit(-1))["end"], at)))
            ).cast(SPAN),
        )))

    return F.when(F.size(hits) > 0, F.flatten(F.aggregate(
        F.sequence(F.lit(0), F.size(hits) - 1, F.lit(CHUNK)), F.array().cast(f"array<{SPAN}>"), chunk
    ))).otherwise(F.array().cast(SPAN))


def _in_context(spans: Column, hits: Column, gaps: Column, context: int) -> Column:
    def placed(span: Column) -> Column:
        before, after = _around(hits, gaps, span["i"], context)
        return F.struct(*[span[c].alias(c) for c in ("start", "end", "hit")], before.alias("before"), after.alias("after"))

    return F.transform(spans, placed)


def with_spans(
    rows: DataFrame, patterns: Mapping[str, str], context: int = 0, needs: Mapping[str, str] | None = None,
    keep: Callable[[str, Column], Column] | None = None,
) -> DataFrame:
    """``rows`` with one array of spans per pattern, named as in ``patterns``, in place of ``text``.

    A span has its start and end in code points (end exclusive), the matched text and up to
    ``context`` characters that stand before it and after it. Matches are leftmost and don't overlap.
    A NULL text has none. ``needs`` may give a simple pattern that every match of a kind
    contains; a text without it is not searched for that kind. ``keep`` may judge a span by its kind
    and ``hit``; only those that stay get their context, which costs far more than finding them.
    """
    kept = [c for c in rows.columns if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = {k: F.when(text.rlike(needs[k]), text).otherwise("") if k in (needs or {}) else text for k in patterns}
    found = rows.select(*kept, *[t.alias(f"text_{k}") for k, t in texts.items()])
    hits = [F.regexp_extract_all(f"text_{k}", F.lit(p), F.lit(0)).alias(f"hits_{k}") for k, p in patterns.items()]
    found = found.select("*", *hits)
    found = found.select(*kept, *[f"hits_{k}" for k in patterns], *[
        F.when(F.size(f"hits_{k}") > 0, F.split(f"text_{k}", p, -1)).alias(f"gaps_{k}") for k, p in patterns.items()
    ])
    spans = {k: _located(F.col(f"hits_{k}"), F.col(f"gaps_{k}")) for k in patterns}
    if keep:
        spans = {k: F.filter(s, partial(keep, k)) for k, s in spans.items()}
    return found.select(*kept, *[
        _in_context(s, F.col(f"hits_{k}"), F.col(f"gaps_{k}"), context).alias(k) for k, s in spans.items()
    ])


def tagged(kind: str, rank: int, spans: Column) -> Column:
    """Spans of one kind in the form in which those of all kinds are sorted and joined."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of tagged spans by start, then kind; comma-joined."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
