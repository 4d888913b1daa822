"""Column expressions that find and replace text spans. Positions are zero-based code point offsets.

They use only built-in functions, and their cost stays close to linear regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` and its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array. Doubling strides avoid copying a growing array per element."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(total, F.get(totals, i - stride)), total
            ),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(exponents, lambda n: F.pow(2.0, n).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return ``(value, start, end)`` for the leftmost, non-overlapping regex matches. Matches must never be empty."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def sort_spans(spans: Column) -> Column:
    """Sort spans by start, longest first on ties, and add ``covered``: the maximum end of the preceding spans."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            span.alias("span"),
        )

    def with_covered_offset(entries: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(entries, lambda entry: entry["span"]["end"]), F.greatest
        )
        previous_max_ends = F.slice(F.array_prepend(max_ends, 0), 1, F.size(entries))
        return F.zip_with(
            entries,
            previous_max_ends,
            lambda entry, covered: entry["span"].withField("covered", covered),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key)), with_covered_offset)


def text_between(text: Column, sorted_spans: Column) -> Column:
    """Return the uncovered text before each span from ``sort_spans``, followed by the text after all spans."""

    def extract_gaps(chars: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        last_end = F.coalesce(F.array_max(sorted_spans["end"]), F.lit(0))
        gaps = F.transform(
            sorted_spans, lambda span: substring(span["covered"], span["start"])
        )
        return F.array_append(gaps, substring(last_end, F.size(chars)))

    return let(F.split(text, ""), extract_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans contained in others get no replacement of their own."""

    def apply_replacements(sorted_spans: Column) -> Column:
        replacements = F.transform(
            sorted_spans,
            lambda span: F.when(span["end"] > span["covered"], span["replacement"]),
        )
        segments = F.zip_with(
            text_between(text, sorted_spans),
            replacements,
            lambda gap, replacement: F.concat_ws("", gap, replacement),
        )
        return F.array_join(segments, "")

    return F.when(
        F.size(spans) > 0, let(sort_spans(spans), apply_replacements)
    ).otherwise(text)
