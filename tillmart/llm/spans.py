"""Finding and replacing stretches of a text with expressions alone.

A span is a struct with `start` and `end`, counted in code points from 0, the end excluded.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.arrays import let, prefix_scan

Slicer = Callable[[Column, Column], Column]


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern, as spans with their `value`."""

    def locate(found: Column) -> Column:
        gaps = F.split(F.when(F.size(found) > 0, text).otherwise(""), pattern)
        strides = F.zip_with(
            F.slice(gaps, 1, F.size(found)),
            found,
            lambda gap, hit: F.length(gap) + F.length(hit),
        )
        return F.zip_with(
            found,
            prefix_scan(strides, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Give `body` a function that cuts the stretch from a start to an end out of `text`.

    `substring` walks a text from its beginning for every cut. In UTF-32 it can jump.
    """

    def offer(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            piece = F.substring(
                wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            # The decoder swallows one leading mark, which must not be one of the text's own.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        return body(cut)

    return let(F.encode(text, "UTF-32"), offer)


def replace_spans(
    text: Column, spans: Column, filler: Callable[[Column, Column], Column]
) -> Column:
    """The text with each span replaced by `filler` of the span and of the width that it takes.

    Where spans overlap, the one that starts first takes the shared characters.
    """

    def rewrite(ordered: Column, reaches: Column, cut: Slicer) -> Column:
        def up_to(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reaches, at - 1), F.lit(0))
            width = span["end"] - F.greatest(span["start"], done)
            return F.when(
                width > 0, F.concat(cut(done, span["start"]), filler(span, width))
            )

        rest = cut(F.element_at(reaches, -1), F.length(text))
        return F.concat_ws("", F.transform(ordered, up_to), rest)

    def in_order(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], F.greatest),
            lambda reaches: with_slicer(
                text, lambda cut: rewrite(ordered, reaches, cut)
            ),
        )

    by_start = F.array_sort(spans, lambda one, other: one["start"] - other["start"])
    return F.when(F.size(spans) > 0, let(by_start, in_order)).otherwise(text)
