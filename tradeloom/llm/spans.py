"""Spans detected in a text, each with a kind and an end-exclusive range of code points."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind string, start long, end long, learned boolean>>"


class Span(NamedTuple):
    """A detected span. ``learned`` is true for a model prediction and false for a pattern match."""

    kind: str
    start: int
    end: int
    learned: bool = False


def merge_spans(
    pattern_spans: list[Span], model_spans: list[Span], kinds: Sequence[str]
) -> list[Span]:
    """Return all pattern spans plus the model spans they don't fully cover, sorted by start, then ``kinds`` order."""
    if pattern_spans and model_spans:
        covered = np.zeros(
            max(span.end for span in (*pattern_spans, *model_spans)), bool
        )
        for span in pattern_spans:
            covered[span.start : span.end] = True
        model_spans = [
            span for span in model_spans if not covered[span.start : span.end].all()
        ]
    return sorted(
        [*pattern_spans, *model_spans],
        key=lambda span: (span.start, kinds.index(span.kind), span.end),
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with a placeholder for their kind, e.g. ``[EMAIL]``.

    Overlapping spans share the first span's placeholder.
    """
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
