"""Helpers for text spans: ``kind``, ``start`` and exclusive ``end``, with offsets in code points."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, size, when

MASK = "[REDACTED]"


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of the rows that contain a match for an RE2 pattern.

    This linear-time prefilter avoids running Python code on non-matching rows.
    """
    return np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist()


def redact_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each span in ``text`` with ``mask``, merging overlapping or adjacent spans."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            (text and _mask_spans(text, row_spans, mask) for text, row_spans in rows),
            texts.type,
        )

    # Most texts have no spans; pass null to the UDF for those so they stay in the JVM.
    return coalesce(redact(when(size(spans) > 0, text), spans), text)


def _mask_spans(text: str, spans: Iterable[dict], mask: str) -> str:
    parts, offset = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start > offset or not parts:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
