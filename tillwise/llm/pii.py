"""Detects PII by generating candidate spans and classifying them with boosted trees.

Well-formed addresses and numbers are always reported. Every other candidate gets a calibrated
probability from its format and context. Candidates that meet the threshold for their PII kind are
selected greedily, longest first, skipping overlaps. Detection runs in one pass without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tillwise.llm.batches import map_slices
from tillwise.llm.boosting import BoostedTrees
from tillwise.llm.pii_candidates import (
    STRICT_GENERATORS,
    AMBIGUOUS_GENERATORS,
    KINDS,
    CandidateGenerator,
    Span,
    features,
)
from tillwise.llm.spans import find_matching_rows, redact_spans
from tillwise.llm.tables import sample_by_hash, sanitized_text

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)
_CANDIDATE_BATCH_SIZE = 4096
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class Detector:
    """A PII detector with calibrated boosted trees and a probability threshold per PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and detected ``spans`` for every row, regardless of its id.

        Texts are scanned in full, and null text yields no spans. Spans are sorted by kind, in
        ``KINDS`` order, then by start. Only ``certain`` spans of different kinds can overlap.
        Ties on length and probability go to the earlier candidate.
        """
        return map_slices(
            docs,
            keep,
            [sanitized_text()],
            lambda texts: [self.spans(texts)],
            f"spans {_SPANS_SCHEMA}",
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Mask PII in ``text``, preserving all rows and columns. Null text stays null."""
        spans = arrow_udf(lambda texts: self.spans(texts), _SPANS_SCHEMA)(
            sanitized_text()
        )
        return docs.withColumn(
            "text", redact_spans(make_valid_utf8(col("text").cast("string")), spans)
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        certain, likely = ([[] for _ in range(len(texts))] for _ in range(2))
        for row, _, span in _generate_candidates(texts, STRICT_GENERATORS):
            certain[row].append(span)
        for batch in batched(
            _generate_candidates(texts, AMBIGUOUS_GENERATORS), _CANDIDATE_BATCH_SIZE
        ):
            probs = self.trees.chances(
                np.array([features(text, span) for _, text, span in batch])
            )
            for (row, _, span), prob in zip(batch, probs.tolist(), strict=True):
                if prob >= self.thresholds[span.kind]:
                    likely[row].append((span, prob))
        return pa.array(map(_select_spans, certain, likely), pa.list_(_SPAN_ARROW_TYPE))


def train_detector(
    annotated: DataFrame,
    max_texts: int = 20_000,
    precision: float = 0.99,
    seed: int = 42,
) -> Detector:
    """Train on up to ``max_texts`` short passages, given as ``text`` and fully labelled ``spans``.

    A quarter of the passages is held out to calibrate the probabilities and to choose, for each
    PII kind, the lowest threshold of at least 0.5 that achieves ``precision``.
    """
    sample = sample_by_hash(
        annotated.select(sanitized_text(), "spans"), max_texts, seed
    )
    true_spans = [
        {Span(*map(span.get, Span._fields)) for span in spans or ()}
        for spans in sample["spans"].to_pylist()
    ]
    candidates = list(
        _generate_candidates(sample["text"].combine_chunks(), AMBIGUOUS_GENERATORS)
    )
    held_out = np.array(
        [row % _CALIBRATION_FOLDS == 0 for row, _, _ in candidates], bool
    )
    if held_out.all() or not held_out.any():
        raise ValueError("the annotated texts hold too few candidates to learn from")

    feature_matrix = np.array(
        [features(text, span) for _, text, span in candidates], float
    )
    labels = np.array([span in true_spans[row] for row, _, span in candidates])
    kinds = np.array([span.kind for _, _, span in candidates])
    trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
    trees = trees.calibrated(feature_matrix[held_out], labels[held_out])
    probs = trees.chances(feature_matrix)
    held_out_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    return Detector(
        trees,
        {
            kind: _threshold_for_precision(probs[mask], labels[mask], precision)
            for kind, mask in held_out_masks.items()
        },
    )


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``precision``, or 1 if none does."""
    thresholds = np.unique(np.append(probs[probs > 0.5], 0.5))
    valid_thresholds = (
        threshold
        for threshold in thresholds
        if labels[probs >= threshold].sum()
        >= precision * max((probs >= threshold).sum(), 1)
    )
    return float(next(valid_thresholds, 1.0))


def _generate_candidates(
    texts: pa.Array, generators: Iterable[CandidateGenerator]
) -> Iterator[tuple[int, str, Span]]:
    for prefilter, propose in generators:
        for row in find_matching_rows(texts, prefilter):
            text = texts[row].as_py()
            yield from ((row, text, span) for span in propose(text))


def _select_spans(certain: list[Span], likely: list[tuple[Span, float]]) -> list[tuple]:
    selected = [(*span, True, 1.0) for span in certain]
    covered = (
        {offset for span in certain for offset in range(span.start, span.end)}
        if likely
        else set()
    )
    for span, prob in sorted(
        likely, key=lambda pair: (pair[0].start - pair[0].end, -pair[1], pair[0].start)
    ):
        if covered.isdisjoint(range(span.start, span.end)):
            covered.update(range(span.start, span.end))
            selected.append((*span, False, prob))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))
