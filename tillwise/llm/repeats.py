"""Substring deduplication by iteratively doubling the n-gram length.

A long n-gram can only repeat if every shorter n-gram inside it does. The corpus is first searched
for short repeats, then only the passages made of those repeats are searched at twice the length,
and so on until no candidates remain. Each level scans a fraction of the previous level's input.

Passages are rows of ``doc_id``, ``text_key`` (a hash of the document's text), ``start`` (the
passage's word offset in the document) and ``text``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct, xxhash64

from tillwise.llm.batches import RaggedArray, map_slices, concat_ranges
from tillwise.llm.tables import doc_id, sanitized_text
from tillwise.llm.tally import (
    BLOCK_BYTES,
    COUNT,
    MIN,
    KeyedValues,
    emit_unit_counts,
    map_with_global_aggregates,
)
from tillwise.llm.words import WordSpans, hash_ngrams
from tillwise.runtime.staging import release, stage

WINDOW = 50

_DOCUMENT_KEY = ["doc_id", "text_key"]


def repeat_levels(
    docs: DataFrame,
    first_length: int,
    last_length: float = math.inf,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each doubled length with the passages that may contain a repeat of that length.

    Lengths double from ``first_length`` until no candidates remain or ``last_length`` is reached.
    Each level's staged table is released once the next has been computed.
    """
    length = first_length
    passages = _documents_as_passages(docs)
    while length < last_length:
        next_length = min(2 * length, last_length)
        candidates = stage(
            _find_candidate_passages(passages, length, next_length, block_bytes),
            "passages",
        )
        release(passages)
        length, passages = next_length, candidates
        yield length, passages
        if passages.isEmpty():
            return


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    levels: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also occurs in a document with a lower id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``
    with its formatting preserved. N-grams are matched against the full input texts, so the lowest
    id keeps a passage, and repeats within a document or across rows sharing an id are kept. Rows
    with a null id are excluded from matching. Doubling reaches ``window`` in ``levels`` searches
    and stops there, because longer repeats cover no additional words.
    """
    passages = _documents_as_passages(docs)
    first_length = math.ceil(window / 2 ** (levels - 1))
    for _, candidates in repeat_levels(docs, first_length, window, block_bytes):
        passages = candidates
    duplicates = _find_duplicate_ranges(passages, window, block_bytes)
    ranges = duplicates.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    ranges = stage(ranges, "cuts")
    release(passages)

    # Ranges grow with the corpus, so never broadcast. A shuffle hash join avoids sorting the texts.
    joined = _with_text_key(docs).join(
        ranges.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    )
    schema = "n_words long, n_removed long, text string"
    return map_slices(joined, ["doc_id"], ["text", "cuts"], _remove_word_ranges, schema)


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitized_text()).withColumn(
        "text_key", xxhash64("text")
    )


def _documents_as_passages(docs: DataFrame) -> DataFrame:
    docs_with_id = _with_text_key(docs).where(col("doc_id").isNotNull())
    return docs_with_id.select(
        *_DOCUMENT_KEY, lit(0).cast("long").alias("start"), "text"
    )


def _find_candidate_passages(
    passages: DataFrame, length: int, min_words: int, block_bytes: int
) -> DataFrame:
    """Return passages of at least ``min_words`` words where every n-gram of ``length`` repeats."""

    def emit_ngram_counts(block: pa.Table) -> tuple[KeyedValues, WordSpans]:
        words = WordSpans(block["text"])
        return emit_unit_counts(hash_ngrams(words.hashes(), length).values), words

    def extract_passages(
        block: pa.Table, words: WordSpans, counts: np.ndarray
    ) -> pa.Table:
        runs = _find_flagged_runs(words, length, counts > 1)
        rows, start, end = runs[:, runs[2] - runs[1] >= min_words]
        text = words.passages(words.bounds[rows] + start, words.bounds[rows] + end)
        positions = _to_document_positions(block, rows, start=start)
        return positions.append_column("text", text.to_bytes().view(pa.string()))

    schema = "doc_id long, text_key long, start long, text string"
    return map_with_global_aggregates(
        passages, COUNT, emit_ngram_counts, extract_passages, schema, block_bytes
    )


def _find_duplicate_ranges(
    passages: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the word ranges covered by n-grams that also occur in a document with a lower id."""

    def emit_ngram_doc_ids(
        block: pa.Table,
    ) -> tuple[KeyedValues, tuple[WordSpans, np.ndarray]]:
        words = WordSpans(block["text"])
        hashes = words.hashes()
        keys = hash_ngrams(hashes, window)
        partition_keys = hash_ngrams(hashes, window, seed=1)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), keys.sizes)
        return KeyedValues(keys.values, doc_ids, partition_keys.values), (
            words,
            doc_ids,
        )

    def extract_ranges(
        block: pa.Table, state: tuple[WordSpans, np.ndarray], min_doc_ids: np.ndarray
    ) -> pa.Table:
        words, doc_ids = state
        rows, start, end = _find_flagged_runs(words, window, min_doc_ids < doc_ids)
        return _to_document_positions(block, rows, start=start, end=end)

    schema = "doc_id long, text_key long, start long, end long"
    return map_with_global_aggregates(
        passages, MIN, emit_ngram_doc_ids, extract_ranges, schema, block_bytes
    )


def _find_flagged_runs(
    words: WordSpans, length: int, flagged: np.ndarray
) -> np.ndarray:
    """Return the row and the start and end word offsets of each run of flagged n-grams."""
    flags = RaggedArray.sized(flagged, np.maximum(words.counts - length + 1, 0))
    is_boundary = np.ones(len(flagged) + 1, bool)
    is_boundary[1:-1] = flagged[1:] != flagged[:-1]
    is_boundary[flags.bounds] = True
    first = np.flatnonzero(is_boundary[:-1] & flagged)
    last = np.flatnonzero(is_boundary[1:] & flagged)
    rows = np.searchsorted(flags.bounds, first, side="right") - 1
    return np.array(
        [rows, first - flags.bounds[rows], last - flags.bounds[rows] + length]
    )


def _to_document_positions(
    block: pa.Table, rows: np.ndarray, **positions: np.ndarray
) -> pa.Table:
    """Return the document keys of ``rows``, with passage offsets converted to document offsets."""
    passage_starts = block["start"].to_numpy()[rows]
    doc_keys = {name: block[name].take(rows) for name in _DOCUMENT_KEY}
    return pa.table(
        doc_keys | {name: passage_starts + offset for name, offset in positions.items()}
    )


def _remove_word_ranges(texts: pa.Array, cuts: pa.Array) -> list:
    """Remove the word ranges in ``cuts``, including each word's trailing whitespace."""
    words = WordSpans(texts)
    rows = np.repeat(np.arange(len(cuts)), pc.list_value_length(cuts).fill_null(0))
    start, end = (
        words.bounds[rows] + field.to_numpy() for field in cuts.flatten().flatten()
    )
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(start, end - start)] = True

    next_word_starts = np.append(words.starts, len(words.text.values))[end]
    byte_ends = np.minimum(next_word_starts, words.text.bounds[rows + 1])
    keep_mask = np.ones(len(words.text.values), bool)
    keep_mask[concat_ranges(words.starts[start], byte_ends - words.starts[start])] = (
        False
    )
    n_removed = RaggedArray(is_removed, words.bounds).count(is_removed)
    return [
        words.counts,
        n_removed,
        words.text.where(keep_mask).to_bytes().view(pa.string()),
    ]
