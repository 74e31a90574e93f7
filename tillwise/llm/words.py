"""Vectorised word tokenisation and n-gram hashing. Words are delimited by ASCII whitespace."""

from hashlib import blake2b

import numpy as np

from tillwise.llm.batches import ArrowColumn, RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 48


class WordSpans:
    """UTF-8 byte offsets of the words in a text column."""

    def __init__(self, texts: ArrowColumn):
        self.text = RaggedArray.of_bytes(texts)
        data = self.text.values
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.bounds = np.searchsorted(self.starts, self.text.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def passages(self, start: np.ndarray, stop: np.ndarray) -> RaggedArray:
        """Return the bytes of each word range ``[start, stop)``, indexed across all texts."""
        sizes = self.ends[stop - 1] - self.starts[start]
        return RaggedArray.sized(
            self.text.values[concat_ranges(self.starts[start], sizes)], sizes
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, vectorised across words in eight-byte chunks."""
        data = np.append(self.text.values, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = _mix(lengths.astype(np.uint64))
        pending = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = _mix(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            digest = blake2b(
                data[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return RaggedArray(hashes, self.bounds)


def hash_ngrams(word_hashes: RaggedArray, n: int, seed: int = 0) -> RaggedArray:
    """Hash every n-gram within each row by combining its word hashes."""
    hashes = _mix(word_hashes.values + np.uint64(seed))
    span = 1
    while span < n:
        step = min(span, n - span)
        hashes = _mix(hashes[:-step] * np.uint64(_GOLDEN) + hashes[step:])
        span += step
    counts = np.maximum(word_hashes.sizes - n + 1, 0)
    return RaggedArray.sized(
        hashes[concat_ranges(word_hashes.bounds[:-1], counts)], counts
    )


def shingle_sets(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Return each row's sorted, distinct n-gram hashes, padding non-empty rows to ``n`` words."""
    pad_sizes = np.where(word_hashes.sizes > 0, np.maximum(n - word_hashes.sizes, 0), 0)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], pad_sizes), 0
    )
    return hash_ngrams(
        RaggedArray.sized(padded, word_hashes.sizes + pad_sizes), n
    ).distinct()


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(_FIRST)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_SECOND)
    values ^= values >> np.uint64(31)
    return values
