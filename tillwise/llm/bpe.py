"""Byte-level BPE encoding and decoding of whole documents, without a shuffle.

Each task pre-tokenises a slice of texts into pieces, applies the merges once per distinct piece
using a segment tree, and gathers the token ids. Rows are independent: each input row produces one
output row, regardless of its id.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from tillwise.llm.batches import RaggedArray, map_slices
from tillwise.llm.merge_tree import MergeTable
from tillwise.llm.pieces import split_pieces
from tillwise.llm.tables import sanitized_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: byte-to-id lookup, merge table, id-to-bytes lookup and special token ids."""

    byte_ids: np.ndarray
    merges: MergeTable
    spellings: RaggedArray
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file, by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
        config_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(config_path.read_text(encoding="utf-8"))
        _validate_tokenizer_config(config, config_path)
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        pair_keys = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        ranks = np.argsort(pair_keys)
        merged_ids = np.array([token_to_id[left + right] for left, right in merges])

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
            if token not in special_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        token_bytes = RaggedArray.of_bytes(
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())
        )
        byte_ids = np.array([token_to_id[char] for char in alphabet], np.int32)
        return cls(
            byte_ids,
            MergeTable(pair_keys[ranks], ranks, merged_ids),
            token_bytes,
            special_tokens,
        )

    def encode(self, texts: pa.Array, match_special: bool = True) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        special_tokens = self.special if match_special else {}
        pieces = split_pieces(text_bytes, special_tokens)
        dict_encoded = pieces.to_bytes().dictionary_encode()
        tokens = self.merges.apply(
            self._symbols(dict_encoded.dictionary, special_tokens)
        )
        tokens = tokens.take(dict_encoded.indices.to_numpy())
        return RaggedArray(
            tokens.values,
            tokens.bounds[np.searchsorted(pieces.bounds, text_bytes.bounds)],
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.spellings)))
        token_bytes = self.spellings.take(valid_ids.values)
        texts = RaggedArray(token_bytes.values, token_bytes.bounds[valid_ids.bounds])
        return pa.array((str(text, "utf-8", "replace") for text in texts), pa.string())

    def _symbols(self, pieces: pa.Array, special_tokens: dict[str, int]) -> RaggedArray:
        """Map each piece to one id per byte, or to a single id if it is a special token."""
        piece_bytes = RaggedArray.of_bytes(pieces)
        symbols = RaggedArray(self.byte_ids[piece_bytes.values], piece_bytes.bounds)
        keep_mask = np.ones(len(symbols.values), bool)
        for token, token_id in special_tokens.items():
            if (piece_index := pc.index(pieces, token.encode()).as_py()) >= 0:
                start, end = symbols.bounds[piece_index : piece_index + 2]
                symbols.values[start], keep_mask[start + 1 : end] = token_id, False
        return symbols.where(keep_mask)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    match_special: bool = True,
) -> DataFrame:
    """Return the ``keep`` columns and ``token_ids``, which is empty for empty or null text.

    Special tokens that appear in the text map to their own ids unless ``match_special`` is false.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [vocabulary.encode(texts, match_special).to_lists()]

    return map_slices(
        docs_df, keep, [sanitized_text()], encode_batch, "token_ids array<int>"
    )


def decode(
    tokens_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``text`` decoded from ``token_ids``, with special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes become replacement characters.
    """

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [vocabulary.decode(RaggedArray.of_lists(ids))]

    return map_slices(
        tokens_df,
        keep,
        [array_compact("token_ids").alias("ids")],
        decode_batch,
        "text string",
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode as in :func:`encode`, then decode the ids into ``decoded`` within the same task."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids.to_lists(), vocabulary.decode(ids)]

    return map_slices(
        docs_df,
        keep,
        [sanitized_text()],
        round_trip_batch,
        "token_ids array<int>, decoded string",
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _validate_tokenizer_config(config: dict, config_path: Path) -> None:
    """Reject tokenizer configs whose options would produce different ids from this encoder."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{config_path} is not a plain byte-level BPE tokenizer")
