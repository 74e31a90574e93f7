import os
import subprocess
import sys
from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, table, collect_sorted_tuples
from tillwise.llm import bpe
from tillwise.llm.batches import RaggedArray
from tillwise.llm.jobs import bpe_round_trip
from tillwise.llm.pieces import split_pieces

FRAGMENTS = [
    *"astdmlrevé日1²Ⅷ!'' \n\t\x00\x1c\x85\xa0 ́🙂",
    "  ",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("texts_at_once", [1, 5000])
def test_encode_matches_tokenizers_library_on_edge_cases(
    vocabulary, tokenizer, texts_at_once
):
    rng = Random(1)
    for _ in range(max(1, 300 // texts_at_once)):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
            for _ in range(texts_at_once)
        ]
        texts += [
            "".join(rng.choices("aen", k=rng.randrange(70)))
            for _ in range(texts_at_once)
        ]
        actual = vocabulary.encode(pa.array(texts)).to_lists().to_pylist()
        assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_split_pieces_matches_tokenizers_library_across_unicode(tokenizer):
    texts = [
        f"a{char}1{char}!{char}!"
        for char in map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    ]
    expected = [
        text[start:end].encode()
        for text in texts
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (
        split_pieces(RaggedArray.of_bytes(pa.array(texts)))
        .to_bytes()
        .equals(pa.array(expected))
    )


def test_round_trip_handles_edge_case_rows(spark, vocabulary, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a" * 100_001),
        (4, "so it goes\n" * 250_000),
        (5, "<|endoftext|>"),
    ]
    rows.append(rows[-1])
    docs = create_documents_df(spark, rows)
    expected = sorted(
        (
            (doc_id, encode_token_ids(tokenizer, text), text or "")
            for doc_id, text in rows
        ),
        key=repr,
    )
    assert collect_sorted_tuples(bpe.round_trip(docs, vocabulary)) == expected
    assert collect_sorted_tuples(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    ) == [row[::2] for row in expected]
    assert bpe.round_trip(create_documents_df(spark, []), vocabulary).collect() == []
    assert bpe.encode(
        docs.where("doc_id = 1"), vocabulary, keep=["text"]
    ).collect() == [(None, [])]


def test_decode_matches_tokenizers_library_on_arbitrary_ids(
    spark, vocabulary, tokenizer
):
    rng = Random(2)
    sequences = [rng.choices([*range(90, 256), 50256, 60000], k=8) for _ in range(200)]
    rows = [*enumerate(sequences), (200, None), (201, [None, -1, 64])]
    actual = dict(
        bpe.decode(
            table(spark, rows, "doc_id long, token_ids array<int>"), vocabulary
        ).collect()
    )
    assert actual == dict(
        enumerate(
            [*tokenizer.decode_batch(sequences, skip_special_tokens=False), "", "a"]
        )
    )


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    ids = vocabulary.encode(pa.array(["<|endoftext|>"]), match_special=False)
    assert 50256 not in ids.values
    assert vocabulary.decode(ids).to_pylist() == ["<|endoftext|>"]


def test_executors_do_not_need_the_library_installed(tmp_path, pytestconfig):
    script = f"""
import sys
sys.path.insert(0, {str(pytestconfig.rootpath)!r})
from tillwise.llm import bpe
from tillwise.runtime.session import local_session
docs = local_session(1, "1g").sql("SELECT 1 AS doc_id, 'so it goes' AS text")
assert bpe.round_trip(docs, bpe.Vocabulary.load()).first().decoded == "so it goes"
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_returns_digests_for_every_document(spark, sample_shop, tokenizer):
    def build_expected_row(doc):
        ids = encode_token_ids(tokenizer, doc["text"])
        texts = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(f"{sample_shop}/documents.parquet").to_pylist()
    assert collect_sorted_tuples(bpe_round_trip(spark, sample_shop)) == sorted(
        map(build_expected_row, docs), key=repr
    )
